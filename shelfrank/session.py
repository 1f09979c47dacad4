"""Spark session setup, with helpers for checkpointing, configuration and concurrent actions."""

import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources.files import OutputDirTracker

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Environment variable used in local mode when no checkpoint directory is configured.
LOCAL_DIR_ENV_VAR = "SHELFRANK_LOCAL_FOLDER"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams would otherwise keep the checkpoint files of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", get_parallelism(spark))
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible to every executor.

    It must be configured explicitly on a cluster. In local mode it defaults to the directory in
    the ``LOCAL_DIR_ENV_VAR`` environment variable, then to the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_DIR_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shelfrank-{uuid.uuid4().hex}"


def materialize(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it survives executor loss.

    Shuffle file cleanup is enabled for the plan; otherwise a multi-step job would need disk space
    for all of its shuffles at once. Spark reads that setting when the plan is created.

    With ``keep_partitioning``, the output partitioning is preserved so downstream steps can avoid
    a shuffle. Adaptive query execution would hide the partitioning, so it is disabled while
    planning.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    with _shuffle_cleanup_lock, setting(df.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        df = df.select("*")
        if keep_partitioning:
            with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
                df._jdf.queryExecution().executedPlan()
    return df.checkpoint()


class Checkpoint:
    """Checkpoints DataFrames sequentially and exposes their union as ``rows`` until discarded."""

    def __init__(self, dfs: Iterable[DataFrame]):
        checkpointed_dfs = [materialize(df) for df in dfs]
        self.rows = reduce(DataFrame.union, checkpointed_dfs)
        self._own_folders = OutputDirTracker(self.rows.sparkSession)
        for df in checkpointed_dfs:
            self._own_folders.add(df._jdf.logicalPlan().rdd().getCheckpointFile().get())

    def discard(self) -> None:
        """Delete this object's checkpoint files. ``rows`` can't be read afterwards."""
        self._own_folders.remove_all()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""

    def run_with_active_session(action: Callable[[], Any]) -> Any:
        # A new thread has no active session, which Spark needs to look up Python data sources.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_active_session), a)
            for a in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
