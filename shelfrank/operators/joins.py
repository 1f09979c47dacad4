"""Join and partitioning helpers that tolerate skewed keys."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfrank.functions.numbers import hash_bucket
from shelfrank.session import Checkpoint, get_parallelism

# Size limit for explicit broadcasts, and the estimated size of a row with a few numeric columns.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 48
TASKS_PER_CORE = 16
# A step that would shuffle more than this runs in waves (sequential batches), each of which frees
# its shuffle files before the next. Every wave rereads the input, so the wave count is capped.
WAVE_BYTES_PER_CORE = 256 << 20
MAX_WAVES = 12
# Maximum number of ids pushed down as a scan filter, and the minimum bytes scanned per id.
PUSHED_IDS = 16_384
PAGE_BYTES = 1_024
# Parquet pushes down individual IN-list values only up to this threshold, so id filters set it
# explicitly. Longer lists are reduced to a min/max range.
IN_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
IDS_PER_LIST = 256


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may be skewed on the join key, to ``right``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffles
    and does not share its partitioning with an upstream or downstream aggregation. Adding the key's
    hash to the join keys guarantees this without changing the result, and adds no shuffle if
    ``right`` is broadcast. One hash bit is enough; all 64 would add incompressible shuffle data.
    """
    keys = [on] if isinstance(on, str) else on

    def with_key_hash(df: DataFrame) -> DataFrame:
        # Equal integers of different widths hash differently.
        narrow_int_cols = {
            name for name, dtype in df.dtypes if dtype in ("tinyint", "smallint", "int")
        }
        key_exprs = (
            f"bigint({key})" if key in narrow_int_cols else key for key in keys
        )
        return df.withColumn("key_hash", expr(f"xxhash64({', '.join(key_exprs)}) & 1"))

    return (
        with_key_hash(left)
        .join(with_key_hash(right), [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a DataFrame of this size is small enough to broadcast."""
    return size_bytes <= BROADCAST_BYTES


def size_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    right_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``right`` if it fits, to avoid shuffling ``left``; otherwise use :func:`skew_join`."""
    if fits_broadcast(right_bytes):
        return left.join(broadcast(right), on, how)
    return skew_join(left, right, on, how)


def make_id_filter(
    ids_df: DataFrame, id_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the rows whose id occurs in ``ids_df``.

    The ids are pushed down to the scan, which reads about one page per id from a table clustered
    by id, regardless of its size. If that would read every page anyway, or there are too many ids,
    a semi join is used instead. The table is not shuffled as long as the ids can be broadcast.
    """
    distinct_ids = ids_df.select(id_column).dropna().distinct()
    id_values = sorted(distinct_ids.limit(PUSHED_IDS + 1).toArrow()[0].to_pylist())
    n_ids = len(id_values) if len(id_values) <= PUSHED_IDS else distinct_ids.count()
    # A single SQL string reaches the JVM in one call instead of several calls per id.
    chunks = (
        id_values[start : start + IDS_PER_LIST]
        for start in range(0, len(id_values), IDS_PER_LIST)
    )
    predicate = " OR ".join(
        f"{id_column} IN ({', '.join(map(repr, chunk))})" for chunk in chunks
    )

    def apply_filter(table: DataFrame) -> DataFrame:
        if n_ids <= IDS_PER_LIST or n_ids <= min(
            PUSHED_IDS, _estimate_size_bytes(table) / PAGE_BYTES
        ):
            table.sparkSession.conf.set(IN_LIST_SETTING, IDS_PER_LIST)
            return table.where(predicate or "false")
        return size_aware_join(
            table, distinct_ids, id_column, ROW_BYTES * n_ids, "left_semi"
        )

    return apply_filter


def filter_by_ids(table: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``table`` whose id occurs in ``ids_df``."""
    return make_id_filter(ids_df, id_column)(table)


def count_block_tasks(df: DataFrame, n_blocks: int) -> int:
    """Return the number of tasks to use: one per block, capped at ``TASKS_PER_CORE`` per core."""
    return min(n_blocks, TASKS_PER_CORE * get_parallelism(df.sparkSession))


def cogroup_blocks(
    left: DataFrame, right: DataFrame, block: str, n_blocks: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by block number, distributing the blocks evenly across tasks.

    Hash partitioning so few values would leave some tasks with several blocks and others with none.
    """
    n_tasks = count_block_tasks(left, n_blocks)

    def group_by_block(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return df.toDF(*df.columns).repartitionById(n_tasks, block).groupBy(block)

    return group_by_block(left).cogroup(group_by_block(right))


def plan_key_waves(df: DataFrame, key: str, shuffle_bytes: int) -> list[Column]:
    """Return one predicate per wave, hash-bucketing ``key`` according to the shuffle size."""
    n_waves = _count_waves(df, shuffle_bytes)
    if n_waves == 1:
        return [lit(True)]
    return [
        hash_bucket(n_waves, expr(f"bigint({key})")) == wave for wave in range(n_waves)
    ]


def plan_block_waves(df: DataFrame, n_blocks: int, shuffle_bytes: int) -> list[range]:
    """Return each wave's block range for this shuffle size, in multiples of the core count."""
    n_cores = get_parallelism(df.sparkSession)
    wave_size = n_cores * math.ceil(
        n_blocks / (n_cores * _count_waves(df, shuffle_bytes))
    )
    return [
        range(n_blocks)[start : start + wave_size]
        for start in range(0, n_blocks, wave_size)
    ]


def run_in_waves(
    step: Callable[..., DataFrame], waves: list[Column] | list[range]
) -> DataFrame:
    """Run ``step`` per wave and union the results. Suits steps whose shuffle far exceeds their output."""
    return step(waves[0]) if len(waves) == 1 else Checkpoint(map(step, waves)).rows


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores, before a step that multiplies its rows.

    AQE coalesces partitions by input size, so it would give such a step too few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, get_parallelism(spark)), *keys)


def _count_waves(df: DataFrame, shuffle_bytes: int) -> int:
    n_waves = math.ceil(
        shuffle_bytes / (WAVE_BYTES_PER_CORE * get_parallelism(df.sparkSession))
    )
    return min(max(n_waves, 1), MAX_WAVES)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
