"""Shared fixtures: a Spark session and the datasets that the queries run on."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from shelfrank.session import build_session
from shelfrank.sources.store import Store
from tests import shop
from tests.support import get_file_sizes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("shelfrank-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map dataset names to directories: synthetic edge cases, empty tables and three samples."""
    return {
        "odd": shop.write(
            tmp_path_factory.mktemp("odd"), shop.generate_edge_case_rows()
        ),
        "empty": shop.write(tmp_path_factory.mktemp("empty"), {}),
        "tiny": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffle_left(spark):
    """Return a callable that reports the bytes of this test's shuffle files still on disk."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_block_manager.localDirsString())
    existing_files = get_file_sizes(local_dirs, "shuffle_*.data")
    return lambda: sum(
        size
        for path, size in get_file_sizes(local_dirs, "shuffle_*.data").items()
        if path not in existing_files
    )


@pytest.fixture
def shuffled(shuffle_left, monkeypatch):
    """Return a callable that reports this test's shuffled bytes, with early file cleanup disabled."""
    monkeypatch.setattr(
        "shelfrank.session.setting", lambda *_: nullcontext(), raising=False
    )
    return shuffle_left


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_cases):
    """Run ``check_fn`` concurrently for all selected cases of a parametrized test; await this case.

    Small Spark jobs spend most of their time waiting, so this makes heavily parametrized tests
    several times faster.
    """
    pool, futures = started_cases

    def run_cases(check_fn):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check_fn, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_cases
