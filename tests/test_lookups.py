"""Test that the rows scanned for a batch of users do not grow with table size."""

from functools import partial
from itertools import product

import pytest

from shelfrank.operators.joins import filter_by_ids
from shelfrank.session import run_concurrently
from shelfrank.sources import tables
from shelfrank.sources.store import Store

SMALL, LARGE = 400_000, 4_000_000
LOOKUP_TABLES = [tables.RATINGS, tables.LIVE_LISTS]


def count_scanned_rows(df):
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    assert df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory):
    """Return stores by user count, with one rating and list per user and most lists upserted."""
    stores = {
        size: Store(spark, tmp_path_factory.mktemp("shop")) for size in (SMALL, LARGE)
    }

    def populate_table(size, table):
        users_df = spark.range(size).selectExpr(
            "id AS user_id",
            "id % 97 AS product_id",
            "4D AS score",
            "0L AS ts",
            "0L AS event_id",
            "CAST(NULL AS array<struct<product_id:bigint,score:double>>) AS recs",
        )
        stores[size].replace(table, users_df)
        if table.key:
            stores[size].upsert(table, users_df.filter("user_id % 5 > 0"), "most")

    cases = product(stores, LOOKUP_TABLES)
    run_concurrently(spark, *(partial(populate_table, *case) for case in cases))
    return stores


@pytest.mark.parametrize("table", LOOKUP_TABLES, ids=lambda table: table.name)
@pytest.mark.parametrize("n_users", [200, 600])
def test_scanned_rows_stay_constant_when_table_grows_tenfold(
    spark, shops, table, n_users
):
    scanned_rows = {}
    for size, store in shops.items():
        user_ids_df = spark.range(n_users).selectExpr(
            f"id * {size // n_users} + 7 AS user_id"
        )
        scanned_rows[size] = count_scanned_rows(
            filter_by_ids(store.read(table), user_ids_df, "user_id")
        )
    assert 0 < scanned_rows[LARGE] <= 1.1 * scanned_rows[SMALL]
    # Per user, allow one Parquet page of the base table, plus two for a pending change
    # (one for its rows and one for its keys).
    assert scanned_rows[LARGE] <= (3 if table.key else 1) * 550 * n_users
