"""Test row numbering, histories and connected components across partitions against brute force."""

import random

import pytest
from pyspark.sql.functions import desc

from shelfrank.operators import joins
from shelfrank.operators.components import connected_components
from shelfrank.operators.ranking import with_global_row_number, with_global_rank
from shelfrank.sources.tables import RATING_EVENTS
from tests.support import rows


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small shuffles span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def test_global_row_number_and_rank_span_partitions(scattered):
    values_df = scattered.range(500).selectExpr(
        "id", "if(id % 3 = 0, 5, id * 37 % 41) AS value"
    )
    sorted_rows = sorted(rows(values_df), key=lambda row: (-row[1], row[0]))
    numbered_df = with_global_row_number(values_df, [desc("value"), "id"])
    assert rows(numbered_df) == sorted(
        (*row, pos) for pos, row in enumerate(sorted_rows, start=1)
    )

    ranked_rows = with_global_rank(values_df, "id", "value", "rank").collect()
    assert len(ranked_rows) == 500
    assert all(
        row.rank == 1 + sum(value > row.value for _, value in sorted_rows)
        for row in ranked_rows
    )


def test_connected_components_handles_long_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    chain = [(node, node + 1) for node in range(99)]
    star = [(2**40, leaf) for leaf in range(200, 260)]
    edges_df = spark.createDataFrame(chain + star + [(-5, -6)], "a bigint, b bigint")
    groups = [range(100), [*range(200, 260), 2**40], [-6, -5], [500]]
    nodes_df = spark.createDataFrame(
        [(node,) for group in groups for node in group], "node bigint"
    )
    expected = sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )
    assert rows(connected_components(nodes_df, edges_df)) == expected
