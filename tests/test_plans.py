"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import pytest

from shelfrank.operators import joins
from shelfrank.plans import replay, serving
from shelfrank.sources import tables
from shelfrank.sources.store import Store


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with size thresholds lowered to simulate cluster-scale data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_skew_join_splits_hot_key_between_aggregations_unlike_plain_join(
    large, final_plan
):
    ratings_df = large.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS product_id"
    )
    counts_df = ratings_df.groupBy("product_id").count()
    assert "skew=true" not in final_plan(
        ratings_df.join(counts_df, "product_id").distinct()
    )
    assert "skew=true" in final_plan(
        joins.skew_join(ratings_df, counts_df, "product_id").distinct()
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(1_000, True), (10**9, False)])
def test_size_aware_join_broadcasts_only_within_threshold(
    large, final_plan, size, is_broadcast
):
    joined_df = joins.size_aware_join(large.range(100), large.range(10), "id", size)
    assert ("Broadcast" in final_plan(joined_df)) == is_broadcast


def test_small_id_filter_is_pushed_down_to_scan(spark, folders, final_plan):
    ratings_df = Store(spark, folders["odd"]).read(tables.RATINGS)
    filtered_df = joins.filter_by_ids(
        ratings_df, spark.range(3).toDF("user_id"), "user_id"
    )
    assert "PushedFilters: [In(user_id" in final_plan(filtered_df)


@pytest.mark.parametrize(
    "query", [replay.replay_online_scores, serving.explain_served_products]
)
def test_scoring_uses_only_equi_joins_and_no_python_udfs(
    spark, folders, final_plan, query
):
    plan = final_plan(query(spark, folders["odd"]))
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )
