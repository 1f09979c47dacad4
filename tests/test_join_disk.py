"""Tests for the shuffle overhead of skew joins."""

from shelfrank.operators.joins import skew_join


def test_skew_join_adds_little_shuffle_overhead(unbroadcast, shuffled):
    left_df = unbroadcast.range(50_000).selectExpr("id", "sin(id) AS a")
    right_df = unbroadcast.range(50_000).selectExpr("id", "cos(id) AS b")
    plain_join_df = left_df.join(right_df, "id")
    skew_join_df = skew_join(left_df, right_df, "id")
    expected = plain_join_df.toArrow().sort_by("id")
    baseline_bytes = shuffled()
    assert skew_join_df.toArrow().sort_by("id").equals(expected)
    assert shuffled() - baseline_bytes < 1.25 * baseline_bytes
