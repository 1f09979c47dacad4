"""Tests for merging vector search results across target partitions, using synthetic data."""

from shelfrank.kernels.tiles import MATCH_LISTS_SCHEMA, VectorSearch
from shelfrank.operators import tiling
from tests.test_vector_search import matches_to_dict


def test_merge_matches_does_not_explode_lists(spark, capsys):
    partial_matches = [
        (1, [(7, 0.5 + 1e-11), (2, None)]),
        (1, [(9, 0.8), (3, 0.5)]),
        (2, [(4, None)]),
    ]
    matches_df = spark.createDataFrame(partial_matches, MATCH_LISTS_SCHEMA)
    merged_df = tiling.merge_matches(matches_df, VectorSearch(limit=3, rounded=True))
    assert matches_to_dict(merged_df.toArrow()) == {
        1: [(9, 0.8), (3, 0.5), (7, 0.5 + 1e-11)],
        2: [(4, None)],
    }
    merged_df.explain()
    assert "Generate" not in capsys.readouterr().out
