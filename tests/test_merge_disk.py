"""Shuffle size tests for upserting pairs into similarity lists, using synthetic data."""

from shelfrank.operators import neighbours
from shelfrank.sources import tables


def test_upserted_pairs_are_shuffled_once(unbroadcast, shuffled):
    existing_rows = [
        (0, [(-1, 0.1), (0, 9.0), (None, 5.0), (-1, 2.0), (-1, float("nan")), None])
    ]
    lists_df = unbroadcast.createDataFrame(
        existing_rows, tables.SIMILARITY_LISTS.schema
    )
    new_pairs_df = unbroadcast.range(50_000).selectExpr(
        "id % 50 AS product_id",
        "if(id = 0, 0, xxhash64(id)) AS other_id",
        "cos(id) AS sim",
    )
    merged_df = neighbours.upsert_similarity_lists(lists_df, new_pairs_df)
    recs = dict(merged_df.collect())
    assert recs[0][:2] == [(-1, 2.0), (0, 1.0)]
    assert sum(map(len, recs.values())) == 50_001
    assert shuffled() < 30 * 50_000
