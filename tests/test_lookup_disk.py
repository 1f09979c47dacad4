"""Shuffle size tests for filtering ratings by user ID, using synthetic data."""

from shelfrank.operators import joins


def test_filter_by_ids_with_duplicate_keys_avoids_full_shuffle(
    unbroadcast, monkeypatch, shuffled
):
    monkeypatch.setattr(joins, "PUSHED_IDS", 300)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000 * joins.ROW_BYTES)
    events_df = unbroadcast.range(5_000).selectExpr("id % 500 AS user_id")
    ratings_df = unbroadcast.range(200_000).selectExpr(
        "id div 10 AS user_id", "hash(id) product_id"
    )
    assert len(joins.filter_by_ids(ratings_df, events_df, "user_id").toArrow()) == 5_000
    assert shuffled() < 200_000
