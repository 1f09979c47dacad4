"""Shuffle size tests for bias fitting, using synthetic ratings."""

from shelfrank.operators import biases, joins


def test_iteration_does_not_shuffle_all_ratings(unbroadcast, monkeypatch, shuffled):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000 * joins.ROW_BYTES)
    ratings_df = unbroadcast.range(100_000).selectExpr(
        "if(id < 2000, 0, id div 40) AS user_id",
        "pmod(hash(id), 600) AS product_id",
        "1D + pmod(hash(id, 1), 5) AS score",
    )
    product_biases_df = biases.fit_biases(ratings_df, iterations=2).products
    bytes_before = shuffled()
    assert sum(row.n_ratings for row in product_biases_df.collect()) == 100_000
    assert shuffled() - bytes_before < 9 * 100_000


def test_fit_biases_shuffles_ratings_once(unbroadcast, monkeypatch, shuffled):
    # Keep a reference to each checkpointed plan so garbage collection can't free its shuffle files.
    df_class = type(unbroadcast.range(0))
    retained_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: retained_dfs.append(df) or checkpoint(df)
    )
    ratings_df = unbroadcast.range(100_000).selectExpr(
        "id div 40 AS user_id",
        "pmod(hash(id), 600) AS product_id",
        "1D + id % 5 AS score",
    )
    user_biases_df = biases.fit_biases(ratings_df, iterations=1).users
    assert sum(row.n_ratings for row in user_biases_df.collect()) == 100_000
    assert shuffled() < 16 * 100_000
