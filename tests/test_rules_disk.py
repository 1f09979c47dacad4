"""Shuffle size tests for frequent itemset mining, using synthetic likes."""

from shelfrank.operators.association_rules import find_frequent_itemsets


def test_infrequent_pairs_of_frequent_products_are_not_shuffled_as_rows(
    unbroadcast, shuffled
):
    likes_df = unbroadcast.range(30_000).selectExpr(
        "id div 100 AS user_id", "id % 100 * 20 + pmod(hash(id), 20) AS product_id"
    )
    assert (
        find_frequent_itemsets(likes_df, min_users=12)
        .filter("size(products) > 1")
        .isEmpty()
    )
    assert shuffled() < 8 * 300 * (100 * 99 // 2)
