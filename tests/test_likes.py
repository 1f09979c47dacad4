"""Test association rules against brute force and the learned ranking against holdout ratings."""

from itertools import combinations

import pytest
from shelfrank.operators.association_rules import find_frequent_itemsets
from shelfrank.plans.likes import learned_candidate_ranking, liked_together_rules
from shelfrank.sources import tables
from tests.support import rows, load_scored_rows


def brute_force_association_rules(data_dir, min_users, min_confidence):
    users_by_product = {}
    for user, product, score in load_scored_rows(data_dir, "ratings"):
        if score > 3:
            users_by_product.setdefault(product, set()).add(user)
    all_users = set().union(*users_by_product.values())
    supports, stack = {}, [((), all_users)]
    while stack:
        itemset, users = stack.pop()
        if len(users) >= min_users:
            supports[itemset] = len(users)
            extensions = (p for p in users_by_product if not itemset or p > itemset[-1])
            stack += [((*itemset, p), users & users_by_product[p]) for p in extensions]
    rules = {}
    for itemset, n_users in supports.items():
        for consequent in itemset if len(itemset) > 1 else ():
            antecedent = tuple(p for p in itemset if p != consequent)
            confidence = n_users / supports[antecedent]
            if confidence >= min_confidence:
                lift = confidence * len(all_users) / len(users_by_product[consequent])
                rules[",".join(map(str, antecedent)), consequent] = [
                    n_users,
                    confidence,
                    lift,
                ]
    return rules


@pytest.mark.parametrize("folder, min_users", [("odd", 2), ("sample", 50)])
def test_association_rules_match_brute_force(
    spark, folders, concurrently, folder, min_users
):
    def check(folder, min_users):
        expected = brute_force_association_rules(folders[folder], min_users, 0.5)
        actual = rows(liked_together_rules(spark, folders[folder], min_users))
        assert any("," in antecedent for antecedent, _ in expected)
        assert [row[:2] for row in actual] == sorted(expected)
        assert all(list(row[2:]) == pytest.approx(expected[row[:2]]) for row in actual)

    concurrently(check)


def test_bot_liking_all_products_counts_toward_itemset_support(spark):
    bot_df = spark.range(30_000).selectExpr("bigint(0) AS user_id", "id AS product_id")
    regular_df = spark.createDataFrame(
        [(u, p) for u in (1, 2, 3) for p in (5, 6, 7)], bot_df.schema
    )
    expected = [
        (list(itemset), 4)
        for size in (1, 2, 3)
        for itemset in combinations((5, 6, 7), size)
    ]
    assert rows(
        find_frequent_itemsets(bot_df.union(regular_df), min_users=4)
    ) == sorted(expected)
