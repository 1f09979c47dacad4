"""Association rule mining: "users who liked all of these products also liked that one".

Frequent itemsets grow by one product per iteration, as in Apriori. An *occurrence* records that a
user likes an itemset, stored as its largest ``product_id`` and the sorted ``prefix`` of the rest.
Two of a user's frequent itemsets with the same prefix combine into an occurrence of the next size.

This is quadratic in a user's likes, so the heaviest users are excluded from candidate generation.
They are too few to make an itemset frequent on their own, and are only checked against candidates
with enough support from the other (light) users. Light users' candidates are shuffled as one array
per occurrence, partitioned by the less frequent of the two itemsets. They are counted within that
partition, which avoids shuffling the many rare pairs and the pairs of a very popular product.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc

from shelfrank.operators.joins import skew_join, spread
from shelfrank.operators.lists import collect_sorted
from shelfrank.operators.ratings import get_distinct_ids, get_liked_pairs
from shelfrank.session import get_parallelism, materialize

ITEMSET_KEY = ["prefix", "product_id"]
# Target number of candidates that one task counts in memory.
CANDIDATES_PER_TASK = 2_000_000


def mine_association_rules(
    ratings: DataFrame, min_users: int, min_confidence: float
) -> DataFrame:
    """Return all ``basket`` -> ``product_id`` rules that meet the minimum support and confidence.

    ``basket`` is a sorted array of any size. ``n_users`` counts the users who like both the basket
    and the product. ``confidence`` is their fraction of the users who like the basket, and
    ``lift`` divides that by the product's relative support among users with at least one like.
    """
    likes = materialize(get_liked_pairs(ratings))
    n_users_with_likes = get_distinct_ids(likes, "user_id").count()
    itemsets = find_frequent_itemsets(likes, min_users)
    rules = (
        itemsets.filter("size(products) > 1")
        .selectExpr("*", "explode(products) AS product_id")
        .selectExpr(
            "array_remove(products, product_id) AS basket", "product_id", "n_users"
        )
    )
    basket_support = itemsets.toDF("basket", "n_basket")
    product_support = itemsets.filter("size(products) = 1").selectExpr(
        "products[0] AS product_id", "n_users AS n_product"
    )
    return (
        skew_join(
            skew_join(rules, basket_support, "basket"), product_support, "product_id"
        )
        .withColumn("confidence", col("n_users") / col("n_basket"))
        .filter(col("confidence") >= min_confidence)
        .withColumn("lift", col("confidence") * n_users_with_likes / col("n_product"))
        .select(*rules.columns, "confidence", "lift")
    )


def find_frequent_itemsets(likes: DataFrame, min_users: int) -> DataFrame:
    """Return sorted ``products`` and ``n_users`` for each itemset liked by at least ``min_users``.

    ``likes`` must be unique on ``(user_id, product_id)``.
    """
    n_heavy = min_users // 2
    heavy_users = (
        likes.groupBy("user_id")
        .count()
        .orderBy(desc("count"), "user_id")
        .limit(n_heavy)
    )
    occurrences = skew_join(likes, heavy_users, "user_id", "left").selectExpr(
        "user_id",
        "count IS NOT NULL AS is_heavy",
        "cast(array() AS array<bigint>) AS prefix",
        "product_id",
    )
    levels = []
    while True:
        occurrences = materialize(occurrences)
        supports = occurrences.groupBy(*ITEMSET_KEY).agg(count("*").alias("n_users"))
        frequent = materialize(supports.filter(col("n_users") >= min_users))
        levels.append(frequent)
        if frequent.isEmpty():
            itemsets = reduce(DataFrame.union, levels)
            return itemsets.selectExpr(
                "array_append(prefix, product_id) AS products", "n_users"
            )
        occurrences = _extend_itemsets(
            skew_join(occurrences, frequent, ITEMSET_KEY), min_users - n_heavy
        )


def _extend_itemsets(occurrences: DataFrame, min_light_users: int) -> DataFrame:
    """Return occurrences of the next-size itemsets that have enough support from light users."""
    group_keys = ["user_id", "prefix"]
    light = spread(occurrences.filter("NOT is_heavy"), *group_keys)
    heavy = occurrences.filter("is_heavy")
    products_by_support = collect_sorted("product_id", by="n_users").alias("held")
    prefix_groups = (
        light.filter("user_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(products_by_support)
    )
    prefix_groups = materialize(prefix_groups.filter("size(held) > 1"))
    n_candidates = (
        prefix_groups.selectExpr("sum(size(held) * (size(held) - 1L) div 2)").first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(n_candidates / CANDIDATES_PER_TASK),
        get_parallelism(occurrences.sparkSession),
    )
    candidates = (
        prefix_groups.selectExpr("*", "posexplode(held) AS (place, product_id)")
        .filter("place + 1 < size(held)")
        .selectExpr(
            *group_keys, "product_id", "slice(held, place + 2, size(held)) AS others"
        )
    )
    supported_pairs = materialize(
        candidates.repartition(n_partitions, *ITEMSET_KEY)
        .selectExpr(*ITEMSET_KEY, "explode(others) AS other_id")
        .groupBy(*ITEMSET_KEY, "other_id")
        .count()
        .filter(col("count") >= min_light_users)
    )

    pair_columns = "product_id, other_id"
    ordered_pair = (
        f"least({pair_columns}) AS product_id",
        f"greatest({pair_columns}) AS next_id",
    )
    extensions = supported_pairs.groupBy(*ITEMSET_KEY).agg(
        collect_list("other_id").alias("partners")
    )
    light_extended = (
        skew_join(candidates, extensions, ITEMSET_KEY)
        .selectExpr(
            *group_keys,
            "product_id",
            "explode(array_intersect(partners, others)) AS other_id",
        )
        .selectExpr(*group_keys, "false AS is_heavy", *ordered_pair)
    )
    heavy_extended = (
        skew_join(
            supported_pairs.selectExpr("prefix", *ordered_pair),
            heavy.drop("n_users"),
            ITEMSET_KEY,
        )
        .join(
            heavy.selectExpr(*group_keys, "product_id AS next_id"),
            [*group_keys, "next_id"],
            "left_semi",
        )
        .select(*light_extended.columns)
    )
    return light_extended.unionByName(heavy_extended).selectExpr(
        "user_id",
        "is_heavy",
        "array_append(prefix, product_id) AS prefix",
        "next_id AS product_id",
    )
