"""Clean, explain and evaluate the recommendation lists served to users.

Only the most recently written list for each user is used.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    try_divide,
)

from shelfrank.defaults import MIN_EVIDENCE_SIM
from shelfrank.operators import catalog, neighbours
from shelfrank.operators.joins import skew_join
from shelfrank.operators.lists import (
    current_lists,
    deduplicate_recs,
    collect_recs,
    explode_recs,
)
from shelfrank.operators.ranking import first_per_group
from shelfrank.operators.ratings import (
    USER_PRODUCT_KEY,
    get_distinct_ids,
    get_liked_pairs,
    get_rated_pairs,
)
from shelfrank.session import materialize


def filter_eligible_entries(
    served_lists: DataFrame, rated_pairs: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the deduplicated entries that are in the catalogue and not in ``rated_pairs``."""
    entries = deduplicate_recs(current_lists(served_lists))
    in_catalog = skew_join(
        entries, get_distinct_ids(products, "product_id"), "product_id", "left_semi"
    )
    return in_catalog.join(rated_pairs, USER_PRODUCT_KEY, "left_anti")


def compact(
    served_lists: DataFrame, ratings: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one list per user, possibly empty, with the eligible entries in their stored order."""
    eligible_recs = collect_recs(
        filter_eligible_entries(served_lists, get_rated_pairs(ratings), products),
        "user_id",
    )
    latest_list_ids = served_lists.groupBy("user_id").agg(
        F.max("list_id").alias("list_id")
    )
    return latest_list_ids.join(eligible_recs, "user_id", "left").withColumn(
        "recs", coalesce("recs", array())
    )


def diversify_served_lists(served_lists: DataFrame, families: DataFrame) -> DataFrame:
    """Reorder each list round-robin, so that every product family appears once before any repeats.

    A product missing from ``families`` is treated as its own family. No product is dropped.
    """
    entries = skew_join(
        deduplicate_recs(current_lists(served_lists)), families, "product_id", "left"
    )
    family_window = Window.partitionBy("user_id", "family_id").orderBy("stored_pos")
    round_robin_window = Window.partitionBy("user_id").orderBy("turn", "stored_pos")
    return (
        entries.withColumn("family_id", coalesce("family_id", "product_id"))
        .withColumnRenamed("pos", "stored_pos")
        .repartition("user_id")
        .withColumn("turn", row_number().over(family_window))
        .withColumn("pos", row_number().over(round_robin_window))
        .select("user_id", "pos", "product_id", "family_id", "stored_pos")
    )


def compute_ranking_metrics(
    served_lists: DataFrame, events: DataFrame, k_values: tuple[int, ...]
) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG at ``k`` for each of the ``k_values``.

    Metrics are averaged over the users who have a list, even an empty one, and a later like.
    """
    lists = current_lists(served_lists)
    liked_pairs = get_liked_pairs(events)
    hits = (
        deduplicate_recs(lists)
        .filter(f"pos <= {max(k_values)}")
        .join(liked_pairs, USER_PRODUCT_KEY, "left_semi")
        .groupBy("user_id")
        .agg(sort_array(collect_list("pos")).alias("places"))
    )
    exploded_k = explode(lit(list(k_values))).alias("k")
    ideal_dcg = lit(
        list(accumulate(1 / math.log2(i + 2) for i in range(max(k_values))))
    )
    dcg = expr("aggregate(places, 0D, (so_far, place) -> so_far + 1 / log2(place + 1))")
    metrics = (
        liked_pairs.groupBy("user_id")
        .agg(count("*").alias("n_liked"))
        .join(lists, "user_id", "left_semi")
        .join(hits, "user_id", "left")
        .select("n_liked", "places", exploded_k)
        .withColumn(
            "places", expr("filter(coalesce(places, array()), place -> place <= k)")
        )
        .groupBy("k")
        .agg(
            count("*").alias("n_users"),
            expr("avg(sign(size(places))) AS hit_rate"),
            expr("avg(size(places) / k) AS precision_at_k"),
            expr("avg(size(places) / n_liked) AS recall_at_k"),
            avg(dcg / ideal_dcg[expr("int(least(k, n_liked)) - 1")]).alias("ndcg_at_k"),
        )
    )
    k_values_df = served_lists.sparkSession.range(1).select(exploded_k)
    return k_values_df.join(metrics, "k", "left").fillna(0, ["n_users"])


def compute_product_exposure(
    served_lists: DataFrame, products: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute the share of list entries and of ratings for each catalogued or recommended product."""
    list_stats = (
        deduplicate_recs(current_lists(served_lists))
        .groupBy("product_id")
        .agg(count("*").alias("n_lists"), avg("pos").alias("avg_pos"))
    )
    rating_counts = ratings.groupBy("product_id").agg(count("*").alias("n_ratings"))
    product_stats = materialize(
        get_distinct_ids(products, "product_id")
        .withColumn("in_catalog", lit(True))
        .join(list_stats, "product_id", "full")
        .join(rating_counts, "product_id", "full")
        .fillna({"in_catalog": False, "n_lists": 0, "n_ratings": 0})
    )
    return product_stats.filter("in_catalog OR n_lists > 0").select(
        "product_id",
        "in_catalog",
        "n_lists",
        "avg_pos",
        try_divide("n_lists", product_stats.agg(F.sum("n_lists")).scalar()).alias(
            "list_share"
        ),
        try_divide("n_ratings", product_stats.agg(F.sum("n_ratings")).scalar()).alias(
            "rating_share"
        ),
    )


def explain(
    served_lists: DataFrame,
    similarity_lists: DataFrame,
    ratings: DataFrame,
    products: DataFrame,
    min_sim: float = MIN_EVIDENCE_SIM,
) -> DataFrame:
    """Return each entry with its reason: the most similar product that the user liked, if any."""
    entries = explode_recs(current_lists(served_lists), "user_id").filter(
        "product_id IS NOT NULL"
    )
    liked_pairs = get_liked_pairs(ratings).withColumnRenamed("product_id", "reason_id")
    similar_pairs = (
        neighbours.explode_edges(similarity_lists)
        .filter((col("sim") > min_sim) & expr("product_id != other_id"))
        .withColumnRenamed("other_id", "reason_id")
    )
    # Lists are short, so joining each like to its user's entries stays linear in the number of ratings.
    reasons = skew_join(
        skew_join(liked_pairs, entries, "user_id"),
        similar_pairs,
        ["product_id", "reason_id"],
    )
    top_reasons = first_per_group(
        reasons, ["user_id", "pos"], [desc("sim"), "reason_id"]
    )
    product_names = catalog.names(products).toDF("reason_id", "reason_name")
    named_reasons = skew_join(
        top_reasons.drop("product_id", "score"), product_names, "reason_id", "left"
    )
    explained = entries.join(named_reasons, ["user_id", "pos"], "left")
    return explained.select(
        "user_id", "pos", "product_id", "reason_id", "reason_name", "sim"
    )
