"""Logistic regression that predicts whether a user will later like a live-scoring candidate.

An *example* is one (event, candidate) pair. Its features come from the stored ratings, the
similarities and the user's events up to and including that one. Only ``label`` uses future events.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    struct,
    transform,
    try_element_at,
)

from shelfrank.defaults import LIST_SIZE
from shelfrank.functions.numbers import hash_bucket, is_like
from shelfrank.operators import live_scoring
from shelfrank.operators.joins import (
    ROW_BYTES,
    skew_join,
    size_aware_join,
    filter_by_ids,
)
from shelfrank.operators.lists import make_piece_counter
from shelfrank.operators.similarity_sources import Similarity
from shelfrank.session import materialize

# SQL expression for each feature, over a candidate's columns. All are bounded or log-scaled.
FEATURES = {
    "similarity": "tanh(sim)",
    "log_place": "ln(pos)",
    "liked_event": "double(is_liked)",
    "similarity_if_liked": "tanh(sim) * double(is_liked)",
    "log_ratings": "log1p(n_ratings)",
    "like_share": "(n_likes + 1) / (n_ratings + 2)",
    "never_rated": "double(n_ratings = 0)",
    "met_before": "double(coalesce(first_met <= moment, false))",
    "liked_before": "double(coalesce(first_liked <= moment, false))",
}
INTERCEPT = "intercept"
# Weights are rounded so that they don't depend on floating-point summation order.
WEIGHT_DECIMALS = 6


def build_training_examples(
    events: DataFrame,
    similarity: Similarity,
    ratings: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``user_id``, ``event_id``, candidate ``product_id``, features and ``label`` per example.

    ``events`` must have finite scores; their ``passthrough_cols`` are copied to the output. The
    label is 1 if the user likes the candidate in a later event. Each event is joined to its user's
    history before its candidates are exploded, so that the examples themselves aren't shuffled.
    """
    event_order = struct("ts", "event_id")
    events = events.withColumns({"moment": event_order, "is_liked": is_like("score")})
    candidate_id = col("product_id").alias("candidate_id")
    product_stats = ratings.groupBy(candidate_id).agg(
        count("*").alias("n_ratings"), count_if(is_like("score")).alias("n_likes")
    )
    interactions = events.groupBy("user_id", candidate_id).agg(
        expr("min(moment) AS first_met"),
        expr("min(moment) FILTER (WHERE is_liked) AS first_liked"),
        expr("max(moment) FILTER (WHERE is_liked) AS last_liked"),
    )
    product_stats = materialize(product_stats)
    interactions = materialize(interactions)
    with_salt_count = make_piece_counter(interactions, "user_id")

    def compute_salt(product_id: Column) -> Column:
        return hash_bucket(col("pieces"), product_id.cast("bigint"))

    history_entry = "(candidate_id, (first_met, first_liked, last_liked))"
    histories = (
        with_salt_count(interactions.filter("candidate_id IS NOT NULL"))
        .groupBy("user_id", compute_salt(col("candidate_id")).alias("piece"))
        .agg(expr(f"map_from_entries(collect_list({history_entry})) AS diary"))
    )
    with_candidates = similarity.with_candidates(
        events, filter_by_ids(ratings, events, "user_id"), LIST_SIZE
    )
    salts = array_distinct(transform("candidates.product_id", compute_salt))
    salted_events = with_salt_count(with_candidates).withColumn("piece", explode(salts))
    with_history = (
        live_scoring.per_candidate(
            skew_join(salted_events, histories, ["user_id", "piece"], "left")
        )
        .filter(compute_salt(col("candidate_id")) == col("piece"))
        .withColumn("met", try_element_at("diary", "candidate_id"))
        .select("*", "met.*")
        .drop("diary", "met")
    )
    with_stats = size_aware_join(
        with_history,
        product_stats,
        "candidate_id",
        ROW_BYTES * product_stats.count(),
        "left",
    )
    return with_stats.fillna(0, ["n_ratings", "n_likes"]).selectExpr(
        *passthrough_cols,
        "user_id",
        "event_id",
        "candidate_id AS product_id",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
        "double(coalesce(last_liked > moment, false)) AS label",
    )


def fit(
    examples: DataFrame, reg_param: float = 1e-4, iterations: int = 30
) -> dict[str, float]:
    """Fit the model on all examples and return the feature weights and the intercept.

    If either class is missing, return only an intercept: the log-odds of the smoothed class counts.
    """
    n_positive, n_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_positive or not n_negative:
        return {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    training_df = examples.select(
        "label", array_to_vector(array(*FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=reg_param, maxIter=iterations).fit(training_df)
    weights = zip([INTERCEPT, *FEATURES], [model.intercept, *model.coefficients])
    return {name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights}


def predict_probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability that an example's user will later like its product."""
    terms = (weights.get(name, 0.0) * col(name) for name in FEATURES)
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))
