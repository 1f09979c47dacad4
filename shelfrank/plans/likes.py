"""Rank candidates by predicted like probability and mine association rules from likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, lit

from shelfrank.defaults import LIST_SIZE
from shelfrank.operators import like_model
from shelfrank.operators.association_rules import mine_association_rules
from shelfrank.operators.history import newest_first
from shelfrank.operators.lists import collect_recs, explode_recs
from shelfrank.operators.ranking import first_per_group, top_n_per_group
from shelfrank.operators.ratings import get_distinct_ids, filter_finite_scores
from shelfrank.operators.similarity_sources import StoredSimilarity
from shelfrank.registry import query
from shelfrank.session import materialize
from shelfrank.sources import tables
from shelfrank.sources.store import AnyStore, Store

LIKE_WEIGHTS = tables.Table("like_weights", "feature string, weight double")
LEARNED_LISTS = tables.Table(
    "learned_lists", f"user_id bigint, event_id bigint, {tables.RECS_FIELD}"
)


def publish_learned_lists(source: AnyStore, target: AnyStore) -> dict[str, float]:
    """Fit and save the like model, then use it to rank the candidates of each user's latest event.

    Scoring uses the weights as read back from ``target``, and those weights are returned.
    """
    events = materialize(filter_finite_scores(source.read(tables.RATING_EVENTS)))
    latest_event_ids = get_distinct_ids(
        first_per_group(events, ["user_id"], newest_first()), "event_id"
    )
    events = materialize(
        events.join(
            latest_event_ids.withColumn("is_last", lit(True)), "event_id", "left"
        )
    )
    similarity = StoredSimilarity(source.read(tables.SIMILARITY_LISTS))
    ratings = source.read(tables.RATINGS)
    examples = materialize(
        like_model.build_training_examples(events, similarity, ratings, ["is_last"])
    )
    weight_rows = list(like_model.fit(examples).items())
    target.replace(
        LIKE_WEIGHTS, source.spark.createDataFrame(weight_rows, LIKE_WEIGHTS.schema)
    )

    weights = dict(target.read(LIKE_WEIGHTS).collect())
    predictions = examples.filter("is_last").withColumn(
        "score", like_model.predict_probability(weights)
    )
    ranked = top_n_per_group(
        predictions, ["user_id"], [desc("score"), "product_id"], LIST_SIZE
    )
    target.replace(LEARNED_LISTS, collect_recs(ranked, "user_id", "event_id"))
    return weights


@query
def learned_candidate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's current candidates by predicted like probability.

    The model is trained on the candidates of all past events. Ties break by ascending product id.
    """
    target = Store.scratch(spark)
    publish_learned_lists(Store(spark, data_dir), target)
    entries = explode_recs(target.read(LEARNED_LISTS), "user_id", "event_id")
    return entries.selectExpr(
        "user_id", "event_id", "product_id", "score AS probability", "pos"
    )


@query
def liked_together_rules(
    spark: SparkSession, data_dir: str, min_users: int = 50, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules ("users who liked X also liked Y") for bundles and basket pages.

    ``basket`` contains the antecedent's product ids, comma-separated in ascending order.
    """
    ratings = Store(spark, data_dir).read(tables.RATINGS)
    rules = mine_association_rules(ratings, min_users, min_confidence)
    return rules.withColumn(
        "basket", array_join(col("basket").cast("array<string>"), ",")
    )
