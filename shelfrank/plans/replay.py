"""Batch replay of live scoring over historical events, for backfills and experiments."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import history, live_scoring
from shelfrank.operators.joins import filter_by_ids
from shelfrank.operators.lists import explode_recs
from shelfrank.operators.similarity_sources import StoredSimilarity
from shelfrank.registry import query
from shelfrank.session import materialize, run_concurrently
from shelfrank.sources import tables
from shelfrank.sources.store import Store

# Minimum similarity thresholds for evidence, compared in the backtest.
BACKTEST_SPLIT_FRACTIONS = (0.2, 0.4, 0.6)


@query
def replay_online_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that live scoring would have served after each past event.

    An event's history is the event itself plus the user's 20 preceding events, so later events
    never change its rows. ``n_terms`` is the number of evidence terms in a score.
    """
    triggers, similarity, ratings = _load_replay_inputs(
        Store(spark, data_dir), history.with_history
    )
    scores = live_scoring.candidate_scores(triggers, "event_id", similarity, ratings)
    ranked_df = live_scoring.ranked(scores, "event_id")
    return ranked_df.select(
        "event_id", "user_id", "pos", "product_id", "score", "n_terms"
    )


@query
def feedback_bonus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's live candidates with and without the bonus for likes and dislikes.

    ``global_score`` counts likes and dislikes over the whole history, which shifts all candidates
    equally. ``gated_score`` counts them over each candidate's evidence.
    """
    triggers, similarity, ratings = _load_replay_inputs(
        Store(spark, data_dir), _get_latest_event_per_user
    )
    return live_scoring.candidate_scores(
        triggers, "user_id", similarity, ratings
    ).select(
        "user_id",
        "product_id",
        "base_score",
        "likes",
        "dislikes",
        "global_score",
        "gated_score",
    )


@query
def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's live list, re-ranked by the likes and dislikes in the evidence."""
    triggers, similarity, ratings = _load_replay_inputs(
        Store(spark, data_dir), _get_latest_event_per_user
    )
    rec_lists = live_scoring.live_lists(triggers, similarity, ratings, bonus="gated")
    return explode_recs(rec_lists, "user_id")


@query
def candidate_history_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for each user's live scores: the recent ratings behind each candidate."""
    triggers, similarity, ratings = _load_replay_inputs(
        Store(spark, data_dir), _get_latest_event_per_user
    )
    evidence = live_scoring.evidence(triggers, "user_id", similarity, ratings)
    return evidence.select("user_id", "candidate_id", "history_id", "sim", "rating")


@query
def replay_next_rating_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a live list contains the next rated product, at three similarity thresholds.

    Use it to tune the threshold. A trial is an event followed by one on a different product, and
    ``mrr`` is that product's mean reciprocal rank, with a miss counting as 0.
    """
    triggers, similarity, ratings = _load_replay_inputs(
        Store(spark, data_dir), history.with_history
    )
    return live_scoring.next_rating_hit_rate(
        triggers, similarity, ratings, BACKTEST_SPLIT_FRACTIONS
    )


def _load_replay_inputs(
    source: Store, build_triggers: Callable[[DataFrame], DataFrame]
) -> list:
    """Load the trigger events, the stored similarities and the ratings of users with events."""
    events = source.read(tables.RATING_EVENTS)
    return run_concurrently(
        source.spark,
        lambda: materialize(build_triggers(events)),
        lambda: StoredSimilarity(source.read(tables.SIMILARITY_LISTS)),
        lambda: filter_by_ids(source.read(tables.RATINGS), events, "user_id"),
    )


def _get_latest_event_per_user(events: DataFrame) -> DataFrame:
    return history.latest_histories(events).selectExpr(
        "*", "history[0].product_id AS product_id"
    )
