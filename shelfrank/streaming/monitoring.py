"""Monitor the rating stream for model drift and bursts of user activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from shelfrank.defaults import HISTORY_SIZE
from shelfrank.functions.times import HOUR, period_start
from shelfrank.operators.evaluation import squared_error
from shelfrank.operators.factor_model import FactorModel
from shelfrank.operators.joins import make_id_filter, skew_join, filter_by_ids
from shelfrank.operators.ratings import get_distinct_ids
from shelfrank.operators.statistics import build_sum_aggs
from shelfrank.plans.models import load_model
from shelfrank.registry import query
from shelfrank.session import materialize
from shelfrank.sources import tables
from shelfrank.sources.feeds import table_feed
from shelfrank.sources.store import Store
from shelfrank.streaming.landing import as_events
from shelfrank.streaming.runner import StreamRun

HOURLY_ERRORS = tables.Table(
    "hourly_errors",
    "hour_start bigint, n_messages bigint, n_scored bigint, sq_error double, abs_error double",
    key=("hour_start",),
)
VISIT_SCHEMA = "user_id bigint, first_ts bigint, last_ts bigint, n_events bigint"
VISITS = tables.Table("visits", VISIT_SCHEMA, key=("user_id", "first_ts"))
BURSTS = tables.Table("bursts", f"{VISIT_SCHEMA}, n_products bigint", key=VISITS.key)
VISITED_PRODUCTS = tables.Table(
    "visited_products",
    "user_id bigint, slot_start bigint, product_id bigint",
    key=("user_id", "slot_start", "product_id"),
)

# Session gap: the maximum time between consecutive events of the same visit.
VISIT_GAP_SECONDS = 1_800


def start_model_error_monitor(
    messages: DataFrame, source: Store, run: StreamRun
) -> StreamingQuery:
    """Aggregate prediction errors by event-time hour, using the model current when a rating arrives."""
    target = run.target

    def write_batch(batch_df: DataFrame, label: str) -> None:
        model = load_model(source)
        user_factors_df = filter_by_ids(model.users, batch_df, "user_id")
        product_factors_df = filter_by_ids(model.products, batch_df, "product_id")
        predictions_df = FactorModel(user_factors_df, product_factors_df).predict(
            batch_df, keep_unknown=True
        )
        delta_df = predictions_df.groupBy("hour_start").agg(
            count("*").alias("n_messages"),
            count("prediction").alias("n_scored"),
            F.sum(squared_error()).alias("sq_error"),
            expr("sum(abs(score - prediction)) AS abs_error"),
        )
        hours_df = get_distinct_ids(batch_df, "hour_start")
        existing_df = target.read_or_empty(HOURLY_ERRORS).join(
            hours_df, "hour_start", "left_semi"
        )
        grouped_by_hour = existing_df.unionByName(delta_df).groupBy("hour_start")
        target.upsert(
            HOURLY_ERRORS,
            grouped_by_hour.agg(*build_sum_aggs(*delta_df.columns[1:])),
            label,
        )

    events_df = as_events(messages).withColumn("hour_start", period_start("ts", HOUR))
    return run.start(events_df, write_batch, [HOURLY_ERRORS])


def hourly_errors(store: Store) -> DataFrame:
    """Return each hour's total and scored message counts, with RMSE and MAE on the scored ones."""
    return store.read_or_empty(HOURLY_ERRORS).selectExpr(
        "hour_start",
        "n_messages",
        "n_scored",
        "sqrt(try_divide(sq_error, n_scored)) AS rmse",
        "try_divide(abs_error, n_scored) AS mae",
    )


def start_burst_detection(
    events: DataFrame,
    run: StreamRun,
    gap_seconds: int = VISIT_GAP_SECONDS,
    burst_threshold: int = HISTORY_SIZE,
) -> StreamingQuery:
    """Sessionize events into visits and upsert those with more than ``burst_threshold`` events.

    Bursts are replaced as their visits grow or merge. Spark's session windows require a watermark
    and emit only closed sessions. This job emits open visits immediately and never drops late
    events, so it merges visits as intervals in a table instead. Events in the same slot of
    ``gap_seconds`` always belong to the same visit, so they are pre-aggregated by slot. This bounds
    a user's row count by elapsed time, regardless of event volume.
    """
    target = run.target
    is_burst = col("n_events") > burst_threshold

    def write_batch(batch_df: DataFrame, label: str) -> None:
        event_intervals_df = batch_df.selectExpr(
            "*", "ts AS first_ts", "ts AS last_ts", "1 AS n_events"
        )
        filter_users = make_id_filter(batch_df, "user_id")
        existing_df = _filter_nearby_visits(
            filter_users(target.read_or_empty(VISITS)), batch_df, gap_seconds
        )
        intervals_df = materialize(
            _assign_visit_numbers(
                existing_df,
                _merge_intervals(event_intervals_df, "slot_start"),
                gap_seconds,
            )
        )
        merged_df = _merge_intervals(intervals_df, "visit_no")
        superseded_df = intervals_df.filter("NOT is_new")

        # Write the visits last, so a replay before that write starts from the same stored visits.
        target.upsert(
            VISITED_PRODUCTS, batch_df.select(*VISITED_PRODUCTS.key).distinct(), label
        )
        visited_products_df = filter_users(target.read(VISITED_PRODUCTS))
        bursts_df = _with_distinct_product_count(
            merged_df.filter(is_burst), visited_products_df, gap_seconds
        )
        target.upsert(
            BURSTS, bursts_df, label, removed_keys=superseded_df.filter(is_burst)
        )
        target.upsert(VISITS, merged_df, label, removed_keys=superseded_df)

    slotted_df = events.withColumn("slot_start", period_start("ts", gap_seconds))
    return run.start(slotted_df, write_batch, [VISITED_PRODUCTS, BURSTS, VISITS])


def _filter_nearby_visits(
    visits: DataFrame, events: DataFrame, gap_seconds: int
) -> DataFrame:
    """Keep visits within ``gap_seconds`` of the time range of their user's new events.

    This avoids reprocessing the full history of very active users such as bots.
    """
    time_ranges_df = events.groupBy("user_id").agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )
    distance = greatest(
        try_subtract("since", "last_ts"), try_subtract("first_ts", "until")
    )
    is_within_gap = coalesce(distance <= gap_seconds, lit(True))
    return (
        skew_join(visits, time_ranges_df, "user_id")
        .filter(is_within_gap)
        .select(*visits.columns)
    )


def _merge_intervals(intervals_df: DataFrame, group_column: str) -> DataFrame:
    """Merge the intervals into one per user and value of ``group_column``."""
    bound_aggs = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return (
        intervals_df.groupBy("user_id", group_column)
        .agg(*bound_aggs, *build_sum_aggs("n_events"))
        .drop(group_column)
    )


def _assign_visit_numbers(
    existing_df: DataFrame, new_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Assign a ``visit_no`` to each interval, keeping only visits that contain a new interval."""
    intervals_df = existing_df.selectExpr("*", "false AS is_new")
    intervals_df = intervals_df.unionByName(new_df.selectExpr("*", "true AS is_new"))
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "is_new")
    prior_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = coalesce(
        try_subtract("first_ts", prior_max_ts) <= gap_seconds, lit(False)
    )
    return (
        intervals_df.withColumn("is_start", ~is_same_visit)
        .withColumn("visit_no", count_if("is_start").over(user_window))
        .withColumn(
            "is_changed",
            F.max("is_new").over(Window.partitionBy("user_id", "visit_no")),
        )
        .filter("is_changed")
    )


def _with_distinct_product_count(
    visits: DataFrame, visited_products: DataFrame, gap_seconds: int
) -> DataFrame:
    """Add the number of distinct products in each visit's slots."""
    slot_starts = sequence(
        period_start("first_ts", gap_seconds), col("last_ts"), lit(gap_seconds)
    )
    visit_slots_df = visits.select("*", explode(slot_starts).alias("slot_start"))
    return (
        skew_join(visited_products, visit_slots_df, ["user_id", "slot_start"])
        .groupBy(*visits.columns)
        .agg(count_distinct("product_id").alias("n_products"))
    )


@query
def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's hourly error and coverage on the message stream.

    A rising ``rmse`` or a falling share of ``n_scored`` indicates a stale model. Late messages are
    assigned to their event-time hour.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_model_error_monitor(
        table_feed(source, tables.RATING_MESSAGES), source, run
    ).awaitTermination()
    return hourly_errors(run.target)


@query
def stream_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits with enough ratings to evict a user's entire recent history.

    A visit is a session of events at most 30 minutes apart, and a burst is a visit with more than
    21 events. Bursts often come from bots.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_burst_detection(
        table_feed(source, tables.RATING_EVENTS), run
    ).awaitTermination()
    return run.target.read_or_empty(BURSTS)
