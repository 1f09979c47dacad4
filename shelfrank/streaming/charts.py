"""Running totals, trending charts and heavy hitters over the rating stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shelfrank.defaults import LIST_SIZE
from shelfrank.functions.times import DAY, HOUR, period_start
from shelfrank.operators.joins import filter_by_ids
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.operators.statistics import (
    TOTAL_COLUMNS,
    avg_score,
    get_popularity_order,
    build_sum_aggs,
    build_total_aggs,
)
from shelfrank.registry import query
from shelfrank.sources import tables
from shelfrank.sources.feeds import table_feed
from shelfrank.sources.store import Store
from shelfrank.streaming.runner import StreamRun

PRODUCT_TOTALS = tables.Table(
    "product_totals",
    "product_id bigint, rating_count bigint, n_scores bigint, score_sum double, likes bigint, "
    "live_count bigint, last_ts bigint",
    key=("product_id",),
    clustered_by=("product_id",),
)
SLOT_COUNTS = tables.Table(
    "slot_counts",
    "slot_start bigint, product_id bigint, rating_count bigint, likes bigint",
    key=("slot_start", "product_id"),
)
TRENDING_CHARTS = tables.Table(
    "trending_charts",
    "window_start bigint, pos int, product_id bigint, rating_count bigint, likes bigint",
    key=("window_start",),
)
HEAVY_HITTERS_SUMMARY = tables.Table(
    "heavy_summary",
    "summary_of string, n_events bigint, undercount bigint, "
    "counters array<struct<product_id:bigint,count:bigint>>",
    key=("summary_of",),
)

# Trending charts use a one-day window that slides every six hours.
TRENDING_WINDOW_SECONDS = DAY
TRENDING_SLIDE_SECONDS = 6 * HOUR
# Number of counters in the heavy hitters summary. Bounds the count error at 1 / 2,001 of all events.
SUMMARY_CAPACITY = 2_000
# Minimum share of all events for a product to be a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.005


def start_product_totals(
    events: DataFrame, source: Store, run: StreamRun
) -> StreamingQuery:
    """Maintain running totals per product, seeded from the stored ratings on the first start only."""
    target = run.target

    def aggregate_totals(ratings: DataFrame, live_count_expr: str) -> DataFrame:
        totals_df = ratings.groupBy("product_id").agg(
            *build_total_aggs(), F.max("ts").alias("last_ts")
        )
        return totals_df.withColumn("live_count", expr(live_count_expr))

    if not target.was_written(PRODUCT_TOTALS):
        target.replace(
            PRODUCT_TOTALS,
            aggregate_totals(source.read(tables.RATINGS), live_count_expr="0L"),
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        updated_df = (
            filter_by_ids(target.read(PRODUCT_TOTALS), batch_df, "product_id")
            .unionByName(aggregate_totals(batch_df, live_count_expr="rating_count"))
            .groupBy("product_id")
            .agg(
                *build_sum_aggs(*TOTAL_COLUMNS, "live_count"),
                F.max("last_ts").alias("last_ts"),
            )
        )
        target.upsert(PRODUCT_TOTALS, updated_df, label)

    return run.start(
        events.select("product_id", "score", "ts"), write_batch, [PRODUCT_TOTALS]
    )


def get_product_statistics(store: Store) -> DataFrame:
    """Return each product's counts, average score and last rating time from the running totals."""
    totals_df = store.read(PRODUCT_TOTALS)
    return totals_df.select(
        "product_id", "rating_count", "live_count", avg_score(), "last_ts"
    )


def start_trending_charts(events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain a ranking of the most rated products for each one-day sliding window.

    Events are pre-aggregated into non-overlapping slots of one slide interval, and each window
    sums its slots. Counts are stored in a table rather than in streaming state: late events are
    never dropped, so no watermark could evict them. Each micro-batch reads only the slots of the
    windows it affects.
    """
    target = run.target
    sum_aggs = build_sum_aggs("rating_count", "likes")
    offsets_sql = f"sequence(0, {TRENDING_WINDOW_SECONDS - TRENDING_SLIDE_SECONDS}, {TRENDING_SLIDE_SECONDS})"
    window_starts = expr(
        f"explode(transform({offsets_sql}, s -> try_add(slot_start, -s))) AS window_start"
    )
    slot_starts = expr(
        f"explode(transform({offsets_sql}, s -> try_add(window_start, s))) AS slot_start"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        delta_df = (
            batch_df.groupBy(*SLOT_COUNTS.key)
            .agg(*build_total_aggs())
            .select(*SLOT_COUNTS.columns)
        )
        existing_df = filter_by_ids(
            target.read_or_empty(SLOT_COUNTS), batch_df, "slot_start"
        )
        combined_df = existing_df.join(
            delta_df, list(SLOT_COUNTS.key), "left_semi"
        ).unionByName(delta_df)
        upserted_df = target.upsert(
            SLOT_COUNTS, combined_df.groupBy(*SLOT_COUNTS.key).agg(*sum_aggs), label
        )

        affected_windows_df = (
            upserted_df.select("slot_start").distinct().select(window_starts).distinct()
        )
        window_counts_df = (
            filter_by_ids(
                target.read(SLOT_COUNTS),
                affected_windows_df.select(slot_starts),
                "slot_start",
            )
            .select("*", window_starts)
            .groupBy("window_start", "product_id")
            .agg(*sum_aggs)
        )
        charts_df = top_n_per_group(
            window_counts_df, ["window_start"], get_popularity_order(), LIST_SIZE
        )
        target.upsert(
            TRENDING_CHARTS,
            charts_df.join(affected_windows_df, "window_start", "left_semi"),
            label,
        )

    slotted_df = events.withColumn(
        "slot_start", period_start("ts", TRENDING_SLIDE_SECONDS)
    )
    return run.start(slotted_df, write_batch, [SLOT_COUNTS, TRENDING_CHARTS])


def start_heavy_hitters(
    events: DataFrame, run: StreamRun, capacity: int = SUMMARY_CAPACITY
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of the most rated products, with at most ``capacity`` counters.

    Each micro-batch's exact counts are merged as in Agarwal et al. (2012): sum the counters, keep
    the top ``capacity``, and subtract the largest evicted count from each.
    """
    target = run.target

    def write_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = target.read_or_empty(HEAVY_HITTERS_SUMMARY)
        top_counts_df = (
            batch_df.withColumn("count", lit(1))
            .union(existing_df.select(inline("counters")))
            .groupBy("product_id")
            .agg(*build_sum_aggs("count"))
            .orderBy(desc("count"), "product_id")
            .limit(capacity + 1)
        )
        updated_df = top_counts_df.agg(
            expr(f"if(count(*) > {capacity}, min(count), 0) AS cut"),
            expr("collect_list((product_id, count)) AS leaders"),
        ).select(
            lit("products").alias("summary_of"),
            (
                zeroifnull(existing_df.select("n_events").scalar()) + batch_df.count()
            ).alias("n_events"),
            (zeroifnull(existing_df.select("undercount").scalar()) + col("cut")).alias(
                "undercount"
            ),
            expr(
                "transform(filter(leaders, c -> c.count > cut),"
                " c -> (c.product_id AS product_id, c.count - cut AS count)) AS counters"
            ),
        )
        target.upsert(HEAVY_HITTERS_SUMMARY, updated_df, label)

    return run.start(events.select("product_id"), write_batch, [HEAVY_HITTERS_SUMMARY])


def heavy_products(
    store: Store, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return ``(product_id, count_estimate, n_events)`` for products that may reach ``min_share``."""
    counters_df = store.read_or_empty(HEAVY_HITTERS_SUMMARY).select(
        "*", inline("counters")
    )
    heavy_hitters_df = counters_df.filter(
        expr("(count + undercount) / n_events") >= min_share
    )
    return heavy_hitters_df.selectExpr(
        "product_id", "count + undercount div 2 AS count_estimate", "n_events"
    )


@query
def stream_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's rating count and average score incrementally as events arrive.

    Totals are seeded from the stored ratings; ``live_count`` counts only the streamed events.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_product_totals(
        table_feed(source, tables.RATING_EVENTS), source, run
    ).awaitTermination()
    return get_product_statistics(run.target)


@query
def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most rated products in each one-day sliding window.

    The window slides every six hours. Late events are never dropped, and open windows are included
    in the result.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_trending_charts(
        table_feed(source, tables.RATING_EVENTS), run
    ).awaitTermination()
    return run.target.read_or_empty(TRENDING_CHARTS)


@query
def approx_stream_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the heavy hitter products in the event stream using a fixed-size summary.

    Every product with at least 0.5% of the events is returned, and the error of each estimate is
    at most 0.05% of the total event count.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_heavy_hitters(
        table_feed(source, tables.RATING_EVENTS), run
    ).awaitTermination()
    return heavy_products(run.target)
