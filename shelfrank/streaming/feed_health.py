"""Monitor the rating topic for malformed, duplicate, out-of-order and late messages.

Duplicates are detected no matter how long ago the original arrived, so there is no watermark.
State is stored in tables, and each micro-batch reads only the rows for its own users and hours.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import HOUR, period_start
from shelfrank.operators.joins import make_id_filter
from shelfrank.operators.ranking import first_per_group, with_global_row_number
from shelfrank.operators.statistics import build_sum_aggs
from shelfrank.registry import query
from shelfrank.session import materialize
from shelfrank.sources import records, tables
from shelfrank.sources.feeds import table_feed
from shelfrank.sources.store import Store
from shelfrank.streaming.landing import decode_messages
from shelfrank.streaming.runner import StreamRun

COUNT_COLUMNS = ("n_messages", "n_malformed", "n_resent", "n_out_of_order")
DELAY_PERCENTILES = {"median_delay": 50, "p99_delay": 99}
FEED_HEALTH = tables.Table(
    "feed_health",
    "hour_start bigint, n_messages bigint, n_malformed bigint, n_resent bigint, "
    "n_out_of_order bigint, median_delay double, p99_delay double",
    key=("hour_start",),
)
MESSAGE_DELAYS = tables.Table(
    "message_delays",
    "hour_start bigint, delay double, n bigint",
    key=("hour_start", "delay"),
)
SENT_RATINGS = tables.Table(
    "sent_ratings", tables.RATING_SCHEMA, key=("user_id", "product_id", "score", "ts")
)
LATEST_SENT_TIMESTAMPS = tables.Table(
    "newest_sent", "user_id bigint, ts bigint", key=("user_id",)
)
# Maximum number of a user's consecutive messages in one window partition.
RUNNING_MAX_CHUNK_SIZE = 4_096


def start_feed_health(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain message counts and delay percentiles per arrival hour.

    Messages are ordered by micro-batch, then by message id within a batch.
    """
    target = run.target

    def write_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = records.accepted(batch_df)
        filter_users = make_id_filter(valid_df, "user_id")
        filter_hours = make_id_filter(batch_df, "hour_start")
        seen_df, latest_ts_df = (
            filter_users(target.read_or_empty(t))
            for t in (SENT_RATINGS, LATEST_SENT_TIMESTAMPS)
        )
        deduplicated_df = first_per_group(valid_df, seen_df.columns, ["message_id"])
        first_seen_df = materialize(
            deduplicated_df.join(seen_df, seen_df.columns, "left_anti")
        )

        target.upsert(
            MESSAGE_DELAYS,
            _compute_updated_delay_counts(
                filter_hours(target.read_or_empty(MESSAGE_DELAYS)), valid_df
            ),
            label,
        )
        delta_df = _compute_hourly_counts(
            batch_df, first_seen_df, _find_out_of_order_messages(valid_df, latest_ts_df)
        )
        existing_df = filter_hours(target.read_or_empty(FEED_HEALTH)).select(
            *delta_df.columns
        )
        counts_df = (
            existing_df.union(delta_df)
            .groupBy("hour_start")
            .agg(*build_sum_aggs(*COUNT_COLUMNS))
        )
        percentiles_df = _compute_delay_percentiles(
            filter_hours(target.read(MESSAGE_DELAYS))
        )
        target.upsert(
            FEED_HEALTH, counts_df.join(percentiles_df, "hour_start", "left"), label
        )

        # Update the state tables last, so a replay before this point sees the same prior state.
        target.upsert(SENT_RATINGS, first_seen_df, label)
        timestamps_df = latest_ts_df.union(valid_df.select(*latest_ts_df.columns))
        target.upsert(
            LATEST_SENT_TIMESTAMPS,
            timestamps_df.groupBy("user_id").agg(F.max("ts").alias("ts")),
            label,
        )

    arrival_ts = unix_seconds("arrived_at")
    # Cast to decimal so that subtracting two 64-bit timestamps cannot overflow.
    delay = (arrival_ts.cast("decimal(20, 0)") - col("ts")).cast("double")
    decoded_df = decode_messages(messages).withColumns(
        {"hour_start": period_start(arrival_ts, HOUR), "delay": delay}
    )
    return run.start(
        decoded_df,
        write_batch,
        [MESSAGE_DELAYS, FEED_HEALTH, SENT_RATINGS, LATEST_SENT_TIMESTAMPS],
    )


def _find_out_of_order_messages(
    messages: DataFrame, latest_ts_df: DataFrame
) -> DataFrame:
    """Return messages whose ``ts`` is below their user's running maximum, seeded from ``latest_ts_df``.

    The running maximum is computed within chunks and across them, so a skewed user such as a bot
    is spread over multiple tasks.
    """
    sort_columns = ["user_id", "message_id"]
    numbered_df = with_global_row_number(
        messages.select(*sort_columns, "ts", "hour_start"), sort_columns
    )
    chunked_df = numbered_df.withColumn(
        "run", expr(f"pos div {RUNNING_MAX_CHUNK_SIZE}")
    )
    chunk_max_df = chunked_df.groupBy("user_id", "run").agg(F.max("ts").alias("ts"))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    max_before_chunk = F.max("ts").over(
        preceding_window.partitionBy("user_id").orderBy("run")
    )
    prior_max_df = chunk_max_df.unionByName(
        latest_ts_df.withColumn("run", lit(-1))
    ).select("user_id", "run", max_before_chunk.alias("before_run"))
    max_within_chunk = F.max("ts").over(
        preceding_window.partitionBy("user_id", "run").orderBy("pos")
    )
    running_max_df = chunked_df.join(prior_max_df, ["user_id", "run"]).withColumn(
        "in_run", max_within_chunk
    )
    return running_max_df.filter("ts < greatest(before_run, in_run)")


def _compute_hourly_counts(
    batch_df: DataFrame, first_seen_df: DataFrame, out_of_order_df: DataFrame
) -> DataFrame:
    hourly_df = batch_df.groupBy("hour_start").agg(
        count("*").alias("n_messages"), count("reason").alias("n_malformed")
    )
    for column, df in {
        "n_originals": first_seen_df,
        "n_out_of_order": out_of_order_df,
    }.items():
        counts_df = df.groupBy("hour_start").agg(count("*").alias(column))
        hourly_df = hourly_df.join(counts_df, "hour_start", "left").fillna(0, column)
    duplicate_count = expr("n_messages - n_malformed - n_originals")
    return hourly_df.withColumn("n_resent", duplicate_count).select(
        "hour_start", *COUNT_COLUMNS
    )


def _compute_updated_delay_counts(
    existing_df: DataFrame, messages: DataFrame
) -> DataFrame:
    delta_df = messages.groupBy(*MESSAGE_DELAYS.key).agg(count("*").alias("added"))
    joined_df = delta_df.join(existing_df, list(MESSAGE_DELAYS.key), "left")
    return joined_df.withColumn("n", col("added") + zeroifnull("n"))


def _compute_delay_percentiles(histogram_df: DataFrame) -> DataFrame:
    """Compute exact percentiles from each hour's histogram of delays in whole seconds."""
    hour_window = Window.partitionBy("hour_start")
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("n").over(hour_window.orderBy("delay")),
            "total": F.sum("n").over(hour_window),
        }
    )
    return cumulative_df.groupBy("hour_start").agg(
        *(
            expr(
                f"min(delay) FILTER (WHERE 100 * so_far >= {percentile} * total) AS {column}"
            )
            for column, percentile in DELAY_PERCENTILES.items()
        )
    )


@query
def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed, duplicate and out-of-order message counts and delays per arrival hour.

    A duplicate (``n_resent``) has the same user, product, score and ``ts`` as an earlier message.
    A message is out of order if its user has already sent a later ``ts``. Delays are in seconds,
    and are null for hours with no valid messages.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_feed_health(
        table_feed(source, tables.RATING_MESSAGES), run
    ).awaitTermination()
    return run.target.read_or_empty(FEED_HEALTH)
