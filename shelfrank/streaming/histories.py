"""Track each user's recent ratings in streaming state."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, posexplode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank.defaults import HISTORY_SIZE
from shelfrank.kernels.recency import merge_history, keep_latest_events
from shelfrank.operators.history import EVENT_FIELDS
from shelfrank.operators.ratings import filter_finite_scores
from shelfrank.registry import query
from shelfrank.sources import tables
from shelfrank.sources.feeds import table_feed
from shelfrank.sources.store import Store
from shelfrank.streaming.runner import StreamRun

STATE_SCHEMA = "ts array<bigint>, event_id array<bigint>, product_id array<bigint>, score array<double>"

RECENT_RATINGS = tables.Table(
    "recent_ratings",
    "user_id bigint, pos int, event_id bigint, product_id bigint, score double, ts bigint",
    key=("user_id",),
)


def track_histories(events: DataFrame, history_size: int = HISTORY_SIZE) -> DataFrame:
    """Emit ``(user_id, history)``, newest first, for each user with a scored event in a micro-batch.

    There is no watermark: late events are merged in order no matter how late they arrive. State
    grows with the number of users, not events, and a batch updates only the state of its own users.
    """

    def prune_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prune map-side, so a bot's events don't all shuffle to the one task that holds its state.
        return (keep_latest_events(batch, history_size) for batch in batches)

    def update_state(
        key: tuple, event_batches: Iterator[pd.DataFrame], state: GroupState
    ):
        history = merge_history(
            state.getOption or (), event_batches, EVENT_FIELDS, history_size
        )
        state.update(history)
        yield pd.DataFrame(
            [[*key, *history]], columns=["user_id", *EVENT_FIELDS], dtype=object
        )

    return (
        filter_finite_scores(events)
        .mapInArrow(prune_events, events.schema)
        .groupBy("user_id")
        .applyInPandasWithState(
            update_state,
            f"user_id bigint, {STATE_SCHEMA}",
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select("user_id", arrays_zip(*EVENT_FIELDS).alias("history"))
    )


def start_recent_ratings(events: DataFrame, run: StreamRun) -> StreamingQuery:
    """Upsert the rating history of every user updated by a micro-batch."""

    def write_batch(histories_df: DataFrame, label: str) -> None:
        exploded_df = histories_df.select("user_id", posexplode("history"))
        ranked_df = exploded_df.selectExpr("user_id", "pos + 1 AS pos", "col.*")
        run.target.upsert(RECENT_RATINGS, ranked_df, label)

    return run.start(track_histories(events), write_batch, [RECENT_RATINGS])


@query
def stream_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's 21 latest ratings from the event stream.

    Returns the final histories, where ``pos`` 1 is the newest rating. The result is independent of
    arrival order.
    """
    source = Store(spark, data_dir)
    run = StreamRun.catch_up(Store.scratch(spark))
    start_recent_ratings(
        table_feed(source, tables.RATING_EVENTS), run
    ).awaitTermination()
    return run.target.read_or_empty(RECENT_RATINGS)
