"""Select the latest N events per user, ordered by ``(ts, event_id)``."""

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfrank.kernels.arrays import positions_in_runs


def keep_latest_events(events: pa.RecordBatch, max_events: int) -> pa.RecordBatch:
    """Return the latest ``max_events`` events for each user in a batch."""
    sort_keys = [
        ("user_id", "ascending"),
        ("ts", "descending"),
        ("event_id", "descending"),
    ]
    events = events.sort_by(sort_keys)
    events_per_user = np.unique(events["user_id"].to_numpy(), return_counts=True)[1]
    return events.filter(positions_in_runs(events_per_user) < max_events)


def merge_history(
    history: Iterable[list],
    new_batches: Iterable[pd.DataFrame],
    fields: list[str],
    max_events: int,
) -> tuple[list, ...]:
    """Merge new events into one user's history, keeping the latest ``max_events``.

    Returns one list per field, newest event first. ``fields`` also defines the sort key.
    """
    events = list(zip(*history))
    for batch in new_batches:
        events = heapq.nlargest(
            max_events, [*events, *zip(*(batch[name].tolist() for name in fields))]
        )
    return tuple(map(list, zip(*events)))
