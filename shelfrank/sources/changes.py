"""Merge-on-read upserts: each is a directory of changed rows until merged into the base table.

Write cost is proportional to the size of the change, not the table. A change is visible only once
its directory is committed, and its label acts as an idempotency key, so a restarted job applies it
exactly once. A table supports only one writer at a time.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, rank

# Metadata columns that a change adds to its table's schema.
CHANGE_METADATA_SCHEMA = "change_no bigint, is_removed boolean"
# Change number reserved for the table's base files. Changes are numbered from 1.
BASE_CHANGE_NO = 0
# Labels of the empty marker entries, which record that the base files were brought up to date.
FOLDED, REPLACED = "+folded", "+replaced"


class Change(NamedTuple):
    """A change log entry that covers change numbers ``since`` through ``number``, inclusive."""

    number: int
    since: int
    label: str

    @classmethod
    def from_folder(cls, dir_name: str) -> "Change":
        number, since, label = dir_name.split("-", 2)
        return cls(int(number), int(since), label)

    @property
    def folder(self) -> str:
        return f"{self.number:012d}-{self.since}-{self.label}"

    @property
    def span(self) -> int:
        return self.number - self.since + 1


def get_active_changes(changes: list[Change]) -> list[Change]:
    """Return the changes not superseded by a later one, oldest first."""
    active_changes: list[Change] = []
    for change in reversed(changes):
        if not active_changes or change.number < active_changes[0].since:
            active_changes.insert(0, change)
    return active_changes


def get_pending_changes(changes: list[Change]) -> list[Change]:
    """Return the active changes not yet merged into the base files."""
    return [
        change
        for change in get_active_changes(changes)
        if change.label not in (FOLDED, REPLACED)
    ]


def find_change_by_label(changes: list[Change], label: str) -> Change | None:
    """Return the latest change with ``label``, or None if absent or the table was since replaced."""
    latest = next((c for c in reversed(changes) if c.label in (label, REPLACED)), None)
    return latest if latest and latest.label == label else None


def select_changes_to_compact(active_changes: list[Change], count: int) -> list[Change]:
    """Return the last ``count`` changes if their spans are similar, otherwise an empty list.

    With this size-tiered compaction, each row is rewritten a logarithmic number of times.
    """
    candidates = active_changes[-count:]
    should_compact = (
        len(candidates) == count
        and candidates[0].since != BASE_CHANGE_NO
        and candidates[0].span < count * candidates[-1].span
    )
    return candidates if should_compact else []


def get_latest_rows_per_key(
    changes_df: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """For each key, return all of its rows from the latest change that contains it."""
    latest_first_window = Window.partitionBy(*key_cols).orderBy(desc("change_no"))
    return (
        changes_df.withColumn("age", rank().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )
