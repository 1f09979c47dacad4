"""Tests for table overwrites, upserts and releases, including recovery from failed writes."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfrank.sources.changes import (
    Change,
    select_changes_to_compact,
    get_active_changes,
)
from shelfrank.sources.releases import get_current_release, publish_release
from shelfrank.sources.store import Store
from shelfrank.sources.tables import Table
from tests.support import rows

NOTES_TABLE = Table("notes", "id bigint, note string", key=("id",))
OTHERS_TABLE = Table("others", NOTES_TABLE.schema)
WRITE_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def notes(spark):
    return lambda *records: spark.createDataFrame(
        list(records), NOTES_TABLE.schema
    ).coalesce(1)


@pytest.fixture
def failing(spark):
    return spark.range(3).selectExpr(
        "id", "if(id = 2, raise_error('stopped'), 'half') AS note"
    )


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, notes, format):
    store = Store(spark, str(tmp_path), format)
    store.replace(NOTES_TABLE, notes((1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")))
    store.upsert(NOTES_TABLE, notes((1, "x"), (4, "y"), (5, "z")), "first")
    store.upsert(
        NOTES_TABLE,
        notes((4, "p"), (4, "q")),
        "second",
        notes((3, ""), (4, ""), (5, "")),
    )
    assert rows(store.read(NOTES_TABLE)) == [
        (1, "x"),
        (2, "c"),
        (2, "c"),
        (4, "p"),
        (4, "q"),
    ]

    store.replace(NOTES_TABLE, notes((9, "new")))
    assert rows(store.read(NOTES_TABLE)) == [(9, "new")]


def test_upsert_is_idempotent_per_label(store, notes):
    store.upsert(NOTES_TABLE, notes((1, "a")), "2024/07-01 a*")
    store.upsert(NOTES_TABLE, notes((1, "b")), "later")
    assert rows(store.upsert(NOTES_TABLE, notes((1, "c")), "2024/07-01 a*")) == [
        (1, "a")
    ]
    assert rows(store.read(NOTES_TABLE)) == [(1, "b")]


def test_failed_upsert_is_not_visible_and_can_be_retried(store, notes, failing):
    store.replace(NOTES_TABLE, notes((1, "a")))
    with pytest.raises(WRITE_EXCEPTIONS):
        store.upsert(NOTES_TABLE, failing, "delivery")
    assert rows(store.read(NOTES_TABLE)) == [(1, "a")]
    store.upsert(NOTES_TABLE, notes((1, "b")), "delivery")
    assert rows(store.read(NOTES_TABLE)) == [(1, "b")]


def test_table_can_be_rewritten_from_its_own_data(store, notes):
    store.replace(NOTES_TABLE, notes((1, "a"), (2, "b")))
    store.rewrite(NOTES_TABLE, store.read(NOTES_TABLE).filter("id = 2"))
    store.upsert(NOTES_TABLE, notes((3, "c")), "more")
    store.upsert(NOTES_TABLE, notes((4, "d")), "yet more")
    store.consolidate(NOTES_TABLE, at_a_time=2)
    assert rows(store.read(NOTES_TABLE)) == [(2, "b"), (3, "c"), (4, "d")]


def test_compaction_preserves_rows_and_deletes_only_current_run_dirs(
    spark, store, notes
):
    previous_store = Store(spark, store.location)
    previous_store.replace(NOTES_TABLE, notes((0, "gone"), (1, "old"), (8, "kept")))
    previous_store.upsert(
        NOTES_TABLE, notes((9, "earlier")), "earlier", removed_keys=notes((0, ""))
    )
    for step in range(7):
        store.upsert(NOTES_TABLE, notes((1 + step % 2, f"step {step}")), f"step{step}")
        store.consolidate(NOTES_TABLE, at_a_time=3, fold_share=math.inf)

    assert rows(store.read(NOTES_TABLE)) == [
        (1, "step 6"),
        (2, "step 5"),
        (8, "kept"),
        (9, "earlier"),
    ]
    # The second compaction deletes the changes merged by the first, except the previous run's.
    change_dirs = sorted(
        path.name for path in Path(store.location, "_changes", "notes").iterdir()
    )
    labels = [Change.from_folder(name).label or "merged" for name in change_dirs]
    assert labels == [
        "earlier",
        "merged",
        "step2",
        "step3",
        "step4",
        "merged",
        "step5",
        "step6",
    ]


def test_full_compaction_writes_clustered_files_and_preserves_idempotency(
    spark, store, notes
):
    store.replace(NOTES_TABLE, notes((5, "kept"), (3, "gone"), (1, "old")))
    for step in range(5):
        store.upsert(
            NOTES_TABLE,
            notes((1, f"step {step}"), (9 - step, "")),
            f"s{step}",
            notes((3, "")),
        )
        store.consolidate(NOTES_TABLE, at_a_time=2)
    store.fold(NOTES_TABLE)
    assert rows(store.upsert(NOTES_TABLE, notes((1, "replayed")), "s4")) == [
        (1, "step 4"),
        (5, ""),
    ]

    expected = [(1, "step 4"), *((key, "") for key in range(5, 10))]
    assert (
        rows(spark.read.parquet(store.path(NOTES_TABLE)))
        == rows(store.read(NOTES_TABLE))
        == expected
    )
    assert pq.read_table(store.path(NOTES_TABLE))["id"].to_pylist() == [
        key for key, _ in expected
    ]
    store.replace(NOTES_TABLE, notes())
    assert rows(store.upsert(NOTES_TABLE, notes((2, "anew")), "s4")) == rows(
        store.read(NOTES_TABLE)
    )


def test_full_compaction_failure_during_overwrite_loses_no_data(
    spark, store, notes, failing, monkeypatch
):
    store.replace(NOTES_TABLE, notes((1, "a"), (2, "b")))
    store.upsert(NOTES_TABLE, notes((2, "c")), "change")
    with monkeypatch.context() as patch, pytest.raises(WRITE_EXCEPTIONS):
        patch.setattr("shelfrank.sources.store._laid_out", lambda table, df: failing)
        store.fold(NOTES_TABLE)

    restarted_store = Store(spark, store.location)
    assert restarted_store.was_written(NOTES_TABLE) and rows(
        restarted_store.read(NOTES_TABLE)
    ) == [(1, "a"), (2, "c")]
    restarted_store.fold(NOTES_TABLE)
    assert rows(spark.read.parquet(store.path(NOTES_TABLE))) == [(1, "a"), (2, "c")]


def test_compaction_keeps_active_changes_and_write_amplification_logarithmic():
    active_changes = []
    sequence_number = 0
    n_rewritten = 0
    for _ in range(10_000):
        sequence_number += 1
        active_changes.append(Change(sequence_number, sequence_number, ""))
        while to_compact := select_changes_to_compact(active_changes, 10):
            sequence_number += 1
            active_changes = get_active_changes(
                [*active_changes, Change(sequence_number, to_compact[0].since, "")]
            )
            n_rewritten += active_changes[-1].span
        assert len(active_changes) <= 4 * 9
    assert n_rewritten < 5 * 10_000


def test_write_part_overwrites_part_with_same_label(store, notes):
    for label, note in [("1", "a"), ("two", "b"), ("1", "c")]:
        store.write_part(OTHERS_TABLE, notes((1, note)), label)
    assert rows(store.read(OTHERS_TABLE)) == [(1, "b"), (1, "c")]
    assert store.has_part(OTHERS_TABLE, "two") and not store.has_part(
        OTHERS_TABLE, "three"
    )


def test_clustering_range_partitions_files_and_splits_hot_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table("clustered", "id bigint", clustered_by=("id",))
    store = Store(session, tmp_path)
    ids_df = session.range(0, 8_000, 1, 16).selectExpr(
        "if(id % 4 = 0, id * 7 % 1000, 500) AS id"
    )
    store.replace(table, ids_df)

    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(tmp_path.glob("*/part-*"))
    ]
    assert sum(ids_per_file, []) == sorted(row.id for row in ids_df.collect())
    assert max(map(len, ids_per_file)) < 3_500


def test_publish_release_is_atomic(store, notes, failing):
    assert get_current_release(store).number == 0
    publish_release(
        store, {NOTES_TABLE: notes((1, "first")), OTHERS_TABLE: notes((1, "first"))}
    )
    with pytest.raises(WRITE_EXCEPTIONS):
        publish_release(
            store, {NOTES_TABLE: notes((1, "second")), OTHERS_TABLE: failing}
        )
    assert rows(get_current_release(store).tables.read(NOTES_TABLE)) == [(1, "first")]
    assert publish_release(store, {NOTES_TABLE: notes((1, "third"))}) == 2
    assert rows(get_current_release(store).tables.read(NOTES_TABLE)) == [(1, "third")]
