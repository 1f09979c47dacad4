"""Cross-table user data jobs: history cache reconciliation and erasure of inactive users."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfrank.operators import history
from shelfrank.operators.joins import skew_join
from shelfrank.registry import query
from shelfrank.sources import records, tables
from shelfrank.sources.releases import list_releases
from shelfrank.sources.store import AnyStore, Store

CACHE_FAULTS = tables.Table(
    "cache_faults",
    "user_id bigint, product_id bigint, score double, fault string, cache_pos int, last_ts bigint",
)
ERASED_USERS = tables.Table(
    "erased_users",
    "user_id bigint, last_ts bigint, n_ratings bigint, n_history_lists bigint, "
    "n_served_lists bigint, n_vectors bigint",
)
# Maps each count column of the report to a table to erase from, whose key identifies the user.
# Ratings are deleted last, so until then any rerun finds the same inactive users.
ERASABLE_TABLES = {
    "n_history_lists": replace(tables.HISTORY_LISTS, key=("list_key",)),
    "n_served_lists": tables.SERVED_LISTS,
    "n_vectors": tables.USER_FACTORS,
    "n_ratings": replace(tables.RATINGS, key=("user_id",)),
}
# 23 July 2023, 00:00 UTC.
INACTIVITY_CUTOFF_TS = 1_690_070_400


def load_all_ratings(source: AnyStore) -> DataFrame:
    """Union the stored ratings, live events and valid messages, without deduplicating."""
    messages = source.read_or_empty(tables.RATING_MESSAGES)
    rating_dfs = (
        source.read(tables.RATINGS),
        source.read_or_empty(tables.RATING_EVENTS),
        records.accepted(records.decode(messages, "payload", records.RATING_MESSAGE)),
    )
    return reduce(
        DataFrame.union, (df.select(*tables.RATINGS.columns) for df in rating_dfs)
    )


def cache_faults(source: AnyStore, cache: AnyStore) -> DataFrame:
    """Return mismatches between the history lists in ``cache`` and the ratings in ``source``."""
    return history.reconcile(cache.read(tables.HISTORY_LISTS), load_all_ratings(source))


def erase_users(source: Store, target: Store, cutoff_ts: int, run_id: str) -> DataFrame:
    """Erase users last active before ``cutoff_ts`` from ``target`` and report deleted row counts.

    Users without any timestamp are kept. The report is written first and determines which users
    are deleted, so retrying an interrupted run with the same ``run_id`` yields the same users and
    counts. Tables with no matching rows are not rewritten. The users' vectors are also deleted
    from every model release, but those rows are not counted in the report.
    """
    journal = target.child(f"erasures/{run_id}")
    if not journal.was_written(ERASED_USERS):
        journal.replace(ERASED_USERS, _find_inactive_users(source, target, cutoff_ts))
    report = journal.read(ERASED_USERS)
    user_keys = report.select("user_id", history.list_key().alias("list_key"))
    for release in list_releases(target)[1:]:
        _delete_user_rows(release.tables, tables.USER_FACTORS, user_keys)
    for table in ERASABLE_TABLES.values():
        _delete_user_rows(target, table, user_keys)
    return report


def _delete_user_rows(store: Store, table: tables.Table, user_keys: DataFrame) -> None:
    store.fold(table)
    df = store.read_or_empty(table)
    join_keys = list(table.key)
    if not skew_join(
        df, user_keys.select(*join_keys), join_keys, "left_semi"
    ).isEmpty():
        store.rewrite(
            table, skew_join(df, user_keys.select(*join_keys), join_keys, "left_anti")
        )


def _find_inactive_users(source: Store, target: Store, cutoff_ts: int) -> DataFrame:
    last_activity = (
        load_all_ratings(source).groupBy("user_id").agg(F.max("ts").alias("last_ts"))
    )
    inactive_users = last_activity.filter(col("last_ts") < cutoff_ts).withColumn(
        "list_key", history.list_key()
    )
    for count_col, table in ERASABLE_TABLES.items():
        row_counts = (
            target.read_or_empty(table)
            .groupBy(*table.key)
            .agg(count("*").alias(count_col))
        )
        inactive_users = inactive_users.join(row_counts, list(table.key), "left")
    return inactive_users.fillna(0, list(ERASABLE_TABLES))


@query
def reconcile_history_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings that exist only in the cache, and recent ratings that live scoring can't see.

    Run it before rebuilding the cache, because a rebuild drops the cache-only ratings.
    """
    source = Store(spark, data_dir)
    return cache_faults(source, cache=source)


@query
def erase_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: int = INACTIVITY_CUTOFF_TS
) -> DataFrame:
    """Erase long-inactive users from the ratings, the cache, the served lists and the model.

    Returns one row per erased user, with their last rating timestamp and the number of rows
    deleted from each table.
    """
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    for table in ERASABLE_TABLES.values():
        target.replace(table, source.read(table))
    return erase_users(source, target, cutoff, run_id=str(cutoff))
