"""Conversions between ranked rows and the nested ``recs`` lists that the shop stores."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, posexplode, posexplode_outer

from shelfrank.operators.joins import ROW_BYTES, size_aware_join
from shelfrank.operators.ranking import first_per_group
from shelfrank.session import materialize

# Approximate maximum number of rows per key that are collected into one array.
ROWS_PER_PIECE = 256


def collect_sorted(entry: str, by: str = "pos") -> Column:
    """Aggregate a bounded group into an array of ``entry``, sorted by ``by`` and then by ``entry``."""
    return expr(f"sort_array(collect_list(({by} AS sort_key, {entry} AS entry))).entry")


def make_piece_counter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``pieces``: how many salt buckets each key's rows in ``df`` need."""
    salt_counts = df.groupBy(key).agg(
        expr(f"int(ceil(count(*) / {ROWS_PER_PIECE})) AS pieces")
    )
    skewed_keys = materialize(salt_counts.filter("pieces > 1"))
    size_bytes = ROW_BYTES * skewed_keys.count()
    return lambda table: size_aware_join(
        table, skewed_keys, key, size_bytes, "left"
    ).fillna(1, ["pieces"])


def collect_recs(entries: DataFrame, *keys: str) -> DataFrame:
    """Collect ``(pos, product_id, score)`` rows into one ``recs`` list per key."""
    return entries.groupBy(*keys).agg(
        collect_sorted("(product_id, score)").alias("recs")
    )


def explode_recs(lists: DataFrame, *keys: str, keep_empty: bool = False) -> DataFrame:
    """Explode ``recs`` into one row per entry, with a 1-based ``pos``.

    With ``keep_empty``, a null or empty list produces one row with ``pos`` 0 and nulls.
    """
    explode = posexplode_outer if keep_empty else posexplode
    entries = lists.select(*keys, explode("recs").alias("place", "entry"))
    return entries.selectExpr(*keys, "coalesce(place + 1, 0) AS pos", "entry.*")


def current_lists(served_lists: DataFrame) -> DataFrame:
    """Return the latest list for each user. Concurrent writers can leave a user with several."""
    return first_per_group(served_lists, ["user_id"], [desc("list_id")])


def deduplicate_recs(lists: DataFrame) -> DataFrame:
    """Return ``(user_id, pos, product_id, score)`` for each product's first occurrence in each list."""
    entries = explode_recs(
        lists.withColumn("ids", col("recs.product_id")), "user_id", "ids"
    )
    return entries.filter("array_position(ids, product_id) = pos").drop("ids")
