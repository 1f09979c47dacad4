"""Maintenance jobs for the tables that live scoring depends on, and reports on served lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.operators import history, neighbours, served
from shelfrank.operators.joins import filter_by_ids
from shelfrank.operators.lists import explode_recs
from shelfrank.operators.ratings import USER_PRODUCT_KEY
from shelfrank.registry import query
from shelfrank.session import materialize
from shelfrank.sources import tables
from shelfrank.sources.store import Store

# Top-k cutoffs evaluated by the accuracy report.
ACCURACY_K_VALUES = (5, 10, 20)


def compact_lists(source: Store, target: Store) -> None:
    """Deduplicate the target's served lists to one per user and drop ineligible entries."""
    compacted_df = served.compact(
        target.read(tables.SERVED_LISTS),
        source.read(tables.RATINGS),
        source.read(tables.PRODUCTS),
    )
    target.rewrite(tables.SERVED_LISTS, compacted_df)


def rebuild_history_lists(source: Store, target: Store) -> None:
    """Overwrite the history cache with each user's latest stored ratings."""
    history_lists = materialize(history.encode_lists(source.read(tables.RATINGS)))
    target.replace(tables.HISTORY_LISTS, history_lists)


@query
def rated_products_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings clustered by user, then look up all products rated by active users.

    A user is active if they have a live event. Returns one row per user and product, with the
    rating count and the latest timestamp.
    """
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    target.replace(tables.RATINGS, source.read(tables.RATINGS))
    matched_df = filter_by_ids(
        target.read(tables.RATINGS), source.read(tables.RATING_EVENTS), "user_id"
    )
    return matched_df.groupBy(*USER_PRODUCT_KEY).agg(
        count("*").alias("n_ratings"), F.max("ts").alias("last_ts")
    )


@query
def decode_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history cache into a typed table, as live scoring reads it.

    Only the first 21 entries of a user's list are used. A malformed entry leaves a gap in ``pos``.
    """
    cache_df = Store(spark, data_dir).read(tables.HISTORY_LISTS)
    return history.decode_lists(history.user_lists(cache_df))


@query
def rebuild_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cache of each user's 21 latest ratings and return its entries.

    Run it when the cache is lost or out of sync. Only ratings with a finite score and a timestamp
    are included.
    """
    target = Store.scratch(spark)
    rebuild_history_lists(Store(spark, data_dir), target)
    return decode_history_lists(spark, target.location)


@query
def compact_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one served list per user, dropping duplicate, already rated and uncatalogued products.

    The user's most recently written list is kept, with its order preserved. A list that ends up
    empty is returned as a single row with ``pos`` 0.
    """
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    target.replace(tables.SERVED_LISTS, source.read(tables.SERVED_LISTS))
    compact_lists(source, target)
    return explode_recs(target.read(tables.SERVED_LISTS), "user_id", keep_empty=True)


@query
def diversified_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the served lists so that close substitutes don't dominate the top positions."""
    source = Store(spark, data_dir)
    product_families = neighbours.find_product_families(
        source.read(tables.SIMILARITY_LISTS)
    )
    return served.diversify_served_lists(
        source.read(tables.SERVED_LISTS), product_families
    )


@query
def served_list_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served lists against the products their users liked afterwards.

    Reports hit rate, precision, recall and NDCG at k = 5, 10 and 20, over users who have both a
    served list and a later like.
    """
    source = Store(spark, data_dir)
    served_lists = source.read(tables.SERVED_LISTS)
    events = source.read(tables.RATING_EVENTS)
    return served.compute_ranking_metrics(served_lists, events, ACCURACY_K_VALUES)


@query
def served_list_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's exposure in the served lists with its share of ratings.

    A large gap between ``list_share`` and ``rating_share`` indicates exposure bias. A product is
    counted once per list, at its first position.
    """
    source = Store(spark, data_dir)
    return served.compute_product_exposure(
        source.read(tables.SERVED_LISTS),
        source.read(tables.PRODUCTS),
        source.read(tables.RATINGS),
    )


@query
def explain_served_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each served entry with the most similar product that the user liked.

    Supports captions such as "because you liked ...". The similarity must exceed 0.4; entries
    without a match are kept, with null explanation columns.
    """
    source = Store(spark, data_dir)
    return served.explain(
        source.read(tables.SERVED_LISTS),
        source.read(tables.SIMILARITY_LISTS),
        source.read(tables.RATINGS),
        source.read(tables.PRODUCTS),
    )
