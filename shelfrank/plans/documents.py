"""Publish ratings and recommendation lists to the document store read by the shop's applications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.lists import current_lists, explode_recs
from shelfrank.registry import query
from shelfrank.session import run_concurrently
from shelfrank.sources import tables
from shelfrank.sources.documents import COLLECTIONS, CURRENT_LISTS, DocumentStoreAdapter
from shelfrank.sources.store import AnyStore, Store


def publish_documents(source: AnyStore, document_store: DocumentStoreAdapter) -> None:
    """Overwrite the collections of ratings, similarity lists and each user's latest served list."""
    dfs_by_table = {
        tables.RATINGS: source.read(tables.RATINGS),
        tables.SIMILARITY_LISTS: source.read(tables.SIMILARITY_LISTS),
        CURRENT_LISTS: current_lists(source.read(tables.SERVED_LISTS)),
    }
    run_concurrently(
        source.spark,
        *(partial(document_store.replace, *item) for item in dfs_by_table.items())
    )


@query
def publish_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ratings and lists using the shop's document store schema, then read them back.

    Returns one row per rating and per list entry; a null or empty list yields one row with ``pos``
    0. The data is not cleaned, so duplicates, null entries and non-finite scores are preserved.
    """
    document_store = DocumentStoreAdapter(Store.scratch(spark))
    publish_documents(Store(spark, data_dir), document_store)

    def read_collection(table: tables.Table) -> DataFrame:
        df = document_store.read(table).withColumnRenamed(table.columns[0], "owner_id")
        return df.withColumn("collection", lit(COLLECTIONS[table].name))

    rec_lists = read_collection(tables.SIMILARITY_LISTS).unionByName(
        read_collection(CURRENT_LISTS)
    )
    entries = explode_recs(rec_lists, "collection", "owner_id", keep_empty=True)
    return entries.unionByName(
        read_collection(tables.RATINGS), allowMissingColumns=True
    )
