"""Schema mapping for the ratings and lists that the shop's applications keep in a document store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfrank.sources import tables
from shelfrank.sources.store import AnyStore
from shelfrank.sources.tables import Table

CURRENT_LISTS = Table("current_lists", f"user_id bigint, {tables.RECS_FIELD}")

# Maps each table to its collection. Fields are matched by position, including nested fields.
COLLECTIONS = {
    tables.RATINGS: Table(
        "Rating",
        "userId bigint, productId bigint, score double, timestamp bigint",
        clustered_by=("userId", "productId"),
    ),
    tables.SIMILARITY_LISTS: Table(
        "ProductRecs",
        "productId bigint, recs array<struct<product:bigint,score:double>>",
    ),
    CURRENT_LISTS: Table(
        "StreamRecs", "userId bigint, recs array<struct<productId:bigint,score:double>>"
    ),
}


class DocumentStoreAdapter:
    """Wraps a store so its collections can be read and written as this library's tables.

    Only table and field names are translated. A table without a mapped collection keeps its names.
    """

    def __init__(self, store: AnyStore):
        self.spark = store.spark
        self._store = store

    def read(self, table: Table) -> DataFrame:
        """Read the table's collection and map it to the table's schema."""
        return _map_to_table_schema(
            table, self._store.read(COLLECTIONS.get(table, table))
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if its collection was never written."""
        return _map_to_table_schema(
            table, self._store.read_or_empty(COLLECTIONS.get(table, table))
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's collection with one document per row."""
        collection = COLLECTIONS.get(table, table)
        self._store.replace(
            collection, _map_to_table_schema(collection, df.select(*table.columns))
        )


def _map_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    column_mapping = zip(df.columns, StructType.fromDDL(table.schema), strict=True)
    return df.select(
        *(
            col(col_name).cast(field.dataType).alias(field.name)
            for col_name, field in column_mapping
        )
    )
