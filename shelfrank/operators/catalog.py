"""Views and upsert classification for the catalogue, which can have several rows per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnull, lower, struct, when

from shelfrank.functions.text import LABEL_SEPARATOR, split_fields, trim_padding
from shelfrank.operators.ranking import first_per_group

DETAIL_COLUMNS = ["name", "image_url", "categories", "tags"]


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct ``(product_id, category)`` pairs, trimmed and lowercased."""
    return _explode_labels(products, "categories", "category")


def tags(products: DataFrame) -> DataFrame:
    """Return the distinct ``(product_id, tag)`` pairs, trimmed and lowercased."""
    return _explode_labels(products, "tags", "tag")


def names(products: DataFrame) -> DataFrame:
    """Return one ``name`` per product, choosing the first in code point order."""
    return products.groupBy("product_id").agg(F.min("name").alias("name"))


def classify_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the last incoming record for each product, with its upsert ``outcome``.

    The outcome is 'inserted' for a new id, 'unchanged' if every existing row for the id equals
    the record, and 'updated' otherwise.
    """
    details = struct(*DETAIL_COLUMNS)
    # All rows for an id equal the incoming record if and only if their min and max both do.
    existing_bounds = existing.groupBy("product_id").agg(
        F.min(details).alias("least"), F.max(details).alias("greatest")
    )
    outcome = (
        when(isnull("least"), "inserted")
        .when((col("least") == details) & (col("greatest") == details), "unchanged")
        .otherwise("updated")
    )
    return (
        first_per_group(incoming, ["product_id"], [desc("line_no")])
        .join(existing_bounds, "product_id", "left")
        .select("product_id", *DETAIL_COLUMNS, outcome.alias("outcome"))
    )


def _explode_labels(
    products: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    exploded = products.select(
        "product_id", explode(split_fields(input_column, LABEL_SEPARATOR))
    )
    labels = exploded.select(
        "product_id", lower(trim_padding("col")).alias(output_column)
    )
    return labels.filter(f"{output_column} != ''").distinct()
