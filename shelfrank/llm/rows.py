"""Shared helpers for corpus operators: input row packing, content keys, ranks and checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import with_global_row_number
from shelfrank.session import materialize, setting

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# The default JSON format drops microseconds, which would give distinct rows the same key.
FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def pack_input_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input row into the ``carried`` struct to avoid name clashes with ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct("*").alias("carried"), *aliased)


def unpack_input_row(df: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Unpack ``carried`` and add the result columns, replacing input columns of the same name."""
    results = {name: col(name) for name in kept} | computed
    input_columns = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in input_columns),
        *(column.alias(name) for name, column in results.items()),
    )


def content_key(value: Column) -> Column:
    """Hash a string to a 128-bit shuffle key (truncated SHA-256, with no known collisions)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def group_key(*values: Column | str) -> Column:
    """Return a fixed-size, null-safe join key for a tuple of values."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return content_key(to_json(array(*(column.cast("string") for column in columns))))


def row_key() -> Column:
    """Return the content key of the whole input row packed in ``carried``."""
    return content_key(to_json("carried", FULL_PRECISION))


def null_to_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_key`` and ``copies`` count, partitioned by key."""
    keyed = docs.select(
        content_key(null_to_empty()).alias("text_key"), null_to_empty().alias("text")
    )
    return keyed.groupBy("text_key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )


def rank_within(
    df: DataFrame, group_column: str, order_by: list[Column | str]
) -> DataFrame:
    """Add the zero-based ``rank`` within each group and ``group_size``, using one global sort."""
    numbered = with_global_row_number(df, [group_column, *order_by])
    group_stats = numbered.groupBy(group_column).agg(
        F.min("pos").alias("first_pos"), count("*").alias("group_size")
    )
    ranked = skew_join(numbered, group_stats, group_column).withColumn(
        "rank", col("pos") - col("first_pos")
    )
    return ranked.drop("pos", "first_pos")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage to save executor disk and memory.

    Arrow batches are kept small during the write, because Python workers never release the memory
    allocated for their largest batch.
    """
    with setting(df.sparkSession, ARROW_BATCH_BYTES, "4m"):
        return materialize(df)
