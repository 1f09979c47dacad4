"""Ranking helpers that avoid shuffling an entire group or table into a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfrank.operators.joins import skew_join
from shelfrank.session import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    limit: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group sends at most
    ``limit`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {limit}")


def first_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "place_in_group").drop(
        "place_in_group"
    )


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str = "pos"
) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order_by``, which should leave no ties.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).select(
            "*",
            spark_partition_id().alias("range_no"),
            monotonically_increasing_id()
            .bitwiseAND((1 << ROW_BITS) - 1)
            .alias("row_no"),
        )
    )
    partition_sizes = dict(sorted_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})[range_no] + row_no")
    return sorted_df.withColumn(output_col, row_number).drop("range_no", "row_no")


def with_global_rank(
    df: DataFrame, id_column: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based global rank by descending ``value_col``. Ties share a rank, as in SQL ``RANK``."""
    numbered = with_global_row_number(
        df.select(id_column, value_col), [desc(value_col), id_column]
    )
    return skew_join(
        df, numbered.groupBy(value_col).agg(F.min("pos").alias(output_col)), value_col
    )
