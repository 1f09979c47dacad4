"""A mergeable quantile sketch stored as bucket counts (DDSketch; Masson, Rim and Lee, 2019).

Bucket boundaries grow geometrically, so a group needs only a few hundred rows regardless of how
many values it has, and sketches are merged by summing their counts. Unlike Spark's built-in
sketches, this one is independent of input order, so results are reproducible across runs.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, log, when

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count (``n``) the non-negative values per group and ``bucket``. Zeros get a null bucket."""
    bucket = ceil(log("value") / math.log(GROWTH)).alias("bucket")
    return values.groupBy(*group_cols, bucket).agg(count("value").alias("n"))


def bucket_value() -> Column:
    """Return the representative value of a row's ``bucket``."""
    return coalesce(2 * F.pow(lit(GROWTH), "bucket") / (1 + GROWTH), lit(0.0))


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge sketches into one per group, equivalent to sketching all their values at once."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: list[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count ``n`` and named quantiles, within ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*group_cols)
    cumulative = merge_sketches(sketches, group_cols).withColumns(
        {
            "up_to": F.sum("n").over(group_window.orderBy("bucket")),
            "total": F.sum("n").over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        *(
            F.min(
                when(col("up_to") >= probability * col("total"), bucket_value())
            ).alias(name)
            for name, probability in probabilities.items()
        ),
    )
