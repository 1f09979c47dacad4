"""Predicates and sort keys for scores and similarities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    lit,
    log10,
    pmod,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfrank.defaults import LIKE_THRESHOLD
from shelfrank.functions import ColumnOrName, as_column

# Compare computed scores at nine decimals so floating-point summation order can't break ties.
RANK_PRECISION = 1e9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_like(score: ColumnOrName, threshold: float = LIKE_THRESHOLD) -> Column:
    """Check whether a score is finite and strictly above the like threshold."""
    return is_finite(score) & (as_column(score) > threshold)


def rank_key(value: ColumnOrName) -> Column:
    """Return a sort key that compares values rounded to nine decimals."""
    return rint(as_column(value) * RANK_PRECISION)


def is_above(value: ColumnOrName, threshold: float) -> Column:
    """Check whether the value, rounded to nine decimals, is strictly above ``threshold``."""
    return rank_key(value) > float(round(threshold * RANK_PRECISION))


def feedback_bonus(likes: ColumnOrName, dislikes: ColumnOrName) -> Column:
    """Return ``log10(likes / dislikes)``, treating a count of 0 as 1."""
    min_count = lit(1)
    return log10(greatest(likes, min_count) / greatest(dislikes, min_count))


def hash_bucket(num_buckets: Column | int, *values: ColumnOrName) -> Column:
    """Hash ``values`` to a bucket in [0, num_buckets), deterministically across task retries."""
    return pmod(xxhash64(*values), lit(num_buckets)).cast("int")


def hash_fraction(seed: int, *values: ColumnOrName) -> Column:
    """Hash the seed and ``values`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)
