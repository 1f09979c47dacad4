"""Vector operations on ``array<double>`` columns, referenced by name.

Vectors of different lengths are compared over the shorter length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    concat,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is non-empty and contains only finite elements."""
    # array_contains gives null if there is a null element and no match, so such vectors fail too.
    non_finite_checks = (
        f"array_contains({vector}, double('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    return expr(f"size({vector}) > 0 AND NOT ({' OR '.join(non_finite_checks)})")


def zeros(width: int) -> Column:
    """Return a zero vector with ``width`` elements."""
    return array_repeat(lit(0.0), width)


def resize(vector: str, width: int) -> Column:
    """Truncate or zero-pad the vector to ``width`` elements."""
    return F.slice(concat(vector, zeros(width)), 1, width)


def total(values: str, term: str = "x") -> Column:
    """Sum the SQL expression ``term`` over each element ``x`` of an array, in order."""
    return expr(f"aggregate({values}, 0D, (so_far, x) -> so_far + {term})")


def dot(left: str, right: str) -> Column:
    """Return the dot product."""
    return total(f"zip_with({left}, {right}, (a, b) -> coalesce(a * b, 0))")


def norm(vector: str) -> Column:
    """Return the L2 norm."""
    return sqrt(total(vector, "x * x"))


def l2_normalize(vector: str) -> Column:
    """Scale the vector to unit norm, returning null for a zero vector."""
    norms = array_repeat(norm(vector), array_size(vector))
    return when(
        norm(vector) > 0, zip_with(vector, norms, lambda x, l2_norm: x / l2_norm)
    )


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity, or null if either vector is zero over the shared length."""
    left_norm = norm(f"slice({left}, 1, array_size({right}))")
    right_norm = norm(f"slice({right}, 1, array_size({left}))")
    return try_divide(dot(left, right), left_norm * right_norm)


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors of equal length."""
    return norm(f"zip_with({left}, {right}, (a, b) -> a - b)")
