"""Column expressions that run in the JVM and are independent of the session configuration."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so it is evaluated only once. Use it in a separate ``select``.

    The optimizer inlines a plain expression into every downstream filter or projection that
    references it, regardless of cost. It does not inline the output of a generator.
    """
    return explode(array(value))
