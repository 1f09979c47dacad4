"""Strict parsing of fields in delimited text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, when

from shelfrank.functions import ColumnOrName
from shelfrank.functions.numbers import finite_or_null

# Padding is any character up to U+0020. Other whitespace is preserved.
PADDING_CHARS = "".join(map(chr, range(0x21)))
# Number formats used by the feeds. Spark's casts alone would also accept "NaN", "4.5f" or "0x1p2".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Delimiter within a product's category and tag lists.
LABEL_SEPARATOR = "|"


def trim_padding(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding."""
    return btrim(text, lit(PADDING_CHARS))


def split_fields(
    text: ColumnOrName, separator: str, max_splits: int | None = None
) -> Column:
    """Split on a literal separator at most ``max_splits`` times, keeping empty fields."""
    return split(
        text, re.escape(separator), -1 if max_splits is None else max_splits + 1
    )


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a 64-bit integer; null if invalid."""
    return when(_matches_with_padding(field, INTEGER_PATTERN), field.try_cast("bigint"))


def parse_score(field: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding; null if invalid."""
    return when(
        _matches_with_padding(field, DECIMAL_PATTERN),
        finite_or_null(field.try_cast("double")),
    )


def _matches_with_padding(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A[\x00-\x20]*{pattern}[\x00-\x20]*\z")
