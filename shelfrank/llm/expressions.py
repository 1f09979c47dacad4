"""Column expressions for text processing that use only Spark built-in functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    when,
)

# A word is delimited by ASCII whitespace. A term also has no ASCII punctuation or uppercase letters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Java's regex engine matches these several times faster listed individually than as three ranges.
TERM_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if chr(code) not in digits + ascii_lowercase
)
TERM_PATTERN = f"[^{TERM_SEPARATORS}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline an expression into a higher-order function, where it would be
    re-evaluated for every element. Binding it to a lambda argument prevents that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def words(text: Column) -> Column:
    """Split a text into words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Lowercase ASCII letters only and split the text into terms, preserving their order."""
    # lower() is much faster than translate(), but also changes non-ASCII letters.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(TERM_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters in a text that match a regex character class."""
    return length(text) - length(regexp_replace(text, character_class, ""))
