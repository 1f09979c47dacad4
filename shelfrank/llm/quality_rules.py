"""Quality rules with adaptive thresholds per language and source.

German has longer words than English, and a forum has more symbols than a newspaper, so one fixed
cutoff is wrong for most groups. Instead, each signal gets a quantile sketch per language and
source, and a document fails if it lies far outside the interquartile range (IQR) of its group.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.llm import quantiles
from shelfrank.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    indices,
    let,
    words,
)
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    group_key,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join, size_aware_join

# Base rules, applied to every group.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Upper bound on the size of one group's thresholds, including the key.
THRESHOLD_BYTES = 256
# Number of bits needed to store a word's position in its text.
START_BITS = 31


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a minimum IQR that avoids overly tight bounds."""

    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, can_be_too_low=True),
    "symbol_share": QualitySignal("n_symbols", "word_chars", 0.01),
    "capital_share": QualitySignal("n_capitals", "word_chars", 0.05),
    "repeated_line_share": QualitySignal("n_dup_lines", "n_lines", 0.15),
}


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Build a quantile sketch of every ``signal`` per ``lang`` and ``source``.

    Documents shorter than ``MIN_WORDS`` are excluded. Sketches from separate batches can be
    unioned to get the sketch of the combined data, so earlier batches need not be reprocessed.
    """
    with_counts = _with_counts(
        docs.select("lang", "source", null_to_empty().alias("text"))
    )
    signals = (
        struct(lit(name).alias("signal"), _signal_value(name).alias("value"))
        for name in SIGNALS
    )
    eligible_signals = when(col("n_words") >= MIN_WORDS, array(*signals))
    values = with_counts.select("lang", "source", inline_outer(eligible_signals))
    return quantiles.sketch(values, ["lang", "source", "signal"]).filter("n > 0")


def fit_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 50
) -> DataFrame:
    """Compute the ``low`` and ``high`` bounds of each signal per ``lang`` and ``source``.

    Bounds lie ``iqr_multiplier`` IQRs beyond the quartiles, so they are robust to outliers until
    those make up a quarter of a group. A group with fewer than ``min_docs`` documents falls back
    to the merged sketch of its language, or of the corpus if the language is also too small.

    Quartiles of zero carry no information about the spread. In that case the upper bound uses the
    quartiles of the non-zero values, if there are at least ``min_docs`` of them. Since those could
    all be outliers, values above ``iqr_multiplier * least_spread`` are excluded from the fit and
    remain out of bounds.
    """
    sketches = checkpoint(sketches).withColumn("nonzero", explode(lit([False, True])))
    groups = sketches.select("lang", "source", "signal", "nonzero").distinct()
    min_iqr = coalesce(
        *(
            when(col("signal") == name, signal.least_spread)
            for name, signal in SIGNALS.items()
        )
    )
    value = quantiles.bucket_value()
    sketches = sketches.filter(
        ~col("nonzero") | ((value > 0) & (value <= iqr_multiplier * min_iqr))
    )
    fallback_levels = {"own": ["lang", "source"], "language": ["lang"], "corpus": []}
    for level, group_cols in fallback_levels.items():
        scope = group_key(*group_cols, "signal", "nonzero")
        estimates = quantiles.estimate_quantiles(
            sketches.withColumn("scope", scope),
            ["scope", "nonzero"],
            {"q1": 0.25, "q3": 0.75},
        ).filter(
            col("n") >= when(col("nonzero") | bool(group_cols), min_docs).otherwise(0)
        )
        quartiles = estimates.select("scope", struct("q1", "q3").alias(level))
        groups = skew_join(
            groups.withColumn("scope", scope), quartiles, "scope", "left"
        )

    def compute_bounds(name: str, signal: QualitySignal) -> Column:
        overall, nonzero = (
            F.max(when((col("signal") == name) & condition, coalesce(*fallback_levels)))
            for condition in (~col("nonzero"), col("nonzero"))
        )
        margin = iqr_multiplier * greatest(
            overall["q3"] - overall["q1"], lit(signal.least_spread)
        )
        low = overall["q1"] - margin if signal.can_be_too_low else lit(0.0)
        # Use q1 as the minimum IQR so near-constant non-zero values don't give too tight a bound.
        upper_fence = nonzero["q3"] + iqr_multiplier * greatest(
            nonzero["q3"] - nonzero["q1"], nonzero["q1"]
        )
        high = least(overall["q3"] + margin, when(overall["q3"] == 0, upper_fence))
        return struct(low.alias("low"), high.alias("high")).alias(name)

    return groups.groupBy("lang", "source").agg(
        *(compute_bounds(*item) for item in SIGNALS.items())
    )


def apply_quality_rules(
    docs: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Check each ``text`` against the base rules and its ``lang`` and ``source`` thresholds.

    If ``thresholds`` is not given, they are fitted on ``docs``. Adds these columns:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
      that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by
      a 5-gram that occurs more than once in the text);
    * ``base_failed``: fewer than 10 words, or more than 20% repeated words;
    * ``outliers``: the names of the signals that are out of bounds;
    * ``kept``: the text passes the base rules and has no outliers.

    Null text is treated as empty and fails. A null language or source forms its own group, and a
    group without thresholds has no outliers. Bounds are inclusive. Duplicate rows are each counted
    in the sketches and get identical results.

    Texts aren't shuffled unless there are too many groups to broadcast their thresholds.
    """
    if thresholds is None:
        thresholds = fit_thresholds(sketch_signals(docs))
    join_key = group_key("lang", "source")
    bounds = checkpoint(thresholds.select(join_key.alias("group_key"), *SIGNALS))
    keyed = pack_input_row(docs, group_key=join_key)
    with_bounds = size_aware_join(
        keyed, bounds, "group_key", bounds.count() * THRESHOLD_BYTES, "left"
    )
    with_counts = _with_counts(
        with_bounds.withColumn("text", null_to_empty("carried.text"))
    )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    outlier_names = (
        when(~_signal_value(name).between(col(name)["low"], col(name)["high"]), name)
        for name in SIGNALS
    )
    rule_results = struct(
        ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
        array_compact(array(*outlier_names)).alias("outliers"),
    )
    # The generator blocks predicate pushdown, which would recompute the counts for each reference.
    evaluated = with_counts.select(
        "carried", *COUNT_COLUMNS, inline(array(rule_results))
    )
    passes_rules = ~col("base_failed") & (size("outliers") == 0)
    return unpack_input_row(
        evaluated, *COUNT_COLUMNS, "base_failed", "outliers", kept=passes_rules
    )


def _signal_value(name: str) -> Column:
    return try_divide(SIGNALS[name].part, SIGNALS[name].whole)


def _with_counts(texts: DataFrame) -> DataFrame:
    text, lines = col("text"), col("lines")
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_characters(text, SYMBOL_PATTERN),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    tokenised = texts.withColumns(
        {
            "words": words(text),
            "lines": F.filter(split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    return tokenised.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Hashing rules out most texts, and most n-grams in the rest. Only n-grams with a duplicate hash
    are materialised and compared exactly, so collisions cost time but don't affect the count.
    """

    def ngram_words(start: Column) -> list[Column]:
        return [
            text_words[start + offset if offset else start]
            for offset in range(WINDOW_WORDS)
        ]

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_words(start)).alias("window"), start.alias("at")
        )

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the start position into the low bits so we sort plain integers instead of structs.
        packed = transform(
            hashes, lambda value, start: shiftleft(value, START_BITS) + start
        )
        candidates = _filter_duplicate_entries(
            packed, lambda entry: shiftright(entry, START_BITS)
        )
        starts = transform(
            candidates, lambda x: x.bitwiseAND((1 << START_BITS) - 1).cast("int")
        )
        repeated = _filter_duplicate_entries(
            transform(starts, build_ngram), lambda entry: entry["window"]
        )
        n_covered = let(sort_array(repeated["at"]), _count_covered_words)
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    all_starts = indices(size(text_words) - (WINDOW_WORDS - 1))
    return let(
        transform(all_starts, lambda start: xxhash64(*ngram_words(start))),
        count_from_hashes,
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose ``key`` is duplicated. Sorting the entries must order them by ``key``."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, has_duplicate)

    return let(sort_array(entries), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once.

    The gap after the last n-gram is null, which ``least()`` ignores, so it counts in full.
    """
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
