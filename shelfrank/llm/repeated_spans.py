"""Exact substring deduplication with blockwise suffix arrays.

A suffix array of the whole corpus does not fit on one machine, and shuffling every suffix would
move many times the corpus size. However, only suffixes with the same first ``min_length`` bytes
need to be co-located, and those share an anchor (see ``kernels.repeats``). Spark therefore
partitions suffixes into blocks by anchor, as text fragments, and each task builds a block's
suffix array one bucket at a time using a difference cover (see ``kernels.suffixes``). A suffix
with a unique anchor cannot match another and is never shuffled. Anchors are used only for
partitioning; matches are determined by comparing bytes.

An anchor in a very common passage would produce an oversized block. To limit this skew, identical
fragments are deduplicated before sorting, and the fragments of a hot anchor are repartitioned by
a longer anchor. The longest anchor is the whole window, which eliminates the remaining skew.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    sort_array,
    struct,
)

from shelfrank.llm.kernels import repeats
from shelfrank.llm.kernels.suffixes import MIN_DEPTH
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    deduplicate_texts,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join

# An anchor with more distinct fragments than this is a hot key. Affects the plan, not the result.
CROWD = 512


def remove_repeated_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``min_length`` bytes.

    All occurrences are removed, including the first, whether they are in different documents, in
    the same document or overlapping. Substrings are matched against the original input and never
    cross document boundaries. Adds ``spans`` (``start`` and ``stop`` of each maximal removed range
    of UTF-8 bytes) and ``kept_bytes``, which is binary because a span may end inside a character.

    Null text is treated as empty. Duplicate rows match each other, so their text is removed
    entirely unless it is shorter than ``min_length``, which must be at least 64. Long texts are
    hashed in segments.
    """
    if min_length < MIN_DEPTH:
        raise ValueError(f"min_length must be at least {MIN_DEPTH}")
    keyed = pack_input_row(docs, key=content_key(null_to_empty()))
    body = null_to_empty("carried.text").cast("binary")
    distinct_texts = deduplicate_texts(docs).selectExpr(
        "text_key AS key", "binary(text) AS body", "copies"
    )
    # Computing anchors for every row during the scan is cheaper than a shuffle to deduplicate first.
    all_texts = keyed.select("key", body.alias("body"), lit(1).alias("copies"))
    runs = _find_shared_runs(all_texts, min_length, min_length // 4)
    repeated_windows = _find_repeated_windows(
        distinct_texts, runs, min_length, [3 * min_length // 4, min_length]
    )
    remove_windows_udf = arrow_udf(
        lambda batch, windows: repeats.remove_windows(batch, windows, min_length),
        "spans array<struct<start:bigint,stop:bigint>>, kept binary",
    )
    cleaned = skew_join(keyed, repeated_windows, "key", "left").withColumn(
        "cleaned", remove_windows_udf(body, "windows")
    )
    return unpack_input_row(
        cleaned, spans=col("cleaned.spans"), kept_bytes=col("cleaned.kept")
    )


def _find_repeated_windows(
    texts: DataFrame, runs: DataFrame, window: int, next_anchor_lengths: list[int]
) -> DataFrame:
    """Return the start-offset ranges of repeated ``windows`` per distinct ``(key, body, copies)``."""
    fragments = checkpoint(
        texts.join(runs, "key")
        .mapInArrow(
            partial(repeats.cut_pieces, window=window),
            "key binary, start int, anchor bigint, copies bigint, body binary",
        )
        .withColumn("piece_key", content_key(col("body")))
    )
    distinct_fragments = checkpoint(
        fragments.groupBy("anchor", col("piece_key").alias("key"), "body").agg(
            F.sum("copies").alias("copies")
        )
    )
    hot_anchors = checkpoint(
        distinct_fragments.groupBy("anchor").count().filter(col("count") > CROWD)
    )
    if not next_anchor_lengths or hot_anchors.isEmpty():
        matches = _sort_blocks(distinct_fragments, window)
    else:
        hot_fragments = checkpoint(
            skew_join(distinct_fragments, hot_anchors, "anchor", "left_semi").drop(
                "anchor"
            )
        )
        hot_runs = _find_shared_runs(hot_fragments, window, next_anchor_lengths[0])
        hot_matches = _find_repeated_windows(
            hot_fragments, hot_runs, window, next_anchor_lengths[1:]
        )
        other_fragments = skew_join(
            distinct_fragments, hot_anchors, "anchor", "left_anti"
        )
        matches = _sort_blocks(other_fragments, window).union(
            hot_matches.select("key", inline("windows"))
        )

    offsets = fragments.selectExpr("key", "piece_key", "start AS shift")
    starts, stops = (
        collect_list(col("shift") + col(bound)) for bound in ("start", "stop")
    )
    # Ranges never overlap, so adjacent ranges can be merged by dropping their shared boundary.
    merged_ranges = arrays_zip(
        sort_array(array_except(starts, stops)).alias("start"),
        sort_array(array_except(stops, starts)).alias("stop"),
    )
    with_offsets = skew_join(
        offsets, matches.withColumnRenamed("key", "piece_key"), "piece_key"
    )
    return checkpoint(with_offsets.groupBy("key").agg(merged_ranges.alias("windows")))


def _find_shared_runs(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """For each ``key``, return the ``runs`` of windows whose anchor occurs more than once."""
    runs = checkpoint(
        texts.mapInArrow(
            partial(repeats.anchor_runs, window=window, anchor_length=anchor_length),
            "key binary, anchor bigint, start int, stop int, weight bigint",
        )
    )
    shared_anchors = (
        runs.groupBy("anchor").agg(F.sum("weight").alias("weight")).filter("weight > 1")
    )
    return checkpoint(
        skew_join(runs, shared_anchors.select("anchor"), "anchor", "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "stop")).alias("runs"))
    )


def _sort_blocks(fragments: DataFrame, window: int) -> DataFrame:
    by_anchor = fragments.groupBy("anchor").agg(
        collect_list(struct("key", "body", "copies")).alias("pieces"),
        F.sum(length("body")).alias("n_bytes"),
    )
    return by_anchor.mapInArrow(
        partial(repeats.tied_windows, window=window), "key binary, start int, stop int"
    )
