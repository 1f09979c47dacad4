"""Benchmark decontamination by seeding and local alignment.

Exact matching of long n-grams misses a test item once a few words are edited. Here short n-grams
only *seed* the search: they join corpus passages to items, and Smith-Waterman alignment then scores
how much of the item a passage contains, allowing for substitutions, insertions and deletions.

A rare n-gram is a seed on its own. A common one would produce many false candidates, so it is
*guarded*: it only counts as a seed when a few *witness* words from the item occur nearby. Each item
has enough witnesses that every leak must contain the required number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from shelfrank.llm.bitmaps import broadcast_bitmap
from shelfrank.llm.kernels import alignment
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    deduplicate_texts,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join

# An n-gram is rare up to this many occurrences per GB of text, or this many in total if greater.
RARE_COUNT_PER_GB = 100
MIN_RARE_THRESHOLD = 20
# A common n-gram shared by more than this many items is treated as part of a stock phrase.
COMMON_GRAM_ITEMS = 20
# A guarded n-gram requires up to this many witnesses, since one may occur nearby by chance.
WITNESS_QUORUM = 3
# Bits per n-gram in the bitmaps that tasks use to prefilter n-grams.
BITS_PER_GRAM = 1024


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 3,
    min_words: int = 8,
    full_words: int = 50,
) -> DataFrame:
    """Find the test ``items`` (``item_id``, ``text``) leaked in each document's ``text``.

    Case and ASCII punctuation are ignored. An alignment scores +2 per matching word and -1 per
    edit. Its ``score`` is normalized by the raw score of a verbatim copy of the item, capped at
    ``full_words`` words. A leak must reach ``min_score``, as well as the raw score of ``min_words``
    matching words (or of the whole item, if shorter). Adds ``contaminated`` and ``leaks``, which
    holds the ``item_id``, ``score``, and ``start`` and ``stop`` word offsets of each item's best
    alignment, ordered by descending score.

    A leak is detected if it preserves ``seed_words`` consecutive words of the item, regardless of
    how often they occur in the corpus or how many items share them.

    Null text is treated as empty, and an item shorter than a seed never matches. Items are
    deduplicated by text, keeping the smallest id. Ties are ordered by item id, and duplicate rows
    get identical results.

    Only bounded-size bitmaps are broadcast, so the benchmark can be of any size.
    """
    hash_udf = arrow_udf(
        lambda batch: alignment.hash_items(batch, seed_words),
        "words array<bigint>, grams array<bigint>",
    )
    capped_length = least(size("words"), lit(full_words))
    required_words = greatest(
        min_score * capped_length, least(size("words"), lit(min_words))
    )
    items = checkpoint(
        items.groupBy(null_to_empty().alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "item_id",
            content_key(col("text")).alias("item_key"),
            hash_udf("text").alias("h"),
        )
        .select("item_id", "item_key", "h.*")
        .withColumn("needed_words", required_words)
    )
    texts = docs.select(null_to_empty().alias("text"))
    seeds = checkpoint(_build_seeds(texts, items, seed_words))

    hits = texts.select(content_key(col("text")).alias("text_key"), "text").select(
        "text_key", inline(_find_seed_hits(seeds, seed_words))
    )
    candidate_pairs = (
        skew_join(hits, seeds, "key")
        .groupBy("text_key", "item_key")
        .agg(
            sort_array(collect_set(col("at") - col("item_at"))).alias("starts"),
            (size(collect_set("witness_at")) >= F.min("quorum")).alias("has_quorum"),
        )
    )
    candidates_by_text = (
        skew_join(candidate_pairs.filter("has_quorum"), items, "item_key")
        .groupBy("text_key")
        .agg(collect_list(struct("item_id", "words", "starts")).alias("seeded"))
    )
    aligner = alignment.Aligner(min_score, min_words, full_words)
    leaks = checkpoint(
        _aligned(deduplicate_texts(texts).join(candidates_by_text, "text_key"), aligner)
    )
    return unpack_input_row(
        skew_join(
            pack_input_row(docs, text_key=content_key(null_to_empty())),
            leaks,
            "text_key",
            "left",
        ),
        contaminated=col("leaks").isNotNull(),
        leaks=coalesce("leaks", array()),
    )


def _build_seeds(texts: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Return the join ``key`` of the ``gram`` at each item position (``item_key``, ``item_at``).

    A guarded n-gram has one key per ``witness``. A leak has ``quorum`` witnesses within ``reach``.
    """
    positions = checkpoint(
        _with_seed_flags(_count_position_frequencies(texts, items, n), n)
    )
    witnesses = (
        positions.filter("is_witness")
        .groupBy("item_key")
        .agg(
            expr(
                "collect_list(struct(word AS witness, item_at AS witness_at)) AS witnesses"
            )
        )
    )
    guarded = skew_join(positions.filter("is_guarded"), witnesses, "item_key")
    max_insertions = alignment.max_inserted_words(col("n_words"), col("needed_words"))
    return (
        guarded.select("*", inline("witnesses"))
        .unionByName(
            positions.filter("NOT is_guarded AND gram IS NOT NULL"),
            allowMissingColumns=True,
        )
        .withColumn("key", expr("gram ^ coalesce(witness, 0)"))
        .withColumn("reach", col("n_words") + ceil(max_insertions))
        .withColumn("quorum", expr("if(is_guarded, quorum, 0)"))
        .select(
            "item_key",
            "item_at",
            "gram",
            "key",
            "witness",
            "witness_at",
            "quorum",
            "reach",
        )
    )


def _count_position_frequencies(
    texts: DataFrame, items: DataFrame, n: int
) -> DataFrame:
    """Return each item position's ``word`` and ``gram``, if any, with their corpus frequencies."""
    zipped = arrays_zip(col("words").alias("word"), col("grams").alias("gram"))
    positions = items.select(
        "item_key",
        "needed_words",
        size("words").alias("n_words"),
        posexplode(zipped).alias("item_at", "place"),
    ).select("item_key", "needed_words", "n_words", "item_at", "place.*")
    grams = positions.filter("gram IS NOT NULL")
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    rare_threshold = max(MIN_RARE_THRESHOLD, RARE_COUNT_PER_GB * corpus_bytes // 10**9)
    keys = items.select(explode(concat("words", "grams")).alias("key"))
    corpus_counts = checkpoint(_count_corpus_keys(texts, keys, n))
    items_per_gram = grams.groupBy("gram").agg(
        count_distinct("item_key").alias("n_items")
    )
    gram_counts = items_per_gram.join(corpus_counts.toDF("gram", "count"), "gram")
    word_counts = corpus_counts.toDF("word", "word_count")
    return (
        skew_join(
            skew_join(positions, word_counts, "word", "left"),
            gram_counts,
            "gram",
            "left",
        )
        .fillna({"count": 0, "word_count": 0})
        .withColumn("is_common", col("count") > rare_threshold)
        .withColumn("is_stock", col("is_common") & (col("n_items") > COMMON_GRAM_ITEMS))
    )


def _with_seed_flags(positions: DataFrame, n: int) -> DataFrame:
    """Add ``is_guarded`` for each position's n-gram, ``is_witness`` for its word, and ``quorum``.

    A leak matches at least ``needed_words`` words, so it still contains ``quorum`` witnesses when
    the ``needed_words - quorum`` most common words are excluded. Phrases long enough to be a leak
    on their own can't be guarded. Stock phrases are evaluated separately, so they stay guarded
    even in a frequently leaked item.
    """
    item_window = Window.partitionBy("item_key")
    gram_window = item_window.orderBy("item_at").rowsBetween(1 - n, 0)
    frequency_window = item_window.orderBy(
        desc("in_common"), desc("word_count"), "item_at"
    )
    for kind in ("common", "stock"):
        positions = positions.withColumn(
            f"in_{kind}", F.max(f"is_{kind}").over(gram_window)
        )
        positions = positions.withColumn(
            f"{kind}_words", count_if(f"in_{kind}").over(item_window)
        )
    is_guarded = expr(
        "is_common AND common_words < needed_words OR is_stock AND stock_words < needed_words"
    )
    required_words = ceil("needed_words")
    phrase_words = expr("if(common_words < needed_words, common_words, stock_words)")
    quorum = least(required_words - phrase_words, lit(WITNESS_QUORUM))
    is_witness = row_number().over(frequency_window) > required_words - quorum
    return positions.withColumns(
        {"is_guarded": is_guarded, "is_witness": is_witness, "quorum": quorum}
    )


def _count_corpus_keys(texts: DataFrame, keys: DataFrame, n: int) -> DataFrame:
    """Return the corpus ``count`` of each word or n-gram in ``keys``, plus some false positives."""
    bitmap = broadcast_bitmap(keys, col("key"), BITS_PER_GRAM)
    partial_counts = texts.mapInArrow(
        lambda batches: (
            alignment.count_keys(batch["text"], n, bitmap.value) for batch in batches
        ),
        "key bigint, count bigint",
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _find_seed_hits(seeds: DataFrame, n: int) -> Column:
    """Return the ``key`` and position ``at`` of each seed in a text, plus some false positives."""
    guarded = seeds.filter("witness IS NOT NULL")
    max_distance = guarded.agg(F.max("reach")).first()[0] or 0
    key_bitmap = broadcast_bitmap(seeds, col("key"), BITS_PER_GRAM)
    gram_bitmap = broadcast_bitmap(
        guarded.select("gram").distinct(), col("gram"), BITS_PER_GRAM
    )
    return arrow_udf(
        lambda batch: alignment.find_seed_hits(
            batch, n, key_bitmap.value, gram_bitmap.value, max_distance
        ),
        "array<struct<key:bigint,at:bigint>>",
    )("text")


def _aligned(seeded_texts: DataFrame, aligner: alignment.Aligner) -> DataFrame:
    """Align texts with their candidate items and return the ``leaks`` per ``text_key``, if any."""
    align_udf = arrow_udf(
        lambda batch, candidates: aligner.align(batch, candidates),
        "array<struct<score:double,start:bigint,stop:bigint>>",
    )
    leak = struct("seeded.item_id", "match.score", "match.start", "match.stop")
    sortable_leak = struct((-col("match.score")).alias("order"), leak.alias("leak"))
    return (
        seeded_texts.withColumn("match", align_udf("text", "seeded"))
        .select("text_key", inline(arrays_zip("seeded", "match")))
        .filter("match IS NOT NULL")
        .groupBy("text_key")
        .agg(sort_array(collect_list(sortable_leak))["leak"].alias("leaks"))
    )
