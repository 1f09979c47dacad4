"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
Each query returns one row per input row, with sizes and checksums in place of long texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from shelfrank.llm import web_pages
from shelfrank.llm.boilerplate import drop_site_boilerplate
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.expressions import words
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.mixing import assign_cyclic_weights, mix_sources
from shelfrank.llm.near_duplicates import find_near_duplicates
from shelfrank.llm.quality_model import fit_quality_model
from shelfrank.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from shelfrank.llm.repeated_spans import remove_repeated_spans
from shelfrank.llm.rows import null_to_empty
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.token_counts import count_tokens

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
FOLDS = 5
MIN_QUALITY = 0.3
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mix(docs: DataFrame) -> DataFrame:
    """Mix sources by word count, with cyclic weights 3, 1, 2, a 150% budget and up to two epochs."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, size(words(null_to_empty())), MIX_BUDGET, MAX_EPOCHS
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text and remove the lines repeated across its site."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        web_pages.extract_host(col("url")).alias("host"),
        web_pages.extract_visible_text(col("html")).alias("text"),
    )
    return drop_site_boilerplate(pages).drop("text")


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards, balanced by row count and stratified by source."""
    return assign_shards(read_table(spark, sf_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (octet_length(null_to_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(null_to_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and group thresholds."""
    evaluated = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    outliers = array_join("outliers", ",").alias("outliers")
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", outliers)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    model = fit_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label"), ["n_chars"]
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    n_bytes = octet_length(null_to_empty()).cast("bigint")
    return remove_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and best-aligned item."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).score, 0) AS score",
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    mixed = training_mix(read_table(spark, sf_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_table(spark, sf_dir, "documents"), path).select(
        "doc_id",
        octet_length(null_to_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
    )
