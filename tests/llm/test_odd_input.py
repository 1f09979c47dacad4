"""Test all operators and stages on nulls, edge-case text, duplicates, name clashes and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from shelfrank.llm.boilerplate import drop_site_boilerplate
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.near_duplicates import find_near_duplicates
from shelfrank.llm.quality_model import fit_quality_model
from shelfrank.llm.quality_rules import apply_quality_rules
from shelfrank.llm.queries import training_mix
from shelfrank.llm.repeated_spans import remove_repeated_spans
from shelfrank.llm.sharding import assign_shards
from shelfrank.llm.token_counts import count_tokens
from tests.llm.corpus import generate_random_text, table, get_tokenizer_path

TWICE = generate_random_text(1, 60)
LONG = generate_random_text(2, 40_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \n\t ", None, "web"),
    (4, TWICE, "en", None),
    (4, TWICE, "en", None),
    (4, generate_random_text(3, 60), "en", "web"),
    (None, generate_random_text(4, 60), None, None),
    (None, None, None, None),
    (2**62, LONG, "en", "web"),
]
# Names that collide with internal or output columns (case-insensitively), or that need quoting.
INTERNAL_COLUMN_NAMES = [
    "carried",
    "text_key",
    "key",
    "id",
    "pos",
    "draw",
    "count",
    "words",
    "a.b",
    "c d",
]
OUTPUT_COLUMN_NAMES = [
    "KEPT",
    "score",
    "shard",
    "size",
    "n_words",
    "n_tokens",
    "spans",
    "leaks",
    "n_lines",
]
EMPTY_KEPT_BYTES = {"kept_bytes": b""}


def classify(docs):
    labels = docs.selectExpr("doc_id", "if(doc_id = 3, NULL, doc_id % 2) AS label")
    return fit_quality_model(docs, labels, ["lang", "doc_id"], steps=5).score(docs)


def decontaminate(docs):
    items = docs.filter("doc_id < 5 OR doc_id IS NULL").selectExpr(
        "doc_id AS item_id", "text"
    )
    return find_contamination(docs, items)


# Each entry: (operator, expected values for null or empty text, expected values for the duplicate row).
OPERATORS = {
    "boilerplate": (drop_site_boilerplate, {"clean_text": ""}, {"clean_text": TWICE}),
    "sharding": (lambda docs: assign_shards(docs, 40), {"slot": 0}, {"slot": 0}),
    "quality_rules": (
        apply_quality_rules,
        {"n_words": 0, "kept": False},
        {"kept": True},
    ),
    "quality_model": (classify, {"score": pytest.approx(0.5, abs=0.5)}, {}),
    "repeated_spans": (
        remove_repeated_spans,
        {"spans": []} | EMPTY_KEPT_BYTES,
        EMPTY_KEPT_BYTES,
    ),
    "licenses": (
        scan_licenses,
        {"labels": [], "first_word": None, "score": 0},
        {"n_words": 60},
    ),
    "near_duplicates": (
        find_near_duplicates,
        {"n_shingles": 0, "kept": True},
        {"kept": True},
    ),
    "decontamination": (decontaminate, {"contaminated": False}, {"contaminated": True}),
    "mixing": (
        training_mix,
        {"size": 0, "taken": 0},
        {"source_size": 180, "taken": 120},
    ),
    "token_counts": (
        lambda docs: count_tokens(docs, get_tokenizer_path()),
        {"n_tokens": 0},
        {},
    ),
}
# Expected output row count per doc_id for each stage.
EXPECTED_ID_COUNTS_BY_STAGE = {
    "quality_rules": {4: 3, None: 1, 2**62: 1},
    "near_dedup": {1: 1, 2: 1, 3: 1, 4: 2, None: 2, 2**62: 1},
    "decontamination": Counter(row[0] for row in EDGE_CASE_ROWS),
    "sharding": Counter(row[0] for row in EDGE_CASE_ROWS),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = (
        lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    docs = table(spark, EDGE_CASE_ROWS)
    return docs.select("*", col("source").alias("host"), *extra_columns)


@pytest.fixture(scope="module")
def no_docs(spark, odd_docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_columns(
    odd_docs, no_docs, concurrently, name
):
    def check(name):
        operator, expected_empty, expected_duplicate = OPERATORS[name]
        result = operator(odd_docs)
        actual = result.collect()
        assert Counter(row[:4] for row in actual) == Counter(EDGE_CASE_ROWS)
        assert len({column.lower() for column in result.columns}) == len(result.columns)
        for row in actual:
            assert [
                row[column] for column in INTERNAL_COLUMN_NAMES
            ] == INTERNAL_COLUMN_NAMES
            expected = expected_empty if row.doc_id in (1, 2) else expected_duplicate
            if row.doc_id in (1, 2) or row.text == TWICE:
                assert {column: row[column] for column in expected} == expected

        empty_result = operator(no_docs)
        assert empty_result.dtypes == result.dtypes and not empty_result.collect()

    concurrently(check)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, folders, odd_docs, no_docs, concurrently, name
):
    def check(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        actual = stage(spark, odd_docs, folders["tiny"]).collect()
        id_counts = Counter(row.doc_id for row in actual)
        assert (
            id_counts[4] >= 5
            if name == "mixing"
            else id_counts == EXPECTED_ID_COUNTS_BY_STAGE[name]
        )
        assert name == "sharding" or set(actual) <= set(odd_docs.collect())
        assert not stage(spark, no_docs, folders["tiny"]).collect()

    concurrently(check)
