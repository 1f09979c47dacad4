"""Test mixing targets against reference water-filling, and sampled word counts against targets."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from shelfrank.llm import queries
from shelfrank.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from tests.llm.corpus import load_sample_rows, table
from tests.support import rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_fill(sizes, weights, budget, max_epochs):
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s)
    }
    while active_sources:
        level = (budget - sum(targets.values())) / sum(
            weights[s] for s in active_sources
        )
        capped = {
            s for s in active_sources if level * weights[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | {s: level * weights[s] for s in active_sources}
        targets |= {s: max_epochs * sizes[s] for s in capped}
        active_sources -= capped
    return targets


def assert_matches_targets(mixed_rows, weights, budget, max_epochs):
    by_source = defaultdict(list)
    for row in mixed_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = reference_water_fill(
        sizes, weights, budget * sum(sizes.values()), max_epochs
    )
    for source, group in by_source.items():
        ((source_size, target),) = {(row.source_size, row.target) for row in group}
        assert (source_size, target) == pytest.approx((sizes[source], targets[source]))
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        repeats = [row.repeats for row in group]
        assert max(repeats) <= min(max_epochs, min(repeats) + 1)


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        "CASE WHEN id < 5000 THEN 'big' WHEN id < 5950 THEN string(id div 200 - 25) END"
    )
    length = "if(id BETWEEN 5600 AND 5799, 0, id * id % 97)"
    return spark.range(6_000).selectExpr(
        "id AS doc_id", f"{source} AS source", f"{length} AS n"
    )


@pytest.mark.parametrize("budget", [0.0, 0.1, 0.6, 1.5, 9.0])
def test_redistributes_excess_until_no_source_exceeds_max_epochs(
    spark, docs, concurrently, budget
):
    weights = {
        "big": 1.0,
        "0": 30.0,
        "1": 0.9,
        "2": 0.0,
        "3": 5.0,
        None: 0.3,
        "absent": 9.0,
    }

    def check(budget):
        weights_df = table(spark, list(weights.items()), WEIGHTS_SCHEMA)
        mixed = mix_sources(docs, weights_df, col("n"), budget, max_epochs=3)
        assert_matches_targets(mixed.collect(), weights, budget, 3)

    concurrently(check)


def test_mix_is_deterministic_per_seed_and_expands_to_repeated_rows(spark, docs):
    weights_df = table(spark, [("big", 1.0)], WEIGHTS_SCHEMA)
    mixed = mix_sources(docs, weights_df, col("n"))
    assert rows(mix_sources(docs.repartition(3), weights_df, col("n"))) == rows(mixed)
    assert rows(mix_sources(docs, weights_df, col("n"), seed=1)) != rows(mixed)
    expected = [
        (row.doc_id, epoch) for row in mixed.collect() for epoch in range(row.repeats)
    ]
    assert rows(repeat_rows(mixed).select("doc_id", "epoch")) == sorted(expected)


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
def test_source_with_one_duplicated_id_meets_its_target(spark, concurrently, doc_id):
    weights = {"copies": 1.0, "others": 2.0}

    def check(doc_id):
        docs_df = spark.range(900).selectExpr(
            f"if(id < 300, {doc_id}, id) AS doc_id",
            "if(id < 300, 'copies', 'others') AS source",
            "id % 4 AS edition",
        )
        weights_df = table(spark, list(weights.items()), WEIGHTS_SCHEMA)
        mixed = mix_sources(docs_df, weights_df, lit(10), 1.4).collect()
        assert len(mixed) == 900
        assert_matches_targets(mixed, weights, 1.4, 4)
        repartitioned = mix_sources(
            docs_df.repartition(3), weights_df, lit(10), 1.4
        ).collect()
        assert Counter(repartitioned) == Counter(mixed)

    concurrently(check)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "😀", None]
    sources_df = table(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(assign_cyclic_weights(sources_df, [3, 1, 2]).collect()) == dict(
        zip(sources, [3, 1, 2] * 2)
    )


def test_mixes_sample_by_word_count(spark, folders):
    sample = load_sample_rows(folders["sample"], "documents")
    mixed = queries.mixed_sources(spark, folders["sample"]).collect()
    sizes = Counter(
        (row["doc_id"], len(row["text"].encode().split())) for row in sample
    )
    assert Counter(row[:2] for row in mixed) == sizes
    weights = dict(zip(sorted({row["source"] for row in sample}), cycle([3, 1, 2])))
    assert_matches_targets(mixed, weights, 1.5, 2)
