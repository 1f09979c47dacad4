"""Test the factorisation machine against its definition and check its held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import queries
from shelfrank.llm.kernels import factorisation, features
from shelfrank.llm.quality_model import fit_quality_model
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    generate_random_text,
    load_sample_rows,
    table,
)


def test_sum_of_squares_identity_matches_pairwise_sum():
    texts = pa.array(["", "One TWO two 3!\nOne", generate_random_text(0, 30)])
    (rows,) = features.extract_feature_blocks(texts, pa.array([[], [-5], [7, 9]]))
    model = factorisation.fit(rows, np.array([0.0, 1.0, 1.0]), rank=3, steps=0, seed=0)
    model.weights[:] = np.random.default_rng(0).normal(0, 0.15, model.weights.shape)
    for row_idx, score in enumerate(model.scores(rows)):
        row = rows.take(np.array([row_idx]))
        terms = (model.weights[:, row.numbers] * model.standardised(row)).T.astype(
            float
        )
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        logit = model.bias + terms[:, 0].sum() + interactions
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        (i, ["sun", "fog"][i % 2], ["en", "de"][i // 2 % 2], None) for i in range(4_000)
    ]
    docs = table(spark, rows)
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 IN (0, 3)) AS label")
    scores = collect_sorted_by_doc_id(
        fit_quality_model(docs, labels, ["lang"]).score(docs), "score"
    )
    assert scores[:4] == pytest.approx([1, 0, 0, 1], abs=0.2)


def test_caps_training_rows_and_scores_one_half_without_labels(spark, monkeypatch):
    docs = documents(spark, map(str, range(30)))
    training_sizes = []
    original_fit = factorisation.fit

    def fit_spy(rows, labels, *args):
        training_sizes.append(len(labels))
        return original_fit(rows, labels, *args)

    monkeypatch.setattr(factorisation, "fit", fit_spy)
    labels = docs.selectExpr("doc_id", "1 AS label")
    fit_quality_model(
        docs.union(docs), labels.union(labels), max_training_rows=7, steps=1
    )
    assert set(
        collect_sorted_by_doc_id(
            fit_quality_model(docs, labels.limit(0)).score(docs), "score"
        )
    ) == {0.5}
    assert training_sizes == [7, 0]


def test_predicts_held_out_labels_without_leakage(spark, folders, tmp_path):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, folders["sample"]).collect()
    }
    labels = load_sample_rows(folders["sample"], "labels")
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    assert all(scored[row["doc_id"]].held_out for row in held_out)
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.95
    )

    for row in held_out:
        row["quality"] ^= 1
    masked_docs = [
        row | {"lang": "", "source": ""}
        for row in load_sample_rows(folders["sample"], "documents")
    ]
    for name, records in {"labels": labels, "documents": masked_docs[::-1]}.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    rerun_scores = collect_sorted_by_doc_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    )
    assert rerun_scores == pytest.approx(
        [scored[doc_id].score for doc_id in sorted(scored)], abs=1e-9
    )
