"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import near_duplicates, queries
from shelfrank.llm.kernels import chosen_path
from shelfrank.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_words,
    collect_sorted_by_doc_id,
    generate_random_text,
    run_sql_file,
)
from tests.support import assert_same_rows


def brute_force_components(texts):
    """Return each text's shingle count and the minimum ID in its connected component."""
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w}
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def collect_near_duplicates(spark, texts):
    return collect_sorted_by_doc_id(
        find_near_duplicates(documents(spark, texts)), "n_shingles", "component_id"
    )


def generate_near_duplicates(n_texts, max_edits):
    rng = random.Random(n_texts)
    original = generate_random_text(n_texts, 120)
    edits = (rng.sample(range(120), rng.randint(1, max_edits)) for _ in range(n_texts))
    return [replace_words(original, positions) for positions in edits]


def test_threshold_boundaries_short_texts_and_transitive_matches(spark):
    words = generate_random_text(0, 400).split()
    texts = ["A b", "a\tB\n", "b a", "É", "é", "a b", "", " ", None, "x " * 9, "x " * 5]
    texts += [" ".join(words[:n]) for n in (7, 8, 78, 104)]
    texts += [" ".join(words[start : start + 60]) for start in range(330, 110, -7)]
    expected = brute_force_components(texts)
    assert [label for _, label in expected[11:16]] == [11, 11, 13, 14, 15] and expected[
        -1
    ][1] == 15
    assert collect_near_duplicates(spark, texts) == expected


@pytest.mark.parametrize(("chunk_texts", "max_depth"), [(512, 24), (12, 2), (4, 2)])
def test_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, chunk_texts, max_depth
):
    """Small chunks force oversized nodes to branch in Spark and be tiled at the maximum depth."""
    monkeypatch.setattr(
        near_duplicates, "CHUNK_LOAD", chunk_texts * near_duplicates.MIN_LOAD
    )
    monkeypatch.setattr(chosen_path, "MAX_DEPTH", max_depth)
    monkeypatch.setattr(chosen_path, "LEAF_SIZE", 16)
    texts = generate_near_duplicates(130, 8) + [
        f"{generate_random_text(0, 50)} {generate_random_text(i, 5 + i)}"
        for i in range(1, 70)
    ]
    assert collect_near_duplicates(spark, texts) == brute_force_components(texts)


def test_joins_large_cluster_without_tiling_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_LOAD", 20 * near_duplicates.MIN_LOAD)
    original_gathered = near_duplicates._gathered
    tile_sizes = []

    def gathered_spy(tiles, payload):
        gathered = original_gathered(tiles, payload)
        tile_sizes.extend(
            row[0] for row in gathered.selectExpr("size(members)").collect()
        )
        return gathered

    monkeypatch.setattr(near_duplicates, "_gathered", gathered_spy)
    base_text = generate_random_text(0, 100)
    actual = collect_near_duplicates(
        spark, [f"{base_text} page{i}" for i in range(1_500)]
    )
    assert set(actual) == {(97, 0)}
    assert max(tile_sizes) < 80 and sum(tile_sizes) < 30 * 1_500


@pytest.mark.parametrize(("own_words", "most_pairs"), [(1, 600**2), (150, 600**2 / 10)])
def test_tile_branches_only_when_it_reduces_comparisons(
    monkeypatch, own_words, most_pairs
):
    forest = chosen_path.Forest.for_recall(0.999, 0.75, 5, 0)
    original_agreement = chosen_path._agreement
    pair_counts = []

    def agreement_spy(left, right):
        pair_counts.append(len(left) * len(right))
        assert sum(pair_counts) <= most_pairs
        return original_agreement(left, right)

    monkeypatch.setattr(chosen_path, "_agreement", agreement_spy)
    texts = pa.array(
        [
            f"{generate_random_text(-1, 100)} {generate_random_text(i + 2, own_words)}"
            for i in range(600)
        ]
    )
    members = [
        {"id": i, "group": i, "is_inner": False, "load": 1, "tokens": tokens}
        for i, tokens in enumerate(forest.sketch(texts).field("tokens").to_pylist())
    ]
    (matches,) = forest.search(
        [pa.record_batch({"node": [7], "members": [members]})], depth=0
    )
    assert len(matches) == (600 if own_words == 1 else 0)


def test_pairs_at_threshold_collide_at_max_depth_with_target_recall():
    forest = chosen_path.Forest.for_recall(0.9, 0.75, 5, seed=0)
    n_pairs = 300
    full_texts = [generate_random_text(i, 44) for i in range(n_pairs)]
    sketches = forest.sketch(
        pa.array(full_texts + [text.rsplit(" ", 10)[0] for text in full_texts])
    )
    tokens = np.array(
        [list(doc_tokens) for doc_tokens in sketches.field("tokens").to_pylist()],
        np.uint8,
    )
    left, right = np.split(sketches.field("roots").flatten().to_numpy(), 2)
    pairs = np.repeat(np.arange(n_pairs), forest.trees)
    for _ in range(chosen_path.MAX_DEPTH):
        nodes = left[left == right]
        pairs = pairs[left == right]
        children = forest.children(nodes, tokens[pairs])
        left = children.values
        right = forest.children(nodes, tokens[pairs + n_pairs]).values
        pairs = pairs[children.row_numbers()]
    assert len(set(pairs[left == right])) / n_pairs > 0.85


def test_sample_matches_reference_sql(spark, folders):
    expected = run_sql_file(folders["sample"], "near_duplicate_groups")
    assert_same_rows(queries.near_duplicate_groups(spark, folders["sample"]), expected)
