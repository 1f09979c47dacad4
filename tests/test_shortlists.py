"""Tests for candidate pruning in top-k search over many targets, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels.shortlists import CandidateIndex
from shelfrank.kernels.tiles import Scorer, VectorSearch
from tests.test_vector_search import (
    SEARCHES,
    matches_to_dict,
    brute_force_matches,
    clustered,
    add_edge_case_vectors,
)


def build_tile_input(vectors):
    cells = [0] * len(vectors)
    return pa.table(
        {"id": list(vectors), "features": list(vectors.values()), "cell": cells}
    )


@pytest.mark.parametrize("cosine", [False, True])
def test_few_pairs_are_scored_in_double_precision(monkeypatch, cosine):
    original_between, block_sizes = Scorer.between, []

    def spy_between(*args):
        block = original_between(*args)
        block_sizes.append(block.size)
        return block

    monkeypatch.setattr(Scorer, "between", spy_between)
    vectors = np.random.default_rng(0).normal(size=(2_000, 8)).tolist() + [
        [0.0] * 8,
        [1.0, 2.0],
    ]
    tile_input = build_tile_input(dict(enumerate(vectors)))
    assert (
        len(VectorSearch(cosine, limit=20).match_tile(tile_input, tile_input)) > 2_000
    )
    assert sum(block_sizes) < 0.01 * len(tile_input) ** 2


def test_most_pairs_of_clustered_vectors_are_pruned(monkeypatch):
    original_scored = CandidateIndex._scored
    block_sizes = []

    def spy_scored(*args):
        for query_indices, target_indices, block in original_scored(*args):
            block_sizes.append(block.size)
            yield query_indices, target_indices, block

    monkeypatch.setattr(CandidateIndex, "_scored", spy_scored)
    queries = clustered(30, 1)
    targets = clustered(3_000, 2)
    search = SEARCHES["top-dot"]
    actual = search.match_tile(build_tile_input(queries), build_tile_input(targets))
    assert matches_to_dict(actual) == brute_force_matches(queries, targets, search)
    assert 0 < sum(block_sizes) < 0.5 * 30 * 3_000


@pytest.mark.parametrize(
    "name", [name for name, search in SEARCHES.items() if search.limit]
)
@pytest.mark.parametrize("width", [6, 7])
def test_pruning_matches_brute_force_with_edge_cases_and_exclusions(
    monkeypatch, name, width
):
    monkeypatch.setattr("shelfrank.kernels.shortlists.RING_TARGETS", 4)
    monkeypatch.setattr("shelfrank.kernels.arrays.WORKING_ELEMENTS", 512)
    monkeypatch.setattr("shelfrank.kernels.tiles.BAND_MATCHES", 200)
    queries = {
        key: vector[:width]
        for key, vector in add_edge_case_vectors(clustered(30, 1)).items()
    }
    targets = add_edge_case_vectors(clustered(300, 2))
    exclusions = {
        q: [t for t in targets if (q * t) % 3 == 0 and t != q + 1] for q in queries
    }
    query_table = build_tile_input(queries).append_column(
        "excluded", pa.array(exclusions.values())
    )
    excluded_pairs = {(q, t) for q in exclusions for t in exclusions[q]}
    actual = SEARCHES[name].match_tile(query_table, build_tile_input(targets))
    assert matches_to_dict(actual) == brute_force_matches(
        queries, targets, SEARCHES[name], excluded_pairs
    )


@pytest.mark.parametrize("scale", [1e-140, 1e-45, 1.0, 1e45, 1e140])
@pytest.mark.parametrize("spread", [1e-9, 1e-5, 1.0])
def test_score_order_is_preserved_beyond_single_precision(scale, spread):
    rng = np.random.default_rng(1)
    queries = scale * rng.normal(size=(40, 4))
    near_duplicates = np.tile(rng.normal(size=(100, 4)), (9, 1)) + spread * rng.normal(
        size=(900, 4)
    )
    targets = scale * near_duplicates
    tile_inputs = (
        build_tile_input(dict(enumerate(matrix.tolist())))
        for matrix in (queries, targets)
    )
    actual = matches_to_dict(VectorSearch(limit=5).match_tile(*tile_inputs))
    expected = np.argsort(-queries @ targets.T)[:, :5].tolist()
    assert [[target for target, _ in actual[query]] for query in range(40)] == expected
