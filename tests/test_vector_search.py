"""Test vector search against brute force, using tiles small enough to cover every code path."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.kernels.arrays import from_matrix
from shelfrank.kernels.tiles import VectorSearch
from shelfrank.operators import tiling, vector_search
from shelfrank.operators.vector_search import CellIndex, Counted
from tests.support import score, load_valid_vectors

# Round scores so that brute force, which sums in a different order, finds the same ties.
DOT_SEARCH = VectorSearch(rounded=True)
COSINE_SEARCH = VectorSearch(cosine=True, rounded=True, skip_own_id=True)
SEARCHES = {
    "top-dot": replace(DOT_SEARCH, limit=5, floor=0.0),
    "top-dot-any-sign": replace(DOT_SEARCH, limit=5, rounded=False),
    "top-cosine": replace(COSINE_SEARCH, limit=5),
    "top-cosine-or-null": replace(COSINE_SEARCH, limit=5, keep_undefined=True),
    "cosine-above": replace(COSINE_SEARCH, floor=0.83),
    "every-cosine": replace(COSINE_SEARCH, keep_undefined=True),
}


def clustered(count, seed):
    """Generate tightly clustered vectors, quantized so that floating-point sums are exact."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(6, 6))
    points = centroids[rng.integers(6, size=count)] + rng.normal(size=(count, 6)) / 5
    return dict(enumerate((np.round(points * 64) / 64).tolist()))


def add_edge_case_vectors(vectors):
    edge_cases = [
        [0.0] * 6,
        [1.0, -2.0],
        [0.0, 0.0, 0.0, 1.0, 1.0, 2.0],
        [0.5] * 6 + [9.0],
        [-3.0],
    ]
    return vectors | {
        2**40 + i: vector for i, vector in enumerate(edge_cases + [vectors[0]] * 70)
    }


def table(spark, vectors):
    return spark.createDataFrame(
        list(vectors.items()), "id bigint, features array<double>"
    )


def brute_force_matches(queries, targets, search, excluded=frozenset()):
    matches_by_query = {}
    for query_id, query_vector in queries.items():
        candidates = []
        for target_id, target_vector in targets.items():
            similarity = score(query_vector, target_vector, search.cosine)
            if (query_id, target_id) in excluded or (
                search.skip_own_id and query_id == target_id
            ):
                continue
            if similarity is None and search.keep_undefined:
                candidates.append((np.inf, target_id, None))
            elif similarity is not None and (
                search.floor is None or similarity > search.floor
            ):
                candidates.append(
                    (-round(similarity, 9), target_id, pytest.approx(similarity))
                )
        if candidates:
            matches_by_query[query_id] = [
                entry[1:] for entry in sorted(candidates)[: search.limit]
            ]
    return matches_by_query


def matches_to_dict(matches):
    return {
        row["id"]: [tuple(m.values()) for m in row["matches"]]
        for row in matches.to_pylist()
    }


@pytest.fixture(scope="module")
def small_tiles():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiling, "SLICE_ROWS", 130)
        patch.setattr(tiling, "BLOCK_ROWS", 60)
        yield


@pytest.mark.parametrize("name", SEARCHES)
@pytest.mark.parametrize("excluding", [False, True])
def test_exact_search_equals_brute_force(
    spark, small_tiles, concurrently, name, excluding
):
    queries = add_edge_case_vectors(clustered(60, 1))
    targets = add_edge_case_vectors(clustered(400, 2))

    def check(name, excluding):
        excluded_pairs = {
            (q, t) for q in range(60) for t in targets if excluding and (q * t) % 3 == 0
        }
        excluded_df = spark.createDataFrame(
            list(excluded_pairs) * 2, "id bigint, match_id bigint"
        )
        input_dfs = table(spark, queries), table(spark, targets)
        matches_df = vector_search.find_exact_matches(
            *input_dfs, SEARCHES[name], excluded_df if excluding else None
        )
        assert matches_to_dict(matches_df.toArrow()) == brute_force_matches(
            queries, targets, SEARCHES[name], excluded_pairs
        )

    concurrently(check)


def test_empty_queries_with_many_targets_return_no_matches(spark, small_tiles):
    targets_df = table(spark, clustered(400, 2))
    assert vector_search.find_exact_matches(
        targets_df.limit(0), targets_df, SEARCHES["top-cosine"]
    ).isEmpty()


@pytest.mark.parametrize(
    ("owners", "search"), [("user", DOT_SEARCH), ("product", COSINE_SEARCH)]
)
def test_index_scores_small_fraction_of_sample_pairs(spark, folders, owners, search):
    def load_factors(entity_type):
        vectors = list(
            load_valid_vectors(folders["large"], f"{entity_type}_factors").items()
        )[:2_000]
        return Counted.of(
            table(spark, {key: vector.tolist() for key, vector in vectors})
        )

    queries = load_factors(owners)
    targets = load_factors("product")
    index = CellIndex.build(queries, targets, replace(search, limit=20), seed=1)
    assert sum(index.sizes.values()) == targets.n
    probes_df = index.to_most_promising(
        queries.vectors, index.probes_for_recall(queries, 0.95)
    )
    n_scored_pairs = sum(
        index.sizes.get(cell, 0) for row in probes_df.collect() for cell in row.cells
    )
    assert n_scored_pairs < 0.35 * queries.n * targets.n


@pytest.mark.parametrize("slice_rows", [400, 4_000])
def test_approximate_search_meets_recall_target_with_exact_scores(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(tiling, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(4)
    queries, targets = (
        dict(enumerate(rng.normal(size=(n, 5)).tolist())) for n in (80, 1_500)
    )
    search = SEARCHES["top-dot"]
    input_dfs = table(spark, queries), table(spark, targets)
    actual = matches_to_dict(
        vector_search.find_approximate_matches(*input_dfs, search).toArrow()
    )
    expected = brute_force_matches(queries, targets, search)
    hits = sum(
        entry in actual[query_id]
        for query_id in expected
        for entry in expected[query_id]
    )
    assert 0.9 * 400 <= hits <= 400


small_vectors = st.dictionaries(
    st.integers(-3, 12),
    st.lists(st.integers(-2, 2).map(float), min_size=1, max_size=4),
    min_size=1,
)


@settings(deadline=None, max_examples=300, database=None)
@given(small_vectors, small_vectors, st.sampled_from(list(SEARCHES.values())))
def test_single_tile_equals_brute_force_with_ties_and_ragged_lengths(
    queries, targets, search
):
    query_table, target_table = (
        pa.table(
            {"id": list(v), "features": list(v.values()), "cell": [k % 3 for k in v]}
        )
        for v in (queries, targets)
    )
    assert matches_to_dict(
        search.match_tile(query_table, target_table)
    ) == brute_force_matches(queries, targets, search)


@pytest.mark.parametrize(("rounded", "winner"), [(False, 2), (True, 1)])
def test_scores_equal_to_nine_decimals_tie_only_when_rounded(rounded, winner):
    query_table = pa.table({"id": [0], "features": [[1.0]]})
    target_table = pa.table(
        {"id": [1, 2], "features": [[0.5], [0.5 + 1e-11]], "cell": [0, 0]}
    )
    matches = VectorSearch(limit=1, rounded=rounded).match_tile(
        query_table, target_table
    )
    assert matches_to_dict(matches)[0][0][0] == winner


def test_peak_memory_for_tied_scores_does_not_scale_with_target_count(monkeypatch):
    monkeypatch.setattr("shelfrank.kernels.tiles.STRIPE_TARGETS", 32)

    def make_identical_vectors(count):
        features = from_matrix(np.ones((count, 2)))
        return pa.table(
            {"id": np.arange(count), "features": features, "cell": [0] * count}
        )

    def measure_peak_bytes(n_targets):
        tracemalloc.start()
        matches = VectorSearch(limit=20).match_tile(
            make_identical_vectors(500), make_identical_vectors(n_targets)
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert matches_to_dict(matches)[499] == [
            (target_id, 2.0) for target_id in range(20)
        ]
        return peak

    assert measure_peak_bytes(3_200) < 2 * measure_peak_bytes(320)


@pytest.mark.parametrize("name", SEARCHES)
def test_query_batching_does_not_change_matches(monkeypatch, name):
    monkeypatch.setattr("shelfrank.kernels.tiles.BAND_MATCHES", 35)
    monkeypatch.setattr("shelfrank.kernels.tiles.BAND_PAIRS", 1_000)
    monkeypatch.setattr("shelfrank.kernels.tiles.STRIPE_TARGETS", 16)
    queries = add_edge_case_vectors(clustered(20, 1))
    targets = add_edge_case_vectors(clustered(100, 2))
    query_table, target_table = (
        pa.table(
            {"id": list(v), "features": list(v.values()), "cell": [k % 3 for k in v]}
        )
        for v in (queries, targets)
    )
    matches = SEARCHES[name].match_tile(query_table, target_table)
    assert matches_to_dict(matches) == brute_force_matches(
        queries, targets, SEARCHES[name]
    )
