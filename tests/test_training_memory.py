"""Memory usage tests for the ridge block solver, using synthetic ratings."""

import numpy as np
import pyarrow as pa

from shelfrank.kernels import arrays
from shelfrank.kernels.ridge import RidgeConfig, by_owner


def test_solve_block_does_not_duplicate_vectors_in_memory(monkeypatch):
    rng = np.random.default_rng(0)
    ids = np.arange(40_000)
    rating_cols = {
        "id": ids % 400,
        "partner": ids,
        "is_split": ids % 400 == 0,
        "score": ids % 7 / 2,
    }
    constant_cols = dict.fromkeys(["n", "block", "partner_block"], np.ones_like(ids))
    grouped_ratings = by_owner(pa.table(rating_cols | constant_cols))
    vectors = rng.normal(size=(len(ids), 20))
    fixed_factors = pa.table(
        {"id": rng.permutation(ids), "features": arrays.from_matrix(vectors)}
    )
    chunked_factors = pa.Table.from_batches(fixed_factors.to_batches(3_000))
    expected = RidgeConfig(20, 0.1).solve_block(grouped_ratings, fixed_factors)
    original_fit = RidgeConfig._fit
    allocated_bytes = []

    def spy_fit(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        return original_fit(*args)

    monkeypatch.setattr(RidgeConfig, "_fit", spy_fit)
    monkeypatch.setattr(arrays, "COPIED_ELEMENTS", 100_000, raising=False)
    bytes_before = pa.total_allocated_bytes()
    assert (
        RidgeConfig(20, 0.1).solve_block(grouped_ratings, chunked_factors) == expected
    )
    assert max(allocated_bytes) - bytes_before < vectors.nbytes / 2
