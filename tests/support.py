"""Helpers for comparing Spark results with DuckDB and brute-force reference results."""

import glob
import os
from contextlib import suppress

import duckdb
import numpy as np
import pyarrow as pa

from tests.shop import INPUT_TABLES


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet input tables in a directory."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table.name}.parquet"
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df, expected):
    """Assert that a DataFrame and an Arrow table have the same columns and rows, in any row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_cols).to_pylist() == expected.select(exact_cols).to_pylist()
    )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def rows(df):
    """Collect a DataFrame as a list of tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def load_valid_vectors(data_dir, table, width=None):
    """Load non-empty, finite factor vectors by ID, truncated or zero-padded to ``width`` if set."""
    factors = run_sql(data_dir, f"FROM {table}")
    vectors = {
        key: np.array(values, float)
        for key, values in zip(factors[0].to_pylist(), factors[1].to_pylist())
        if values and np.isfinite(np.array(values, float)).all()
    }
    if width is None:
        return vectors
    return {key: np.pad(vector, (0, width))[:width] for key, vector in vectors.items()}


def load_scored_rows(data_dir, table):
    """Return ``(user_id, product_id, score)`` for each row of a table that has a finite score."""
    result = run_sql(
        data_dir,
        f"SELECT user_id, product_id, score FROM {table} WHERE isfinite(score)",
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def score(left, right, cosine=False):
    """Return the dot product or cosine similarity, or None if it is undefined.

    Both vectors are truncated to the shorter length.
    """
    left, right = np.array(left[: len(right)]), np.array(right[: len(left)])
    scale = np.linalg.norm(left) * np.linalg.norm(right) if cosine else 1.0
    return float(left @ right / scale) if scale else None


def solve_reference_ridge(ratings, fixed_factors, reg_param):
    """Solve the ridge normal equations for each entity in ``(entity_id, other_id, score)`` rows."""
    observations_by_id = {}
    for entity_id, other_id, rating in ratings:
        observations_by_id.setdefault(entity_id, []).append(
            (fixed_factors[other_id], rating)
        )
    solutions = {}
    for entity_id, observations in observations_by_id.items():
        design, target = map(np.array, zip(*observations))
        penalty = reg_param * len(observations) * np.eye(design.shape[1])
        solutions[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ target
        )
    return solutions


def get_file_sizes(directories, pattern):
    """Return the sizes of matching files by path, skipping any that Spark deletes mid-listing."""
    sizes = {}
    for directory in directories:
        for path in glob.glob(f"{directory}/**/{pattern}", recursive=True):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes
