"""Tests for rating, tag and vector similarity, covering hand-computed cases and skew handling."""

import random

import pytest

from shelfrank.functions.vectors import cosine
from shelfrank.sources import tables
from tests import shop
from tests.support import rows, score


def test_dense_cosine_truncates_vectors_to_shorter_length(spark):
    pairs = [
        ([3.0, 4.0, 9.0], [3.0, 4.0]),
        ([0.0, 0.0, 1.0], [1.0, 1.0]),
        (None, [1.0]),
    ]
    vectors_df = spark.createDataFrame(pairs, "u array<double>, v array<double>")
    assert [row[0] for row in vectors_df.select(cosine("u", "v")).collect()] == [
        1.0,
        None,
        None,
    ]


@pytest.fixture(scope="module")
def tagged_catalogue(tmp_path_factory):
    """Write a catalog with a skewed tag distribution.

    All products share one tag, many have a few more, and a third have identical tag sets.
    """
    rng = random.Random(5)
    tag_sets = [
        ["all", *(f"t{int(rng.paretovariate(0.7))}" for _ in range(6))]
        for _ in range(200)
    ]
    tag_sets += [["all", "t1", "t2", "copy"]] * 100
    tag_sets += [["all"], ["all", *(f"t{i}" for i in range(40))]]
    products = [
        (i * 7 % 302, "", "", "", "|".join(tags)) for i, tags in enumerate(tag_sets)
    ]
    return shop.write(tmp_path_factory.mktemp("tagged"), {tables.PRODUCTS: products})


def spy_on_row_counts(monkeypatch, module, func_name):
    """Patch a module's function and return a list that records each call's output row count."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(*args):
        result_df = original_func(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(module, func_name, spy)
    return row_counts
