"""Tests for recommendations and error metrics, using hand-computed cases and holdout data."""

import math
from collections import Counter

import numpy as np
import pytest
from shelfrank.operators.factor_model import FactorModel
from shelfrank.sources import tables
from tests.support import rows, run_sql, score


@pytest.fixture(scope="module")
def model(spark):
    users = [(1, [4.0, 1.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0])]
    products = zip(
        range(10, 60, 10), [[1.0, 0.0], [0.6, 0.8], [0.0, 1.0], [0.8, 0.6], [-1.0]]
    )
    return FactorModel(
        spark.createDataFrame(users, "user_id bigint, features array<double>"),
        spark.createDataFrame(products, "product_id bigint, features array<double>"),
    )


def load_user_product_pairs(data_dir, table):
    result = run_sql(data_dir, f"SELECT user_id, product_id FROM {table}")
    return list(zip(result[0].to_pylist(), result[1].to_pylist()))


def recommend_popular_unrated(pairs):
    """Return the 20 most-rated products that each user in ``pairs`` has not rated."""
    counts = Counter(product for _, product in pairs)
    rated_pairs = set(pairs)
    ranked_products = sorted(counts, key=lambda product: (-counts[product], product))
    return {
        user: [p for p in ranked_products if (user, p) not in rated_pairs][:20]
        for user in dict(pairs)
    }


def test_only_positive_predictions_are_recommended(model):
    recommendations = rows(model.recommend().select("user_id", "recs.product_id"))
    assert recommendations == [(1, [10, 40, 20, 30]), (2, [10, 40, 20])]
