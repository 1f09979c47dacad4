"""Predictions and recommendations from a latent factor model of user and product vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from shelfrank.defaults import LIKE_THRESHOLD, LIST_SIZE, SEED
from shelfrank.functions.vectors import dot, is_valid_vector
from shelfrank.kernels.tiles import VectorSearch
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ratings import get_distinct_ids
from shelfrank.operators.vector_search import (
    find_approximate_matches,
    find_exact_matches,
)

FEATURES_AS_DOUBLES = "CAST(features AS array<double>) AS features"


def filter_valid_factors(factors: DataFrame) -> DataFrame:
    """Keep the rows whose vector is non-empty and has only finite elements."""
    return factors.filter(is_valid_vector("features"))


def as_vectors(factors: DataFrame, id_column: str) -> DataFrame:
    """Convert a factor table to the ``(id, features)`` schema that vector search expects."""
    return factors.selectExpr(f"bigint({id_column}) AS id", FEATURES_AS_DOUBLES)


def as_recs(match_lists: DataFrame, id_column: str) -> DataFrame:
    """Convert vector search results over products to the nested ``recs`` schema."""
    recs = "CAST(matches AS array<struct<product_id:bigint,score:double>>) AS recs"
    return match_lists.selectExpr(f"id AS {id_column}", recs)


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``(user_id, features)`` and ``(product_id, features)``, valid vectors only.

    A prediction is the unclamped dot product of two vectors, truncated to the shorter length.
    """

    users: DataFrame
    products: DataFrame

    def for_users_in(self, df: DataFrame) -> "FactorModel":
        """Return the model restricted to the users that appear in ``df``."""
        users = self.users.join(get_distinct_ids(df, "user_id"), "user_id", "left_semi")
        return FactorModel(users, self.products)

    def for_products_in(self, df: DataFrame) -> "FactorModel":
        """Return the model restricted to the products that appear in ``df``."""
        products = self.products.join(
            get_distinct_ids(df, "product_id"), "product_id", "left_semi"
        )
        return FactorModel(self.users, products)

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``prediction``. Rows with an unknown id are dropped, or get null if ``keep_unknown``."""
        how = "left" if keep_unknown else "inner"
        users = self.users.selectExpr("user_id", "features AS user_vector")
        products = self.products.selectExpr("product_id", "features AS product_vector")
        joined = skew_join(
            skew_join(pairs, users, "user_id", how), products, "product_id", how
        )
        prediction = dot("user_vector", "product_vector")
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(
        self,
        limit: int = LIST_SIZE,
        floor: float | None = 0.0,
        excluded: DataFrame | None = None,
        rounded: bool = False,
    ) -> DataFrame:
        """Return ``(user_id, recs)`` with each user's top predictions strictly above ``floor``.

        Pairs in ``excluded`` are filtered out before the limit is applied. Users with no
        prediction above ``floor`` are omitted. Ties are broken by the smaller id. With ``rounded``,
        predictions are compared to nine decimal places.
        """
        if excluded is not None:
            excluded = excluded.selectExpr("user_id AS id", "product_id AS match_id")
        search = VectorSearch(limit=limit, floor=floor, rounded=rounded)
        return as_recs(
            find_exact_matches(*self._vectors(), search, excluded), "user_id"
        )

    def recommend_approximately(
        self, limit: int = LIST_SIZE, recall: float = 0.95, seed: int = SEED
    ) -> DataFrame:
        """Approximate :meth:`recommend`, targeting the given ``recall`` of its results."""
        match_lists = find_approximate_matches(
            *self._vectors(), VectorSearch(limit=limit, floor=0.0), recall, seed
        )
        return as_recs(match_lists, "user_id")

    def audiences(
        self, size: int, excluded: DataFrame, floor: float = LIKE_THRESHOLD
    ) -> DataFrame:
        """Return ``(product_id, pos, user_id, score)`` for each product's top users by prediction."""
        users, products = self._vectors()
        excluded = excluded.selectExpr("product_id AS id", "user_id AS match_id")
        search = VectorSearch(limit=size, floor=floor, rounded=True)
        match_lists = find_exact_matches(products, users, search, excluded)
        return match_lists.select("id", posexplode("matches")).selectExpr(
            "id AS product_id", "pos + 1 AS pos", "col.id AS user_id", "col.score"
        )

    def stacked(self, *columns: str) -> DataFrame:
        """Union the user and product tables, selecting ``kind``, ``id`` and the given columns."""
        users = self.users.selectExpr("'user' AS kind", "user_id AS id", *columns)
        return users.union(
            self.products.selectExpr("'product'", "product_id", *columns)
        )

    def discard(self) -> None:
        """Delete the intermediate files of a model that is no longer needed. No-op for saved models."""

    def _vectors(self) -> tuple[DataFrame, DataFrame]:
        return as_vectors(self.users, "user_id"), as_vectors(
            self.products, "product_id"
        )
