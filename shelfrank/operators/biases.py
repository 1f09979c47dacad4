"""Baseline model that predicts a score as the global mean plus a product bias and a user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, zeroifnull

from shelfrank.functions.numbers import hash_bucket
from shelfrank.operators.joins import ROW_BYTES, skew_join, size_aware_join
from shelfrank.operators.lists import make_piece_counter
from shelfrank.operators.ratings import (
    USER_PRODUCT_KEY,
    build_rating_matrix,
    filter_finite_scores,
    cast_ids_to_long,
)
from shelfrank.session import materialize


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean``, plus the ``bias`` and ``n_ratings`` of each user and product."""

    mean: float
    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add a prediction to every row. Unknown ids get a bias of zero."""
        users = self.users.selectExpr("user_id", "bias AS generosity")
        products = self.products.selectExpr("product_id", "bias AS quality")
        joined = skew_join(
            skew_join(pairs, users, "user_id", "left"), products, "product_id", "left"
        )
        prediction = zeroifnull("generosity") + zeroifnull("quality") + self.mean
        return joined.select(*pairs.columns, prediction.alias(output_column))

    def adjusted_scores(self) -> DataFrame:
        """Return ``(kind, id, n_ratings, adjusted_score)``, scoring each id as mean plus bias."""
        columns = ["n_ratings", (col("bias") + self.mean).alias("adjusted_score")]
        users = self.users.select(
            lit("user").alias("kind"), expr("user_id AS id"), *columns
        )
        return users.union(self.products.select(lit("product"), "product_id", *columns))


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> BiasModel:
    """Fit biases to the finite scores, alternating between product and user updates.

    Each bias is ``sum(residuals) / (n_ratings + damping)``. Ratings are grouped by user once, so
    that each iteration joins and shuffles one row per user rather than one per rating.
    """
    valid_ratings = filter_finite_scores(ratings).select(*USER_PRODUCT_KEY, "score")
    salt = hash_bucket(col("pieces"), "product_id").alias("piece")
    salted = cast_ids_to_long(
        make_piece_counter(valid_ratings, "user_id")(valid_ratings)
    ).select(*valid_ratings.columns, salt)
    ratings_by_user = materialize(
        build_rating_matrix(salted.repartition("user_id", "piece"), "piece")
        .groupBy("user_id", "piece")
        .agg(expr("sort_array(collect_list((n, score, product_id))) AS rated"))
        .select("user_id", "rated.product_id", "rated.n", "rated.score")
    )
    exploded_ratings = inline(arrays_zip("product_id", "n", "score"))
    pairs = ratings_by_user.select("user_id", exploded_ratings)
    summary = pairs.selectExpr(
        "coalesce(sum(n * score) / sum(n), 0) AS mean",
        "approx_count_distinct(user_id) AS user_id",
        "approx_count_distinct(product_id) AS product_id",
    ).first()
    residual = col("n") * (col("score") - summary.mean - col("bias"))
    bias = F.sum(residual) / (F.sum("n") + damping)
    bias_aggs = F.sum("n").alias("n_ratings"), bias.alias("bias")

    def with_bias(df: DataFrame, key: str, biases: DataFrame | None) -> DataFrame:
        if biases is None:
            return df.withColumn("bias", lit(0.0))
        return size_aware_join(
            df, biases.select(key, "bias"), key, summary[key] * ROW_BYTES
        )

    users = products = None
    for _ in range(iterations):
        with_user_bias = with_bias(ratings_by_user, "user_id", users).select(
            "bias", exploded_ratings
        )
        products = with_user_bias.groupBy("product_id").agg(*bias_aggs)
        with_product_bias = with_bias(pairs, "product_id", products)
        users = materialize(with_product_bias.groupBy("user_id").agg(*bias_aggs))
    return BiasModel(summary.mean, users, products)
