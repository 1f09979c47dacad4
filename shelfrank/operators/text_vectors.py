"""Predict vectors for cold-start products from their catalog text.

Each category, tag and word in a product name is a term. A term predicts the mean vector of the
other products that contain it, and a product's prediction is a weighted average over its terms that
strongly favors low-variance ones. The model has one row per term, so there is no vocabulary limit.
Subtracting a product's own vector from the term sums gives leave-one-out predictions, which
prevents target leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    lower,
    split,
)

from shelfrank.functions.vectors import resize, zeros
from shelfrank.operators import catalog
from shelfrank.operators.joins import skew_join
from shelfrank.session import materialize

# A term's weight is its inverse expected error to this power. Higher values favor low variance.
SIMILARITY_EXPONENT = 8
# Assigned to every product, so that predictions fall back to the global mean.
BIAS_TERM = "any"
# Split words on any character that is not a letter, combining mark or digit.
WORD_DELIMITER_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def predict_vectors(
    products: DataFrame, known_vectors: DataFrame, width: int
) -> DataFrame:
    """Return ``(product_id, is_cold, features)`` for each catalog product.

    ``known_vectors`` contains the valid vectors. Products missing from it are marked ``is_cold``.
    """
    dims = range(width)
    own_vectors = known_vectors.select(
        "product_id", resize("features", width).alias("own")
    )
    product_terms = materialize(
        skew_join(_extract_terms(products), own_vectors, "product_id", "left")
    )
    squared_norm_sql = " + ".join(f"own[{d}] * own[{d}]" for d in dims)
    term_sums = materialize(
        product_terms.groupBy("term").agg(
            expr("count(own) AS n"),
            expr(f"sum({squared_norm_sql}) AS squares"),
            expr(f"array({', '.join(f'sum(own[{d}])' for d in dims)}) AS sums"),
        )
    )

    def compute_leave_one_out_stats(df: DataFrame) -> DataFrame:
        """Compute each term's ``n``, ``mean`` and ``scatter``, excluding the row's own product."""
        mean_sql = ", ".join(f"(sums[{d}] - coalesce(own[{d}], 0)) / n" for d in dims)
        squared_mean_sql = " + ".join(f"mean[{d}] * mean[{d}]" for d in dims)
        scatter_sql = f"greatest(squares - coalesce({squared_norm_sql}, 0) - n * ({squared_mean_sql}), 0)"
        return (
            skew_join(df, term_sums, "term")
            .withColumn("n", expr("n - int(own IS NOT NULL)"))
            .filter("n > 0")
            .withColumn("mean", expr(f"array({mean_sql})"))
            .selectExpr("product_id", "n", "mean", f"{scatter_sql} AS scatter")
        )

    bias_rows = product_terms.filter(col("term") == BIAS_TERM)
    global_variance = compute_leave_one_out_stats(bias_rows).selectExpr(
        "product_id", "scatter / n AS variance"
    )
    # Smooth each term's variance with one pseudo-observation at the global variance. The
    # additional 1 / n accounts for the uncertainty in the term's mean.
    error_sql = "(1 + coalesce(try_divide(scatter, variance), 0)) / n * (1 + 1 / n)"
    weighted_mean_sql = ", ".join(
        f"try_divide(sum(weight * mean[{d}]), sum(weight))" for d in dims
    )
    predictions = (
        skew_join(
            compute_leave_one_out_stats(product_terms), global_variance, "product_id"
        )
        .withColumn(
            "weight", expr(f"pow(least({error_sql}, 2), -{SIMILARITY_EXPONENT})")
        )
        .groupBy("product_id")
        .agg(expr(f"array({weighted_mean_sql}) AS features"))
    )
    return bias_rows.join(predictions, "product_id", "left").select(
        "product_id",
        isnull("own").alias("is_cold"),
        coalesce("features", zeros(width)).alias("features"),
    )


def _extract_terms(products: DataFrame) -> DataFrame:
    words = products.select(
        "product_id", explode(split(lower("name"), WORD_DELIMITER_PATTERN))
    )
    return (
        products.select("product_id", lit(BIAS_TERM).alias("term"))
        .union(words.filter("col != ''").selectExpr("product_id", "'word ' || col"))
        .distinct()
        .union(
            catalog.categories(products).selectExpr(
                "product_id", "'category ' || category"
            )
        )
        .union(catalog.tags(products).selectExpr("product_id", "'tag ' || tag"))
    )
