"""Rating counts, averages and product rankings.

Ratings are aggregated to one row per product before being joined to other tables, so heavily rated
products cause no skew after the first partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from shelfrank.defaults import MAX_RATING, LIST_SIZE, MIN_RATING
from shelfrank.functions.numbers import finite_or_null, hash_bucket, is_like, rank_key
from shelfrank.functions.times import DAY, year_month
from shelfrank.operators import catalog
from shelfrank.operators.joins import skew_join, spread
from shelfrank.operators.ranking import (
    first_per_group,
    top_n_per_group,
    with_global_row_number,
    with_global_rank,
)
from shelfrank.operators.ratings import (
    USER_PRODUCT_KEY,
    get_distinct_ids,
    get_rated_pairs,
    filter_finite_scores,
)
from shelfrank.session import materialize

# Additive totals used to derive counts and averages. They can be summed across sets of ratings.
TOTAL_COLUMNS = ["rating_count", "n_scores", "score_sum", "likes"]
# The distinct-rater HLL sketch has 2 ** 13 registers, giving a standard error of about 1%.
HLL_LG_CONFIG_K = 13
# Maximum number of (rater, tag) pairs that one product generates in a single task.
RATER_TAGS_PER_SALT = 100_000


def build_total_aggs() -> list[Column]:
    """Build the ``TOTAL_COLUMNS`` aggregates. All rows are counted; only finite scores are summed."""
    return [
        count("*").alias("rating_count"),
        count(finite_or_null("score")).alias("n_scores"),
        F.sum(finite_or_null("score")).alias("score_sum"),
        count_if(is_like("score")).alias("likes"),
    ]


def build_sum_aggs(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def avg_score() -> Column:
    """Compute the mean finite score from the total columns, or null if there are no finite scores."""
    return expr("try_divide(score_sum, n_scores) AS avg_score")


def get_popularity_order() -> list[Column | str]:
    """Return the sort order shared by all popularity rankings."""
    return [desc("rating_count"), "product_id"]


def product_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals by product."""
    return ratings.groupBy("product_id").agg(*build_total_aggs())


def compute_monthly_totals(ratings: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Aggregate rating totals by product and ``year_month``, which is null for undated ratings."""
    month = year_month("ts", time_zone).alias("year_month")
    return ratings.groupBy("product_id", month).agg(*build_total_aggs())


def popular_products(totals: DataFrame) -> DataFrame:
    """Return ``(product_id, rating_count)`` from product totals, most rated first."""
    return totals.select("product_id", "rating_count").orderBy(*get_popularity_order())


def monthly_popular_products(monthly_totals: DataFrame) -> DataFrame:
    """Return ``(product_id, rating_count, year_month)`` from monthly totals, latest month first."""
    counts = monthly_totals.select("product_id", "rating_count", "year_month")
    return counts.orderBy(desc("year_month"), *get_popularity_order())


def average_ratings(totals: DataFrame) -> DataFrame:
    """Return ``(product_id, avg_score)`` from product totals, highest average first."""
    return totals.select("product_id", avg_score()).orderBy(
        desc("avg_score"), "product_id"
    )


def rank_products_by_month(
    ratings: DataFrame, products: DataFrame, time_zone: str, limit: int = LIST_SIZE
) -> DataFrame:
    """Return the most rated products per local month, with their names and share of its ratings."""
    counts = compute_monthly_totals(ratings, time_zone).select(
        "product_id", "year_month", "rating_count"
    )
    counts = materialize(counts)
    month_counts = counts.groupBy("year_month").agg(
        F.sum("rating_count").alias("month_count")
    )
    return (
        top_n_per_group(counts, ["year_month"], get_popularity_order(), limit)
        .join(month_counts, "year_month")
        .join(catalog.names(products), "product_id", "left")
        .withColumn("month_share", expr("rating_count / month_count"))
        .select(
            "year_month", "pos", "product_id", "name", "rating_count", "month_share"
        )
    )


def trending(ratings: DataFrame, as_of: int, period: int = 30 * DAY) -> DataFrame:
    """Compare each product's count and rank in the ``period`` before ``as_of`` with the prior one."""
    recent_start = as_of - period
    counts = materialize(
        ratings.filter(f"ts >= {recent_start - period} AND ts < {as_of}")
        .groupBy("product_id")
        .agg(
            expr(f"count_if(ts >= {recent_start}) AS recent_count"),
            expr(f"count_if(ts < {recent_start}) AS previous_count"),
        )
        .withColumn("growth", try_divide("recent_count", "previous_count"))
    )
    ranked = with_global_rank(counts, "product_id", "recent_count", "recent_rank")
    ranked = with_global_rank(ranked, "product_id", "previous_count", "previous_rank")
    return ranked.select(*counts.columns, "recent_rank", "previous_rank")


def rank_by_bayesian_average(ratings: DataFrame, damping: int = 20) -> DataFrame:
    """Rank products by mean score, smoothed with ``damping`` pseudo-ratings at the global mean."""
    totals = materialize(product_totals(filter_finite_scores(ratings)))
    global_mean = totals.selectExpr("sum(score_sum) / sum(n_scores)").scalar()
    damped_score = (col("score_sum") + damping * global_mean) / (
        col("n_scores") + damping
    )
    scores = totals.select(
        "product_id", "n_scores", avg_score(), damped_score.alias("damped_score")
    )
    return with_global_row_number(
        scores, [rank_key("damped_score").desc(), "product_id"]
    )


def rank_products_by_category(
    ratings: DataFrame, products: DataFrame, limit: int = LIST_SIZE
) -> DataFrame:
    """Return the most rated products in each category."""
    rated_products = skew_join(
        catalog.categories(products), product_totals(ratings), "product_id"
    )
    ranked = top_n_per_group(
        rated_products, ["category"], get_popularity_order(), limit
    )
    return ranked.select("category", "pos", "product_id", "rating_count", avg_score())


def summarize_tags(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Compute product, rating, distinct rater and like counts, and the mean score, for each tag."""
    tags = materialize(catalog.tags(products))
    # Joining raters to tags fans out per product, so salt heavily rated products to avoid skew.
    n_salts = expr(f"int(ceil(rating_count * count / {RATER_TAGS_PER_SALT}))")
    rated_products = materialize(
        product_totals(ratings)
        .join(tags.groupBy("product_id").count(), "product_id")
        .withColumn("salts", n_salts)
    )
    tagged_products = skew_join(tags, rated_products, "product_id", "left")
    tag_totals = tagged_products.groupBy("tag").agg(
        count("*").alias("n_products"), *build_sum_aggs(*TOTAL_COLUMNS)
    )

    join_keys = ["product_id", "salt"]
    salted_tags = tagged_products.selectExpr(
        "product_id", "tag", "explode(sequence(0, salts - 1)) AS salt"
    )
    salted_raters = skew_join(
        get_rated_pairs(ratings), rated_products, "product_id"
    ).select(*USER_PRODUCT_KEY, hash_bucket(col("salts"), "user_id").alias("salt"))
    rater_counts = (
        spread(salted_raters, *join_keys)
        .join(salted_tags, join_keys)
        .groupBy("tag")
        .agg(count_distinct("user_id").alias("n_raters"))
    )
    count_columns = ["rating_count", "n_raters", "likes"]
    summary = tag_totals.join(rater_counts, "tag", "left").fillna(0, count_columns)
    return summary.select("tag", "n_products", *count_columns, avg_score())


def build_user_profiles(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize each user's activity, mean score, likes, dislikes and most liked category."""
    pair_totals = materialize(
        ratings.groupBy(*USER_PRODUCT_KEY).agg(
            *build_total_aggs(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    user_totals = pair_totals.groupBy("user_id").agg(
        *build_sum_aggs(*TOTAL_COLUMNS),
        count("*").alias("n_products"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    category_likes = (
        skew_join(
            pair_totals.filter("likes > 0"), catalog.categories(products), "product_id"
        )
        .groupBy("user_id", col("category").alias("top_category"))
        .agg(*build_sum_aggs("likes"))
    )
    top_categories = first_per_group(
        category_likes, ["user_id"], [desc("likes"), "top_category"]
    )
    return user_totals.join(top_categories.drop("likes"), "user_id", "left").select(
        "user_id",
        "rating_count",
        "n_products",
        avg_score(),
        "likes",
        expr("n_scores - likes AS dislikes"),
        "first_ts",
        "last_ts",
        "top_category",
    )


def audit_rating_quality(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Count the ratings with each type of data quality issue per UTC month."""
    score = finite_or_null("score")
    row_count = col("count")
    is_out_of_range = ~score.between(MIN_RATING, MAX_RATING)
    metric_columns = ["n_rows", "no_score", "off_scale"]
    product_metrics = (
        ratings.groupBy(*USER_PRODUCT_KEY, "score", "ts")
        .count()
        .groupBy(year_month("ts").alias("year_month"), *USER_PRODUCT_KEY)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(when(score.isNull(), row_count)).alias("no_score"),
            F.sum(when(is_out_of_range, row_count)).alias("off_scale"),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
        .groupBy("year_month", "product_id")
        .agg(
            *build_sum_aggs(*metric_columns, "repeated_rows"),
            expr("sum(n_rows - 1) AS repeated_pairs"),
        )
    )
    catalog_ids = get_distinct_ids(products, "product_id").withColumn(
        "is_listed", lit(True)
    )
    return (
        product_metrics.join(catalog_ids, "product_id", "left")
        .withColumn("uncatalogued", expr("if(is_listed, 0, n_rows)"))
        .groupBy("year_month")
        .agg(
            *build_sum_aggs(
                *metric_columns, "uncatalogued", "repeated_rows", "repeated_pairs"
            )
        )
        .fillna(0, metric_columns)
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Count ratings exactly and estimate distinct raters by product, month, both and overall.

    HLL sketches are built once at the product-month grain, then merged for the coarser rollups.
    """
    base_sketches = materialize(
        ratings.groupBy("product_id", year_month("ts").alias("year_month")).agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("raters"),
        )
    )
    rollups = base_sketches.withColumn("grain", lit("product_month"))
    for grain, keys in {
        "product": ["product_id"],
        "month": ["year_month"],
        "all": [],
    }.items():
        merged = base_sketches.groupBy(lit(grain).alias("grain"), *keys).agg(
            *build_sum_aggs("rating_count"), hll_union_agg("raters").alias("raters")
        )
        rollups = rollups.unionByName(merged, allowMissingColumns=True)
    estimate = hll_sketch_estimate("raters").alias("raters_estimate")
    return rollups.select("grain", "product_id", "year_month", "rating_count", estimate)
