"""Common transformations of the ratings table, shared by the other operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, when

from shelfrank.defaults import SEED, TRAIN_FRACTION
from shelfrank.functions.numbers import hash_fraction, is_finite, is_like

USER_PRODUCT_KEY = ["user_id", "product_id"]


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Return the rows with a finite score, including duplicates."""
    return ratings.filter(is_finite("score"))


def get_distinct_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct values of ``id_column``."""
    return df.select(id_column).distinct()


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, product_id)`` pairs, regardless of score."""
    return ratings.select(*USER_PRODUCT_KEY).distinct()


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, product_id)`` pairs with at least one like."""
    return get_rated_pairs(ratings.filter(is_like("score")))


def cast_ids_to_long(ratings: DataFrame) -> DataFrame:
    """Cast ``user_id`` and ``product_id`` from any integer type to ``bigint``."""
    return ratings.withColumns(
        {name: expr(f"bigint({name})") for name in USER_PRODUCT_KEY}
    )


def build_rating_matrix(ratings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per scored pair, with the count ``n`` and mean ``score`` of its finite scores.

    A least-squares fit to these rows, weighted by ``n``, equals the fit to the raw ratings.
    ``passthrough_cols`` are extra columns to keep, each of which must have one value per pair.
    """
    grouped = cast_ids_to_long(filter_finite_scores(ratings)).groupBy(
        *USER_PRODUCT_KEY, *passthrough_cols
    )
    return grouped.agg(count("*").alias("n"), expr("avg(double(score)) AS score"))


def with_train_test_split(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the rows with a finite score, labelled 'train' or 'test' in ``split``.

    The split is based on a hash of the row. Unlike ``randomSplit``, it is deterministic across file
    layouts and task retries, and duplicate rows can't leak between the train and test sets.
    """
    is_training = hash_fraction(seed, *USER_PRODUCT_KEY, "score", "ts") < train_fraction
    return filter_finite_scores(ratings).withColumn(
        "split", when(is_training, "train").otherwise("test")
    )
