"""Jobs that train, update and publish the factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from shelfrank.defaults import SAVED_MODEL_RANK
from shelfrank.operators import biases, evaluation, segments, text_vectors, training
from shelfrank.operators.factor_model import FactorModel, filter_valid_factors
from shelfrank.operators.ratings import filter_finite_scores
from shelfrank.operators.training import FitSettings
from shelfrank.registry import query
from shelfrank.session import materialize, run_concurrently
from shelfrank.sources import tables
from shelfrank.sources.releases import get_current_release, publish_release
from shelfrank.sources.store import Store

WARM_START_SETTINGS = FitSettings(rank=SAVED_MODEL_RANK, reg_param=0.1)
# A low-rank, well-regularised model predicts future scores better than the production settings.
FORECAST_SETTINGS = FitSettings(rank=16, iterations=4, reg_param=0.1)
NUM_SEGMENTS = 16


def load_model(store: Store) -> FactorModel:
    """Load the model from the latest release, falling back to the store's own factor tables."""
    release_store = get_current_release(store).tables
    return FactorModel(
        filter_valid_factors(release_store.read(tables.USER_FACTORS)),
        filter_valid_factors(release_store.read(tables.PRODUCT_FACTORS)),
    )


def load_saved_vectors(
    store: Store, table: tables.Table = tables.PRODUCT_FACTORS
) -> DataFrame:
    """Load the valid user or product vectors of the current model."""
    return filter_valid_factors(get_current_release(store).tables.read(table))


def publish_model(store: Store, model: FactorModel) -> int:
    """Publish the user and product factor tables atomically and return the release number."""
    table_dfs = {
        tables.USER_FACTORS: model.users,
        tables.PRODUCT_FACTORS: model.products,
    }
    return publish_release(store, table_dfs)


def promote_if_better(
    source: Store, target: Store, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Train a model, compare it with the saved one on holdout events, and publish the better one.

    Returns ``(model, n_events, rmse, is_published)``. Ties go to the saved model.
    """
    models = {
        "new": training.fit_explicit(source.read(tables.RATINGS), settings),
        "saved": load_model(source),
    }
    metrics = materialize(
        evaluation.compare_models(source.read(tables.RATING_EVENTS), models)
    )
    best_name = metrics.selectExpr("if(new < saved, 'new', 'saved')").first()[0]
    publish_model(target, models[best_name])
    models["new"].discard()
    report = metrics.unpivot("n_events", list(models), "model", "rmse")
    return report.selectExpr(
        "model", "n_events", "rmse", f"model = '{best_name}' AS is_published"
    )


def fold_in_users(
    store: Store,
    events: DataFrame,
    model: FactorModel,
    label: str,
    rank: int = SAVED_MODEL_RANK,
) -> DataFrame:
    """Upsert vectors for users missing from ``model`` into the current release and return them."""
    new_users = materialize(
        training.fold_in(events, model, rank, FitSettings.reg_param)
    )
    release_store = get_current_release(store).tables
    release_store.upsert(tables.USER_FACTORS, new_users, label)
    release_store.fold(tables.USER_FACTORS)
    return new_users


@query
def train_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the factor model on all ratings, publish it, and return its vectors.

    Returns one row per user and per product with a finite score: ``kind``, ``id``, ``n_ratings``
    and the 50 ``features`` read back from the published release.
    """
    model = training.fit_explicit(Store(spark, data_dir).read(tables.RATINGS))
    target = Store.scratch(spark)
    publish_model(target, model)
    return model.stacked("n_ratings").join(
        load_model(target).stacked("features"), ["kind", "id"]
    )


@query
def warm_start_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the saved model on the current ratings, warm-starting from its product vectors.

    Training is deterministic, and the new vectors stay comparable with the old ones. Returns one
    row per element of each user and product vector.
    """
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    ratings = source.read(tables.RATINGS)
    publish_model(
        target,
        training.warm_start(ratings, load_saved_vectors(source), WARM_START_SETTINGS),
    )
    return _explode_features(load_model(target).stacked("features"), "kind", "id")


@query
def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vectors for new users from their live ratings, without retraining the saved model.

    Each new vector is the best fit to the user's events with the product vectors held fixed. It is
    upserted into a copy of the user factors table and returned as one row per element.
    """
    source = Store(spark, data_dir)
    target = Store.scratch(spark)
    target.replace(
        tables.USER_FACTORS,
        get_current_release(source).tables.read(tables.USER_FACTORS),
    )
    new_users = fold_in_users(
        target, source.read(tables.RATING_EVENTS), load_model(source), "live"
    )
    exploded_df = _explode_features(new_users, "user_id", "n_ratings")
    return exploded_df.selectExpr("user_id", "dim", "factor", "n_ratings AS n_events")


@query
def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model and publish it only if it outperforms the saved one on later ratings.

    Both models are evaluated on the same holdout events: those that both can predict and neither
    was trained on. The better model's two factor tables are published atomically.
    """
    return promote_if_better(Store(spark, data_dir), Store.scratch(spark))


@query
def bias_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-adjusted mean scores for users and products.

    The adjustment keeps generous raters from inflating a product's score. ``adjusted_score`` is
    the global mean plus the user or product bias, after ten alternating iterations.
    """
    return biases.fit_biases(
        Store(spark, data_dir).read(tables.RATINGS)
    ).adjusted_scores()


@query
def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every holdout score from the stored ratings, including for new users and products.

    A factor model predicts pairs of known users and products. Cold-start pairs fall back to a
    bias model.
    """
    source = Store(spark, data_dir)
    ratings = source.read(tables.RATINGS)
    events = filter_finite_scores(source.read(tables.RATING_EVENTS))
    factor_model, bias_model = run_concurrently(
        spark,
        lambda: training.fit_explicit(ratings, FORECAST_SETTINGS),
        lambda: biases.fit_biases(ratings, iterations=2),
    )
    return bias_model.predict(
        factor_model.predict(events, keep_unknown=True), "fallback"
    ).selectExpr(
        "event_id",
        "user_id",
        "product_id",
        "score",
        "prediction IS NULL AS is_cold",
        "coalesce(prediction, fallback) AS prediction",
    )


@query
def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 16 segments by their saved vectors.

    Segments are used for campaigns and shared fallback lists. ``distance`` is the user's distance
    from the segment centroid.
    """
    user_vectors = load_saved_vectors(Store(spark, data_dir), tables.USER_FACTORS)
    return segments.segment_users(user_vectors, NUM_SEGMENTS, SAVED_MODEL_RANK)


@query
def cold_product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's vector from its catalogue text, so new products can be recommended.

    ``is_cold`` flags products missing from the model. The others are predicted with their own
    vector held out, so comparing the prediction with that vector measures quality.
    """
    source = Store(spark, data_dir)
    known_vectors = load_saved_vectors(source)
    return text_vectors.predict_vectors(
        source.read(tables.PRODUCTS), known_vectors, SAVED_MODEL_RANK
    )


def _explode_features(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` into one row per element: a 1-based ``dim`` and its ``factor``."""
    exploded_df = vectors.select(*keep_cols, posexplode("features"))
    return exploded_df.selectExpr(*keep_cols, "pos + 1 AS dim", "col AS factor")
