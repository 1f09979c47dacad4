"""Clusters of vectors, and with them groups of users with similar taste."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfrank.defaults import SEED
from shelfrank.functions.vectors import distance, resize
from shelfrank.session import materialize

POINTS_PER_PARTITION = 25_000


def fit_kmeans(
    rows: DataFrame, id_column: str, k: int, seed: int, iterations: int = 20
) -> tuple[DataFrame, np.ndarray]:
    """The rows, of which there must be some, with the ``cluster`` of their array ``point``.

    Also returns the centres. K-means samples by partition and row order. Both follow from the
    data alone here, so any cluster and any file layout give the same result.
    """
    partitions = max(math.ceil(rows.count() / POINTS_PER_PARTITION), 4)
    rows = materialize(
        rows.repartition(partitions, id_column).sortWithinPartitions(id_column)
    )
    rows = rows.withColumn("as_vector", array_to_vector("point"))
    # The block solver fails when there are fewer distinct points than clusters.
    settings = {"k": k, "seed": seed, "maxIter": iterations, "solver": "row"}
    model = KMeans(featuresCol="as_vector", predictionCol="cluster", **settings).fit(
        rows
    )
    return model.transform(rows).drop("as_vector"), np.array(model.clusterCenters())


def segment_users(
    users: DataFrame, segments: int, width: int, seed: int = SEED
) -> DataFrame:
    """``(user_id, segment, distance)`` by k-means on the vectors, cut or padded to ``width``.

    ``distance`` is Euclidean, from the user to the mean of their segment's members.
    """
    points = users.select("user_id", resize("features", width).alias("point"))
    if points.isEmpty():
        return points.selectExpr("user_id", "0 AS segment", "0D AS distance")
    labelled = materialize(fit_kmeans(points, "user_id", segments, seed)[0])
    centre = vector_to_array(Summarizer.mean(array_to_vector("point")))
    centres = labelled.groupBy("cluster").agg(centre.alias("centre"))
    # There is one centre per segment, however many users there are.
    return labelled.join(broadcast(centres), "cluster").select(
        "user_id",
        col("cluster").alias("segment"),
        distance("point", "centre").alias("distance"),
    )
