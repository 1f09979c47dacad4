"""Quality classifier using a factorisation machine over word, structure and metadata features.

A linear model can't capture feature interactions, such as capitals being normal in a short text
but a sign of low quality in a long one. Low-rank interactions between all features capture these
while keeping scoring time linear in the text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfrank.llm.kernels import factorisation, features
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.ranking import first_per_group


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the ``metadata`` columns it uses alongside ``text``."""

    machine: factorisation.FactorizationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the full text has label 1.

        Null text is scored as an empty string, null metadata is treated as its own category, and
        duplicate rows get identical scores. No shuffle is required. The model size depends only on
        the rank and the hash width, and is under 3 MB at rank 8.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        @arrow_udf("double")
        def predict(batch: pa.Array, tags: pa.Array) -> pa.Array:
            blocks = features.extract_feature_blocks(batch, tags)
            return pa.array(
                np.concatenate(
                    [broadcast_model.value.scores(block) for block in blocks]
                )
            )

        return unpack_input_row(
            pack_input_row(
                docs,
                score=predict(null_to_empty(), _hash_metadata(docs, self.metadata)),
            ),
            "score",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    rank: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a seeded sample of at most ``max_training_rows`` labelled documents.

    The sample is collected to the driver. ``labels`` has ``doc_id`` and a ``label`` of 0 or 1.
    Numeric ``metadata`` columns are bucketed on a log scale; all others are used as categories.

    Null labels and null ids are ignored, and multiple labels for a document are averaged.
    Documents are deduplicated by id. If there are no labels, the model scores everything 0.5.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = checkpoint(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_training_rows)
    )

    @arrow_udf("array<struct<number:int,value:float>>")
    def extract_features(batch: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block.to_arrow() for block in features.extract_feature_blocks(batch, tags)]
        )

    inputs = docs.select(
        "doc_id",
        null_to_empty().alias("text"),
        _hash_metadata(docs, metadata).alias("tags"),
    )
    sampled_docs = inputs.join(broadcast(sample), "doc_id")
    training = (
        first_per_group(sampled_docs, ["doc_id"], [xxhash64("text", "tags")])
        .select("doc_id", "label", extract_features("text", "tags").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = features.Features.from_arrow(training["features"].combine_chunks())
    model = factorisation.fit(
        feature_matrix, training["label"].to_numpy(), rank, steps, seed
    )
    return QualityModel(model, tuple(metadata))


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return an array with one hash of (column name, value) per metadata column."""

    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return rint(log2(name)) if is_numeric else col(name)

    hashes = (xxhash64(lit(name), to_category(name)) for name in metadata)
    return array(*hashes).cast("array<bigint>")
