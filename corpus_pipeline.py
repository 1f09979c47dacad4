"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Stage
output is written to Parquet and read back, so losing an executor recomputes at most one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, md5, sha2, to_json

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.mixing import repeat_rows
from shelfrank.llm.near_duplicates import find_near_duplicates
from shelfrank.llm.quality_rules import apply_quality_rules
from shelfrank.llm.queries import N_SHARDS, read_table, training_mix
from shelfrank.llm.rows import pack_input_row, unpack_input_row
from shelfrank.llm.sharding import assign_shards, write_shards
from shelfrank.operators.ranking import first_per_group
from shelfrank.session import build_session, new_scratch_dir
from shelfrank.sources.files import OutputDirTracker


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return unpack_input_row(
        apply_quality_rules(
            _select_operator_inputs(docs, "text", "lang", "source")
        ).filter("kept")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the one with the lowest id, even if that id repeats.

    Texts with no words are never treated as near-duplicates. Null ids sort last.
    """
    deduped_df = find_near_duplicates(
        _select_operator_inputs(docs, "doc_id", "text")
    ).filter("kept")
    # Deduplicating repeated rows shuffles the texts again, so skip it when ids are unique.
    if not docs.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        hashed_df = deduped_df.select(
            "carried", "doc_id", sha2("carried.text", 256).alias("text_hash")
        )
        deduped_df = first_per_group(
            hashed_df, ["doc_id", "text_hash"], [md5(to_json("carried"))]
        )
    return unpack_input_row(deduped_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return unpack_input_row(
        find_contamination(_select_operator_inputs(docs, "text"), benchmark_df).filter(
            "NOT contaminated"
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the source weights. Null counts as its own source."""
    return unpack_input_row(
        repeat_rows(
            training_mix(_select_operator_inputs(docs, "doc_id", "text", "source"))
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each copy of a repeated row gets a distinct position."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_dir(spark)
    dir_tracker = OutputDirTracker(spark)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = f"{scratch_dir}/{name}"
        stage(spark, docs, sf_dir).write.parquet(stage_dir)
        dir_tracker.add(stage_dir)
        dir_tracker.remove_if_own(previous_dir)
        docs = spark.read.parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns and pack the full row so outputs can't overwrite it."""
    return pack_input_row(docs, **{name: col(name) for name in columns})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), arguments.tables), arguments.output
    )
