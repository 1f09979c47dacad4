"""Sharding by proportional stratified interleaving.

Rows are randomly ordered within their source, and row r of n gets the fractional rank
(r + 1/2) / n. Sorting by that rank spreads every source evenly, so any contiguous range, and
hence every shard and every part of a shard, has the same source distribution as the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    group_key,
    rank_within,
    unpack_input_row,
    row_key,
)
from shelfrank.operators.joins import skew_join
from shelfrank.operators.ranking import with_global_row_number

# Up to this many duplicates of a row are joined back in one task; the rest use a skew join.
REPEATS_PER_TASK = 256


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard row counts differ by at most one, and each ``source`` has its proportional share of
    every shard to within a few rows. The result depends only on the rows and the ``seed``.

    A null source is treated as its own source; no other column is interpreted. Duplicate rows are
    randomized independently, so the epochs of a mix don't end up adjacent. Ties in fractional rank
    are broken by a seeded hash. With fewer rows than shards, some shards stay empty.

    Ranks come from range-partitioned sorts of the keys alone, so a large source is never
    processed by a single task. Full rows are shuffled once, to join them to their assignments.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = pack_input_row(docs, source_key=group_key("source")).withColumn(
        "row_key", row_key()
    )
    # Duplicates are interchangeable; the input partition id only lets the sort split them up.
    row_keys = checkpoint(
        keyed.drop("carried").withColumn("origin", spark_partition_id())
    )
    hashed_keys = checkpoint(
        rank_within(row_keys, "row_key", ["origin"]).select(
            "source_key",
            "row_key",
            col("rank").alias("repeat_no"),
            xxhash64(lit(seed), "row_key", "rank").alias("draw"),
        )
    )
    n_rows, max_repeat_no = hashed_keys.agg(count("*"), F.max("repeat_no")).first()

    random_order = ["draw", "row_key", "repeat_no"]
    fractional_rank = (col("rank") + 0.5) / col("group_size")
    ordered = with_global_row_number(
        rank_within(hashed_keys, "source_key", random_order),
        [fractional_rank, *random_order],
    )
    assignments = ordered.selectExpr(
        "row_key",
        "repeat_no",
        "pos",
        f"(pos - 1) * {n_shards} div {max(n_rows, 1)} AS shard",
    )
    shard_start = expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")

    distinct_rows = keyed.groupBy("row_key").agg(first("carried").alias("carried"))
    within_task_limit = col("repeat_no") < REPEATS_PER_TASK
    sharded = assignments.filter(within_task_limit).join(distinct_rows, "row_key")
    if n_rows and max_repeat_no >= REPEATS_PER_TASK:
        sharded = sharded.unionByName(
            skew_join(assignments.filter(~within_task_limit), distinct_rows, "row_key")
        )
    return unpack_input_row(
        sharded, shard=col("shard").cast("int"), slot=col("pos") - 1 - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. File name order follows slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
