"""Weighted source mixing using capped water-filling.

Each source gets a share of the budget proportional to its weight, capped at a maximum number of
epochs. Any budget that a capped source can't fill is redistributed to the others by weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    posexplode,
    shiftright,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    group_key,
    rank_within,
    unpack_input_row,
    row_key,
)
from shelfrank.operators.joins import size_aware_join
from shelfrank.operators.ranking import with_global_row_number

# Bits of the 64-bit sampling hash resolved by each pass of the cutoff search.
RANGE_BITS = 8
# Upper bound, in bytes, on the size of one source's sampling plan, including its key.
RANGE_BUCKET_BITS = 128


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, in code point order with nulls last."""
    ordered = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("pos") - 1) % len(cycle)).cast("int")
    return ordered.select(
        "source", lit([float(w) for w in cycle])[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count so that the source mix matches ``weights``.

    ``docs`` has ``doc_id`` and ``source``, ``weights`` has ``source`` and ``weight``, and ``size``
    is the document size in words or tokens. The mix is ``budget`` times the corpus size, subject
    to ``max_epochs``. Adds ``size``, the source's ``source_size`` and ``target``, ``repeats`` and
    ``taken`` (size times repeats). Use :func:`repeat_rows` to expand the result into rows.

    Every document is repeated once per full epoch of its source. The remaining partial epoch is
    filled by sampling documents in seeded hash order, so each source is within half a document of
    its target and the result is deterministic regardless of partitioning.

    A null source is treated as its own source, and a null size as 0. Sources with no positive
    weight or with zero size are not sampled; duplicate weights are summed. Rows with the same
    source, size and id (including null) get the same sampling hash. If the cutoff falls on that
    hash, only as many of them are sampled as are needed to fill the partial epoch.

    Apart from these tied rows, only sizes and hashes are shuffled, unless there are too many
    sources to broadcast their sampling plans.
    """
    size = coalesce(size.cast("bigint"), lit(0))
    sized = pack_input_row(docs, source_key=group_key("source"), size=size)
    hashed = sized.withColumn("draw", xxhash64(lit(seed), "carried.doc_id", "size"))
    draws = checkpoint(hashed.drop("carried"))

    positive_weights = weights.filter("weight > 0").groupBy(
        group_key("source").alias("source_key")
    )
    sources = checkpoint(
        draws.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .join(
            positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    n_sources, corpus_size = sources.agg(count("*"), F.sum("source_size")).first()
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _water_fill(sources, budget * (corpus_size or 0), max_epochs).withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    plans_bytes = n_sources * RANGE_BUCKET_BITS
    cutoffs = _find_sampling_cutoffs(draws, targets, plans_bytes)
    plans = checkpoint(targets.join(cutoffs, "source_key", "left"))

    planned = _with_tiebreak_rank(
        size_aware_join(hashed, plans, "source_key", plans_bytes, "left"), plans
    )
    is_sampled = expr("draw < last_draw OR (draw = last_draw AND turn < last_taken)")
    repeats = col("epochs") + zeroifnull(is_sampled.cast("int"))
    return unpack_input_row(
        planned,
        "size",
        "source_size",
        "target",
        repeats=repeats,
        taken=repeats * col("size"),
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, numbering the copies with a zero-based ``epoch``."""
    copies = pack_input_row(mixed, repeats=col("repeats").cast("int")).select(
        "carried", posexplode(array_repeat(lit(0), "repeats")).alias("epoch", "unused")
    )
    return unpack_input_row(copies, "epoch")


def _water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by iteratively capping sources and redistributing their excess budget."""
    cap = (max_epochs * col("source_size")).cast("double")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (level * col("weight") >= cap)
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(level * col("weight"), cap))
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_cutoffs(
    draws: DataFrame, remainders: DataFrame, remainders_bytes: int
) -> DataFrame:
    """Find the cutoff hash (``last_draw``) that fills each source's remaining budget (``rest``).

    Sources with no remainder are omitted. ``last_rows`` is the number of rows tied at the cutoff,
    and ``last_taken`` is how many of them to sample to best fill the remainder.

    Uses radix selection to avoid sorting each source: every pass sums sizes over 256 hash ranges
    and narrows to the range where the remainder is exhausted, until a single hash is left.
    """
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("range_no")
    )
    remaining_bits = 64
    while remaining_bits:
        all_ranges_small = remainders.filter(col("n_docs") > 1 << RANGE_BITS).isEmpty()
        remaining_bits = 0 if all_ranges_small else remaining_bits - RANGE_BITS
        draws = draws.withColumn("range_no", shiftright("draw", remaining_bits))
        remainders = checkpoint(
            draws.groupBy("source_key", "range_no")
            .agg(F.sum("size").alias("size"), count("*").alias("n_docs"))
            .join(remainders.select("source_key", "rest"), "source_key")
            .withColumn("rest", col("rest") - (cumulative_size - col("size")))
            .filter("rest > 0 AND rest <= size")
        )
        draws = size_aware_join(
            draws, remainders, ["source_key", "range_no"], remainders_bytes, "left_semi"
        )
    return remainders.selectExpr(
        "source_key",
        "range_no AS last_draw",
        "n_docs AS last_rows",
        "floor(n_docs * rest / size + 0.5) AS last_taken",
    )


def _with_tiebreak_rank(planned: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``turn``: a zero-based rank among rows tied at a partially sampled cutoff, else 0."""
    with_default_rank = planned.withColumn("turn", lit(0))
    is_partial_cutoff = expr("last_taken BETWEEN 1 AND last_rows - 1")
    if plans.filter(is_partial_cutoff).isEmpty():
        return with_default_rank
    needs_tiebreak = coalesce(
        is_partial_cutoff & (col("draw") == col("last_draw")), lit(False)
    )
    # Identical rows are interchangeable; the partition id only lets the sort split them up.
    sort_keys = {"row_key": row_key(), "origin": spark_partition_id()}
    tied = checkpoint(planned.filter(needs_tiebreak).withColumns(sort_keys))
    ranked = rank_within(tied, "source_key", list(sort_keys))
    return with_default_rank.filter(~needs_tiebreak).union(
        ranked.select(*planned.columns, "rank")
    )
