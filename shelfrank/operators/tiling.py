"""Co-partition query vectors and the target vectors they probe into tiles of bounded size.

Targets are assigned to numbered shards. A large shard's targets are split into slices and its
queries into blocks. A tile pairs one slice with one block, so its size is bounded regardless of
shard skew.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from shelfrank.functions.numbers import hash_bucket, rank_key
from shelfrank.kernels.tiles import BAND_PAIRS, MATCH_LISTS_SCHEMA, VectorSearch
from shelfrank.operators.joins import ROW_BYTES, count_block_tasks, size_aware_join
from shelfrank.session import get_parallelism

# Per-tile limits on target rows, vector elements on either side, and query rows. Shuffling a match
# costs as much as computing a thousand scores, and targets are replicated for each block, so slices
# and blocks are both as large as is safe. Matches are streamed out of a tile as they are found.
SLICE_ROWS = 262_144
MAX_SLICE_ELEMENTS = 12_000_000
BLOCK_ROWS = 131_072
# Minimum queries per scoring batch (band), and minimum scores to justify a separate task.
MIN_BAND_ROWS = 200
MIN_TILE_SCORES = 250_000


def match_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    search: VectorSearch,
    excluded: DataFrame | None,
    query_counts: Mapping[int, int],
    target_counts: Mapping[int, int],
    capacity: int,
) -> DataFrame:
    """Return one match list per query and tile.

    ``queries`` and ``targets`` have a ``shard`` column, and ``query_counts`` and ``target_counts``
    give their row counts per shard. ``excluded`` contains the ``(id, match_id)`` pairs to skip, and
    ``capacity`` is the maximum number of targets per tile.
    """
    n_cores = get_parallelism(queries.sparkSession)
    layout, n_tiles = _plan_tile_layout(query_counts, target_counts, capacity, n_cores)
    targets = targets.withColumn("layout", layout).withColumn(
        "slice", hash_bucket(col("layout.slices"), "id")
    )
    queries = queries.withColumn("layout", layout).selectExpr(
        "*", "explode(sequence(0, layout.slices - 1)) AS slice"
    )
    if excluded is not None:
        target_slices = targets.selectExpr("id AS match_id", "shard", "slice")
        excluded_by_slice = (
            size_aware_join(
                excluded,
                target_slices,
                "match_id",
                ROW_BYTES * sum(target_counts.values()),
            )
            .groupBy("id", "shard", "slice")
            .agg(collect_set("match_id").alias("excluded"))
        )
        queries = queries.join(excluded_by_slice, ["id", "shard", "slice"], "left")

    def assign_tiles(df: DataFrame, block: Column) -> DataFrame:
        tiled = df.withColumn("block", block).withColumn(
            "tile", expr("layout.first_tile + slice * layout.blocks + block")
        )
        return tiled.drop("shard", "layout", "slice", "block")

    query_columns = [
        name for name in queries.columns if name not in ("shard", "layout", "slice")
    ]

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches, target_batches = [], []
        for batch in batches:
            query_batches.append(
                batch.select(query_columns).filter(batch["cell"].is_null())
            )
            target_batches.append(batch.filter(batch["cell"].is_valid()))
        for match_lists in search.match_bands(
            *map(pa.Table.from_batches, (query_batches, target_batches))
        ):
            yield from match_lists.to_batches()

    query_blocks = assign_tiles(queries, hash_bucket(col("layout.blocks"), "id"))
    replicated_targets = assign_tiles(
        targets, expr("explode(sequence(0, layout.blocks - 1))")
    )
    combined = query_blocks.unionByName(replicated_targets, allowMissingColumns=True)
    tiles = combined.repartitionById(
        count_block_tasks(combined, n_tiles), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(match_tile, MATCH_LISTS_SCHEMA)


def compute_tile_capacity(search: VectorSearch, rank: int) -> int:
    """Return the maximum number of targets per tile.

    Merging lists across tiles requires a shuffle, so top-k and unfiltered searches use the largest
    tiles. A threshold-only search keeps few of its scores and runs faster on small tiles, which fit
    more queries in each band.
    """
    max_rows = min(SLICE_ROWS, math.ceil(MAX_SLICE_ELEMENTS / rank))
    return (
        max_rows
        if search.limit or search.floor is None
        else min(max_rows, BAND_PAIRS // MIN_BAND_ROWS)
    )


def explode_matches(match_lists: DataFrame) -> DataFrame:
    """Explode match lists into ``(id, match_id, score)`` rows."""
    entries = match_lists.selectExpr("id", "explode(matches) AS entry")
    return entries.selectExpr("id", "entry.id AS match_id", "entry.score")


def merge_matches(match_lists: DataFrame, search: VectorSearch) -> DataFrame:
    """Merge per-tile lists into one list per query, best first, shuffling them as whole arrays."""

    def with_sort_key(match: Column) -> Column:
        key = rank_key(match.score) if search.rounded else match.score
        return struct(
            coalesce(-key, lit(math.inf)).alias("badness"), match.alias("entry")
        )

    ranked = sort_array(transform(flatten(collect_list("matches")), with_sort_key))
    top_matches = F.slice(ranked, 1, search.limit) if search.limit else ranked
    # Repartition first: with one list per query and tile, map-side aggregation only adds a sort.
    return (
        match_lists.repartition("id")
        .groupBy("id")
        .agg(top_matches["entry"].alias("matches"))
    )


def _plan_tile_layout(
    query_counts: Mapping[int, int],
    target_counts: Mapping[int, int],
    capacity: int,
    n_cores: int,
) -> tuple[Column, int]:
    """Return a ``(slices, blocks, first_tile)`` column for each row's shard, and the tile count."""
    total_scores = sum(
        query_counts.get(shard, 0) * n_targets
        for shard, n_targets in target_counts.items()
    )
    scores_per_tile = max(math.ceil(total_scores / n_cores), MIN_TILE_SCORES)
    shard_layouts, n_tiles = [], 0
    for shard in range(max([0, *query_counts, *target_counts]) + 1):
        n_targets = max(target_counts.get(shard, 0), 1)
        n_slices = math.ceil(n_targets / capacity)
        slice_size = math.ceil(n_targets / n_slices)
        block_size = min(math.ceil(scores_per_tile / slice_size), capacity, BLOCK_ROWS)
        n_blocks = max(math.ceil(query_counts.get(shard, 0) / block_size), 1)
        if n_slices * n_blocks > n_cores:
            # Add blocks so that the last wave of tasks also keeps every core busy.
            n_blocks += (-n_slices * n_blocks) % n_cores // n_slices
        shard_layouts.append(
            f"({n_slices} AS slices, {n_blocks} AS blocks, {n_tiles} AS first_tile)"
        )
        n_tiles += n_slices * n_blocks
    return expr(f"array({', '.join(shard_layouts)})[shard]"), n_tiles
