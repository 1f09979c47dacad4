"""Alternating least squares (ALS) implemented with cogrouped DataFrames.

Spark's built-in ALS can't warm-start from saved vectors or solve a single side, supports only
32-bit ids, and keeps all ratings of a popular product in one task. This implementation has none
of those limits.

Users and products are each hash-partitioned into blocks. Each step cogroups a block's ratings with
the other side's vectors, one row per vector and block, and solves every id in the block. A skewed
id with too many ratings for one block is split across several, and its partial results are summed.
All arithmetic is in double precision, so block and core counts affect the plan but not the model.

Each step shuffles many times the model's size, so large steps run in waves of blocks. Disk usage is
limited to one wave's shuffle files and each side's latest vectors, regardless of iteration count.
When there are few products relative to ratings, the ``basket_fit`` plan is used because it shuffles
far less. At ranks too high for that plan, users with few ratings are shuffled as ``mixes``: linear
combinations of product vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, zeroifnull

from shelfrank.functions.numbers import hash_bucket
from shelfrank.kernels import mixes
from shelfrank.kernels.ridge import SOLUTION_SCHEMA, RidgeConfig, by_owner, gram_entries
from shelfrank.operators.basket_fit import BasketRatings, Catalogue
from shelfrank.operators.joins import (
    ROW_BYTES,
    count_block_tasks,
    plan_block_waves,
    cogroup_blocks,
    size_aware_join,
)
from shelfrank.session import Checkpoint, get_parallelism, materialize, run_concurrently

USER, PRODUCT = "user", "product"
OTHER_SIDE = {USER: PRODUCT, PRODUCT: USER}
OWNERS_SCHEMA = (
    "block int, id bigint, is_split boolean, slots array<int>, n array<bigint>, "
    "score array<double>, wanted_in array<int>"
)

# Minimum number of pairs for a block to justify its own task.
MIN_BLOCK_PAIRS = 20_000
# Per-task limits on pairs and on vector elements, assuming every pair needs a distinct vector.
MAX_BLOCK_PAIRS = 1_000_000
MAX_BLOCK_ELEMENTS = 64_000_000
# Minimum number of pairs to justify the preprocessing cost of baskets.
MIN_BASKET_PAIRS = 1_000_000
# Use mixes only if they, and the product vectors they need, cut shuffle size by this factor.
MIN_MIX_SAVING = 4


@dataclass(frozen=True)
class BlockedRatings:
    """A block-partitioned rating matrix, as ``pairs`` and as one row per id and block for each side."""

    pairs: DataFrame
    owners: dict[str, DataFrame]
    n_blocks: int
    split_sides: frozenset[str]
    n_pairs: int

    def ids(self, side: str) -> DataFrame:
        """Return each ``id`` of a side, its ``mean_score`` and the blocks that need it (``wanted_in``)."""
        return self.pairs.groupBy(expr(f"{side}_id AS id")).agg(
            expr("sum(n * score) / sum(n) AS mean_score"),
            expr(f"collect_set({OTHER_SIDE[side]}_block) AS wanted_in"),
        )

    def suits_mixes(self, rank: int) -> bool:
        """Return whether ratings per user are few relative to rank, and products relative to block size."""
        if self.n_blocks == 1:
            return False
        n_users, n_products = (self.owners[side].count() for side in (USER, PRODUCT))
        has_sparse_users = MIN_MIX_SAVING * self.n_pairs <= n_users * rank
        return (
            has_sparse_users
            and MIN_MIX_SAVING * n_products * self.n_blocks <= self.n_pairs
        )


PartitionedRatings = BlockedRatings | BasketRatings


def partition_ratings(
    matrix: DataFrame, rank: int, sides: tuple[str, ...] = (USER, PRODUCT)
) -> PartitionedRatings:
    """Partition a rating matrix into blocks small enough for one task to solve ``sides`` at ``rank``."""
    return partition_for_ranks(
        matrix, [rank], get_parallelism(matrix.sparkSession), sides
    )[rank]


def partition_for_ranks(
    matrix: DataFrame,
    ranks: Iterable[int],
    n_tasks: int,
    sides: tuple[str, ...] = (USER, PRODUCT),
) -> dict[int, PartitionedRatings]:
    """Partition the matrix for each rank into about ``n_tasks`` blocks, or more if size limits require.

    A rank uses baskets instead if its products would then need at most half as many blocks.
    """
    checkpoint = Checkpoint([matrix])
    pairs = checkpoint.rows
    n_pairs = checkpoint.rows.count()
    pairs_per_task = max(math.ceil(n_pairs / n_tasks), MIN_BLOCK_PAIRS)
    block_sizes = {
        rank: min(pairs_per_task, MAX_BLOCK_PAIRS, MAX_BLOCK_ELEMENTS // rank)
        for rank in ranks
    }
    may_use_baskets = n_pairs >= MIN_BASKET_PAIRS and PRODUCT in sides
    baskets_by_rank = (
        _partition_into_baskets(pairs, block_sizes) if may_use_baskets else {}
    )
    block_sizes = {
        rank: size for rank, size in block_sizes.items() if rank not in baskets_by_rank
    }
    if not block_sizes:
        checkpoint.discard()
    blocks_by_size = {
        size: _partition_into_blocks(pairs, n_pairs, size, sides)
        for size in set(block_sizes.values())
    }
    return baskets_by_rank | {
        rank: blocks_by_size[size] for rank, size in block_sizes.items()
    }


def solve_side(
    ratings: PartitionedRatings, side: str, fixed_vectors: DataFrame, ridge: RidgeConfig
) -> Checkpoint:
    """Solve one side's ``(id, n, features)`` and routing columns, holding the other side fixed."""
    if isinstance(ratings, BasketRatings):
        return (ratings.solve_users if side == USER else ratings.solve_products)(
            fixed_vectors, ridge
        )
    block_vectors = fixed_vectors.select(
        explode("wanted_in").alias("block"), "id", "features"
    )
    return _solve_blocks(ratings, side, block_vectors, ridge, ridge.solve_block)


def run_als(
    ratings: PartitionedRatings,
    initial_vectors: DataFrame,
    ridge: RidgeConfig,
    iterations: int,
    side: str = PRODUCT,
) -> tuple[Checkpoint, Checkpoint]:
    """Run ALS from the ``ids`` of ``side`` with initial ``features``, solving the other side first.

    Returns ``(id, n, features)`` for users and for products.
    """
    if (
        side == PRODUCT
        and isinstance(ratings, BlockedRatings)
        and ratings.suits_mixes(ridge.rank)
    ):
        return _run_als_with_mixes(ratings, initial_vectors, ridge, iterations)
    return _run_als(ratings, initial_vectors, lambda _: ridge, iterations, side)


def run_als_with_unrated(
    ratings: PartitionedRatings,
    products: DataFrame,
    ridge: RidgeConfig,
    iterations: int,
) -> tuple[Checkpoint, Checkpoint]:
    """Like :func:`run_als`, but as if every user had also given every product a score of 0.

    Those pairs are never materialized: they add the other side's Gram matrix to each id's normal
    equations.
    """

    def with_gram_matrix(fixed_vectors: DataFrame) -> RidgeConfig:
        return replace(ridge, background=gram_matrix(fixed_vectors, ridge.rank))

    return _run_als(ratings, products, with_gram_matrix, iterations, PRODUCT)


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the sum of the outer products of all ``features``, truncated or padded to ``width``."""
    entries = vectors.select("features").mapInArrow(
        partial(gram_entries, width=width), "place long, value double"
    )
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"], sums["value"], width * width).reshape(
        width, width
    )


def _run_als(
    ratings: PartitionedRatings,
    initial_vectors: DataFrame,
    make_ridge_config: Callable[[DataFrame], RidgeConfig],
    iterations: int,
    side: str,
) -> tuple[Checkpoint, Checkpoint]:
    solutions = {side: Checkpoint([initial_vectors])}
    for current_side in [OTHER_SIDE[side], side] * iterations:
        if current_side in solutions:
            solutions[current_side].discard()
        fixed_vectors = solutions[OTHER_SIDE[current_side]].rows
        solutions[current_side] = solve_side(
            ratings, current_side, fixed_vectors, make_ridge_config(fixed_vectors)
        )
    return solutions[USER], solutions[PRODUCT]


def _run_als_with_mixes(
    ratings: BlockedRatings,
    initial_vectors: DataFrame,
    ridge: RidgeConfig,
    iterations: int,
) -> tuple[Checkpoint, Checkpoint]:
    products = Checkpoint([initial_vectors])
    product_solver = partial(mixes.solve_from_mixes, ridge=ridge)
    routed_cols = explode("wanted_in").alias("block"), "id"
    replicated_cols = (
        expr(f"explode(sequence(0, {ratings.n_blocks - 1})) AS block"),
        "id",
    )
    features_unless_mixed = expr("if(size(parts) > 0, array(), features) AS features")
    for remaining in reversed(range(iterations)):
        user_solver = partial(
            mixes.solve_as_mixes, ridge=ridge, keep_vectors=not remaining
        )
        vectors = products.rows.select(*routed_cols, "features")
        previous_products = products
        users = _solve_blocks(
            ratings, USER, vectors, ridge, user_solver, mixes.SOLVED_MIXES
        )
        user_mixes = users.rows.select(
            *routed_cols,
            features_unless_mixed,
            "parts",
            "mix",
            lit(False).alias("is_part"),
        )
        basis_vectors = previous_products.rows.select(
            *replicated_cols, "features", array(), array(), lit(True)
        )
        products = _solve_blocks(
            ratings, PRODUCT, user_mixes.union(basis_vectors), ridge, product_solver
        )
        previous_products.discard()
        if remaining:
            users.discard()
    return users, products


def _solve_blocks(
    ratings: BlockedRatings,
    side: str,
    block_vectors: DataFrame,
    ridge: RidgeConfig,
    solver: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = SOLUTION_SCHEMA,
) -> Checkpoint:
    def solve_block(block_ratings: pa.Table, vectors: pa.Table) -> pa.Table:
        return solver(block_ratings, vectors)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return ridge.solve_split(batches)

    def solve_wave(wave: range) -> DataFrame:
        in_wave = col("block").between(wave[0], wave[-1])
        inputs = ratings.owners[side].filter(in_wave), block_vectors.filter(in_wave)
        return cogroup_blocks(*inputs, "block", len(wave)).applyInArrow(
            solve_block, schema
        )

    waves = plan_block_waves(
        block_vectors, ratings.n_blocks, ratings.n_pairs * 8 * ridge.rank
    )
    if side not in ratings.split_sides:
        return Checkpoint(solve_wave(wave).drop("moments") for wave in waves)
    block_results = Checkpoint(map(solve_wave, waves))
    partials = (
        block_results.rows.filter("moments IS NOT NULL")
        .repartition("id")
        .sortWithinPartitions("id")
    )
    unsplit = block_results.rows.filter("moments IS NULL")
    merged = partials.mapInArrow(merge_partials, SOLUTION_SCHEMA)
    solution = Checkpoint(
        [unsplit.unionByName(merged, allowMissingColumns=True).drop("moments")]
    )
    block_results.discard()
    return solution


def _partition_into_baskets(
    pairs: DataFrame, block_sizes: dict[int, int]
) -> dict[int, BasketRatings]:
    catalogue = Catalogue.of(pairs)
    ranks = [
        rank
        for rank, size in block_sizes.items()
        if catalogue.suits(rank)
        and 2 * catalogue.blocks(rank) * size <= catalogue.n_pairs
    ]
    if not ranks:
        return {}
    baskets = BasketRatings.of(pairs, catalogue, max(ranks), block_sizes[max(ranks)])
    return dict.fromkeys(ranks, baskets)


def _partition_into_blocks(
    pairs: DataFrame, n_pairs: int, block_size: int, sides: tuple[str, ...]
) -> BlockedRatings:
    n_blocks = max(math.ceil(n_pairs / block_size), 1)
    skewed_ids = _find_skewed_ids(pairs, block_size)
    skewed_counts = (
        dict(skewed_ids.groupBy("side").count().collect()) if n_blocks > 1 else {}
    )
    for side, other_side in OTHER_SIDE.items():
        block = hash_bucket(n_blocks, f"{side}_id")
        is_split = lit(False)
        if side in skewed_counts:
            salt_counts = materialize(skewed_ids.filter(f"side = '{side}'"))
            salt_counts = salt_counts.selectExpr(f"id AS {side}_id", "pieces")
            pairs = size_aware_join(
                pairs,
                salt_counts,
                f"{side}_id",
                ROW_BYTES * skewed_counts[side],
                "left",
            )
            salt = zeroifnull(hash_bucket(col("pieces"), f"{other_side}_id"))
            block = (block + salt) % n_blocks
            is_split = isnotnull("pieces")
        with_blocks = pairs.withColumns(
            {f"{side}_block": block, f"{side}_is_split": is_split}
        )
        pairs = with_blocks.drop("pieces")

    grouping_jobs = (partial(_group_by_owner, pairs, side, n_blocks) for side in sides)
    owners = dict(zip(sides, run_concurrently(pairs.sparkSession, *grouping_jobs)))
    return BlockedRatings(pairs, owners, n_blocks, frozenset(skewed_counts), n_pairs)


def _group_by_owner(pairs: DataFrame, side: str, n_blocks: int) -> DataFrame:
    other_side = OTHER_SIDE[side]
    side_pairs = pairs.selectExpr(
        f"{side}_block AS block",
        f"{side}_id AS id",
        f"{side}_is_split AS is_split",
        f"{other_side}_block AS partner_block",
        f"{other_side}_id AS partner",
        "n",
        "score",
    )
    blocks = side_pairs.repartitionById(
        count_block_tasks(pairs, n_blocks), "block"
    ).groupBy("block")
    return materialize(blocks.applyInArrow(by_owner, OWNERS_SCHEMA))


def _find_skewed_ids(pairs: DataFrame, block_size: int) -> DataFrame:
    """Return ``(side, id, pieces)`` for the ids that would fill more than half of a block."""
    return (
        pairs.selectExpr(
            f"stack(2, '{USER}', user_id, '{PRODUCT}', product_id) AS (side, id)"
        )
        .groupBy("side", "id")
        .agg(expr(f"ceil(2 * count(*) / {block_size}) AS pieces"))
        .filter("pieces > 1")
    )
