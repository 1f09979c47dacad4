"""Exact and approximate nearest-neighbor search between query and target vectors.

Both inputs are ``(id, features)`` DataFrames of valid vectors, and neither is collected or
broadcast. Exact search covers every pair in tiles of bounded size and, when a limit is set, skips
pairs that can be pruned by a score bound. Approximate search is intended for large catalogs. It
clusters the targets into cells, as in an inverted file (IVF) index, and probes the top-ranked cells.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    expr,
    mode,
    when,
)

from shelfrank.defaults import SEED
from shelfrank.functions.numbers import hash_fraction
from shelfrank.functions.vectors import l2_normalize
from shelfrank.kernels.arrays import from_matrix, flatten_lists
from shelfrank.kernels.cells import Space
from shelfrank.kernels.tiles import VectorSearch
from shelfrank.operators import tiling
from shelfrank.operators.least_squares import gram_matrix
from shelfrank.operators.ranking import top_n_per_group
from shelfrank.operators.segments import fit_kmeans
from shelfrank.session import materialize, run_concurrently

KMEANS_ITERATIONS = 10


class Counted(NamedTuple):
    """A DataFrame of vectors with its row count and maximum vector dimension."""

    vectors: DataFrame
    n: int
    rank: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Counted":
        return cls(
            vectors,
            *vectors.selectExpr("count(*)", "nvl(max(size(features)), 1)").first(),
        )

    def per_tile(self, search: VectorSearch) -> int:
        """Return how many of these vectors fit in one tile as targets."""
        return tiling.compute_tile_capacity(search, self.rank)


def find_exact_matches(
    queries: DataFrame,
    targets: DataFrame,
    search: VectorSearch,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return exact ``(id, matches)``, best first, for each query with at least one match.

    ``excluded`` contains ``(id, match_id)`` pairs to filter out before the limit is applied.
    """
    queries, targets = _count_concurrently(queries, targets)
    return _merge_if_multi_tile(
        _brute_force_search(queries, targets, search, excluded), targets, search
    )


def pairs_above(
    queries: DataFrame, targets: DataFrame, search: VectorSearch
) -> DataFrame:
    """Return ``(id, match_id, score)`` for all pairs above the floor of a search with no limit."""
    return tiling.explode_matches(
        _brute_force_search(*_count_concurrently(queries, targets), search)
    )


def find_approximate_matches(
    queries: DataFrame,
    targets: DataFrame,
    search: VectorSearch,
    recall: float = 0.95,
    seed: int = SEED,
    recall_error: float = 0.01,
) -> DataFrame:
    """Approximate :func:`find_exact_matches` with a target ``recall``.

    The returned scores are exact. Cells are fitted to all targets in a space derived from all
    queries. The number of cells to probe is calibrated by brute force on a random sample of queries,
    sized to keep the standard error of the recall below ``recall_error``.
    """
    queries, targets = _count_concurrently(
        queries, _prune_duplicate_vectors(targets, search.limit)
    )
    if not queries.n or not targets.n:
        return _brute_force_search(queries, targets, search)
    index = CellIndex.build(queries, targets, search, seed)
    sample_size = max(math.ceil(recall * (1 - recall) / recall_error**2), 1)
    sample_queries = queries.vectors.orderBy(hash_fraction(seed, "id"), "id").limit(
        sample_size
    )
    n_probes = index.probes_for_recall(
        Counted(materialize(sample_queries), sample_size, queries.rank), recall
    )
    match_lists = index.match(
        materialize(index.to_most_promising(queries.vectors, n_probes))
    )
    return _merge_if_multi_tile(match_lists, targets, search)


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of targets clustered into cells. Tasks receive only the O(sqrt(n)) centroids.

    Targets whose dimension doesn't fit the space go into a final overflow cell, which every query
    probes. Queries are shuffled to shards, each containing several cells.
    """

    search: VectorSearch
    space: Space
    centres: np.ndarray
    targets: Counted
    sizes: dict[int, int]

    @classmethod
    def build(
        cls, queries: Counted, targets: Counted, search: VectorSearch, seed: int
    ) -> "CellIndex":
        """Cluster all ``targets`` in a space derived from all ``queries``."""
        vector_dim = F.size("features")
        index_dim = targets.vectors.agg(mode(vector_dim, deterministic=True)).first()[0]
        query_gram = gram_matrix(
            queries.vectors.select(l2_normalize("features").alias("features")),
            index_dim,
        )
        space = Space.for_queries(query_gram, search.cosine)

        @arrow_udf("array<double>")
        def project_targets(features: pa.Array) -> pa.Array:
            return from_matrix(space.target_points(features))

        points = targets.vectors.withColumn("point", project_targets("features"))
        n_cells = max(math.ceil(math.sqrt(targets.n) / 2), 2)
        clustered, centroids = fit_kmeans(
            points, "id", n_cells, seed, KMEANS_ITERATIONS
        )
        has_dim_mismatch = (
            vector_dim != index_dim if search.cosine else vector_dim > index_dim
        )
        cell = (
            when(has_dim_mismatch, len(centroids))
            .otherwise(col("cluster"))
            .alias("cell")
        )
        indexed_targets = materialize(clustered.select("id", "features", cell))
        cell_sizes = dict(indexed_targets.groupBy("cell").count().collect())
        return cls(
            search,
            space,
            centroids,
            targets._replace(vectors=indexed_targets),
            cell_sizes,
        )

    def to_most_promising(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Add a ``cells`` column with the top ``n_probes`` cells, plus the overflow cell if any."""
        space, centroids = self.space, self.centres

        @arrow_udf("array<int>")
        def select_top_cells(features: pa.Array) -> pa.Array:
            return from_matrix(space.most_promising(features, centroids, n_probes))

        probe_cells = select_top_cells("features")
        if len(centroids) in self.sizes:
            probe_cells = array_append(probe_cells, len(centroids))
        return queries.withColumn("cells", probe_cells)

    def match(self, queries: DataFrame) -> DataFrame:
        """Search each query's ``cells`` and return one match list per query and tile."""
        cells_per_shard = self._cells_per_shard
        target_counts = Counter()
        for cell, size in self.sizes.items():
            target_counts[cell // cells_per_shard] += size
        shard_sql = f"int(cell div {cells_per_shard})"
        sharded_queries = queries.withColumn(
            "shard",
            expr(f"explode(array_distinct(transform(cells, cell -> {shard_sql})))"),
        ).withColumn("cells", expr(f"filter(cells, cell -> {shard_sql} = shard)"))
        query_counts = dict(sharded_queries.groupBy("shard").count().collect())
        sharded_targets = self.targets.vectors.withColumn("shard", expr(shard_sql))
        capacity = self.targets.per_tile(self.search)
        return tiling.match_in_tiles(
            sharded_queries,
            sharded_targets,
            self.search,
            None,
            query_counts,
            target_counts,
            capacity,
        )

    def probes_for_recall(self, sample_queries: Counted, recall: float) -> int:
        """Return the minimum number of cells to probe to reach ``recall`` on the sample queries."""
        match_lists = _brute_force_search(sample_queries, self.targets, self.search)
        ground_truth = (
            tiling.explode_matches(
                _merge_if_multi_tile(match_lists, self.targets, self.search)
            )
            .join(self.targets.vectors.selectExpr("id AS match_id", "cell"), "match_id")
            .groupBy("id")
            .agg(collect_list("cell").alias("cells"))
            .join(sample_queries.vectors, "id")
            .toArrow()
        )
        if not len(ground_truth):
            return len(self.centres)
        probe_order = self.space.most_promising(
            ground_truth["features"], self.centres, len(self.centres)
        )
        # The padded last column is the overflow cell, which is included in the first probe.
        probe_depth = np.pad(np.argsort(probe_order, axis=1), [(0, 0), (0, 1)]) + 1
        return int(
            np.quantile(
                probe_depth[flatten_lists(ground_truth["cells"])],
                recall,
                method="higher",
            )
        )

    @property
    def _cells_per_shard(self) -> int:
        """Cells per shard, targeting two thirds of a slice so that few shards need splitting."""
        n_cells = len(self.centres) + 1
        capacity_ratio = self.targets.per_tile(self.search) / self.targets.n
        return (
            n_cells
            if capacity_ratio >= 1
            else max(int(n_cells * capacity_ratio * 2 / 3), 1)
        )


def _count_concurrently(*dfs: DataFrame) -> list[Counted]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(Counted.of, df) for df in dfs)
    )


def _merge_if_multi_tile(
    match_lists: DataFrame, targets: Counted, search: VectorSearch
) -> DataFrame:
    """Return one match list per query, skipping the merge if all targets fit in a single tile."""
    return (
        match_lists
        if targets.n <= targets.per_tile(search)
        else tiling.merge_matches(match_lists, search)
    )


def _prune_duplicate_vectors(targets: DataFrame, limit: int) -> DataFrame:
    """Keep each vector's ``limit + 1`` smallest ids: ties break by id, and one may be the query."""
    return materialize(
        top_n_per_group(targets, ["features"], ["id"], limit + 1).drop("pos")
    )


def _brute_force_search(
    queries: Counted,
    targets: Counted,
    search: VectorSearch,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Match every query against every target by treating all targets as a single cell."""
    sharded_queries = queries.vectors.selectExpr("id", "features", "0 AS shard")
    sharded_targets = targets.vectors.selectExpr(
        "id", "features", "0 AS shard", "0 AS cell"
    )
    return tiling.match_in_tiles(
        sharded_queries,
        sharded_targets,
        search,
        excluded,
        {0: queries.n},
        {0: targets.n},
        targets.per_tile(search),
    )
