"""Candidate generation for exact top-k search: prunes targets without losing any true match.

Targets are clustered in a space that is scaled along the principal axes of the queries. A target's
score exceeds its centroid's by at most their distance times the query norm, which prunes most pairs
if the vectors have any structure. The rest are scored in float32, whose error has a known bound,
so a pair that misses the threshold by more than that bound needs no exact score.
"""

from collections.abc import Iterator

import numpy as np

from shelfrank.kernels.arrays import row_chunks

# Per requested match: targets scored to set the initial threshold, and candidate list capacity.
INITIAL_TARGETS = 32
PLACES = 4
# Maximum cluster count, clusters that a query probes first, and targets that share an upper bound.
NUM_CLUSTERS = 64
INITIAL_CLUSTERS = 3
RING_TARGETS = 256
# Sample size and iterations for fitting the transforms and clusters. They affect speed, not results.
FIT_SAMPLE_ROWS = 4_096
KMEANS_ITERATIONS = 6
# Vectors whose norm is within this factor of 1 neither overflow nor underflow when multiplied.
MAX_SAFE_NORM = 1e100


class CandidateIndex:
    """Index of target vectors for top-``limit`` search, tuned to the distribution of ``queries``.

    Dot products within ``tie_margin`` of each other count as tied. Internally, queries are
    normalized to unit length and targets are scaled to a norm of at most 1.
    """

    def __init__(
        self, queries: np.ndarray, targets: np.ndarray, limit: int, tie_margin: float
    ):
        n, dim = targets.shape
        self._limit, self._tie_margin = limit, tie_margin
        self._longest = _mask_extreme_norms(_row_norms(targets).max())
        # Twice the worst-case float32 error from rounding both vectors and each step of the sum.
        self._error = (dim + 3) * float(np.finfo(np.float32).eps)
        target_transform, self._shrink = _fit_whitening_transforms(_subsample(queries))
        target_transform /= self._longest
        self._centres = _centres(
            _subsample(targets) @ target_transform,
            min(n // RING_TARGETS + 1, NUM_CLUSTERS),
        )

        labels, distances = np.empty(n, int), np.empty(n)
        for chunk in row_chunks(n, max(dim, NUM_CLUSTERS)):
            points = targets[chunk] @ target_transform
            labels[chunk] = _nearest_centroids(points, self._centres)
            distances[chunk] = _row_norms(points - self._centres[labels[chunk]])
        self._columns = np.lexsort((-distances, labels))
        self._places, self._distances = (
            np.argsort(self._columns),
            distances[self._columns],
        )
        offsets = np.searchsorted(
            labels[self._columns], np.arange(len(self._centres) + 1)
        )
        self._groups = list(map(range, offsets, offsets[1:]))
        self._targets = np.empty((n, dim), np.float32)
        for chunk in row_chunks(n, dim):
            self._targets[chunk] = targets[self._columns[chunk]] / self._longest

    def shortlists(
        self,
        queries: np.ndarray,
        min_score: float,
        excluded_rows: np.ndarray,
        excluded_columns: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate pairs' rows and columns, and a lower bound on each row's matches.

        The bound is NaN for a query that gets no candidates, because too many of its targets are
        nearly tied or its vector can't be normalized.
        """
        norms = _mask_extreme_norms(_row_norms(queries))
        is_indexed = excluded_columns < len(self._targets)
        unit_queries = queries / norms[:, None]
        scales = norms * self._longest
        excluded = np.sort(
            self._places[excluded_columns[is_indexed]] * len(unit_queries)
            + excluded_rows[is_indexed]
        )
        with np.errstate(over="ignore"):
            thresholds = np.clip(min_score / scales - self._error, -2, 2)
        candidates = _Lists(
            thresholds,
            2 * self._error + self._tie_margin / scales,
            excluded,
            self._limit,
        )

        points = unit_queries @ self._shrink
        unit_queries = unit_queries.astype(np.float32)
        centroid_scores = self._centres @ points.T
        for block in self._scored(unit_queries, self._openings(centroid_scores)):
            candidates.open_with(*block)
        is_top_cluster = (
            centroid_scores >= np.sort(centroid_scores, axis=0)[-INITIAL_CLUSTERS:][0]
        )
        for probe_mask in (is_top_cluster, ~is_top_cluster):
            probes = self._rings(
                np.where(probe_mask, centroid_scores, -np.inf),
                _row_norms(points),
                candidates,
            )
            for block in self._scored(unit_queries, probes):
                candidates.add(*block)
            candidates.tidy()
        positions, rows = np.divmod(candidates.pairs, len(unit_queries))
        return rows, self._columns[positions], candidates.bars * scales

    def _openings(
        self, centroid_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, range]]:
        """For each cluster, yield the queries that rank it first and its outermost targets."""
        best_clusters = centroid_scores.argmax(axis=0)
        for label, cluster in enumerate(self._groups):
            if len(cluster) >= self._limit:
                yield np.flatnonzero(best_clusters == label), cluster[
                    : INITIAL_TARGETS * self._limit
                ]

    def _rings(
        self, centroid_scores: np.ndarray, query_norms: np.ndarray, candidates: "_Lists"
    ) -> Iterator[tuple[np.ndarray, range]]:
        """Yield each cluster's target ranges, outermost first, with the queries not yet pruned."""
        for centroid_score, cluster in zip(centroid_scores, self._groups):
            rows = np.arange(len(query_norms))
            for start in cluster[::RING_TARGETS]:
                upper_bounds = (
                    centroid_score[rows] + query_norms[rows] * self._distances[start]
                )
                rows = rows[upper_bounds >= candidates.bars[rows]]
                yield rows, range(start, cluster.stop)[:RING_TARGETS]

    def _scored(
        self, unit_queries: np.ndarray, probes: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Yield blocks of query rows, target positions and their approximate scores."""
        for rows, positions in probes:
            targets = self._targets[positions.start : positions.stop]
            for chunk in row_chunks(len(rows), len(positions)):
                yield rows[chunk], positions, unit_queries[rows[chunk]] @ targets.T


class _Lists:
    """Candidate accumulator. A row's threshold (``bars``) trails its k-th best score by ``slack``.

    A pair is encoded as its target's position times the number of rows, plus its row.
    """

    def __init__(
        self,
        thresholds: np.ndarray,
        slack: np.ndarray,
        excluded: np.ndarray,
        limit: int,
    ):
        self.bars = thresholds
        self.pairs = np.zeros(0, int)
        self._scores = np.zeros(0)
        self._slack, self._limit = slack, limit
        self._barred = np.append(excluded, np.iinfo(int).max)
        self._new, self._n_new = [], 0

    def open_with(self, rows: np.ndarray, positions: range, block: np.ndarray) -> None:
        """Raise the thresholds of ``rows``, which must be sorted, using scores not yet recorded."""
        n_rows = len(self.bars)
        in_range = slice(
            *self._barred.searchsorted(
                [positions.start * n_rows, positions.stop * n_rows]
            )
        )
        excluded_positions, excluded_rows = np.divmod(self._barred[in_range], n_rows)
        in_block = np.isin(excluded_rows, rows)
        block[
            rows.searchsorted(excluded_rows[in_block]),
            excluded_positions[in_block] - positions.start,
        ] = -np.inf
        self._raise(rows, np.partition(block, -self._limit, axis=1)[:, -self._limit])

    def add(self, rows: np.ndarray, positions: range, block: np.ndarray) -> None:
        """Buffer the scores that meet their threshold, pruning first if there are too many."""
        active = np.flatnonzero(block.max(axis=1) >= self.bars[rows])
        rows, block = rows[active], block[active]
        meets_threshold = self._reached(rows, block)
        if np.count_nonzero(meets_threshold) > PLACES * self._limit * len(rows):
            self.open_with(rows, positions, block)
            self.bars[
                rows[self._reached(rows, block).sum(axis=1) > PLACES * self._limit]
            ] = np.nan
            meets_threshold = self._reached(rows, block)
        hits = np.flatnonzero(meets_threshold)
        row_idx, col_idx = np.divmod(hits, len(positions))
        self._new.append(
            (
                (positions.start + col_idx) * len(self.bars) + rows[row_idx],
                block.take(hits),
            )
        )
        self._n_new += len(hits)
        if self._n_new > self._limit * len(self.bars):
            self.tidy()

    def tidy(self) -> None:
        """Merge buffered pairs that aren't excluded, raise the thresholds and prune below them."""
        if not self._new:
            return
        pairs, scores = map(np.concatenate, zip(*self._new))
        is_allowed = self._barred[self._barred.searchsorted(pairs)] != pairs
        pairs = np.append(self.pairs, pairs[is_allowed])
        rows = pairs % len(self.bars)
        scores = np.append(self._scores, scores[is_allowed])
        # Scores are within 2 of 0, so a single sort orders them by row and then by score.
        sorted_keys = np.sort(4.0 * rows + scores)
        counts = np.bincount(rows)
        full_rows = np.flatnonzero(counts >= self._limit)
        self._raise(
            full_rows,
            sorted_keys[np.cumsum(counts)[full_rows] - self._limit] - 4.0 * full_rows,
        )
        is_over_capacity = (
            np.bincount(rows[scores >= self.bars[rows]]) > PLACES * self._limit
        )
        self.bars[np.flatnonzero(is_over_capacity)] = np.nan
        keep = scores >= self.bars[rows]
        self.pairs, self._scores, self._new, self._n_new = (
            pairs[keep],
            scores[keep],
            [],
            0,
        )

    def _reached(self, rows: np.ndarray, block: np.ndarray) -> np.ndarray:
        return block >= self.bars[rows, None].astype(np.float32)

    def _raise(self, rows: np.ndarray, kth_scores: np.ndarray) -> None:
        self.bars[rows] = np.maximum(self.bars[rows], kth_scores - self._slack[rows])


def _fit_whitening_transforms(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return target and query transforms that preserve dot products and whiten the queries."""
    unit_queries = np.nan_to_num(
        queries / _mask_extreme_norms(_row_norms(queries))[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        unit_queries.T @ unit_queries / len(unit_queries)
    )
    scales = np.sqrt(eigenvalues.clip(min=1e-6))
    return eigenvectors * scales, eigenvectors / scales


def _centres(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids with a few k-means iterations."""
    centroids = points[:: -(-len(points) // max_clusters)]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - _row_norms(centroids) ** 2 / 2).argmax(axis=1)


def _subsample(vectors: np.ndarray) -> np.ndarray:
    return vectors[:: len(vectors) // FIT_SAMPLE_ROWS + 1]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _mask_extreme_norms(norms: np.ndarray) -> np.ndarray:
    return np.where(
        (norms > 1 / MAX_SAFE_NORM) & (norms < MAX_SAFE_NORM), norms, np.nan
    )
