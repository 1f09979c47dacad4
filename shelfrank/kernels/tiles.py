"""Scores a block of query vectors against a block of target vectors and keeps the top matches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.functions.numbers import RANK_PRECISION
from shelfrank.kernels.arrays import (
    flatten_lists,
    list_lengths,
    positions_in_runs,
    row_chunks,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.kernels.shortlists import INITIAL_TARGETS, CandidateIndex

MATCH_LISTS_SCHEMA = "id bigint, matches array<struct<id:bigint,score:double>>"

# Sentinel scores for a pair that must not match, and for one that is kept with a null score.
MASKED_SCORE = -np.inf
UNDEFINED_SCORE = np.finfo(np.float64).min
# Scores this close to each other can still tie after rounding.
TIE_MARGIN = 2 / RANK_PRECISION
# Maximum number of targets scored at once.
STRIPE_TARGETS = 2_048
# Queries are processed in batches (bands). These cap the matches per batch when there is a limit,
# and the pairs per batch when there is none.
BAND_MATCHES = 1 << 18
BAND_PAIRS = 4_000_000
# Cell ids in an exhaustive search: targets in the candidate index, and all other targets.
PLAIN, ODD = 0, 1


@dataclass(frozen=True)
class VectorSearch:
    """A vector similarity search and its match criteria.

    The score is the dot product, or the cosine similarity if ``cosine`` is set, over the dimensions
    that both vectors have. Each query keeps its top ``limit`` scores strictly above ``floor``, and
    ties go to the smaller id. With ``rounded``, scores are compared at nine decimals. With
    ``skip_own_id``, queries and targets share an id space and self-matches are excluded.
    """

    cosine: bool = False
    limit: int | None = None
    floor: float | None = None
    rounded: bool = False
    keep_undefined: bool = False
    skip_own_id: bool = False

    def match_tile(self, queries: pa.Table, targets: pa.Table) -> pa.Table:
        """Return each query's matches, best first, omitting queries that have none.

        Targets have a ``cell``. Queries may have ``cells`` to restrict the search to, and a list
        of ``excluded`` target ids.
        """
        return pa.concat_tables(self.match_bands(queries, targets))

    def match_bands(self, queries: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        """Yield the result of :meth:`match_tile` one query batch at a time, in bounded memory."""
        if not len(queries) or not len(targets):
            yield _to_match_lists(queries, *_empty_matches())
            return
        is_indexed = self._to_screen(queries, targets)
        cells = (
            np.where(is_indexed, PLAIN, ODD)
            if is_indexed.any()
            else targets["cell"].to_numpy()
        )
        order = np.lexsort((targets["id"].to_numpy(), cells))
        scorer = Scorer(queries["features"], targets["features"], self.cosine, order)
        index = (
            scorer.screen(is_indexed.sum(), self.limit) if is_indexed.any() else None
        )
        targets = pa.table({"id": targets["id"], "cell": cells}).take(order)
        batch_size = max(
            BAND_MATCHES // self.limit if self.limit else BAND_PAIRS // len(targets), 1
        )
        for offset in range(0, len(queries), batch_size):
            batch = queries.slice(offset, batch_size)
            if index:
                candidates = self._screened(batch, targets, scorer, offset, index)
            else:
                blocks = self._blocks(batch, targets, scorer, offset)
                thresholds = np.full(len(batch), self._lowest)
                candidates = self._contenders(
                    blocks, thresholds, targets["id"].to_numpy()
                )
            yield _to_match_lists(batch, *self._best(*candidates))

    @property
    def _lowest(self) -> float:
        return (
            UNDEFINED_SCORE if self.floor is None else np.nextafter(self.floor, np.inf)
        )

    def _to_screen(self, queries: pa.Table, targets: pa.Table) -> np.ndarray:
        """Return a mask of the targets to index; all false unless they far outnumber ``limit``."""
        is_indexable = np.full(
            len(targets), bool(self.limit) and "cells" not in queries.column_names
        )
        if self.cosine and is_indexable.any():
            lengths = list_lengths(targets["features"])
            width = int(min(lengths.max(), list_lengths(queries["features"]).max()))
            is_indexable = lengths >= width
            for chunk in row_chunks(len(targets), width):
                is_indexable[chunk] &= to_matrix(targets["features"][chunk], width).any(
                    axis=1
                )
        return is_indexable & (
            is_indexable.sum() >= INITIAL_TARGETS * (self.limit or 0)
        )

    def _screened(
        self,
        batch: pa.Table,
        targets: pa.Table,
        scorer: "Scorer",
        offset: int,
        index: CandidateIndex,
    ) -> tuple:
        """Return a batch's candidates from the index, using brute force for pairs it can't cover."""
        ids = targets["id"].to_numpy()
        vectors = scorer.plain_left(slice(offset, offset + len(batch)))
        rows, columns, thresholds = index.shortlists(
            vectors, self._lowest, *self._excluded(batch, ids)
        )
        scores = scorer.of_plain_pairs(offset + rows, columns)
        above_floor = scores >= self._lowest
        index_candidates = (
            rows[above_floor],
            ids[columns[above_floor]],
            scores[above_floor],
        )

        probe_mask = np.ones((len(batch), 2), bool)
        probe_mask[:, PLAIN] = np.isnan(thresholds)
        fallback_queries = batch.append_column(
            "cells", to_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
        )
        blocks = self._blocks(fallback_queries, targets, scorer, offset)
        fallback_candidates = self._contenders(
            blocks, np.fmax(thresholds, self._lowest), ids
        )
        return tuple(map(np.concatenate, zip(index_candidates, fallback_candidates)))

    def _contenders(
        self, blocks: Iterator[tuple], thresholds: np.ndarray, ids: np.ndarray
    ) -> tuple:
        """Return the query rows, target ids and scores of a small superset of the matches.

        Each query has a score threshold that rises as better scores are found, so nearly all
        scores are pruned by a single comparison and never sorted.
        """
        top_scores = np.full((len(thresholds), self.limit or 0), MASKED_SCORE)
        buffer, n_buffered = [_empty_matches()], 0

        def filter_candidates() -> tuple:
            query_rows, target_ids, scores = map(np.concatenate, zip(*buffer))
            meets_threshold = scores >= thresholds[query_rows]
            return (
                query_rows[meets_threshold],
                target_ids[meets_threshold],
                scores[meets_threshold],
            )

        for rows, target_slice, block in blocks:
            if self.limit:
                active = np.flatnonzero(~(block.max(axis=1) < thresholds[rows]))
                if not len(active):
                    continue
                if 2 * len(active) < len(rows):
                    rows, block = rows[active], block[active]
                top_scores[rows] = _update_top_scores(top_scores[rows], block)
                thresholds[rows] = np.maximum(
                    thresholds[rows], top_scores[rows, 0] - TIE_MARGIN
                )
            row_idx, col_idx = np.divmod(
                np.flatnonzero(block >= thresholds[rows, None]), block.shape[1]
            )
            buffer.append(
                (rows[row_idx], ids[target_slice][col_idx], block[row_idx, col_idx])
            )
            n_buffered += len(row_idx)
            if self.limit and n_buffered > 3 * top_scores.size:
                remaining = filter_candidates()
                has_many_ties = len(remaining[0]) > 2 * top_scores.size
                buffer = [self._best(*remaining) if has_many_ties else remaining]
                n_buffered = len(buffer[0][0])
        return filter_candidates()

    def _blocks(
        self, batch: pa.Table, targets: pa.Table, scorer: "Scorer", offset: int
    ) -> Iterator[tuple]:
        """Yield blocks of batch rows, a target slice and their scores, with excluded pairs masked.

        The batch starts at row ``offset`` of the queries in ``scorer``.
        """
        excluded_rows, excluded_columns = self._excluded(
            batch, targets["id"].to_numpy()
        )
        for query_rows, target_slice in _iter_cell_blocks(batch, targets):
            in_slice = (excluded_columns >= target_slice.start) & (
                excluded_columns < target_slice.stop
            )
            row_idx, in_rows = _search_sorted(excluded_rows[in_slice], query_rows)
            row_idx = row_idx[in_rows]
            col_idx = excluded_columns[in_slice][in_rows] - target_slice.start
            for chunk in row_chunks(
                len(query_rows), target_slice.stop - target_slice.start
            ):
                block = scorer.between(offset + query_rows[chunk], target_slice)
                if self.cosine:
                    block[np.isnan(block)] = (
                        UNDEFINED_SCORE if self.keep_undefined else MASKED_SCORE
                    )
                in_chunk = slice(*np.searchsorted(row_idx, [chunk.start, chunk.stop]))
                block[row_idx[in_chunk] - chunk.start, col_idx[in_chunk]] = MASKED_SCORE
                yield query_rows[chunk], target_slice, block

    def _excluded(
        self, queries: pa.Table, target_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query rows and target rows of the excluded pairs, sorted by query row."""
        pairs = [(np.zeros(0, int), np.zeros(0, np.int64))]
        if self.skip_own_id:
            pairs.append((np.arange(len(queries)), queries["id"].to_numpy()))
        if "excluded" in queries.column_names:
            pairs.append(flatten_lists(queries["excluded"]))
        rows, ids = map(np.concatenate, zip(*pairs))
        by_row = np.argsort(rows, kind="stable")
        by_id = np.argsort(target_ids)
        positions, is_target = _search_sorted(ids[by_row], target_ids[by_id])
        return rows[by_row][is_target], by_id[positions[is_target]]

    def _best(
        self, rows: np.ndarray, target_ids: np.ndarray, scores: np.ndarray
    ) -> tuple:
        """Return each row's top matches, sorted by row and then by descending score."""
        if self.cosine:
            scores = np.where(scores == UNDEFINED_SCORE, scores, scores.clip(-1, 1))
        with np.errstate(over="ignore"):
            rank_keys = np.rint(scores * RANK_PRECISION) if self.rounded else scores
        order = np.lexsort((target_ids, -rank_keys, rows))
        if self.limit:
            order = order[positions_in_runs(np.bincount(rows)) < self.limit]
        return rows[order], target_ids[order], scores[order]


class Scorer:
    """Computes dot products or cosine similarities between two non-empty vector columns.

    The right vectors are arranged by ``order``, which defaults to their input order.
    """

    def __init__(
        self,
        left: pa.ChunkedArray,
        right: pa.ChunkedArray,
        cosine: bool,
        order: np.ndarray | None = None,
    ):
        order = np.arange(len(right)) if order is None else order
        self._cosine = cosine
        self._left_lengths = list_lengths(left)
        self._right_lengths = list_lengths(right)[order]
        width = min(self._left_lengths.max(), self._right_lengths.max())
        self._left = self._matrix(left, width, np.arange(len(left)))
        self._right = self._matrix(right, width, np.argsort(order))

    def _matrix(
        self, vectors: pa.ChunkedArray, width: int, positions: np.ndarray
    ) -> np.ndarray:
        """Build a matrix with the vectors at ``positions``, in chunks to avoid a second copy."""
        matrix = np.empty((len(vectors), width))
        for chunk in row_chunks(len(vectors), int(width)):
            block = to_matrix(vectors[chunk], width)
            matrix[positions[chunk]] = normalize_rows(block) if self._cosine else block
        return matrix

    def between(self, rows: np.ndarray | slice, columns: slice) -> np.ndarray:
        """Return the score matrix of the selected left and right vectors; NaN where undefined."""
        left = self._left[rows]
        right = self._right[columns]
        block = left @ right.T
        if self._cosine:
            _rescale_to_shared_dims(block, left, self._right_lengths[columns])
            _rescale_to_shared_dims(block.T, right, self._left_lengths[rows])
        return block

    def screen(self, n_targets: int, limit: int) -> CandidateIndex:
        """Index the first ``n_targets`` right vectors, whose scores must be plain dot products."""
        return CandidateIndex(self._left, self._right[:n_targets], limit, TIE_MARGIN)

    def plain_left(self, rows: slice) -> np.ndarray:
        """Return the selected left vectors; NaN for any whose scores aren't plain dot products."""
        is_rescaled = self._cosine & (self._left_lengths[rows] < self._left.shape[1])
        return np.where(is_rescaled[:, None], np.nan, self._left[rows])

    def of_plain_pairs(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Score individual (row, column) pairs, whose scores must be plain dot products."""
        scores = np.empty(len(rows))
        for chunk in row_chunks(len(rows), self._left.shape[1]):
            scores[chunk] = (self._left[rows[chunk]] * self._right[columns[chunk]]).sum(
                axis=1
            )
        return scores


def count_pairs_above(products: pa.Table, thresholds: tuple[float, ...]) -> pa.Table:
    """Count the ordered product pairs, in total and with a cosine above each threshold."""
    scorer = Scorer(products["features"], products["features"], cosine=True)
    n_above = np.zeros(len(thresholds), np.int64)
    for rows in row_chunks(len(products), len(products)):
        block = scorer.between(rows, slice(None))
        np.fill_diagonal(block[:, rows], np.nan)
        n_above += [np.count_nonzero(block > threshold) for threshold in thresholds]
    n_compared = np.full(len(thresholds), len(products) * (len(products) - 1))
    return pa.table(
        {
            "min_sim": np.array(thresholds, float),
            "compared": n_compared,
            "above": n_above,
        }
    )


def _empty_matches() -> tuple[np.ndarray, ...]:
    return np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)


def _to_match_lists(
    queries: pa.Table, rows: np.ndarray, target_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    nullable_scores = pa.array(scores, mask=scores == UNDEFINED_SCORE)
    entries = pa.StructArray.from_arrays([target_ids, nullable_scores], ["id", "score"])
    matched_rows, counts = np.unique(rows, return_counts=True)
    return pa.table(
        {"id": queries["id"].take(matched_rows), "matches": to_lists(entries, counts)}
    )


def _iter_cell_blocks(
    queries: pa.Table, targets: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the query rows that probe each cell, paired with each slice of that cell's targets."""
    has_cell_filter = "cells" in queries.column_names
    rows, probed_cells = (
        flatten_lists(queries["cells"])
        if has_cell_filter
        else (np.arange(len(queries)), 0)
    )
    cells = np.unique(targets["cell"].to_numpy(), return_index=True, return_counts=True)
    for cell, offset, size in zip(*cells):
        query_rows = rows[probed_cells == cell] if has_cell_filter else rows
        for start in range(offset, offset + size, STRIPE_TARGETS):
            yield query_rows, slice(start, min(start + STRIPE_TARGETS, offset + size))


def _update_top_scores(top_scores: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Merge a block into each row's approximate top-k scores, with the smallest score first.

    Only the maximum of each group of columns is considered. These are actual scores, so the
    smallest result never exceeds the true threshold, and there are far fewer to select from.
    """
    limit, width = top_scores.shape[1], block.shape[1]
    group_size = max(width // (4 * limit), 1)
    group_maxima = (
        block[:, : width - width % group_size]
        .reshape(len(block), group_size, -1)
        .max(axis=1)
    )
    return np.partition(np.hstack([top_scores, group_maxima]), -limit, axis=1)[
        :, -limit:
    ]


def _rescale_to_shared_dims(
    cosines: np.ndarray, unit_vectors: np.ndarray, lengths: np.ndarray
) -> None:
    """Where a column's vector is shorter, renormalize in place over the shared dimensions only."""
    for length in np.unique(lengths[lengths < unit_vectors.shape[1]]):
        with np.errstate(invalid="ignore", divide="ignore"):
            cosines[:, lengths == length] /= np.linalg.norm(
                unit_vectors[:, :length], axis=1
            )[:, None]


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a sorted array, and whether it is present."""
    positions = np.searchsorted(sorted_values, values)
    return positions, positions < np.searchsorted(sorted_values, values, side="right")
