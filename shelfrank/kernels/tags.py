"""Top-k dot product search between two blocks of sparse tag vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.numbers import RANK_PRECISION
from shelfrank.kernels.arrays import list_lengths, positions_in_runs, row_chunks

KIND_PAIRS_SCHEMA = "kind bigint, other_kind bigint, sim double"


def find_top_tag_matches(queries: pa.Table, targets: pa.Table, limit: int) -> pa.Table:
    """Return each query's top ``limit`` targets by dot product, keeping only positive scores.

    Both tables have a ``kind`` and a ``vector`` of weighted tags. Ties go to the smaller ``kind``.
    Terms are summed in the query's tag order, so a pair gets the same score in every block.
    """
    targets, n_targets = targets.sort_by("kind"), len(targets)
    columns, target_tags, target_weights = _flatten_tag_vectors(targets)
    vocabulary = target_tags.unique()
    target_tag_ids = pc.index_in(target_tags, vocabulary).to_numpy()
    by_tag = np.argsort(target_tag_ids)
    counts = np.bincount(target_tag_ids, minlength=len(vocabulary) + 1)
    offsets = np.cumsum(counts) - counts

    results = []
    for block in (queries[chunk] for chunk in row_chunks(len(queries), n_targets)):
        rows, query_tags, query_weights = _flatten_tag_vectors(block)
        query_tag_ids = (
            pc.index_in(query_tags, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        sizes = counts[query_tag_ids]
        postings = by_tag[
            np.repeat(offsets[query_tag_ids], sizes) + positions_in_runs(sizes)
        ]
        flat_idx = np.repeat(rows, sizes) * n_targets + columns[postings]
        sims = np.bincount(
            flat_idx,
            np.repeat(query_weights, sizes) * target_weights[postings],
            len(block) * n_targets,
        )
        sims = sims.reshape(len(block), n_targets)
        rank_keys = np.where(
            sims > 0, np.rint(sims * RANK_PRECISION), -1
        ) * n_targets - np.arange(n_targets)
        thresholds = np.partition(rank_keys, -min(limit, n_targets), axis=1)[
            :, [-min(limit, n_targets)]
        ]
        row_idx, col_idx = np.nonzero((rank_keys >= thresholds) & (sims > 0))
        pairs = [
            block["kind"].take(row_idx),
            targets["kind"].take(col_idx),
            sims[row_idx, col_idx],
        ]
        results.append(pa.table(pairs, ["kind", "other_kind", "sim"]))
    return pa.concat_tables(results)


def _flatten_tag_vectors(vectors: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, tag and weight of every vector entry."""
    entries = vectors["vector"].combine_chunks().flatten()
    rows = np.repeat(np.arange(len(vectors)), list_lengths(vectors["vector"]))
    return rows, entries.field("tag"), entries.field("weight").to_numpy()
