"""Task-level kernels for a Chosen Path similarity join: sketch, branch, search and verify."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels import texts
from shelfrank.llm.kernels.texts import RaggedArray

# One-byte MinHash tokens per text, used to select branches below a root and estimate similarity.
SKETCH_TOKENS = 128
# Nodes with at most this many members outside their largest known group are compared exhaustively.
LEAF_SIZE = 128
# Nodes at this depth are compared exhaustively regardless of size.
MAX_DEPTH = 24
# Expected number of a node's children shared by a pair exactly at the similarity threshold.
EXPECTED_SHARED_CHILDREN = 1.25
# Approximate limit on the number of comparison matrix cells in memory at once.
MATRIX_CELLS = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Forest:
    """Similarity join settings. Pairs with at least ``min_agreement`` equal tokens are candidates."""

    threshold: float
    shingle_words: int
    trees: int
    min_agreement: int
    seed: int

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, shingle_words: int, seed: int
    ) -> "Forest":
        """Build the smallest forest that achieves ``recall`` at the threshold, at any depth.

        The nodes shared by a pair form a branching process. Its extinction probability depends on
        the number of matching tokens, so it is averaged over that binomial distribution.
        """
        if not (0 < recall < 1 and 0 < threshold <= 1):
            raise ValueError(
                "recall must be between 0 and 1, and the threshold above 0 up to 1"
            )
        n_matches = np.arange(SKETCH_TOKENS + 1)
        coefficients = np.array(
            [math.comb(SKETCH_TOKENS, k) for k in range(SKETCH_TOKENS + 1)], float
        )
        pmf = (
            coefficients
            * threshold**n_matches
            * (1 - threshold) ** (SKETCH_TOKENS - n_matches)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))
        p_extra_branch, min_branches = math.modf(EXPECTED_SHARED_CHILDREN / threshold)
        p_extinction = np.zeros(SKETCH_TOKENS + 1)
        for _ in range(MAX_DEPTH):
            p_child_miss = 1 - n_matches / SKETCH_TOKENS * (1 - p_extinction)
            p_extinction = p_child_miss**min_branches * (
                1 - p_extra_branch + p_extra_branch * p_child_miss
            )
        p_tree_miss = np.where(
            n_matches < min_agreement, 1.0, 1 - threshold * (1 - p_extinction)
        )
        n_trees = next(n for n in count(1) if pmf @ p_tree_miss**n <= 1 - recall)
        return cls(threshold, shingle_words, n_trees, min_agreement, seed)

    def shingles(self, block: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes. A short, non-empty text is a single shingle."""
        words = texts.hash_words(texts.as_bytes(block), texts.WHITESPACE_SPLIT_TABLE)
        shingle_sets = []
        for row_words, ngrams in zip(
            words.rows(), texts.hash_ngrams(words, self.shingle_words).rows()
        ):
            if 0 < len(row_words) < self.shingle_words:
                ngrams = texts.hash_ngrams(
                    RaggedArray(row_words, np.array([0, len(row_words)])),
                    len(row_words),
                ).values
            ngrams.sort()
            shingle_sets.append(ngrams[texts.is_run_start(ngrams)])
        return RaggedArray(
            np.concatenate(shingle_sets),
            texts.sizes_to_offsets([len(row) for row in shingle_sets]),
        )

    def sketch(self, batch: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, first-level node per tree (``roots``) and ``tokens``."""
        hash_indices = np.arange(self.trees + SKETCH_TOKENS, dtype=np.uint64)
        multipliers = (
            texts.mix((hash_indices + 1) * texts.GOLDEN + self.seed % 2**64) | 1
        )
        sizes, roots, tokens = [], [], []
        for block in texts.blocks(batch):
            shingle_sets = self.shingles(block)
            is_nonempty = shingle_sets.sizes > 0
            starts = shingle_sets.bounds[:-1][is_nonempty]
            minhashes = np.zeros((len(block), len(multipliers)), np.uint64)
            minhashes[is_nonempty] = np.transpose(
                [
                    np.minimum.reduceat(shingle_sets.values * factor, starts)
                    for factor in multipliers
                ]
            )
            minhashes = texts.mix(minhashes + multipliers)
            sizes.append(shingle_sets.sizes)
            roots.append(minhashes[is_nonempty, : self.trees].ravel().view(np.int64))
            tokens += map(bytes, minhashes[:, self.trees :].astype(np.uint8))
        sizes = np.concatenate(sizes)
        roots = RaggedArray(
            np.concatenate(roots), texts.sizes_to_offsets(self.trees * (sizes > 0))
        )
        return pa.StructArray.from_arrays(
            [sizes, roots.to_arrow(), pa.array(tokens)],
            ["n_shingles", "roots", "tokens"],
        )

    def children(self, nodes: np.ndarray, tokens: np.ndarray) -> RaggedArray:
        """Return each member's child nodes. The parent node's hash selects which tokens are used."""
        fan_out = EXPECTED_SHARED_CHILDREN / self.threshold
        branch_indices = np.arange(math.ceil(fan_out), dtype=np.uint64)
        branches = texts.mix(
            nodes.view(np.uint64)[:, None] + (branch_indices + 1) * texts.GOLDEN
        )
        is_taken = branch_indices + branches / 2.0**64 < fan_out
        selected = np.take_along_axis(
            tokens, (branches % SKETCH_TOKENS).astype(np.intp), axis=1
        )
        children = texts.mix(branches + selected).view(np.int64)
        return RaggedArray(
            children[is_taken], texts.sizes_to_offsets(is_taken.sum(axis=1))
        )

    def branch(self, nodes: pa.Array, tokens: pa.Array) -> pa.Array:
        """Apply :meth:`children` to Arrow columns."""
        return self.children(nodes.to_numpy(), _token_matrix(tokens)).to_arrow()

    def search(self, batches: Batches, depth: int) -> Batches:
        """Search the subtree below each tile and yield the members that are in a candidate pair.

        Instead of emitting pairs, label each connected component of candidates with one ``node``:
        the ``id`` of one of its members.
        """
        for batch in batches:
            members = batch["members"].flatten()
            ids = members.field("id").to_numpy()
            groups = members.field("group").to_numpy()
            is_inner = members.field("is_inner").to_numpy(zero_copy_only=False)
            tokens = _token_matrix(members.field("tokens"))
            components = np.arange(len(ids))
            for node, (start, stop) in zip(
                batch["node"].to_numpy(), _iter_tile_bounds(batch)
            ):
                pairs = []
                for leaf in self._leaves(
                    node, np.arange(start, stop), depth, tokens, is_inner
                ):
                    outer = leaf[~is_inner[leaf]]
                    is_candidate = (
                        _agreement(tokens[outer], tokens[leaf]) >= self.min_agreement
                    )
                    left, right = np.nonzero(
                        is_candidate & (groups[outer, None] != groups[leaf])
                    )
                    if len(left):
                        pairs.append((outer[left], leaf[right]))
                if pairs:
                    left, right = np.hstack(pairs) - start
                    components[start:stop] = start + _connected_components(
                        stop - start, left, right
                    )
            is_paired = np.bincount(components, minlength=len(ids))[components] > 1
            yield pa.record_batch(
                {
                    "node": ids[components],
                    "id": ids,
                    "group": groups,
                    "load": members.field("load"),
                }
            ).filter(is_paired)

    def _leaves(
        self,
        node: int,
        rows: np.ndarray,
        depth: int,
        tokens: np.ndarray,
        is_inner: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the member rows of each leaf under this node, for exhaustive comparison.

        Besides small nodes, leaves include nodes whose members are so similar that branching
        wouldn't halve the pair count. The leaves therefore never have more pairs than the tile.
        """
        n_outer = len(rows) - np.count_nonzero(is_inner[rows])
        if n_outer == 0 or len(rows) == 1:
            return
        if n_outer > LEAF_SIZE and depth < MAX_DEPTH:
            children = self.children(np.full(len(rows), node), tokens[rows])
            order = np.argsort(children.values)
            nodes, sizes = np.unique(children.values, return_counts=True)
            if 2 * sizes @ sizes <= len(rows) ** 2:
                members = RaggedArray(
                    rows[children.row_numbers()[order]], texts.sizes_to_offsets(sizes)
                )
                for child, child_rows in zip(nodes, members.rows()):
                    yield from self._leaves(
                        child, child_rows, depth + 1, tokens, is_inner
                    )
                return
        yield rows

    def confirm(self, batches: Batches) -> Batches:
        """Verify each tile by exact Jaccard similarity; yield edges ``(a, b)`` spanning the matches."""
        for batch in batches:
            for tiles in texts.slices(batch["load"].to_numpy(), MATRIX_CELLS // 4):
                members = batch["members"][tiles].flatten()
                groups = members.field("group").to_numpy()
                blocks = texts.blocks(members.field("text"))
                shingle_sets = [
                    row for block in blocks for row in self.shingles(block).rows()
                ]
                components = np.arange(len(groups))
                for start, stop in _iter_tile_bounds(batch[tiles]):
                    left, right = np.nonzero(
                        _pairwise_jaccard(shingle_sets[start:stop]) >= self.threshold
                    )
                    components[start:stop] = start + _connected_components(
                        stop - start, left, right
                    )
                edges = pa.record_batch({"a": groups[components], "b": groups})
                yield edges.filter(groups[components] != groups)


def _iter_tile_bounds(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return pairwise(
        texts.sizes_to_offsets(
            pc.list_value_length(batch["members"]).to_numpy()
        ).tolist()
    )


def _token_matrix(tokens: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(tokens.to_pylist()), np.uint8).reshape(
        -1, SKETCH_TOKENS
    )


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching tokens between each row of ``left`` and each row of ``right``."""
    left_t = np.ascontiguousarray(left.T)[:, :, None]
    right_t = np.ascontiguousarray(right.T)[:, None]
    step = max(MATRIX_CELLS // (len(left) * len(right)), 1)
    return sum(
        (left_t[i : i + step] == right_t[i : i + step])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
        for i in range(0, SKETCH_TOKENS, step)
    )


def _pairwise_jaccard(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from shared shingles. Valid off the diagonal only."""
    sizes = np.array([len(row) for row in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = texts.is_run_start(shingles[order])
    is_shared = texts.is_tied(is_run_start)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    step = MATRIX_CELLS // len(shingle_sets)
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, n_columns, step):
        entries = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros(
            (len(shingle_sets), min(step, n_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _connected_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``size`` rows with the smallest row index in its connected component."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents
