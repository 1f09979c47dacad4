"""Batched ridge regression: fit one vector per entity from its partners' vectors and scores.

An entity is a user or product, and its partners are the products it rated or the users who rated
it. For an entity with n scores, the fitted vector minimises the sum of squared errors plus
``reg_param`` times n times the vector's squared L2 norm.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import (
    from_matrix,
    list_lengths,
    row_chunks,
    make_row_reader,
    to_lists,
    to_matrix,
)

SOLUTION_SCHEMA = "id bigint, n bigint, features array<double>, wanted_in array<int>, moments array<double>"
# A penalty below this fraction of a diagonal entry is lost to rounding when added to it.
MIN_RELATIVE_PENALTY = 1e-13


def by_owner(pairs: pa.Table) -> pa.Table:
    """Group a block's ``(id, partner, n, score, is_split, partner_block)`` rows by entity id.

    ``slots`` holds the indices of the entity's partners in the block's sorted distinct partner ids.
    ``wanted_in`` lists the blocks in which those partners are solved.
    """
    pairs = pairs.sort_by([("id", "ascending"), ("partner", "ascending")])
    entity_ids, offsets, degrees = np.unique(
        pairs["id"].to_numpy(), return_index=True, return_counts=True
    )
    slots = np.unique(pairs["partner"].to_numpy(), return_inverse=True)[1]
    routing_keys = np.unique(
        np.repeat(np.arange(len(entity_ids)), degrees) << 32
        | pairs["partner_block"].to_numpy()
    )
    return pa.table(
        {
            "block": pairs["block"].take(offsets),
            "id": entity_ids,
            "is_split": pairs["is_split"].take(offsets),
            "slots": to_lists(slots.astype(np.int32), degrees),
            "n": to_lists(pairs["n"].to_numpy(), degrees),
            "score": to_lists(pairs["score"].to_numpy(), degrees),
            "wanted_in": to_lists(
                routing_keys.astype(np.int32), np.bincount(routing_keys >> 32)
            ),
        }
    )


@dataclass(frozen=True)
class RidgeConfig:
    """Ridge regression settings and solvers.

    If set, ``background`` is added to every entity's Gram matrix. It represents a score of 0 for
    every possible partner, which is how an implicit-feedback model treats unrated pairs.
    """

    rank: int
    reg_param: float
    background: np.ndarray | None = None

    def solve_block(
        self,
        entities: pa.Table,
        partners: pa.Table,
        dual_coefs: np.ndarray | None = None,
    ) -> pa.Table:
        """Solve a block's entities, given ``(id, features)`` for exactly that block's partners.

        For an entity split across blocks, ``moments`` holds this block's partial normal
        equations, which :meth:`solve_split` sums and solves. See :meth:`fit_runs` for
        ``dual_coefs``.
        """
        slots, n, score = (
            entities[name].combine_chunks().flatten().to_numpy()
            for name in ("slots", "n", "score")
        )
        partner_indices = np.argsort(partners["id"].to_numpy())[slots]
        vectors = make_row_reader(partners["features"], self.rank)

        degrees = list_lengths(entities["slots"])
        is_split = entities["is_split"].to_numpy()
        offsets = np.cumsum(degrees) - degrees
        solutions = self.fit_runs(
            vectors, degrees, partner_indices, n, score, ~is_split, dual_coefs
        )

        moments = [None] * len(entities)
        for i in np.flatnonzero(is_split):
            rows = offsets[i] + np.arange(degrees[i])
            moments[i] = sum(
                _build_normal_equations(
                    vectors(partner_indices[chunk_rows]),
                    score[chunk_rows],
                    n[chunk_rows],
                )
                for chunk_rows in (
                    rows[chunk] for chunk in row_chunks(len(rows), self.rank)
                )
            ).ravel()
        total_counts = np.add.reduceat(n, offsets)
        return _build_solution_table(
            entities["id"], total_counts, solutions, entities["wanted_in"], moments
        )

    def fit_runs(
        self,
        vectors: Callable[[np.ndarray], np.ndarray],
        degrees: np.ndarray,
        partner_indices: np.ndarray,
        n: np.ndarray,
        score: np.ndarray,
        solve_mask: np.ndarray | bool = True,
        dual_coefs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Fit one vector per entity from pairs stored in consecutive runs of length ``degrees``.

        Entities excluded by ``solve_mask`` get a zero vector. When a vector is solved in dual form,
        as a weighted sum of partner vectors, each pair's weight is written to ``dual_coefs``.
        """
        offsets = np.cumsum(degrees) - degrees
        solutions = np.zeros((len(degrees), self.rank))
        for degree in np.unique(degrees):
            entity_indices = np.flatnonzero((degrees == degree) & solve_mask)
            for chunk in row_chunks(len(entity_indices), int(degree) * self.rank):
                rows = offsets[entity_indices[chunk], None] + np.arange(degree)
                design = vectors(partner_indices[rows])
                solutions[entity_indices[chunk]], weights = self._fit(
                    design, score[rows], n[rows]
                )
                if dual_coefs is not None and weights is not None:
                    dual_coefs[rows] = weights
        return solutions

    def fit_moments(self, moments: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve a batch of Gram matrices, each augmented with its right-hand side column."""
        grams = self._with_background(moments[..., :-1])
        return _solve(grams, moments[..., -1:], self.reg_param * n[:, None])[..., 0]

    def solve_split(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum and solve the partial normal equations of split entities; pass solved rows through.

        Input rows must be sorted by id.
        """
        current_id, moments, n, blocks = None, 0, 0, set()

        def solve_current_entity() -> list[pa.RecordBatch]:
            if current_id is None:
                return []
            vector = self.fit_moments(moments[None], np.array([n]))
            wanted_in = pa.array([sorted(blocks)], pa.list_(pa.int32()))
            return _build_solution_table(
                [current_id], [n], vector, wanted_in, [None]
            ).to_batches()

        for batch in batches:
            solved = batch.filter(batch["moments"].is_null())
            vectors = to_matrix(solved["features"], self.rank)
            wanted_in = solved["wanted_in"].cast(pa.list_(pa.int32()))
            passthrough = _build_solution_table(
                solved["id"], solved["n"], vectors, wanted_in, [None] * len(solved)
            )
            yield from passthrough.to_batches()
            for partial_row in batch.filter(
                batch["moments"].is_valid()
            ).to_struct_array():
                if partial_row["id"].as_py() != current_id:
                    yield from solve_current_entity()
                    current_id, moments, n, blocks = (
                        partial_row["id"].as_py(),
                        0,
                        0,
                        set(),
                    )
                moments = moments + partial_row["moments"].values.to_numpy().reshape(
                    self.rank, -1
                )
                n += partial_row["n"].as_py()
                blocks.update(partial_row["wanted_in"].as_py())
        yield from solve_current_entity()

    def _fit(
        self, design: np.ndarray, score: np.ndarray, n: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Solve a batch of equally sized regressions in primal or dual form, whichever is smaller.

        Most users have far fewer partners than the model has dimensions. The dual form has one
        equation per partner instead of one per dimension and gives the same vector. It applies
        only without ``background``, and also returns the dual coefficients (the partner weights).
        ``design`` may be modified in place.
        """
        penalty = self.reg_param * n.sum(axis=1, keepdims=True)
        design_t = design.transpose(0, 2, 1)
        if design.shape[1] < self.rank and self.background is None:
            dual_coefs = _solve(design @ design_t, score[..., None], penalty / n)
            return (design_t @ dual_coefs)[..., 0], dual_coefs[..., 0]
        # Scale by sqrt(n): a matrix times its own transpose costs half as much as a general product.
        sqrt_weights = np.sqrt(n)[..., None]
        design *= sqrt_weights
        rhs = design_t @ (score[..., None] * sqrt_weights)
        return (
            _solve(self._with_background(design_t @ design), rhs, penalty)[..., 0],
            None,
        )

    def _with_background(self, gram: np.ndarray) -> np.ndarray:
        return gram if self.background is None else gram + self.background


def gram_entries(
    vectors: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute the Gram matrix of ``features`` and yield one ``(place, value)`` row per entry."""
    gram = np.zeros((width, width))
    for batch in vectors:
        matrix = to_matrix(batch["features"], width)
        gram += matrix.T @ matrix
    yield pa.record_batch({"place": np.arange(gram.size), "value": gram.ravel()})


def to_feature_column(vectors: np.ndarray) -> pa.ListArray:
    """Convert solved vectors to an Arrow list column, raising if any value is not finite."""
    if not np.isfinite(vectors).all():
        raise FloatingPointError("the fit overflowed: some scores are too large for it")
    return from_matrix(vectors)


def _build_solution_table(
    ids, n, vectors: np.ndarray, wanted_in, moments: list
) -> pa.Table:
    columns = [
        ids,
        n,
        to_feature_column(vectors),
        wanted_in,
        pa.array(moments, pa.list_(pa.float64())),
    ]
    return pa.table(columns, ["id", "n", "features", "wanted_in", "moments"])


def _build_normal_equations(
    design: np.ndarray, score: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the weighted Gram matrix, augmented with the right-hand side as its last column."""
    return (design.T * n) @ np.column_stack([design, score])


def _solve(grams: np.ndarray, rhs: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Solve a batch of linear systems after adding the penalties to their diagonals in place.

    With very large scores, a penalty can be lost to rounding and leave the system singular, so
    each penalty is clamped to at least ``MIN_RELATIVE_PENALTY`` times its diagonal entry.
    """
    diagonals = np.einsum("sii->si", grams)
    diagonals += np.maximum(penalties, MIN_RELATIVE_PENALTY * diagonals)
    return np.linalg.solve(grams, rhs)
