"""Cells (clusters) of similarly scoring target vectors, and selection of the cells to probe."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import row_chunks, to_matrix, normalize_rows


@dataclass(frozen=True)
class Space:
    """A transformed vector space in which distance between targets reflects score difference.

    Targets are multiplied by ``stretch`` and queries by its inverse transpose, which preserves
    their dot products. ``stretch`` is the Cholesky factor of the queries' second-moment matrix
    (Guo et al., 2016), so cells are narrow in the directions that most affect query scores.
    """

    stretch: np.ndarray
    cosine: bool

    @classmethod
    def for_queries(cls, second_moment: np.ndarray, cosine: bool) -> "Space":
        regularized = second_moment / (np.trace(second_moment) or 1) + 1e-4 * np.eye(
            len(second_moment)
        )
        return cls(np.linalg.cholesky(regularized), cosine)

    def target_points(self, targets: pa.Array) -> np.ndarray:
        return self._regular(targets) @ self.stretch

    def most_promising(
        self, queries: pa.Array, centroids: np.ndarray, num_probes: int
    ) -> np.ndarray:
        """Return the top ``num_probes`` cells for each query, by descending centroid score."""
        points = self._regular(queries) @ np.linalg.inv(self.stretch).T
        top_cells = np.zeros((len(points), min(num_probes, len(centroids))), np.int32)
        for rows in row_chunks(len(points), len(centroids)):
            top_cells[rows] = np.argsort(-points[rows] @ centroids.T, axis=1)[
                :, :num_probes
            ]
        return top_cells

    def _regular(self, vectors: pa.Array) -> np.ndarray:
        points = to_matrix(vectors, len(self.stretch))
        return np.nan_to_num(normalize_rows(points)) if self.cosine else points
