"""The inverted multi-index of Babenko and Lempitsky (CVPR 2012), for unit vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_lists

_LLOYD_STEPS = 10
_ROWS_PER_BATCH = 2048


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into float64 rows, zero-padded to the longest."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. Cell `i * size + j` pairs codes `i` and `j`."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Fit `size` centroids per half with k-means. `sample` must be in random order."""
        halves = np.array_split(sample, 2, axis=1)
        return cls((_k_means(halves[0], size), _k_means(halves[1], size)))

    @property
    def cells(self) -> int:
        """The number of cells in the grid."""
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest cells by distance, starting with its own cell."""
        batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
        return np.vstack([self._traverse(batch, n_probes) for batch in batches])

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm on a batch of vectors.

        With both halves' codes sorted by distance, the frontier holds the nearest unvisited cell
        for each first code. Each step visits the nearest frontier cell and advances along its row.
        """
        size = len(self.codebooks[0])
        dims = [codebook.shape[1] for codebook in self.codebooks]
        resized = np.zeros((len(vectors), sum(dims)))
        resized[:, : vectors.shape[1]] = vectors[:, : sum(dims)]
        first_dists, second_dists = map(
            _distances, np.hsplit(resized, dims[:1]), self.codebooks
        )
        first_codes = np.argsort(first_dists)[:, :n_probes]
        second_codes = np.argsort(second_dists)
        first_dists = np.take_along_axis(first_dists, first_codes, axis=1)
        second_dists = np.pad(
            np.sort(second_dists), [(0, 0), (0, 1)], constant_values=np.inf
        )

        idx = np.arange(len(vectors))
        frontier = first_dists + second_dists[:, :1]
        columns = np.zeros(first_dists.shape, np.int64)
        cells = np.empty((len(vectors), n_probes), np.int64)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                first_codes[idx, row] * size + second_codes[idx, columns[idx, row]]
            )
            columns[idx, row] += 1
            frontier[idx, row] = (
                first_dists[idx, row] + second_dists[idx, columns[idx, row]]
            )
        return cells

    def probes_for_recall(
        self, queries: np.ndarray, targets: np.ndarray, recall: float
    ) -> int:
        """Return the probes needed for a `recall` fraction of `queries` to hit their target cell."""
        n_probes = 1
        while True:
            hits = (
                (self.nearest_cells(queries, n_probes) == targets[:, None])
                .sum(axis=0)
                .cumsum()
            )
            if hits[-1] >= recall * len(queries):
                return int(np.searchsorted(hits, recall * len(queries))) + 1
            n_probes = min(4 * n_probes, self.cells)


def rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction, to exactly the given cosine similarity."""
    orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to every centroid, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    codebook = points[:size].copy()
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    for _ in range(_LLOYD_STEPS):
        codes = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(codes, minlength=len(codebook))
        np.add.at(sums, codes, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook
