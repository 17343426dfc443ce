"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector is quantised with its own codebook. Two codebooks of K centroids form a grid
of K * K cells, so a very fine partitioning costs only 2 * K distance computations per vector.
"""

from dataclasses import dataclass

import numpy as np

_CLUSTERING_STEPS = 12
_CALIBRATION_PAIRS = 4_000
_BATCH_ROWS = 256


def _squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _BATCH_ROWS + 1)


def _fit_codebook(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit a codebook with k-means, using the first points as the initial centroids."""
    centroids = points[:n_centroids].copy()
    for _ in range(_CLUSTERING_STEPS):
        assignments = np.concatenate(
            [
                _squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Fit two codebooks of `n_centroids` entries each. `sample` must already be shuffled."""
        return cls(
            *(
                _fit_codebook(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's `n_probes` nearest cells by distance, starting with the cell that contains it."""
        return np.concatenate(
            [self._traverse(chunk, n_probes) for chunk in _split_into_chunks(vectors)]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Merge the two halves' sorted distances into sorted sums with the multi-sequence algorithm.

        Each rank in the first half has a cursor to its next unvisited rank in the second. Each step
        selects the pair with the smallest total distance and advances its cursor.
        """
        codes, distances = [], []
        for half, codebook in zip(
            np.array_split(vectors, 2, axis=1), (self.first, self.second)
        ):
            all_distances = _squared_distances(half, codebook)
            codes.append(np.argsort(all_distances, axis=1, kind="stable")[:, :n_probes])
            distances.append(np.take_along_axis(all_distances, codes[-1], axis=1))
        second_distances = np.pad(
            distances[1], ((0, 0), (0, 1)), constant_values=np.inf
        )
        rows = np.arange(len(vectors))
        cursors = np.zeros_like(codes[0])
        cells = np.empty((len(vectors), n_probes), np.int64)
        for probe in range(n_probes):
            best = (
                distances[0] + np.take_along_axis(second_distances, cursors, axis=1)
            ).argmin(axis=1)
            cells[:, probe] = (
                codes[0][rows, best] * len(self.second)
                + codes[1][rows, cursors[rows, best]]
            )
            cursors[rows, best] += 1
        return cells

    def visits_for_recall(
        self, sample: np.ndarray, threshold: float, target_recall: float
    ) -> int:
        """Return the minimum number of cells to probe to reach `target_recall` on similar pairs.

        A pair is retrieved if either vector probes the other's cell. The target must hold both for pairs
        found in the sample by brute force and for synthetic pairs exactly at the threshold,
        since a sample of a large corpus contains few real pairs.
        """
        rng = np.random.default_rng(0)
        calibration_sets = (
            _sample_neighbor_pairs(sample, threshold, rng),
            _generate_threshold_pairs(sample, threshold, rng),
        )
        return max(
            self._visits_for(left, right, target_recall)
            for left, right in calibration_sets
        )

    def _visits_for(
        self, left: np.ndarray, right: np.ndarray, target_recall: float
    ) -> int:
        n_probes = min(8, self.n_cells)
        while True:
            left_cells = self.nearest_cells(left, n_probes)
            right_cells = self.nearest_cells(right, n_probes)
            retrieved = np.logical_or.accumulate(
                (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]),
                axis=1,
            )
            meets_target = retrieved.sum(axis=0) >= target_recall * len(left)
            if meets_target.any():
                return int(meets_target.argmax()) + 1
            n_probes = min(2 * n_probes, self.n_cells)


def _sample_neighbor_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Pair each vector in a subset of the sample with a random neighbour, skipping vectors that have none."""
    pairs = []
    for rows in _split_into_chunks(np.arange(min(len(sample), _CALIBRATION_PAIRS))):
        is_similar = sample[rows] @ sample.T >= threshold
        is_similar[np.arange(len(rows)), rows] = False
        pairs += [
            (row, rng.choice(np.flatnonzero(mask)))
            for row, mask in zip(rows, is_similar)
            if mask.any()
        ]
    return tuple(sample[np.array(pairs, np.int64).reshape(-1, 2).T])


def _generate_threshold_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Pair sampled vectors with randomly rotated copies whose cosine similarity equals `threshold`."""
    vectors = sample[np.arange(_CALIBRATION_PAIRS) % len(sample)]
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return vectors, threshold * vectors + np.sqrt(1 - threshold**2) * orthogonal
