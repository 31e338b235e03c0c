"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) for a single batch of unit vectors."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

KMEANS_ITERATIONS = 12
CALIBRATION_PAIRS = 4_000
# Number of sample vectors probed for dense clusters, and the minimum cluster size in the sample.
DENSE_CLUSTER_PROBES = 500
DENSE_CLUSTER_VECTORS = 50
NO_DENSE_CLUSTER = -1

_ROW_BATCH_SIZE = 2_000
_EPSILON = 1e-9


class MultiIndex:
    """An index with one codebook per vector half. A cell is a pair of codes, one from each.

    `visits` is the number of nearest cells a query must probe to reach `target_recall` for
    neighbours exactly at `threshold`; recall is higher for closer neighbours. `crowds` holds the
    centres of the sample's dense clusters (large groups of near-duplicates).
    """

    def __init__(
        self,
        sample: np.ndarray,
        codes: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.dimensions = sample.shape[1]
        # Any two vectors within half the threshold angle of the same centre meet the threshold.
        self._crowd_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
        self.crowds = _find_dense_cluster_centres(sample, self._crowd_cosine, rng)
        training_vectors = np.vstack(
            [sample[self.crowd_of(sample) == NO_DENSE_CLUSTER], self.crowds]
        )
        self.codes = min(codes, len(training_vectors))
        self.codebooks = [
            _fit_kmeans(half, self.codes, rng)
            for half in _split_halves(training_vectors)
        ]
        queries, neighbours = _generate_calibration_pairs(sample, threshold, rng)
        target_cells = next(self.traverse(neighbours))
        found = np.zeros(len(queries), bool)
        for self.visits, cells in enumerate(self.traverse(queries), 1):
            found |= cells == target_cells
            if found.mean() >= target_recall:
                break

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's first matching dense cluster, or `NO_DENSE_CLUSTER`."""
        in_cluster = vectors @ self.crowds.T >= self._crowd_cosine
        return (
            np.column_stack([~in_cluster.any(axis=1), in_cluster]).argmax(axis=1)
            + NO_DENSE_CLUSTER
        )

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with the cells to probe, starting with its own cell."""
        return np.column_stack(list(islice(self.traverse(vectors), self.visits)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both halves' codes sorted by distance, the visited cells form a prefix of each row. The
        next cell is the nearest on the frontier, which holds the first unvisited cell of each row.
        """
        distances = [
            _relative_squared_distances(*pair)
            for pair in zip(_split_halves(vectors), self.codebooks)
        ]
        row_codes, column_codes = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_distances, column_distances = (np.sort(half, axis=1) for half in distances)
        column_distances = np.pad(
            column_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_ids = np.arange(len(vectors))
        next_column = np.zeros(row_distances.shape, np.intp)
        frontier = row_distances + column_distances[:, :1]
        for step in range(self.codes**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_ids, row]
            yield row_codes[vector_ids, row] * self.codes + column_codes[
                vector_ids, column
            ]
            next_column[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_distances[vector_ids, row]
                + column_distances[vector_ids, column + 1]
            )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length without intermediate overflow or underflow. Zero rows stay zero."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(points, math.ceil(len(points) / _ROW_BATCH_SIZE))
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centres).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _find_dense_cluster_centres(
    sample: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    centres = np.empty((0, sample.shape[1]))
    unassigned = np.ones(len(sample), bool)
    for probe in rng.permutation(len(sample))[:DENSE_CLUSTER_PROBES]:
        is_neighbour = unassigned & (sample @ sample[probe] >= 2 * min_cosine**2 - 1)
        if unassigned[probe] and is_neighbour.sum() >= DENSE_CLUSTER_VECTORS:
            centre = l2_normalize(sample[is_neighbour].mean(axis=0, keepdims=True))
            in_cluster = unassigned & (sample @ centre[0] >= min_cosine)
            if in_cluster.sum() >= DENSE_CLUSTER_VECTORS:
                centres = np.vstack([centres, centre])
                unassigned = unassigned & ~in_cluster
    return centres


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sample vectors with synthetic neighbours at the given cosine similarity.

    Neighbours are offset along directions in which the sample varies. Each pair is returned in both
    orders, since either vector may be the query.
    """
    vectors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, CALIBRATION_PAIRS // 2))
    ]
    directions = sample_a - sample_b + 1e-6 * rng.standard_normal(vectors.shape)
    directions = l2_normalize(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbours = cosine * vectors + math.sqrt(1 - cosine**2) * directions
    return np.vstack([vectors, neighbours]), np.vstack([neighbours, vectors])
