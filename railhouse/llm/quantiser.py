"""An inverted-file product quantiser (IVF-PQ; Jegou, Douze and Schmid, 2011) for radius search.

Both filters use exact distance bounds, so a poor fit slows the search but never reduces recall.
"""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_POINTS_PER_STEP = 1024
# Allows for rounding error in single-precision distances.
_DISTANCE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model with a coarse centroid per inverted list and a codebook per residual subspace."""

    centroids: np.ndarray
    """Shape: (lists, dimensions)."""
    codebooks: np.ndarray
    """Shape: (subspaces, codewords, dimensions per subspace)."""

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> "Quantiser":
        """Run k-means on the sample, then on each subspace of the residuals."""
        centroids = _k_means(sample, lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        subvectors = np.split(residuals, subspaces, axis=1)
        return cls(
            centroids,
            np.stack([_k_means(subvector, _CODEBOOK_SIZE) for subvector in subvectors]),
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, residual PQ code and reconstruction error."""
        list_ids = _nearest_centroids(points, self.centroids)
        residuals = points - self.centroids[list_ids]
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(subvectors, self.codebooks)],
            axis=1,
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            points.shape
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the lists each point must probe: its own and any with a nearby boundary.

        Two points in different lists lie on opposite sides of the hyperplane midway between their
        centroids. If they are within ``radius`` of each other, at least one is within half the
        radius of that hyperplane, so it probes the other's list.
        """
        sq_distances = _squared_distances(points, self.centroids)
        margins = sq_distances - np.take_along_axis(
            sq_distances, list_ids[:, None], axis=1
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return margins <= centroid_distances * radius + _DISTANCE_TOLERANCE

    def may_be_within(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of candidate (member, query) pairs using asymmetric distance computation.

        Queries are not quantised. Their distances to all codewords are precomputed, so the distance
        to a member takes one lookup per subspace. The estimate is off by at most that member's
        reconstruction error.
        """
        subvectors = np.split(
            queries - self.centroids[list_id], len(self.codebooks), axis=1
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, subspace_codes in zip(
            subvectors, self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subvector)[subspace_codes]
        return sq_distances <= (radius + errors[:, None] + _DISTANCE_TOLERANCE) ** 2


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1, keepdims=True)
    sq_distances += (right**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_POINTS_PER_STEP, len(points), _POINTS_PER_STEP))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm. Empty clusters keep their previous centroid."""
    centroids = np.random.default_rng(0).permutation(points)[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
