"""Partition vectors into regions by cosine similarity using spherical k-means (Dhillon and Modha, 2001)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FITTING_PASSES = 12
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class Regions:
    """One unit-norm centroid per region. Vectors are assigned by cosine similarity; ties go to the lowest index."""

    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_regions: int) -> "Regions":
        """Fit up to ``n_regions`` centroids to a non-empty sample, deduplicated so copies seed at most one centroid."""
        unit_vectors = np.unique(_normalise(sample), axis=0)
        regions = cls(np.random.default_rng(0).permutation(unit_vectors)[:n_regions])
        for _ in range(_FITTING_PASSES):
            sums = np.zeros_like(regions.centres)
            np.add.at(sums, regions.nearest(unit_vectors, 1)[:, 0], unit_vectors)
            regions = cls(
                _normalise(
                    np.where(sums.any(axis=1, keepdims=True), sums, regions.centres)
                )
            )
        return regions

    @property
    def width(self) -> int:
        """The dimensionality of the centroids."""
        return self.centres.shape[1]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest regions, nearest first. Vectors must match the centroid dimensionality."""
        if k == 1:
            return np.concatenate(
                [
                    cosines.argmax(axis=1, keepdims=True)
                    for cosines in self._cosines(vectors)
                ]
            )
        ranked = (
            np.argsort(-cosines, axis=1, kind="stable")
            for cosines in self._cosines(vectors)
        )
        return np.concatenate([regions[:, :k].copy() for regions in ranked])

    def sufficient_visits(
        self, queries: np.ndarray, neighbour_counts: np.ndarray, target_recall: float
    ) -> tuple[int, float]:
        """Estimate how many of their nearest regions the sampled queries must probe to reach ``target_recall``.

        ``neighbour_counts`` holds the number of true neighbours per query and region; each query needs at least one.
        Returns the probe count and a lower bound on recall (the mean minus two standard errors), which must meet the
        target. Probing all regions always suffices.
        """
        hits = np.take_along_axis(
            neighbour_counts, self.nearest(queries, len(self.centres)), axis=1
        ).cumsum(axis=1)
        recalls = hits / hits[:, -1:]
        lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / np.sqrt(
            len(recalls)
        )
        last_probe = int(np.argmax(lower_bounds >= min(target_recall, 1)))
        return last_probe + 1, float(lower_bounds[last_probe])

    def _cosines(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            yield _normalise(
                vectors[start : start + _VECTORS_PER_BATCH]
            ) @ self.centres.T


def _normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite vectors, leaving zero vectors unchanged. Rescales first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
