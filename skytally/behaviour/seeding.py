"""K-means centroid initialization from a small weighted histogram of the features."""

import numpy as np

_RESTARTS = 12
_MAX_ITERATIONS = 60


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum(
        (point_coords - center_coords[:, None]) ** 2
        for point_coords, center_coords in zip(points.T, centers.T)
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids with k-means++ (Arthur and Vassilvitskii, 2007).

    The result contains duplicates if there are fewer than ``k`` distinct points.
    """
    center_indices, sampling_weights = [], weights
    for _ in range(k):
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[center_indices]
        ).min(axis=0)
        sampling_weights = sampling_weights if sampling_weights.any() else weights
    return points[center_indices]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        assignments = _squared_distances(points, centers).argmin(axis=0)
        member_weights = (assignments == np.arange(len(centers))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        new_centers = np.divide(
            member_weights @ points,
            cluster_weights,
            out=centers.copy(),
            where=cluster_weights > 0,
        )
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
    return centers


def compute_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means several times and return the centroids with the lowest inertia."""
    rng = np.random.default_rng(seed)
    runs = (
        _run_weighted_kmeans(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(_RESTARTS)
    )
    return min(
        runs,
        key=lambda centers: weights @ _squared_distances(points, centers).min(axis=0),
    )
