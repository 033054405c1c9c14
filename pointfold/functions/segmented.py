"""Vectorized k-means over many small groups, each fully contained in one task."""

import numpy as np

from pointfold.functions.kernels import squared_distances, sums_by_label


def segmented_kmeans(
    points: np.ndarray, groups: np.ndarray, k: int, max_iterations: int
) -> np.ndarray:
    """Fit k-means per group and return labels numbered from 0 within each group.

    Points must be sorted by group number, then by id. All groups iterate together, and a group is
    skipped once it has converged (no point is reassigned).
    """
    labels = _assign_to_nearest_seeds(np.asfortranarray(points), groups, k)
    active = np.arange(len(points))
    for _ in range(max_iterations):
        new_labels = _reassign(
            np.asfortranarray(points[active]), groups[active], labels[active], k
        )
        group_changed = np.bincount(groups[active], new_labels != labels[active]) > 0
        labels[active] = new_labels
        active = active[group_changed[groups[active]]]
        if not len(active):
            break
    non_empty = np.zeros((groups[-1] + 1, k), dtype=np.int64)
    non_empty[groups, labels] = 1
    return non_empty.cumsum(axis=1)[groups, labels] - 1


def _assign_to_nearest_seeds(
    points: np.ndarray, groups: np.ndarray, k: int
) -> np.ndarray:
    """Run a farthest-first traversal in every group and label each point with its nearest seed."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    indices = np.arange(len(points))
    labels = np.zeros(len(points), dtype=np.int64)
    distances = squared_distances(points, points[starts[groups]])
    for seed in range(1, k):
        is_farthest = distances == np.maximum.reduceat(distances, starts)[groups]
        farthest = np.minimum.reduceat(
            np.where(is_farthest, indices, len(points)), starts
        )
        seed_distances = squared_distances(points, points[farthest[groups]])
        labels[seed_distances < distances] = seed
        distances = np.minimum(distances, seed_distances)
    return labels


def _reassign(
    points: np.ndarray, groups: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assign each point to the nearest mean among its group's non-empty clusters."""
    cluster_keys, cluster_idx = np.unique(groups * k + labels, return_inverse=True)
    means = (
        sums_by_label(cluster_idx, points, len(cluster_keys))
        / np.bincount(cluster_idx)[:, None]
    )
    key_to_row = np.full((groups[-1] + 1) * k, -1)
    key_to_row[cluster_keys] = np.arange(len(cluster_keys))
    distances = np.empty((len(points), k))
    for label in range(k):
        rows = key_to_row[groups * k + label]
        distances[:, label] = np.where(
            rows < 0, np.inf, squared_distances(points, means[rows])
        )
    return distances.argmin(axis=1)
