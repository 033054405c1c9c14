"""In-memory k-means on weighted vectors within the model size limit, such as cells aggregated by Spark."""

import numpy as np

from pointfold.functions.kernels import nearest, squared_distances, sums_by_label


def lloyd(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run weighted Lloyd's algorithm until convergence or `max_iterations`.

    Returns the centres, labels and squared distances. The centre of an empty cluster stays in the
    result unchanged but is excluded from later iterations.
    """
    centres = centres.copy()
    labels, distances = nearest(vectors, centres)
    for _ in range(max_iterations):
        totals = np.bincount(labels, weights, len(centres))
        active = np.flatnonzero(totals)
        centres[active] = (
            sums_by_label(labels, vectors * weights[:, None], len(centres))[active]
            / totals[active, None]
        )
        previous_labels, (indices, distances) = labels, nearest(
            vectors, centres[active]
        )
        labels = active[indices]
        if np.array_equal(previous_labels, labels):
            break
    return centres, labels, distances


def kmeans_plus_plus_seeds(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `k` distinct seeds using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    vectors = np.asfortranarray(vectors)
    seed_indices = [int(weights.argmax())]
    distances = squared_distances(vectors, vectors[seed_indices[0]])
    while len(seed_indices) < k and weights @ distances > 0:
        index, distances = choose_next_centre(vectors, weights, distances, 4, rng)
        seed_indices.append(index)
    return vectors[seed_indices]


def choose_next_centre(
    vectors: np.ndarray,
    weights: np.ndarray,
    distances: np.ndarray,
    num_trials: int,
    rng: np.random.Generator,
) -> tuple[int, np.ndarray]:
    """Sample candidate centres in proportion to their cost and select the one that minimizes total cost.

    Returns its index and the updated squared distances.
    """
    costs = weights * distances
    candidates = rng.choice(len(vectors), num_trials, p=costs / costs.sum())
    candidate_distances = np.minimum(
        distances, squared_distances(vectors, vectors[candidates, None, :])
    )
    best = (candidate_distances @ weights).argmin()
    return int(candidates[best]), candidate_distances[best]
