"""Detect boundary points whose cluster assignment could change.

Each centre has a drift bound: the maximum distance it may move. A point is stable if its assigned
centre stays the nearest even when it moves away, and any other centre moves closer, by its full bound.
"""

import numpy as np

from pointfold.functions.kernels import squared_distances, iter_tiles

# Inflates distance bounds to cover floating-point rounding error.
ROUNDING_SAFETY_FACTOR = 1 + 1e-9


def choose_drift_bounds(
    sample: np.ndarray, centres: np.ndarray, sizes: np.ndarray, fraction: float
) -> np.ndarray:
    """Choose drift bounds that leave only about `fraction` of the points in large clusters unstable.

    Centres of small clusters are volatile but usually far from most points. They get the largest
    bound that this distance allows, even if that makes their own few points unstable.
    """
    is_large = sizes >= 2 * fraction * sizes.mean()
    distances = np.sqrt(squared_distances(sample[:, None, :], centres))
    distances = distances[is_large[distances.argmin(axis=1)]]
    if len(centres) == 1 or not len(distances):
        return np.zeros(len(centres))
    margins = distances - distances.min(axis=1, keepdims=True)
    bound = np.quantile(np.sort(margins, axis=1)[:, 1], fraction) / 2
    return np.where(
        is_large,
        bound,
        np.maximum(np.quantile(margins, fraction / 10, axis=0) - bound, bound),
    )


def may_change_cluster(
    points: np.ndarray, centres: np.ndarray, drift_bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the points that could be reassigned while all centres stay within their drift bounds."""
    is_unstable = np.empty(len(points), dtype=bool)
    for tile in iter_tiles(len(points), len(centres)):
        distances = np.sqrt(squared_distances(points[tile], centres[:, None, :]))
        upper_bound = ROUNDING_SAFETY_FACTOR * (distances + drift_bounds[:, None]).min(
            axis=0
        )
        is_unstable[tile] = (distances - drift_bounds[:, None] <= upper_bound).sum(
            axis=0
        ) != 1
    return is_unstable
