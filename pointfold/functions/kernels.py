"""NumPy kernels applied to a batch of points within a task. Matrices hold one vector per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Point-centre pairs scored per tile, sized so that the scores fit in the CPU cache.
TILE_PAIRS = 1 << 16
# Up to this many pairs, brute force is cheaper than prefiltering.
MAX_BRUTE_FORCE_PAIRS = 1 << 11
# Up to this many centres, scores use a centre-major layout instead of a point-major one.
SMALL_K_THRESHOLD = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """View an Arrow list column as a matrix, skipping null vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if (vectors.value_lengths().drop_null().to_numpy() != dimension).any():
        raise ValueError(
            f"expected vectors of {dimension} coordinates; check the dimension and use as_points"
        )
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column."""
    num_rows, dimension = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * dimension
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(
    points: np.ndarray, centres: np.ndarray, variances: np.ndarray | None = None
) -> np.ndarray:
    """Compute squared Euclidean distances, or squared diagonal Mahalanobis distances if given `variances`.

    Leading axes broadcast. Terms are summed in coordinate order, matching the column expression,
    so a pair's distance does not depend on the batch it is computed in.
    """
    total = 0.0
    with np.errstate(over="ignore", invalid="ignore"):
        for axis in range(points.shape[-1]):
            term = points[..., axis] - centres[..., axis]
            term *= term
            if variances is not None:
                term /= variances[..., axis]
            total += term
    return total


def nearest(
    points: np.ndarray, centres: np.ndarray, variances: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and its squared distance. Ties go to the lowest index."""
    return nearest_with_bound(points, centres, variances)[:2]


def nearest_with_bound(
    points: np.ndarray, centres: np.ndarray, variances: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `nearest`, but also return a lower bound on each point's squared distance to any other centre.

    A matrix product prefilters the centres. Points whose assignment could be affected by rounding
    error fall back to brute force, so the result is exact.
    """
    if len(centres) == 1 or len(points) * len(centres) <= MAX_BRUTE_FORCE_PAIRS:
        labels, distance = _nearest_brute_force(points, centres, variances)
        return labels, distance, distance
    labels, lower_bound = _screen(points, centres, variances)
    assigned_variances = None if variances is None else _rows(variances, labels)
    distance = squared_distances(points, _rows(centres, labels), assigned_variances)
    ambiguous = np.flatnonzero(~(lower_bound > distance))
    if len(ambiguous):
        labels[ambiguous], distance[ambiguous] = _nearest_brute_force(
            points[ambiguous], centres, variances
        )
        lower_bound[ambiguous] = distance[ambiguous]
    return labels, distance, lower_bound


def match(
    points: np.ndarray, means: np.ndarray, variances: np.ndarray, radius: float
) -> np.ndarray:
    """Return the index of each point's nearest mean strictly within the Mahalanobis radius, or -1 if none."""
    if not len(means):
        return np.full(len(points), -1)
    labels, distance = nearest(points, means, variances)
    return np.where(np.sqrt(distance) < radius, labels, -1)


def match_by_tier(
    points: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    radius: float,
    preferred: int,
) -> np.ndarray:
    """Apply `match` to the first `preferred` means, falling back to the rest for unmatched points."""
    labels = match(points, means[:preferred], variances[:preferred], radius)
    unmatched = np.flatnonzero(labels < 0)
    fallback_labels = match(
        points[unmatched], means[preferred:], variances[preferred:], radius
    )
    labels[unmatched] = np.where(fallback_labels < 0, -1, fallback_labels + preferred)
    return labels


def rows_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return an iterator of (label, row indices) for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels, np.split(order, starts[1:]))


def sums_by_label(
    labels: np.ndarray, values: np.ndarray, num_labels: int
) -> np.ndarray:
    """Sum the rows of `values` for each label from 0 to `num_labels` - 1."""
    return np.column_stack(
        [np.bincount(labels, column, num_labels) for column in values.T]
    )


def compute_cluster_stats(
    labels: np.ndarray, points: np.ndarray, num_labels: int
) -> np.ndarray:
    """Return one row of sufficient statistics per label: count, sums and sums of squares."""
    return np.column_stack(
        [
            np.bincount(labels, minlength=num_labels),
            sums_by_label(labels, points, num_labels),
            sums_by_label(labels, points * points, num_labels),
        ]
    )


def compute_moments(
    stats: np.ndarray, variance_floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Derive means and population variances (at least `variance_floor`) from `compute_cluster_stats` output."""
    dimension = stats.shape[1] // 2
    raw_moments = stats[:, 1:] / stats[:, :1]
    means = raw_moments[:, :dimension]
    return means, np.fmax(raw_moments[:, dimension:] - means**2, variance_floor)


def farthest_first(
    points: np.ndarray, distances: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Yield (index, squared distance) from an infinite farthest-first traversal. Ties go to the lowest index.

    `distances` holds each point's squared distance to the nearest previously selected point.
    """
    while True:
        index = int(distances.argmax())
        yield index, float(distances[index])
        distances = np.minimum(distances, squared_distances(points, points[index]))


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to `count` distinct points in farthest-first order, starting at index 0."""
    traversal = farthest_first(np.asfortranarray(points), np.full(len(points), np.inf))
    selected = []
    while len(selected) < min(count, len(points)):
        index, distance = next(traversal)
        if distance == 0:
            break
        selected.append(index)
    return np.array(selected, dtype=np.intp)


def uniform_draws(ids: np.ndarray, seed: int) -> np.ndarray:
    """Return a uniform value in [0, 1) per id, determined only by the id and the seed."""
    bits = ids.astype(np.uint64) ^ np.random.SeedSequence(seed).generate_state(
        1, np.uint64
    )
    # Shifts and multipliers of the SplitMix64 finaliser.
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return ((bits ^ (bits >> 31)) >> 11) / (1 << 53)


def iter_tiles(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Return row slices that split a `num_rows` by `num_cols` matrix into cache-sized tiles."""
    step = max(16, TILE_PAIRS // max(num_cols, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _screen(
    points: np.ndarray, centres: np.ndarray, variances: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's candidate nearest centre and a lower bound on its squared distance to the others.

    Expands (x - c)^2 into x^2 - 2xc + c^2 and scales down the two squared terms by more than the
    rounding error of the whole sum.
    """
    num_points, dimension = points.shape
    scale = 1 - 8 * (dimension + 4) * np.finfo(float).eps
    origin = np.sort(centres, axis=0)[len(centres) // 2]
    labels = np.empty(num_points, dtype=np.intp)
    lower_bound = np.empty(num_points)
    with np.errstate(over="ignore", invalid="ignore"):
        centres = centres - origin
        weights = np.ones((len(centres), 1)) if variances is None else 1 / variances
        constant = (weights * centres**2).sum(axis=1, keepdims=True)
        factors = np.hstack([-2 * weights * centres, scale * weights, scale * constant])

        terms = np.empty((factors.shape[1], num_points))
        shifted = np.subtract(points.T, origin[:, None], out=terms[:dimension])
        terms[dimension:-1] = (
            np.einsum("ij,ij->j", shifted, shifted) if variances is None else shifted**2
        )
        terms[-1] = 1

        for tile in iter_tiles(num_points, len(centres)):
            labels[tile], lower_bound[tile] = _argmin_and_second_min(
                factors, terms[:, tile]
            )
    return labels, lower_bound


def _argmin_and_second_min(
    factors: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmin and the second-smallest value of each column of `factors @ terms`."""
    columns = np.arange(terms.shape[1])
    # NumPy reductions are only fast along long contiguous axes, so make the longer axis contiguous.
    if len(factors) > SMALL_K_THRESHOLD:
        product = terms.T @ factors.T
        min_idx = product.argmin(axis=1)
        product[columns, min_idx] = np.inf
        return min_idx, product[columns, product.argmin(axis=1)]
    product = factors @ terms
    min_idx = (
        (product == product.min(axis=0))
        * np.arange(len(factors), dtype=np.uint8)[:, None]
    ).max(axis=0)
    product[min_idx, columns] = np.inf
    return min_idx, product.min(axis=0)


def _rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `matrix[indices]` in column-major order."""
    return matrix.T.take(indices, axis=1).T


def _nearest_brute_force(
    points: np.ndarray, centres: np.ndarray, variances: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.empty(len(points), dtype=np.intp)
    min_distances = np.empty(len(points))
    for tile in iter_tiles(len(points), len(centres)):
        distances = squared_distances(points[tile, None, :], centres, variances)
        # Overflow can produce NaN. Replace it with infinity so it is not treated as the minimum.
        distances = np.fmin(distances, np.inf)
        labels[tile], min_distances[tile] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return labels, min_distances
