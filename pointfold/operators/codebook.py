"""Fitting and applying codebooks with hundreds or thousands of centres."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointfold.functions.draws import DEFAULT_SEED
from pointfold.functions.kernels import (
    nearest,
    rows_by_label,
    squared_distances,
    to_matrix,
    uniform_draws,
)
from pointfold.functions.weighted import lloyd, kmeans_plus_plus_seeds
from pointfold.models import Centroids
from pointfold.operators.blocks import PointBlocks, packed
from pointfold.operators.iteration import refine
from pointfold.operators.lloyd import Fit, StopRule, assign
from pointfold.operators.scoring import add_columns
from pointfold.operators.seeding import check_cluster_count
from pointfold.operators.shortlist import collect_top_candidates

COST_CONVERGENCE_RULE = StopRule(max_iterations=20, cost_tolerance=0.01)
# Number of candidates sampled in each seeding pass, as multiples of k.
OVERSAMPLING = (0.1, 0.6, 0.8, 1.0)


def fit_codebook(
    points: DataFrame,
    k: int,
    dimension: int,
    rule: StopRule = COST_CONVERGENCE_RULE,
    seed: int = DEFAULT_SEED,
) -> Fit:
    """Fit up to `k` centres, seeded in a fixed number of passes (k-means||, Bahmani et al., 2012).

    Seeds are sampled in proportion to cost, so outliers do not dominate as they do in farthest-first seeding.
    """
    check_cluster_count(math.ceil(sum(OVERSAMPLING) * k), dimension)
    with packed(points, dimension) as blocks:
        if not blocks.groups:
            return Fit.empty(dimension)
        candidates = blocks.groups[0].lowest_features[None, :]
        for pass_index, factor in enumerate(OVERSAMPLING):
            sampled = _sample_by_cost(
                blocks, candidates, math.ceil(factor * k), seed + pass_index
            )
            candidates = np.unique(np.vstack([candidates, sampled]), axis=0)
        summaries = assign(blocks, [(0, Centroids.numbered(candidates))])[0].summaries
        seeds = kmeans_plus_plus_seeds(
            summaries.means, summaries.counts, k, np.random.default_rng(seed)
        )
        centres, _, _ = lloyd(
            summaries.means, summaries.counts, seeds, max_iterations=10
        )
        return refine(blocks, [(0, Centroids.numbered(centres))], rule)[0]


def _sample_by_cost(
    blocks: PointBlocks, centres: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Sample points without replacement, weighted by squared distance to the nearest centre."""

    def compute_priority(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        return nearest(points, centres)[1] / (1 - uniform_draws(ids, seed))

    return collect_top_candidates(blocks, [(0, compute_priority)], n_samples)[0].points


def approx_nearest_centroid(
    points: DataFrame, model: Centroids, tolerance: float = 0.009
) -> DataFrame:
    """Approximate `nearest_centroid`, with a relative distance error of at most `tolerance`.

    The centroids are grouped around pivots, and a point is compared only with the neighbours of
    its nearest pivot. The triangle inequality gives a lower bound on the distance to any other centroid.
    The search falls back to the full model only if that bound cannot guarantee the tolerance.
    """
    ids, centres = model.ids, model.centres
    pivots, neighbours, radii = _build_pivot_index(centres)

    def search(vectors: pa.Array) -> pa.Table:
        matrix = to_matrix(vectors, centres.shape[1])
        indices = np.empty(len(matrix), dtype=np.intp)
        sq_distances = np.empty(len(matrix))
        pivot_ids, pivot_sq_distances = nearest(matrix, pivots)
        for pivot, rows in rows_by_label(pivot_ids):
            local_indices, sq_distances[rows] = nearest(
                matrix[rows], centres[neighbours[pivot]]
            )
            indices[rows] = neighbours[pivot][local_indices]
        needs_fallback = ~(
            np.sqrt(sq_distances)
            <= (1 + tolerance) * (radii[pivot_ids] - np.sqrt(pivot_sq_distances))
        )
        indices[needs_fallback], sq_distances[needs_fallback] = nearest(
            matrix[needs_fallback], centres
        )
        return pa.table({"cluster_id": ids[indices], "distance": np.sqrt(sq_distances)})

    return add_columns(
        points, search, pa.schema({"cluster_id": pa.int64(), "distance": pa.float64()})
    )


def _build_pivot_index(
    centres: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the pivots, each pivot's neighbour indices, and its distance to the nearest non-neighbour centre."""
    weights = np.ones(len(centres))
    n_pivots = math.isqrt(len(centres))
    seeds = kmeans_plus_plus_seeds(
        centres, weights, n_pivots, np.random.default_rng(DEFAULT_SEED)
    )
    pivots, _, _ = lloyd(centres, weights, seeds, max_iterations=10)
    neighbours = []
    radii = []
    n_neighbours = 4 * n_pivots
    for pivot in pivots:
        distances = np.sqrt(squared_distances(centres, pivot))
        order = np.argsort(distances, kind="stable")
        neighbours.append(np.sort(order[:n_neighbours]))
        radii.append(distances[order[n_neighbours:]].min(initial=np.inf))
    return pivots, neighbours, np.array(radii)
