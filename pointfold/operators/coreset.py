"""Refitting a k-means model on a distributed weighted sample (coreset)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.draws import DEFAULT_SEED, uniform
from pointfold.functions.kernels import (
    nearest,
    rows_by_label,
    squared_distances,
    sums_by_label,
    to_matrix,
)
from pointfold.models import Centroids, Summaries
from pointfold.operators.blocks import Block, PointBlocks, packed
from pointfold.operators.scoring import compute_centroid_coverage, nearest_centroid
from pointfold.operators.statistics import summarize
from pointfold.storage import temporary_path, write_and_read

MAX_ITERATIONS = 50
# Number of high-cost points evaluated as replacement centres.
CANDIDATE_SLOTS = 64


def refit_on_coreset(
    points: DataFrame, model: Centroids, error: float = 0.05, seed: int = DEFAULT_SEED
) -> Centroids:
    """Refit a model in three scans: one to compute sampling weights, one to sample, and a final full iteration.

    The sample is sized to estimate any model's cost to within `error`. Half is allocated evenly across
    clusters and half in proportion to cost, so both small clusters and poorly covered regions are represented
    (sensitivity sampling, Feldman and Langberg, 2011). A centre is relocated if the relative cost reduction is
    at least `error / 3`, which compensates for converging to a different local optimum than a full fit.
    """
    coverage = {
        row.cluster_id: row
        for row in compute_centroid_coverage(points, {"stored": model}).collect()
    }
    cost = math.fsum(row.cost for row in coverage.values())
    dimension = model.dimension
    if not cost:
        return model
    sample_size = len(model) * (dimension + 1) / error**2
    counts = [coverage[id_].n if id_ in coverage else 1 for id_ in model.ids]
    even_shares = pa.table({"even_share": 1 / (len(coverage) * np.array(counts))})
    probability = F.least(
        F.lit(1.0),
        sample_size / 2 * (F.col("even_share") + F.col("distance") ** 2 / cost),
    )
    selected = nearest_centroid(points, model, even_shares).filter(
        uniform("point_id", seed) < probability
    )
    priority = (
        F.col("distance") ** 2 / probability / (1 - uniform("point_id", seed + 1))
    )
    # Append the weight as an extra coordinate so that it is packed with the features.
    weighted = selected.withColumns(
        {"features": F.array_append("features", 1 / probability), "urgency": priority}
    )

    with temporary_path(points.sparkSession, "coreset") as path:
        sample = write_and_read(
            weighted.select("point_id", "features", "urgency"), path
        )
        top_points = (
            sample.orderBy(F.desc("urgency"), "point_id")
            .limit(CANDIDATE_SLOTS)
            .toArrow()
        )
        candidates = to_matrix(top_points["features"], dimension + 1)[:, :-1]
        with packed(sample, dimension + 1) as blocks:
            centres, cost = _run_weighted_lloyd(blocks, model.centres, error / 50)
            while len(centres) > 1 and cost:
                trial, trial_cost = _run_weighted_lloyd(
                    blocks,
                    _swap_least_useful_centre(blocks, centres, candidates),
                    error / 50,
                )
                if trial_cost > (1 - error / 3) * cost:
                    break
                centres, cost = trial, trial_cost

    summaries = Summaries.from_frame(
        summarize(nearest_centroid(points, Centroids.numbered(centres)), dimension),
        dimension,
    )
    centres[summaries.ids] = summaries.means
    return Centroids(model.ids, centres)


def _run_weighted_lloyd(
    sample: PointBlocks, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Run weighted Lloyd's until the relative cost drop is at most `tolerance`. Empty clusters keep their centres."""
    centres, cost = centres.copy(), np.inf

    def compute_weighted_sums(
        blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for _, _, rows in blocks:
            labels, costs = nearest(rows[:, :-1], centres)
            values = (
                np.column_stack([np.ones(len(rows)), costs, rows[:, :-1]])
                * rows[:, -1:]
            )
            yield 0, sums_by_label(labels, values, len(centres))

    for _ in range(MAX_ITERATIONS):
        (totals,) = sample.total(
            compute_weighted_sums, [(len(centres), sample.dimension + 1)]
        )
        previous_cost = cost
        cost = totals[:, 1].sum()
        has_points = totals[:, 0] > 0
        centres[has_points] = totals[has_points, 2:] / totals[has_points, :1]
        if cost >= (1 - tolerance) * previous_cost:
            break
    return centres, cost


def _swap_least_useful_centre(
    sample: PointBlocks, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the centres with the one that is cheapest to remove replaced by the candidate that reduces cost most."""

    def compute_cost_changes(
        blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for _, _, rows in blocks:
            vectors, weights = rows[:, :-1], rows[:, -1]
            (labels, costs), removal_costs = nearest(vectors, centres), np.zeros(
                len(centres)
            )
            for label, members in rows_by_label(labels):
                second_nearest_costs = nearest(
                    vectors[members], np.delete(centres, label, axis=0)
                )[1]
                removal_costs[label] = weights[members] @ (
                    second_nearest_costs - costs[members]
                )
            yield 0, removal_costs
            yield 1, np.maximum(
                costs - squared_distances(vectors, candidates[:, None]), 0
            ) @ weights

    removal_costs, gains = sample.total(
        compute_cost_changes, [(len(centres),), (len(candidates),)]
    )
    new_centres = centres.copy()
    new_centres[removal_costs.argmin()] = candidates[gains.argmax()]
    return new_centres
