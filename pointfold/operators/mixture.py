"""Soft clustering with a diagonal-covariance Gaussian mixture, fitted by expectation maximisation."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointfold.functions.kernels import (
    nearest,
    squared_distances,
    iter_tiles,
    to_matrix,
    to_vectors,
)
from pointfold.models import DEFAULT_GATE, Centroids
from pointfold.operators.blocks import Block, PointBlocks, packed
from pointfold.operators.scoring import add_columns

_MEMBERSHIP_SCHEMA = pa.schema(
    {"cluster_id": pa.int64(), "probability": pa.float64(), "log_density": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class Mixture:
    """Gaussian mixture with a weight and per-dimension means and variances for each cluster, sorted by id."""

    ids: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the responsibilities (clusters x points, columns sum to 1) and each point's log density.

        Uses the log-sum-exp trick to avoid underflow for distant outliers.
        """
        log_coeffs = (
            np.log(self.weights) - np.log(2 * np.pi * self.variances).sum(axis=1) / 2
        )
        distances = squared_distances(
            points, self.means[:, None], self.variances[:, None]
        )
        log_probs = log_coeffs[:, None] - np.fmin(distances, np.finfo(float).max) / 2
        scaled_probs = np.exp(log_probs - log_probs.max(axis=0))
        return scaled_probs / scaled_probs.sum(axis=0), log_probs.max(axis=0) + np.log(
            scaled_probs.sum(axis=0)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        vector_columns = {
            "means": to_vectors(self.means),
            "variances": to_vectors(self.variances),
        }
        return spark.createDataFrame(
            pa.table({"cluster_id": self.ids, "weight": self.weights, **vector_columns})
        )


def fit_mixture(
    points: DataFrame,
    centroids: Centroids,
    iterations: int = 20,
    variance_floor: float = DEFAULT_GATE.variance_floor,
) -> Mixture:
    """Fit a mixture from k-means centroids, in one pass per iteration. Clusters with zero weight are dropped."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")

    def hard_assign(vectors: np.ndarray) -> tuple[np.ndarray, None]:
        return (
            np.arange(len(centroids))[:, None] == nearest(vectors, centroids.centres)[0]
        ).astype(float), None

    with packed(points, centroids.dimension) as blocks:
        mixture = _reestimate(
            blocks, centroids.ids, centroids.centres, hard_assign, variance_floor
        )
        for _ in range(iterations - 1 if blocks.groups else 0):
            mixture = _reestimate(
                blocks, mixture.ids, mixture.means, mixture.memberships, variance_floor
            )
    return mixture


def predict_cluster(points: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the most likely `cluster_id` (lowest id on ties), its `probability` and the point's `log_density`."""

    def predict_batch(vectors: pa.Array) -> pa.Table:
        matrix = np.asfortranarray(to_matrix(vectors, mixture.means.shape[1]))
        predictions = []
        for tile in iter_tiles(len(matrix), len(mixture.ids)):
            probs, log_densities = mixture.memberships(matrix[tile])
            predictions.append(
                (mixture.ids[probs.argmax(axis=0)], probs.max(axis=0), log_densities)
            )
        return pa.table(
            list(map(np.concatenate, zip(*predictions))), schema=_MEMBERSHIP_SCHEMA
        )

    return add_columns(points, predict_batch, _MEMBERSHIP_SCHEMA)


def _reestimate(
    blocks: PointBlocks,
    ids: np.ndarray,
    prev_means: np.ndarray,
    membership_fn: Callable,
    variance_floor: float,
) -> Mixture:
    """Run one EM step. Moments are centred on the previous means so that small variances are not lost to rounding."""

    def compute_moments(
        task_blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for _, _, points in task_blocks:
            for tile in iter_tiles(len(points), prev_means.size):
                probs = membership_fn(points[tile])[0][:, :, None]
                diffs = points[tile].T - prev_means[:, :, None]
                yield from enumerate(
                    (
                        probs.sum(axis=1),
                        (diffs @ probs)[..., 0],
                        (diffs**2 @ probs)[..., 0],
                    )
                )

    soft_counts, sums, sq_sums = blocks.total(
        compute_moments, [(len(ids), 1), prev_means.shape, prev_means.shape]
    )
    weights = soft_counts[:, 0] / max(soft_counts.sum(), 1)
    non_empty = weights > 0
    mean_shifts = sums[non_empty] / soft_counts[non_empty]
    variances = np.fmax(
        sq_sums[non_empty] / soft_counts[non_empty] - mean_shifts**2, variance_floor
    )
    return Mixture(
        ids[non_empty],
        weights[non_empty],
        prev_means[non_empty] + mean_shifts,
        variances,
    )
