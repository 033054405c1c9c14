"""Dimensionality reduction with principal component analysis (PCA)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointfold.bounded import check_model_size, create_local_df
from pointfold.functions.kernels import to_matrix, to_vectors
from pointfold.operators.blocks import Block, packed
from pointfold.operators.scoring import add_columns

# Axes with variance below this threshold are treated as rounding noise, and their coordinates are set to 0.
MIN_VARIANCE = 1e-10
# Relative tolerance for ties between an axis's largest entries when choosing its sign.
_TIE_TOLERANCE = 1e-9
_MODEL_SCHEMA = "mean array<double>, axes array<array<double>>, eigenvalues array<double>, total_variance double"


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """PCA model: the data `mean`, unit-length `axes` as rows, the variance along each axis and the total variance."""

    mean: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def variance_shares(self) -> np.ndarray:
        return np.where(self.eigenvalues < MIN_VARIANCE, 0, self.eigenvalues) / max(
            self.total_variance, MIN_VARIANCE
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Self:
        row = df.first()
        return cls(
            np.array(row["mean"]),
            np.array(row.axes),
            np.array(row.eigenvalues),
            row.total_variance,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        row = (
            self.mean.tolist(),
            self.axes.tolist(),
            self.eigenvalues.tolist(),
            self.total_variance,
        )
        return create_local_df(spark, [row], _MODEL_SCHEMA)


def fit_axes(points: DataFrame, dimension: int, n_components: int) -> PrincipalAxes:
    """Fit the top `n_components` principal axes by population variance.

    Each axis is signed so that its first entry of largest magnitude is positive. The mean and the
    covariance are computed in two passes to avoid losing precision when the mean is large relative to
    the spread. Each task returns one matrix, and no points are shuffled. Empty input gives zero variances.
    """
    if not 1 <= n_components <= dimension:
        raise ValueError(
            f"the number of axes must be from 1 to the dimension, got {n_components}"
        )
    check_model_size(dimension**2, "the covariance matrix")
    mean, covariance = np.zeros(dimension), np.zeros((dimension, dimension))
    with packed(points, dimension) as blocks:
        if blocks.groups:
            n_points = blocks.groups[0].size
            origin = blocks.groups[0].lowest_features
            (offset_sum,) = blocks.total(
                lambda task_blocks: (
                    (0, (rows - origin).sum(axis=0)) for *_, rows in task_blocks
                ),
                [mean.shape],
            )
            mean = origin + offset_sum / n_points

            def compute_scatter_matrices(
                task_blocks: Iterator[Block],
            ) -> Iterator[tuple[int, np.ndarray]]:
                for *_, rows in task_blocks:
                    centred = rows - mean
                    yield 0, centred.T @ centred

            covariance = (
                blocks.total(compute_scatter_matrices, [covariance.shape])[0] / n_points
            )

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:n_components]
    max_abs_idx = (
        np.abs(axes) >= (1 - _TIE_TOLERANCE) * np.abs(axes).max(axis=1, keepdims=True)
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(n_components), max_abs_idx])
    return PrincipalAxes(
        mean,
        axes * signs[:, None],
        eigenvalues[::-1][:n_components].clip(0),
        float(covariance.trace()),
    )


def project(points: DataFrame, model: PrincipalAxes) -> DataFrame:
    """Replace `features` with its centred projection onto the model's axes, without a shuffle."""

    def project_batch(vectors: pa.Array) -> pa.Table:
        coordinates = (to_matrix(vectors, len(model.mean)) - model.mean) @ model.axes.T
        return pa.table(
            {
                "features": to_vectors(
                    np.where(model.eigenvalues < MIN_VARIANCE, 0.0, coordinates)
                )
            }
        )

    return add_columns(
        points, project_batch, pa.schema({"features": pa.list_(pa.float64())})
    )
