"""Cluster-based imputation of missing feature values. Null, NaN and infinite values count as missing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import (
    nearest,
    squared_distances,
    iter_tiles,
    to_vectors,
)
from pointfold.functions.vectors import is_finite
from pointfold.models import Centroids, Summaries
from pointfold.operators.points import as_points
from pointfold.operators.scoring import add_columns, nearest_centroid
from pointfold.operators.statistics import summarize

_REPAIR_SCHEMA = pa.schema(
    {
        "cluster_id": pa.int64(),
        "n_filled": pa.int32(),
        "features": pa.list_(pa.float64()),
    }
)


def is_repairable(dimension: int) -> Column:
    """Check that `features` has the expected length and at least one finite value. Never evaluates to null."""
    has_finite_value = is_finite("features") | F.expr(
        "coalesce(exists(features, x -> abs(x) < double('inf')), false)"
    )
    return (
        F.expr(f"features IS NOT NULL AND size(features) = {dimension}")
        & has_finite_value
    )


def impute(df: DataFrame, model: Centroids) -> DataFrame:
    """Return the repairable rows with missing `features` values imputed, adding `cluster_id` and `n_filled`.

    Each point is assigned to the nearest centroid using only its observed coordinates. Missing values are
    filled with the mean of that cluster's complete points, falling back to the centroid if there are none.
    """
    dimension = model.dimension
    fill_values = model.centres.copy()
    labelled = nearest_centroid(as_points(df, dimension), model)
    complete_summaries = Summaries.from_frame(summarize(labelled, dimension), dimension)
    fill_values[np.searchsorted(model.ids, complete_summaries.ids)] = (
        complete_summaries.means
    )

    def impute_batch(vectors: pa.Array) -> pa.Table:
        points = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(float)
            .reshape(-1, dimension)
        )
        is_missing = ~np.isfinite(points)
        labels = np.empty(len(points), dtype=np.intp)
        complete_idx = np.flatnonzero(~is_missing.any(axis=1))
        partial_idx = np.flatnonzero(is_missing.any(axis=1))
        labels[complete_idx] = nearest(points[complete_idx], model.centres)[0]
        for row_idx in (
            partial_idx[tile]
            for tile in iter_tiles(len(partial_idx), model.centres.size)
        ):
            candidates = np.where(
                is_missing[row_idx, None], model.centres, points[row_idx, None]
            )
            labels[row_idx] = squared_distances(candidates, model.centres).argmin(
                axis=1
            )
        imputed = to_vectors(np.where(is_missing, fill_values[labels], points))
        return pa.table(
            [model.ids[labels], is_missing.sum(axis=1, dtype=np.int32), imputed],
            schema=_REPAIR_SCHEMA,
        )

    return add_columns(
        df.filter(is_repairable(dimension)), impute_batch, _REPAIR_SCHEMA
    )
