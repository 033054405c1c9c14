"""Score points against a model. The model is sent to the executors, so points are never shuffled.

Full distance tables use native Spark expressions. Nearest-cluster searches run on Arrow batches,
because expressions unrolled per cluster quickly exceed JVM compilation limits. Ties always go
to the lowest cluster id, and main clusters come before side clusters.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.bounded import ModelTooLargeError, max_model_rows
from pointfold.functions.kernels import match_by_tier, nearest, to_matrix
from pointfold.functions.vectors import constant_array, distance
from pointfold.models import (
    DEFAULT_GATE,
    OUTLIER,
    RETAINED,
    Centroids,
    Gate,
    Summaries,
    Tiers,
)
from pointfold.storage import materialize

_COVERAGE_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "cluster_id": pa.int64(),
        "n": pa.int64(),
        "cost": pa.float64(),
        "total_distance": pa.float64(),
        "worst_cost": pa.float64(),
        "worst_id": pa.int64(),
    }
)


def euclidean_distances(points: DataFrame, model: Centroids) -> DataFrame:
    """Return (point_id, cluster_id, distance) for every point-centroid pair."""
    clusters = [
        {"cluster_id": int(id_), "centre": centre.tolist()}
        for id_, centre in zip(model.ids, model.centres)
    ]
    element_type = "struct<cluster_id long, centre array<double>>"
    return points.select(
        "point_id", "features", F.inline(constant_array(clusters, element_type))
    ).select(
        "point_id",
        "cluster_id",
        distance("features", "centre", model.dimension).alias("distance"),
    )


def mahalanobis_distances(
    points: DataFrame, summaries: Summaries, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Return (point_id, cluster_id, distance) for every point and every cluster with more than one point."""
    labels, means, variances = gate.targets(summaries)
    clusters = [
        {**label, "mean": mean.tolist(), "variance": variance.tolist()}
        for label, mean, variance in zip(labels.to_pylist(), means, variances)
    ]
    element_type = "struct<cluster_id long, mean array<double>, variance array<double>>"
    return points.select(
        "point_id", "features", F.inline(constant_array(clusters, element_type))
    ).select(
        "point_id",
        "cluster_id",
        distance("features", "mean", summaries.dimension, "variance").alias("distance"),
    )


def nearest_centroid(
    points: DataFrame, model: Centroids, labels: pa.Table | None = None
) -> DataFrame:
    """Add the `cluster_id` of the nearest centroid and the Euclidean `distance` to it.

    Both are null for a null vector or an empty model. If given, `labels` must have one row per
    centroid, and its columns are added instead of `cluster_id`.
    """
    labels = pa.table({"cluster_id": model.ids}) if labels is None else labels
    return _add_nearest(points, labels, model.centres, None)


def nearest_in_table(
    points: DataFrame, centroids: DataFrame, dimension: int
) -> DataFrame:
    """Apply `nearest_centroid` using a (cluster_id, centroid) DataFrame of any size.

    A model too large to send to the executors is applied in batches, keeping each point's best
    match across batches.
    """
    try:
        return nearest_centroid(points, Centroids.from_frame(centroids, dimension))
    except ModelTooLargeError:
        centroid_rows = centroids.toLocalIterator()
    best_matches = points.withColumn(
        "_best", F.lit(None).cast("struct<distance double, cluster_id long>")
    )
    for batch in itertools.batched(centroid_rows, max_model_rows(dimension)):
        scored = nearest_centroid(best_matches, Centroids.from_rows(batch, dimension))
        scored = scored.withColumn(
            "_best", F.least("_best", F.struct("distance", "cluster_id"))
        )
        best_matches = materialize(
            scored.drop("cluster_id", "distance"), "nearest-so-far"
        )
    return best_matches.select("*", "_best.cluster_id", "_best.distance").drop("_best")


def nearest_summary(
    points: DataFrame, clusters: Summaries | Tiers, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Add the nearest cluster with more than one point and the Mahalanobis `distance` to it.

    No distance threshold is applied. The cluster is identified by `cluster_id`, plus `tier` if
    both tiers are given.
    """
    return _add_nearest(points, *gate.targets(clusters))


def match_summary(
    points: DataFrame,
    summaries: Summaries,
    gate: Gate = DEFAULT_GATE,
    unmatched: int | None = OUTLIER,
) -> DataFrame:
    """Add `cluster_id` and `distance` for the nearest cluster within the gate radius, else `unmatched` and null."""
    is_accepted = F.col("distance") < gate.radius(summaries.dimension)
    return nearest_summary(points, summaries, gate).withColumns(
        {
            "cluster_id": F.when(is_accepted, F.col("cluster_id")).otherwise(unmatched),
            "distance": F.when(is_accepted, F.col("distance")),
        }
    )


def check_acceptance(
    points: DataFrame, clusters: Summaries | Tiers, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Apply `nearest_summary` and add `accepted`, true if any eligible cluster is within the gate radius."""
    is_accepted = F.coalesce(
        F.col("distance") < gate.radius(clusters.dimension), F.lit(False)
    )
    return nearest_summary(points, clusters, gate).withColumn("accepted", is_accepted)


def route(points: DataFrame, tiers: Tiers, gate: Gate = DEFAULT_GATE) -> DataFrame:
    """Assign each point a `tier` and `cluster_id` without updating the summaries.

    A main cluster that accepts a point takes precedence over a nearer side cluster. A point that
    no cluster accepts is retained and has a null `cluster_id`.
    """
    destinations = placement_table(tiers, gate)
    _, means, variances = gate.targets(tiers)
    radius = gate.radius(tiers.dimension)
    n_main = len(gate.eligible(tiers.main))

    def route_batch(vectors: pa.Array) -> pa.Table:
        cluster_indices = match_by_tier(
            to_matrix(vectors, means.shape[1]), means, variances, radius, n_main
        )
        return destinations.take(cluster_indices + 1)

    return add_columns(points, route_batch, destinations.schema)


def placement_table(tiers: Tiers, gate: Gate) -> pa.Table:
    """Return (tier, cluster_id) for each routing destination: the retained set, then the eligible clusters."""
    clusters, _, _ = gate.targets(tiers)
    return pa.concat_tables(
        [pa.Table.from_pylist([{"tier": RETAINED}], clusters.schema), clusters]
    )


def compute_centroid_coverage(
    points: DataFrame, models: dict[str, Centroids]
) -> DataFrame:
    """Compute distance statistics for each non-empty cluster, for any number of models in one scan.

    Returns one row per `model_name` and `cluster_id` with the point count `n`, the sum of squared
    distances (`cost`), the sum of distances, and the squared distance and id of the farthest
    point. Ties go to the lowest id.
    """
    model_arrays = [(name, model.ids, model.centres) for name, model in models.items()]

    def compute_partial_coverage(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_ids = batch["point_id"].to_numpy()
            for name, cluster_ids, centres in model_arrays:
                n_clusters = len(centres)
                labels, costs = nearest(
                    to_matrix(batch["features"], centres.shape[1]), centres
                )
                worst_costs = np.zeros(n_clusters)
                worst_ids = np.full(n_clusters, np.iinfo(np.int64).max)
                np.maximum.at(worst_costs, labels, costs)
                is_worst = costs == worst_costs[labels]
                np.minimum.at(worst_ids, labels[is_worst], point_ids[is_worst])
                totals = [
                    np.bincount(labels, weights, n_clusters)
                    for weights in (None, costs, np.sqrt(costs))
                ]
                columns = [
                    pa.repeat(name, n_clusters),
                    cluster_ids,
                    *totals,
                    worst_costs,
                    worst_ids,
                ]
                yield pa.record_batch(columns, schema=_COVERAGE_SCHEMA).filter(
                    totals[0] > 0
                )

    return (
        points.select("point_id", "features")
        .mapInArrow(compute_partial_coverage, from_arrow_schema(_COVERAGE_SCHEMA))
        .groupBy("model_name", "cluster_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "cost", "total_distance")),
            F.max("worst_cost").alias("worst_cost"),
            F.expr("min_by(worst_id, struct(-worst_cost, worst_id)) AS worst_id"),
        )
    )


def add_columns(
    points: DataFrame, compute: Callable[[pa.Array], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Add or replace the columns that `compute` derives from each Arrow batch of `features`."""

    @F.arrow_udf(from_arrow_schema(schema))
    def score(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [column.combine_chunks() for column in compute(vectors)], fields=schema
        )

    # The generator blocks pushdown of filters on the result, which would evaluate the UDF twice.
    # Other filters are still pushed down to the scan.
    passthrough_cols = [
        f"`{name}`" for name in points.columns if name not in schema.names
    ]
    return points.select(*passthrough_cols, F.inline(F.array(score("features"))))


def _add_nearest(
    points: DataFrame,
    labels: pa.Table,
    centres: np.ndarray,
    variances: np.ndarray | None,
) -> DataFrame:
    def find_nearest(vectors: pa.Array) -> pa.Table:
        indices = np.zeros(len(vectors), dtype=np.int64)
        sq_dists = np.zeros(len(vectors))
        has_match = vectors.is_valid().to_numpy(zero_copy_only=False) & (
            len(centres) > 0
        )
        if has_match.any():
            indices[has_match], sq_dists[has_match] = nearest(
                to_matrix(vectors, centres.shape[1]), centres, variances
            )
        nearest_labels = labels.take(pa.array(indices, mask=~has_match))
        return nearest_labels.append_column(
            "distance", pa.array(np.sqrt(sq_dists), mask=~has_match)
        )

    return add_columns(
        points, find_nearest, labels.schema.append(pa.field("distance", pa.float64()))
    )
