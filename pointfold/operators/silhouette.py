"""Estimate mean silhouette scores without computing all pairwise distances.

Each cluster is represented by a weighted sample (its anchors), biased towards outlying members
because they dominate mean distances (after Altieri, Pietracaprina, Pucci and Vandin, 2021). Every
member is compared with the anchors of its own cluster and of any cluster that could be nearest to it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointfold.bounded import MAX_MODEL_VALUES
from pointfold.functions.draws import DEFAULT_SEED, uniform
from pointfold.functions.kernels import (
    rows_by_label,
    squared_distances,
    iter_tiles,
    to_matrix,
)
from pointfold.functions.vectors import distance
from pointfold.models import Centroids, Summaries
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.statistics import summarize
from pointfold.storage import cached, materialize

# Maximum number of (member, cluster) pairs a task holds in memory at once.
MAX_PAIRS_PER_BATCH = 1 << 24
_QUERY_BLOCK_SCHEMA = "cluster_id long, point_ids array<long>, homes array<long>, coordinates array<double>"
_MEAN_DISTANCE_SCHEMA = "point_id long, cluster_id long, within double, between double"


def estimate_silhouettes(
    members: DataFrame, dimension: int, error: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each cluster's exact size `n` and the mean `silhouette` of all its members, to within `error`.

    The anchor sample is sized so that `error` is three standard errors of a mean distance.
    Clusters smaller than the sample size use all their members as anchors.
    """
    spark = members.sparkSession
    sample_size = math.ceil((1.2 / error) ** 2)
    with cached(members.select("point_id", "cluster_id", "features")) as vectors:
        clusters = Summaries.from_frame(summarize(vectors, dimension), dimension)
        scatters = clusters.variances(1e-100).sum(axis=1)
        cluster_stats = Centroids(clusters.ids, clusters.means).to_frame(
            spark, n=clusters.counts, scatter=scatters
        )
        relative_sq_dist = distance("features", "centroid", dimension) ** 2 / F.col(
            "scatter"
        )
        anchors = (
            skew_aware_join(vectors, cluster_stats, ["cluster_id"], "n", dimension + 3)
            .withColumn(
                "chance",
                F.least(F.lit(1.0), sample_size * (1 + relative_sq_dist) / F.col("n")),
            )
            .filter(uniform("point_id", seed) < F.col("chance"))
            .groupBy("cluster_id", "n")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(array_append(features, 1 / chance)))) AS anchors"
                )
            )
        )
        queries = skew_aware_join(
            _build_query_blocks(vectors, clusters, scatters),
            materialize(anchors, "anchors"),
            ["cluster_id"],
            size="n",
            values_per_group=2 * sample_size * (dimension + 1),
            broadcast_values=MAX_MODEL_VALUES // 8,
        )
        scores = (
            queries.mapInArrow(
                lambda batches: _compute_cluster_distances(batches, dimension),
                _MEAN_DISTANCE_SCHEMA,
            )
            .groupBy("point_id", "cluster_id")
            .agg(F.max("within").alias("a"), F.min("between").alias("b"))
            .groupBy("cluster_id")
            .agg(
                F.count("*").alias("n"),
                F.expr(
                    "avg(zeroifnull(try_divide(b - a, greatest(a, b)))) AS silhouette"
                ),
            )
        )
        return materialize(scores, "silhouettes")


def _build_query_blocks(
    vectors: DataFrame, clusters: Summaries, scatters: np.ndarray
) -> DataFrame:
    """Group members into blocks keyed by the target cluster they must be compared with.

    The mean distance to a cluster is at least the distance to its mean and at most the root mean
    square distance. These bounds prune all but a few of the other clusters.
    """
    ids = clusters.ids
    means = clusters.means
    schema = StructType.fromDDL(_QUERY_BLOCK_SCHEMA)

    def find_candidates(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        sq_dists = squared_distances(points[:, None], means)
        is_member = labels[:, None] == ids
        return is_member | (
            sq_dists
            <= np.where(is_member, np.inf, sq_dists + scatters).min(
                axis=1, keepdims=True
            )
        )

    def group_by_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in pa.table(batch).to_batches(
                max(1, MAX_PAIRS_PER_BATCH // len(ids))
            ):
                point_ids, labels = (
                    sub_batch["point_id"].to_numpy(),
                    sub_batch["cluster_id"].to_numpy(),
                )
                points = to_matrix(sub_batch["features"], means.shape[1])
                mask = np.vstack(
                    [
                        find_candidates(points[tile], labels[tile])
                        for tile in iter_tiles(len(points), len(ids))
                    ]
                )
                rows, targets = mask.nonzero()
                for target, indices in rows_by_label(targets):
                    block = [
                        ids[target],
                        point_ids[rows[indices]],
                        labels[rows[indices]],
                        points[rows[indices]].ravel(),
                    ]
                    yield pa.record_batch([[value] for value in block], schema.names)

    return vectors.mapInArrow(group_by_target, schema)


def _compute_cluster_distances(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    """Yield each point's mean distance to the target cluster: `within` for its own cluster, else `between`."""
    for batch in batches:
        for query in batch.to_struct_array():
            points = query["coordinates"].values.to_numpy().reshape(-1, dimension)
            anchors = query["anchors"].values.to_numpy().reshape(-1, dimension + 1)
            means = _mean_distances(
                points, anchors[:, :-1], anchors[:, -1] / anchors[:, -1].sum()
            )
            size = query["n"].as_py()
            is_member = query["homes"].values.to_numpy() == query["cluster_id"].as_py()
            # Rescale the intra-cluster mean to exclude the point's zero distance to itself.
            within = pa.array(
                means * size / max(size - 1, 1), mask=~is_member | (size == 1)
            )
            columns = [
                query["point_ids"].values,
                query["homes"].values,
                within,
                pa.array(means, mask=is_member),
            ]
            yield pa.record_batch(
                columns, ["point_id", "cluster_id", "within", "between"]
            )


def _mean_distances(
    points: np.ndarray, anchors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    # Shift the origin to an anchor to avoid catastrophic cancellation in the expanded squared distance.
    points, anchors = points - anchors[0], anchors - anchors[0]
    left = np.column_stack([points, (points**2).sum(axis=1), np.ones(len(points))])
    right = np.column_stack(
        [-2 * anchors, np.ones(len(anchors)), (anchors**2).sum(axis=1)]
    ).T
    return np.concatenate(
        [
            np.sqrt(np.abs(left[tile] @ right)) @ weights
            for tile in iter_tiles(len(points), len(anchors))
        ]
    )
