"""Cluster quality metrics and model comparison based on point-to-centroid distances."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.kernels import squared_distances, iter_tiles
from pointfold.functions.vectors import distance
from pointfold.models import Centroids
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.scoring import compute_centroid_coverage, nearest_centroid
from pointfold.operators.statistics import centroids
from pointfold.storage import cached, materialize


def select_representatives(members: DataFrame, dimension: int, count: int) -> DataFrame:
    """Return the `count` members nearest to each centroid, with their distances. Ties go to the lowest id."""
    rank_window = Window.partitionBy("cluster_id").orderBy("distance", "point_id")
    with _cached_vectors(members) as vectors:
        with_centroids = skew_aware_join(
            vectors, centroids(vectors, dimension), ["cluster_id"], "n", dimension + 2
        )
        with_distances = with_centroids.withColumn(
            "distance", distance("features", "centroid", dimension)
        )
        # Spark applies the rank limit in each task before the shuffle, so no cluster is shuffled in full.
        nearest = with_distances.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= count)
        return materialize(
            nearest.select("cluster_id", "point_id", "distance"), "representatives"
        )


def compute_separation(members: DataFrame, dimension: int) -> DataFrame:
    """Return each cluster's size, mean and maximum distance to its centroid, and most overlapping cluster.

    Overlap is the sum of two clusters' spreads divided by the distance between their centroids.
    The mean of `rival_overlap` is the Davies-Bouldin index.
    """
    spark = members.sparkSession
    with _cached_vectors(members) as vectors:
        model = Centroids.from_frame(centroids(vectors, dimension), dimension)
        cluster_stats = (
            vectors.join(F.broadcast(model.to_frame(spark)), "cluster_id")
            .select(
                "cluster_id",
                distance("features", "centroid", dimension).alias("distance"),
            )
            .groupBy("cluster_id")
            .agg(
                F.count("*").alias("n"),
                F.avg("distance").alias("spread"),
                F.max("distance").alias("radius"),
            )
            .toArrow()
            .sort_by("cluster_id")
        )
    ids = model.ids
    centres = model.centres
    spreads = cluster_stats["spread"].to_numpy()

    @F.arrow_udf("rival_id long, rival_overlap double")
    def find_rival(cluster_ids: pa.Array) -> pa.Array:
        rival_indices, overlaps = _largest_overlaps(
            np.searchsorted(ids, cluster_ids.to_numpy()), centres, spreads
        )
        columns = [
            pa.array(values, mask=overlaps < 0)
            for values in (ids[rival_indices], overlaps)
        ]
        return pa.StructArray.from_arrays(columns, ["rival_id", "rival_overlap"])

    with_rivals = spark.createDataFrame(cluster_stats).withColumn(
        "rival", find_rival("cluster_id")
    )
    return with_rivals.select(*cluster_stats.column_names, "rival.*")


def compute_drift(members: DataFrame, dimension: int) -> DataFrame:
    """Return the size, share of the chunk and centroid shift for each cluster and `round_no`."""
    previous_centroid = F.lag("centroid").over(
        Window.partitionBy("cluster_id").orderBy("round_no")
    )
    return (
        centroids(
            members.filter("round_no IS NOT NULL"),
            dimension,
            ["cluster_id", "round_no"],
        )
        .withColumn("earlier", previous_centroid)
        .select(
            "cluster_id",
            "round_no",
            "n",
            (F.col("n") / F.sum("n").over(Window.partitionBy("round_no"))).alias(
                "share"
            ),
            distance("centroid", "earlier", dimension).alias("shift"),
        )
    )


def compare_models(points: DataFrame, models: dict[str, Centroids]) -> DataFrame:
    """Return each model's centroid count, non-empty cluster count, cost and mean distance."""
    model_sizes = pa.table(
        [list(models), [len(model) for model in models.values()]],
        schema=pa.schema({"model_name": pa.string(), "n_centroids": pa.int64()}),
    )
    return (
        compute_centroid_coverage(points, models)
        .unionByName(
            points.sparkSession.createDataFrame(model_sizes), allowMissingColumns=True
        )
        .groupBy("model_name")
        .agg(
            F.expr("max(n_centroids) AS n_centroids"),
            F.expr("count(cluster_id) AS n_used"),
            F.expr("coalesce(sum(cost), 0) AS cost"),
            F.expr("sum(total_distance) / sum(n) AS mean_distance"),
        )
    )


def farthest_points(points: DataFrame, models: dict[str, Centroids]) -> DataFrame:
    """Return the point farthest from its nearest centroid for each model. Ties go to the lowest id."""
    farthest = (
        "min_by(struct(worst_id AS point_id, cluster_id, sqrt(worst_cost) AS distance),"
        " struct(-worst_cost, worst_id)) AS farthest"
    )
    return (
        compute_centroid_coverage(points, models)
        .groupBy("model_name")
        .agg(F.expr(farthest))
        .select("model_name", "farthest.*")
    )


def distance_quantiles(
    points: DataFrame,
    model: Centroids,
    quantiles: dict[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return each cluster's size `n` and a named column per quantile of the distances to its centroid.

    Merges quantile sketches instead of sorting; a quantile's rank is off by at most `rank_error` * n.
    """
    approx_quantiles = F.percentile_approx(
        "distance", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        nearest_centroid(points, model)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n"), approx_quantiles.alias("quantiles"))
        .select(
            "cluster_id",
            "n",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


@contextmanager
def _cached_vectors(members: DataFrame) -> Iterator[DataFrame]:
    """Cache the member vectors, which usually come from a join, so a second pass does not recompute them."""
    with cached(members.select("point_id", "cluster_id", "features")) as vectors:
        yield vectors


def _largest_overlaps(
    indices: np.ndarray, centres: np.ndarray, spreads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and overlap of the most overlapping cluster for each cluster in `indices`.

    The overlap is -1 if all centres are identical.
    """
    rival_indices = np.zeros(len(indices), dtype=np.intp)
    max_overlaps = np.zeros(len(indices))
    for tile in iter_tiles(len(indices), len(centres)):
        dists = np.sqrt(squared_distances(centres[indices[tile], None, :], centres))
        overlaps = np.divide(
            spreads[indices[tile], None] + spreads,
            dists,
            out=np.full_like(dists, -1),
            where=dists > 0,
        )
        rival_indices[tile], max_overlaps[tile] = overlaps.argmax(axis=1), overlaps.max(
            axis=1
        )
    return rival_indices, max_overlaps
