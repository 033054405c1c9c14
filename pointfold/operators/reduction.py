"""Algorithms that reduce the points to a model-sized summary in Spark, then fit on the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size, create_local_df
from pointfold.functions.kernels import nearest, select_farthest_points, to_matrix
from pointfold.functions.weighted import lloyd
from pointfold.models import Centroids, Summaries
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.seeding import check_cluster_count
from pointfold.operators.statistics import summarize
from pointfold.storage import materialize

# Target number of coordinate values per downsampling bucket.
DOWNSAMPLE_VALUES = 1 << 17


def kmeans_on_cells(
    points: DataFrame, codebook: Centroids, k: int, max_iterations: int = 20
) -> DataFrame:
    """Run weighted k-means on the codebook's cells and return (point_id, cell_id, cluster_id).

    Each cell is represented by the mean of its points and weighted by their count. The points are
    scanned twice, regardless of the number of iterations.
    """
    dimension = codebook.dimension
    check_cluster_count(k, dimension)
    cells = Summaries.from_frame(
        summarize(nearest_centroid(points, codebook), dimension), dimension
    )
    cluster_ids = np.zeros(0, dtype=np.int64)
    if len(cells):
        _, labels, _ = lloyd(
            cells.means,
            cells.counts,
            cells.means[select_farthest_points(cells.means, k)],
            max_iterations,
        )
        cluster_ids = np.unique(labels, return_inverse=True)[1]
    cell_to_cluster = pa.table({"cell_id": cells.ids, "cluster_id": cluster_ids})
    used_centroids = codebook.take(np.isin(codebook.ids, cells.ids))
    return nearest_centroid(points, used_centroids, cell_to_cluster).select(
        "point_id", "cell_id", "cluster_id"
    )


def select_approx_seeds(
    points: DataFrame, k: int, dimension: int, oversampling: int = 2
) -> DataFrame:
    """Return (seed_no, point_id) for up to `k` distinct, well-separated points, independent of partitioning.

    Hash buckets of ids are reduced to farthest-first coresets of `oversampling` * k points, which
    are tree-merged the same way (composable coresets, Ceccarello, Pietracaprina and Pucci, 2019).
    A scan then finds points farther from the seeds than any candidate, and these supply further
    candidates. As with exact seeds, no point ends up farther from the seeds than they are from
    each other.
    """
    check_cluster_count(k, dimension)
    vectors = points.select("point_id", "features")
    uncovered, coresets, seed_ids = vectors, [], []
    while n_uncovered := uncovered.count():
        coresets.append(
            _downsample_by_bucket(uncovered, n_uncovered, oversampling * k, dimension)
        )
        candidates = pa.concat_tables(coresets, promote_options="default")
        check_model_size(len(candidates) * dimension, "the candidate seeds")
        seeds = _farthest_first_sample(candidates, k, dimension)
        seed_ids = seeds["point_id"].to_pylist()
        model = Centroids.numbered(to_matrix(seeds["features"], dimension))
        radius = math.sqrt(
            nearest(to_matrix(candidates["features"], dimension), model.centres)[
                1
            ].max()
        )
        outside_radius = nearest_centroid(vectors, model).filter(
            F.col("distance") > radius
        )
        uncovered = materialize(outside_radius.select(vectors.columns), "uncovered")
    return create_local_df(
        points.sparkSession, enumerate(seed_ids), "seed_no int, point_id long"
    )


def _farthest_first_sample(
    table: pa.Table, sample_size: int, dimension: int
) -> pa.Table:
    table = table.select(["point_id", "features"]).sort_by("point_id")
    return table.take(
        select_farthest_points(to_matrix(table["features"], dimension), sample_size)
    )


def _downsample_by_bucket(
    vectors: DataFrame, n_points: int, limit: int, dimension: int
) -> pa.Table:
    """At most `kept` of `count` points, by thinning hash buckets again and again."""
    schema = vectors.schema
    while n_points > limit:
        n_buckets = math.ceil(n_points / max(DOWNSAMPLE_VALUES // dimension, 8 * limit))
        bucketed = vectors.withColumn(
            "bucket", F.pmod(F.xxhash64("point_id"), F.lit(n_buckets))
        ).groupBy("bucket")
        vectors = bucketed.applyInArrow(
            lambda bucket: _farthest_first_sample(bucket, limit, dimension), schema
        )
        n_points = n_buckets * limit
    return vectors.toArrow()
