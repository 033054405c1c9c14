"""Approximate jobs that accept a bounded error in exchange for much less computation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pointfold.operators.codebook import fit_codebook, approx_nearest_centroid
from pointfold.operators.coreset import refit_on_coreset
from pointfold.operators.neighbours import NeighbourIndex
from pointfold.operators.points import as_points
from pointfold.operators.quality import distance_quantiles
from pointfold.operators.reduction import select_approx_seeds
from pointfold.operators.scoring import compute_centroid_coverage, nearest_centroid
from pointfold.operators.silhouette import estimate_silhouettes
from pointfold.operators.statistics import by_dimension
from pointfold.operators.updates import deduplicate_updates
from pointfold.sources.model_store import model_to_dataframe
from pointfold.sources.tables import DIMENSION, Tables
from pointfold.storage import Outputs


def kmeans_large_k(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write a codebook of up to 700 centroids, and label the points with it."""
    points = Tables(spark, tables_dir).points()
    model = fit_codebook(points, 700, DIMENSION).model
    Outputs(spark, output_dir).write(
        "centroids", model_to_dataframe(spark, "codebook", model)
    )
    return nearest_centroid(points, model).select("point_id", "cluster_id", "distance")


def approx_codebook_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point to a centroid of the stored codebook that is at most 0.9% farther than the nearest."""
    tables = Tables(spark, tables_dir)
    return approx_nearest_centroid(tables.points(), tables.model("codebook")).select(
        "point_id", "cluster_id", "distance"
    )


def approx_kmeans_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the current model on a coreset, and compute the new cluster sizes over all points."""
    tables = Tables(spark, tables_dir)
    points = tables.points()
    model = refit_on_coreset(points, tables.model("current"))
    sizes = dict(
        compute_centroid_coverage(points, {"refreshed": model})
        .select("cluster_id", "n")
        .collect()
    )
    centroids = model.to_frame(
        spark, n=np.array([sizes.get(cluster_id, 0) for cluster_id in model.ids])
    )
    return by_dimension(centroids, value="centroid").select(
        "cluster_id", "dim", "value", "n"
    )


def approx_farthest_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select 200 well-separated seeds, using one scan for selection and usually one for verification."""
    return select_approx_seeds(Tables(spark, tables_dir).points(), 200, DIMENSION)


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 distances within each cluster of the current model."""
    tables = Tables(spark, tables_dir)
    return distance_quantiles(
        tables.points(), tables.model("current"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the mean silhouette score of each cluster in the stored assignments."""
    return estimate_silhouettes(Tables(spark, tables_dir).members(), DIMENSION)


def approx_neighbour_search(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a search index of the points, then find and write the ten approximate nearest neighbours of each update."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    index = NeighbourIndex.build(tables.points(), DIMENSION, outputs.path("index"))
    updates = deduplicate_updates(
        as_points(tables["point_updates"], DIMENSION).select("update_id", "features")
    )
    neighbours = index.search(
        updates.withColumnRenamed("update_id", "request_id"), count=10
    )
    return outputs.write(
        "neighbours", neighbours.withColumnRenamed("request_id", "update_id")
    )
