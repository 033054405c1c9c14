"""K-means and its variants. Unless a job says otherwise, seeding starts from the lowest id."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointfold.bounded import create_local_df
from pointfold.models import OUTLIER
from pointfold.operators import lloyd, seeding
from pointfold.operators.alignment import assign_aligned_labels
from pointfold.operators.blocks import packed
from pointfold.operators.classes import get_unambiguous_classes, assign_majority_classes
from pointfold.operators.kmeans import fit_each_k, fit_kmeans, fit_restarts
from pointfold.operators.mixture import fit_mixture, predict_cluster
from pointfold.operators.per_group import kmeans_per_group
from pointfold.operators.points import as_points
from pointfold.operators.reduction import kmeans_on_cells
from pointfold.operators.scoring import nearest_centroid, check_acceptance
from pointfold.operators.statistics import by_dimension, fit_scaling, standardize
from pointfold.operators.updates import deduplicate_updates
from pointfold.plans.warm_start import warm_start
from pointfold.sources.keyed_table import publish
from pointfold.sources.model_store import load_models, model_to_dataframe
from pointfold.sources.tables import (
    DIMENSION,
    EMBEDDING_DIMENSION,
    WIDE_DIMENSION,
    Tables,
)
from pointfold.storage import Outputs

K = 10


def embeddings_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the embeddings with k=10 and return each vector's cluster id and cluster size."""
    points = as_points(
        Tables(spark, tables_dir)["embeddings"],
        EMBEDDING_DIMENSION,
        "vec_id",
        "embedding",
    )
    fit = fit_kmeans(points, K, EMBEDDING_DIMENSION)
    sizes = pa.table(
        {"cluster_id": fit.model.ids, "cluster_size": fit.summaries.counts}
    )
    return nearest_centroid(points, fit.model, sizes).selectExpr(
        "point_id AS vec_id", "cluster_id", "cluster_size"
    )


def kmeans_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the high-dimensional points with k=20 and return each point's cluster and centroid distance."""
    points = as_points(Tables(spark, tables_dir)["wide_points"], WIDE_DIMENSION)
    return nearest_centroid(points, fit_kmeans(points, 20, WIDE_DIMENSION).model).drop(
        "features"
    )


def farthest_first_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select 30 initial centroids by farthest-first traversal."""
    return seeding.farthest_first_seeds(
        Tables(spark, tables_dir).points(), 30, DIMENSION
    )


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one Lloyd iteration from the `fine` model. Return new centroids, sizes and pending reassignment counts."""
    tables = Tables(spark, tables_dir)
    with packed(tables.points(), DIMENSION) as blocks:
        (initial,) = lloyd.assign(blocks, [(0, tables.model("fine"))])
        (updated,) = lloyd.step(blocks, [initial])
    centroids = updated.centroids.to_frame(
        spark, n=initial.summaries.counts, n_leaving=updated.departures
    )
    return by_dimension(centroids, value="centroid").select(
        "cluster_id", "dim", "value", "n", "n_leaving"
    )


def kmeans_early_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the points with k-means, stopping early to save work once few points change cluster."""
    points = Tables(spark, tables_dir).points()
    fit = fit_kmeans(points, K, DIMENSION, lloyd.EARLY_STOP)
    return nearest_centroid(points, fit.model).selectExpr(
        "point_id", "cluster_id", f"{fit.iterations} AS iterations"
    )


def kmeans_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cluster count, reassignment count and cost after each k-means iteration."""
    fit = fit_kmeans(Tables(spark, tables_dir).points(), K, DIMENSION)
    rows = [
        (step.iteration, step.n_clusters, step.n_moved, step.cost) for step in fit.trace
    ]
    return create_local_df(
        spark, rows, "iteration int, n_clusters int, n_moved long, cost double"
    )


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the k-means cost for several values of k, to help choose the number of clusters."""
    fits = fit_each_k(
        Tables(spark, tables_dir).points(), (2, 4, 6, 8, 12, 16), DIMENSION
    )
    rows = [
        (k, len(fit.model), fit.members.counts.max(initial=0), fit.cost)
        for k, fit in fits.items()
    ]
    return create_local_df(
        spark, rows, "k int, n_clusters int, largest long, cost double"
    )


def kmeans_best_restart(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the costs of five restarts with random first centroids. Write the lowest-cost model and its labels."""
    points = Tables(spark, tables_dir).points()
    outputs = Outputs(spark, output_dir)
    fits = fit_restarts(points, K, DIMENSION, restarts=5)
    best = min(
        fits.values(), key=lambda fit: fit.cost, default=lloyd.Fit.empty(DIMENSION)
    )
    outputs.write("centroids", model_to_dataframe(spark, "best_restart", best.model))
    outputs.write(
        "assignments",
        nearest_centroid(points, best.model).select("point_id", "cluster_id"),
    )
    rows = [
        (run_no, first_id, fit.cost, fit is best)
        for run_no, (first_id, fit) in enumerate(fits.items(), 1)
    ]
    return create_local_df(
        spark, rows, "run_no int, first_id long, cost double, is_best boolean"
    )


def kmeans_warm_start(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Warm-start k-means from the current model and write the result. Interrupted jobs resume from a checkpoint."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    fit = warm_start(tables.points(), tables.model("current"), outputs.path("progress"))
    publish(
        model_to_dataframe(spark, "current", fit.centroids),
        outputs.path("centroids"),
        key="cluster_id",
    )
    centroids = fit.centroids.to_frame(spark, n=fit.members.counts)
    return by_dimension(centroids, value="centroid").select(
        "cluster_id", "dim", "value", "n"
    )


def kmeans_fit_and_score(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model, reload it to score the update feed, and write the deduplicated scores."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    centroids = outputs.write(
        "centroids",
        model_to_dataframe(
            spark, "fitted", fit_kmeans(tables.points(), K, DIMENSION).model
        ),
    )
    model = load_models(centroids, DIMENSION).get(
        "fitted", lloyd.Fit.empty(DIMENSION).model
    )
    scored = nearest_centroid(as_points(tables["point_updates"], DIMENSION), model)
    return outputs.write(
        "scores",
        deduplicate_updates(scored.select("update_id", "cluster_id", "distance")),
    )


def kmeans_standardized(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means on standardized features and write the centroids and scaling parameters."""
    points = Tables(spark, tables_dir).points()
    outputs = Outputs(spark, output_dir)
    mu, sigma = fit_scaling(points, DIMENSION)
    scaled = standardize(points, mu, sigma)
    model = fit_kmeans(scaled, K, DIMENSION).model
    outputs.write("centroids", model_to_dataframe(spark, "standardized", model))
    outputs.write(
        "scaling",
        create_local_df(
            spark, zip(range(DIMENSION), mu, sigma), "dim int, mu double, sigma double"
        ),
    )
    return nearest_centroid(scaled, model).select("point_id", "cluster_id")


def kmeans_without_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster only the points accepted by an existing cluster, so that outliers (-1) are never chosen as seeds."""
    tables = Tables(spark, tables_dir)
    flagged = check_acceptance(tables.points(), tables.tiers()).select(
        "point_id", "features", "accepted"
    )
    model = fit_kmeans(flagged.filter("accepted"), K, DIMENSION).model
    labelled = nearest_centroid(flagged, model)
    return labelled.selectExpr(
        "point_id", f"IF(accepted, cluster_id, {OUTLIER}) AS cluster_id"
    )


def kmeans_stable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit k-means and align each cluster's id with its members' most common label in the previous run."""
    tables = Tables(spark, tables_dir)
    points = tables.points()
    labelled = assign_aligned_labels(
        points, fit_kmeans(points, K, DIMENSION).model, tables["assignments"]
    )
    return labelled.select("point_id", "cluster_id", "inherited")


def soft_membership_fit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write a mixture model initialized from the current model.

    Returns each point's cluster, membership probability and log density.
    """
    tables = Tables(spark, tables_dir)
    mixture = fit_mixture(tables.points(), tables.model("current"))
    Outputs(spark, output_dir).write("mixture", mixture.to_frame(spark))
    return predict_cluster(tables.points(), mixture).select(
        "point_id", "cluster_id", "probability", "log_density"
    )


def kmeans_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run k-means with k=3 independently for each `source_id`."""
    return kmeans_per_group(
        Tables(spark, tables_dir).points(), "source_id", 3, DIMENSION
    )


def kmeans_on_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run weighted k-means on the stored codebook's cells and propagate the labels to their points."""
    tables = Tables(spark, tables_dir)
    return kmeans_on_cells(tables.points(), tables.model("codebook"), K)


def cluster_class_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 30 clusters and propagate each cluster's majority ground-truth class to its members."""
    tables = Tables(spark, tables_dir)
    points = tables.points()
    return assign_majority_classes(
        points,
        fit_kmeans(points, 30, DIMENSION).model,
        get_unambiguous_classes(tables["point_labels"]),
    )
