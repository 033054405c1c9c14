"""Statistics and quality metrics for the stored cluster assignments, and jobs that use ground-truth classes."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.operators import classes, quality
from pointfold.operators.corrections import correct_clusters
from pointfold.operators.statistics import by_dimension, centroids, moments, summarize
from pointfold.operators.updates import RECENCY, latest_updates, filter_valid_updates
from pointfold.sources.keyed_table import KeyedTable
from pointfold.sources.tables import DIMENSION, Tables
from pointfold.storage import Outputs


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's size and mean, with one row per dimension."""
    means = centroids(Tables(spark, tables_dir).members(), DIMENSION)
    return by_dimension(means, value="centroid").select(
        "cluster_id", "dim", "n", "value"
    )


def cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's count, sum and sum of squares, with one row per dimension."""
    summaries = summarize(Tables(spark, tables_dir).members(), DIMENSION)
    return by_dimension(summaries, sum_x="sums", sum_sq="sumsqs").select(
        "cluster_id", "dim", "n", "sum_x", "sum_sq"
    )


def cluster_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's mean and standard deviation per dimension, as used by the acceptance gate."""
    return by_dimension(
        moments(Tables(spark, tables_dir).members(), DIMENSION), mu="mu", sigma="sigma"
    ).drop("n")


def cluster_corrections(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign updated points, write the cluster summaries and upsert the labels into a copy of the assignments.

    Both outputs derive from a stored table of the latest update per id, so applying batches one at
    a time is equivalent to applying them together.
    """
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    applied_updates = KeyedTable(spark, outputs.path("updates"), recency=RECENCY)
    applied_updates.upsert(
        latest_updates(filter_valid_updates(tables["point_updates"], DIMENSION))
    )
    summaries, labels = correct_clusters(
        tables.members(), applied_updates.read(), DIMENSION
    )
    KeyedTable(spark, outputs.path("assignments")).create_if_absent(
        tables["assignments"]
    ).upsert(labels)
    dimension_stats = by_dimension(
        outputs.write("summaries", summaries), sum_x="sums", sum_sq="sumsqs"
    )
    return dimension_stats.select(
        "cluster_id", "dim", "n_removed", "n_added", "n", "sum_x", "sum_sq"
    )


def cluster_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's spread and radius, and the other cluster it overlaps most."""
    return quality.compute_separation(Tables(spark, tables_dir).members(), DIMENSION)


def cluster_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five members of each cluster that are closest to its centroid."""
    return quality.select_representatives(
        Tables(spark, tables_dir).members(), DIMENSION, count=5
    )


def cluster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's share of the points in each chunk and its centroid shift between chunks."""
    return quality.compute_drift(Tables(spark, tables_dir).members(), DIMENSION)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute purity, normalised mutual information and adjusted Rand index against the ground-truth classes."""
    tables = Tables(spark, tables_dir)
    return classes.compute_agreement_metrics(
        tables["assignments"], classes.get_unambiguous_classes(tables["point_labels"])
    )


def summary_classifier(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write a summary per ground-truth class, and use the summaries to classify the remaining points."""
    tables = Tables(spark, tables_dir)
    points = tables.points()
    ground_truth = classes.get_unambiguous_classes(tables["point_labels"])
    class_summaries = classes.compute_class_summaries(points, ground_truth, DIMENSION)
    summaries_df = class_summaries.to_frame(spark).withColumnRenamed(
        "cluster_id", "class_id"
    )
    Outputs(spark, output_dir).write("class_summaries", summaries_df.coalesce(1))
    return classes.classify(
        points.join(ground_truth, "point_id", "left_anti"), class_summaries
    )
