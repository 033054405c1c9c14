"""Classification and cluster evaluation using manually assigned labels: (point_id, class_id)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.models import DEFAULT_GATE, Centroids, Gate, Summaries
from pointfold.operators.scoring import match_summary, nearest_centroid
from pointfold.operators.statistics import summarize


def get_unambiguous_classes(manual_labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one row per point id, dropping ids with conflicting classes."""
    return (
        manual_labels.groupBy("point_id")
        .agg(F.min("class_id").alias("lowest"), F.max("class_id").alias("highest"))
        .filter("lowest = highest")
        .selectExpr("point_id", "lowest AS class_id")
    )


def compute_class_summaries(
    points: DataFrame, classes: DataFrame, dimension: int
) -> Summaries:
    """Compute one summary per class from the labelled points."""
    labelled = points.join(classes, "point_id").selectExpr(
        "class_id AS cluster_id", "features"
    )
    return Summaries.from_frame(summarize(labelled, dimension), dimension)


def classify(
    points: DataFrame, class_summaries: Summaries, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Return (point_id, class_id, distance) for the nearest class within the gate; the class is null if unmatched."""
    matched = match_summary(points, class_summaries, gate, unmatched=None)
    return matched.selectExpr("point_id", "cluster_id AS class_id", "distance")


def assign_majority_classes(
    points: DataFrame, model: Centroids, classes: DataFrame
) -> DataFrame:
    """Assign each point its cluster's most frequent class (ties: lowest id), with that class's share as confidence.

    Only labelled points are joined. The majority classes are then sent to the executors with the model.
    """
    majority_classes = (
        nearest_centroid(points.join(classes, "point_id"), model)
        .groupBy("cluster_id", "class_id")
        .agg(F.count("*").alias("n"))
        .groupBy("cluster_id")
        .agg(
            F.expr("min_by(class_id, struct(-n, class_id)) AS class_id"),
            F.expr("max(n) / sum(n) AS confidence"),
        )
    )
    by_cluster = {row.cluster_id: row.asDict() for row in majority_classes.collect()}
    schema = pa.schema(
        {"cluster_id": pa.int64(), "class_id": pa.int64(), "confidence": pa.float64()}
    )
    labels = pa.Table.from_pylist(
        [by_cluster.get(id_, {"cluster_id": id_}) for id_ in model.ids.tolist()], schema
    )
    return nearest_centroid(points, model, labels).select("point_id", *schema.names)


def compute_agreement_metrics(labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row: `n` compared ids, purity, normalised mutual information and adjusted Rand index.

    All three metrics are computed from the contingency table and its marginals, without enumerating
    pairs. NMI and ARI are 1 where their denominator is 0, and all are null for fewer than two ids.
    """
    contingency = (
        labels.filter("cluster_id IS NOT NULL")
        .join(classes, "point_id")
        .groupBy("cluster_id", "class_id")
        .agg(F.count("*").alias("cell"))
    )
    marginals = contingency.cube("cluster_id", "class_id").agg(
        F.expr(
            "element_at(array('cell', 'cluster', 'class', 'all'), int(grouping_id()) + 1) AS level"
        ),
        F.expr("sum(cell) AS size"),
        F.expr("max(cell) AS largest"),
    )
    agg_exprs = [
        "coalesce(max(size), 0) AS n",
        "sum(largest) FILTER (WHERE level = 'cluster') AS in_majority",
    ]
    for level in ("cell", "cluster", "class", "all"):
        agg_exprs += [
            f"sum(size * ln(size)) FILTER (WHERE level = '{level}') AS {level}_logs",
            f"sum(size / 2 * (size - 1)) FILTER (WHERE level = '{level}') AS {level}_pairs",
        ]
    mutual_info = "cell_logs - cluster_logs - class_logs + all_logs"
    mean_entropy = "all_logs - (cluster_logs + class_logs) / 2"
    expected_pairs = "cluster_pairs * (class_pairs / all_pairs)"
    metric_exprs = {
        "purity": "in_majority / n",
        "nmi": f"least(greatest(coalesce(try_divide({mutual_info}, {mean_entropy}), 1), 0), 1)",
        "ari": f"coalesce(try_divide(cell_pairs - {expected_pairs}, (cluster_pairs + class_pairs) / 2 - {expected_pairs}), 1)",
    }
    return marginals.selectExpr(*agg_exprs).selectExpr(
        "n",
        *(f"IF(n < 2, NULL, {expr}) AS {name}" for name, expr in metric_exprs.items()),
    )
