"""Jobs that export, backfill and compare labels from previous runs."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.operators import labels
from pointfold.plans.merges import backfill_labels
from pointfold.sources.label_json import read_label_json, write_label_json
from pointfold.sources.tables import DIMENSION, Tables
from pointfold.storage import Outputs


def assignments_json_sink(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labels as a single sorted JSON object, overwriting any existing export at that path.

    Returns the entries read back from the export, each with its position in the object.
    """
    path = Outputs(spark, output_dir).path("assignments.json")
    write_label_json(Tables(spark, tables_dir)["assignments"], path)
    return read_label_json(spark, path, with_entry_no=True)


def assignments_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the labels sorted numerically by point id across range partitions."""
    return Tables(spark, tables_dir)["assignments"].orderBy("point_id")


def member_lookup(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every labelled point id with its feature vector, partitioned on disk by cluster.

    The DataFrame stays partitioned by point id, so writes for a large cluster are spread across all tasks.
    """
    tables = Tables(spark, tables_dir)
    members = labels.look_up_features(tables["assignments"], tables.points())
    return Outputs(spark, output_dir).write(
        "members", members, partition_by="cluster_id"
    )


def assignment_backfill(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign unlabelled points to the nearest existing cluster and merge them into a stored copy of the assignments."""
    tables = Tables(spark, tables_dir)
    path = Outputs(spark, output_dir).path("assignments")
    return backfill_labels(path, tables["assignments"], tables.points(), DIMENSION)


def split_by_cluster_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign members of multi-point clusters to the compression set and singletons to the retained set."""
    return labels.assign_tiers_by_size(Tables(spark, tables_dir)["assignments"])


def dense_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber the labels consecutively from 0, keeping outliers separate."""
    return labels.dense_relabel(Tables(spark, tables_dir)["assignments"])


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cluster's member ids in pages of 1,000."""
    return labels.paginate_members(
        Tables(spark, tables_dir)["assignments"], page_size=1000
    )


def reassignment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the points whose label was changed, added or removed between the last two runs."""
    tables = Tables(spark, tables_dir)
    return labels.count_reassignments(
        tables["prior_assignments"], tables["assignments"]
    )


def cluster_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count label transitions between the last two runs to reveal cluster splits and merges."""
    tables = Tables(spark, tables_dir)
    return labels.count_label_transitions(
        tables["prior_assignments"], tables["assignments"]
    )
