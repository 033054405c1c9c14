"""Compute label changes between two snapshots of an incremental run without joining their label tables.

Labels of main cluster members and retired outliers never change. That leaves three change types:

- `new`: the point was ingested after the earlier snapshot.
- `rescued`: the point was retained and has since been assigned to a cluster.
- `relabelled`: the point belongs to a side cluster whose label has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.models import OUTLIER
from pointfold.operators.joins import skew_aware_join

CHANGE_COLUMNS = ("round_id", "point_id", "change", "old_label", "cluster_id")


def new_and_rescued_changes(
    recent_labels: DataFrame, old_retained: DataFrame
) -> DataFrame:
    """Return the changes among labelled points that were placed after the earlier snapshot or are still retained.

    Points from rounds after the latest one in `old_retained` are always new. Only the remaining points
    (those previously retained, and late arrivals from that latest round) are joined against it.
    """
    (max_retained_round,) = old_retained.selectExpr("zeroifnull(max(round_id))").first()
    join_keys = ["round_id", "point_id"]
    is_later_round = F.col("round_id") > max_retained_round
    old_labels = (
        old_retained.select(*join_keys)
        .distinct()
        .withColumn("old_label", F.lit(OUTLIER).cast("long"))
    )
    joined = recent_labels.filter(~is_later_round).join(old_labels, join_keys, "left")
    return (
        joined.unionByName(
            recent_labels.filter(is_later_round), allowMissingColumns=True
        )
        .filter("old_label IS NULL OR old_label != cluster_id")
        .withColumn("change", F.expr("IF(old_label IS NULL, 'new', 'rescued')"))
        .select(*CHANGE_COLUMNS)
    )


def relabelled_member_changes(
    members: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the label changes for side cluster `members`, which reference their cluster by `side_id`.

    `before` and `after` have one row per `side_id` with its size `n` and its label `cluster_id`. Labels
    are compared at cluster level to avoid shuffling a large cluster's members into one partition.
    """
    old = before.selectExpr("side_id", "cluster_id AS old_label")
    relabelled = (
        after.select("side_id", "n", "cluster_id")
        .join(old, "side_id")
        .filter("NOT old_label <=> cluster_id")
    )
    changed = skew_aware_join(
        members.select("round_id", "point_id", "side_id"), relabelled, ["side_id"], "n"
    )
    return changed.withColumn("change", F.lit("relabelled")).select(*CHANGE_COLUMNS)
