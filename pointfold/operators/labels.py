"""Operations on label tables: (point_id, cluster_id), where a negative label marks an outlier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.bounded import localize_if_small, create_local_df
from pointfold.models import OUTLIER, RETAINED, SIDE
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.ranking import number_rows

# Maximum number of clusters to renumber on the driver and broadcast.
FEW_CLUSTERS = 100_000


def members(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the points that belong to a cluster, with their `cluster_id`."""
    return points.join(
        labels.select("point_id", "cluster_id").filter("cluster_id >= 0"), "point_id"
    )


def look_up_features(labels: DataFrame, points: DataFrame) -> DataFrame:
    """Left-join `features` onto the labelled rows. Ids missing from `points` get null features."""
    return labels.filter("cluster_id IS NOT NULL").join(
        points.select("point_id", "features"), "point_id", "left"
    )


def assign_tiers_by_size(labels: DataFrame) -> DataFrame:
    """Add `cluster_size` and `tier`: side for clusters of two or more points, retained for singletons.

    Each outlier counts as a singleton. Unlabelled rows are dropped.
    """
    labelled = labels.filter("cluster_id IS NOT NULL")
    sizes = labelled.groupBy("cluster_id").agg(F.count("*").alias("n"))
    size = F.when(F.col("cluster_id") < 0, 1).otherwise(F.col("n"))
    return skew_aware_join(labelled, sizes, ["cluster_id"], "n").select(
        *labels.columns,
        size.alias("cluster_size"),
        F.when(size > 1, SIDE).otherwise(RETAINED).alias("tier"),
    )


def dense_relabel(labels: DataFrame) -> DataFrame:
    """Renumber the clusters from 0 in ascending order. Outliers become -1 and nulls stay null."""
    # Outliers and unlabelled rows share the join key -1 so that an inner join keeps them.
    keyed = labels.withColumn("_label", F.greatest("cluster_id", F.lit(OUTLIER)))
    sizes = keyed.groupBy("_label").agg(F.count("*").alias("n"))
    if (local_sizes := localize_if_small(sizes, FEW_CLUSTERS)) is not None:
        cluster_ids = sorted(label for label, _ in local_sizes.collect() if label >= 0)
        mapping = create_local_df(
            labels.sparkSession,
            enumerate([OUTLIER, *cluster_ids]),
            "row_no long, _label long",
        )
        joined = keyed.join(F.broadcast(mapping), "_label")
    else:
        mapping = number_rows(
            sizes.withColumn("clustered", F.col("_label") >= 0),
            ["_label"],
            within=["clustered"],
        )
        joined = skew_aware_join(keyed, mapping, ["_label"], "n")
    new_label = F.when(F.col("cluster_id") >= 0, F.col("row_no") - 1).when(
        F.col("cluster_id") < 0, OUTLIER
    )
    return joined.withColumn("cluster_id", new_label).select(*labels.columns)


def paginate_members(labels: DataFrame, page_size: int) -> DataFrame:
    """Paginate each cluster's point ids in ascending order, keeping row size bounded for large clusters."""
    labelled = labels.select("point_id", "cluster_id").filter("cluster_id IS NOT NULL")
    return (
        number_rows(labelled, ["point_id"], within=["cluster_id"])
        .groupBy(
            "cluster_id",
            F.expr(f"int((row_no - 1) DIV {page_size}) AS page_no"),
            F.col("n_rows").alias("cluster_size"),
        )
        .agg(F.sort_array(F.collect_list("point_id")).alias("member_ids"))
    )


def pair_labels(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (point_id, old_cluster_id, new_cluster_id) for every id labelled in either run.

    Duplicate ids within a run resolve to the highest label, so a real label takes precedence over
    the -1 placeholder. A single aggregation performs both the deduplication and the full outer join.
    """
    label_dfs = [
        labels.filter("cluster_id IS NOT NULL").select(
            "point_id", F.col("cluster_id").alias(column_name)
        )
        for column_name, labels in (("old_cluster_id", old), ("new_cluster_id", new))
    ]
    return (
        label_dfs[0]
        .unionByName(label_dfs[1], allowMissingColumns=True)
        .groupBy("point_id")
        .agg(
            F.max("old_cluster_id").alias("old_cluster_id"),
            F.max("new_cluster_id").alias("new_cluster_id"),
        )
    )


def count_reassignments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row with the counts of common, reassigned, added and removed ids between two runs."""
    return pair_labels(old, new).selectExpr(
        "count(old_cluster_id, new_cluster_id) AS n_common",
        "count_if(old_cluster_id != new_cluster_id) AS n_moved",
        "count_if(old_cluster_id IS NULL) AS n_added",
        "count_if(new_cluster_id IS NULL) AS n_removed",
    )


def count_label_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the ids per (old label, new label) pair, with each pair's `share` of the old label."""
    transitions = (
        pair_labels(old, new)
        .groupBy("old_cluster_id", "new_cluster_id")
        .agg(F.count("*").alias("n"))
    )
    return transitions.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("old_cluster_id"))
    )
