"""Incremental clustering jobs: end-to-end runs and their individual stages."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded, create_local_df
from pointfold.models import OUTLIER, RETAINED, Summaries, Tiers
from pointfold.operators.adaptive import route_adaptively
from pointfold.operators.classes import (
    compute_agreement_metrics,
    get_unambiguous_classes,
)
from pointfold.operators.compaction import Compaction, label_archived_clusters
from pointfold.operators.hierarchy import label_at_cuts, ward_linkage
from pointfold.operators.incremental import (
    Settings,
    initialize_main_clusters,
    overcluster,
)
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.kmeans import fit_kmeans
from pointfold.operators.merging import (
    consolidate_side_clusters,
    final_labels,
    merge_groups,
)
from pointfold.operators.placements import audit_state, latest_placements, tier_report
from pointfold.operators.points import split_sample
from pointfold.operators.routing import (
    TOTALS,
    merge_partial_totals,
    route_with_partial_totals,
)
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.statistics import by_dimension, summarize
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.plans.merges import append_rejected, merge_batch_into_summaries
from pointfold.sources.keyed_table import publish
from pointfold.sources.report_csv import read_report_csv, write_report_csv
from pointfold.sources.saved_state import save_state
from pointfold.sources.tables import DIMENSION, Tables
from pointfold.storage import (
    Outputs,
    cached,
    scratch_path,
    temporary_path,
    write_and_read,
)

SETTINGS = Settings(k=6, dimension=DIMENSION)
TIGHT_LIMITS = Compaction(
    max_main_clusters=2 * SETTINGS.k, max_side_clusters=SETTINGS.k, patience=1
)
TREE_CUTS = (3, 6, 12)

_NO_CLUSTERS = Summaries.empty(DIMENSION)


def incremental_fit_repeatable(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering from scratch, write the labels and save the state.

    Sampling depends only on the point ids, so labels are deterministic across reruns and engines.
    """
    return _fit(
        Tables(spark, tables_dir),
        Outputs(spark, output_dir),
        replace(SETTINGS, require_main=False),
    )


def incremental_fit_adaptive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering from scratch, updating the summaries within each chunk in point id order."""
    return _fit(
        Tables(spark, tables_dir),
        Outputs(spark, output_dir),
        replace(SETTINGS, adaptive=True),
    )


def incremental_resume(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the saved run on unprocessed points and label both existing and new points."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    run = open_saved_run(tables, outputs.path("state"))
    run.add_table(run.without_adopted(tables.points()))
    return _publish_labels(outputs, run)


def incremental_state_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering and export the state as input tables for the saved-run jobs.

    Returns the exported placement log with each row's cluster size, whether the point is in the
    exported retained pool, and the final label computed from the export.
    """
    run = IncrementalRun(
        spark, scratch_path(spark, "incremental"), replace(SETTINGS, require_main=False)
    )
    run.add_table(Tables(spark, tables_dir).points())
    exported = _export_checked(run, output_dir)
    sizes = exported["cluster_summaries"].selectExpr(
        "tier", "cluster_id", "n AS cluster_n"
    )
    retained_flags = exported["retained_points"].selectExpr(
        "point_id", "true AS pooled"
    )
    labels = final_labels(latest_placements(exported["placements"]), exported.tiers())
    return (
        exported["placements"]
        .join(F.broadcast(sizes), ["tier", "cluster_id"], "left")
        .join(retained_flags, "point_id", "left")
        .join(labels.selectExpr("point_id", "cluster_id AS final_label"), "point_id")
        .withColumn("in_pool", F.isnotnull("pooled"))
        .select(
            "point_id",
            "round_no",
            "tier",
            "cluster_id",
            "cluster_n",
            "in_pool",
            "final_label",
        )
    )


def compacted_state_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering with tight compaction limits, export it and finalize from the export alone.

    Returns the same labels as the run itself, with a `retired` flag for permanent outliers.
    """
    run = IncrementalRun(
        spark, scratch_path(spark, "incremental"), SETTINGS, TIGHT_LIMITS
    )
    run.add_table(Tables(spark, tables_dir).points())
    exported = _export_checked(run, output_dir)
    retired_flags = exported.marked("retained_points").select("point_id", "retired")
    labels = final_merge(spark, exported.folder, exported.folder)
    return labels.join(retired_flags, "point_id", "left").fillna({"retired": False})


def incremental_label_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering and compare the labels as of each round with the final labels.

    Returns counts as of each round: points, outliers, distinct labels, outliers later assigned to a
    cluster (`n_rescued`), and non-outliers whose final label differs (`n_relabelled`).
    """
    run = IncrementalRun(
        spark,
        Outputs(spark, output_dir).path("state"),
        replace(SETTINGS, require_main=False),
    )
    run.add_table(Tables(spark, tables_dir).points())
    round_ids = [
        row.round_id for row in collect_bounded(run.report(), 1, "the rounds")
    ] or [0]
    snapshots = [
        run.as_of(round_id).labels().withColumn("round_id", F.lit(round_id))
        for round_id in round_ids
    ]
    final_snapshot = run.labels().selectExpr("point_id", "cluster_id AS final_label")
    return (
        reduce(DataFrame.union, snapshots)
        .join(final_snapshot, "point_id")
        .groupBy("round_id")
        .agg(
            F.count("*").alias("n_points"),
            F.expr(f"count_if(cluster_id = {OUTLIER}) AS n_outliers"),
            F.expr(f"count(DISTINCT nullif(cluster_id, {OUTLIER})) AS n_labels"),
            F.expr(
                f"count_if(cluster_id = {OUTLIER} AND final_label != cluster_id) AS n_rescued"
            ),
            F.expr(
                f"count_if(cluster_id != {OUTLIER} AND final_label != cluster_id) AS n_relabelled"
            ),
        )
    )


def incremental_label_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run incremental clustering and write a per-chunk change feed for consumers that replicate the labels.

    Each `version` has one row per new, formerly outlying or relabelled point, with its old and new
    label. Replaying the versions in order reconstructs the labels at each version.
    """
    outputs = Outputs(spark, output_dir)
    run = IncrementalRun(
        spark, outputs.path("state"), replace(SETTINGS, require_main=False)
    )
    run.add_table(Tables(spark, tables_dir).points())
    version_pairs = [
        (version - 1, version) for version in range(1, run.version + 1)
    ] or [(0, 0)]
    changes = [
        run.at_version(new).changes(old).select(F.lit(new).alias("version"), "*")
        for old, new in version_pairs
    ]
    return outputs.write(
        "label_changes", reduce(DataFrame.union, changes), partition_by="version"
    )


def method_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate incremental clustering and k-means with the same k against the ground-truth classes.

    Both methods cluster every point that belongs to a chunk, and neither uses the classes for fitting.
    """
    tables = Tables(spark, tables_dir)
    points = tables.points().filter("round_no IS NOT NULL")
    classes = get_unambiguous_classes(tables["point_labels"])
    run = IncrementalRun(spark, scratch_path(spark, "incremental"), SETTINGS)
    run.add_table(points)
    kmeans_labels = nearest_centroid(
        points, fit_kmeans(points, SETTINGS.k, DIMENSION).model
    )
    metrics = compute_agreement_metrics(run.labels(), classes).selectExpr(
        "'incremental' AS method", "*"
    )
    return metrics.unionByName(
        compute_agreement_metrics(kmeans_labels, classes).selectExpr(
            "'kmeans' AS method", "*"
        )
    )


def open_saved_run(tables: Tables, state_path: str) -> IncrementalRun:
    """Open the run at `state_path`. If new, initialize it from the saved summaries, placements and retained points."""
    run = IncrementalRun(tables.spark, state_path, SETTINGS)
    run.adopt(tables)
    return run


def init_discard_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the main clusters from a 10% sample and write the remaining points unlabelled for later use."""
    outputs = Outputs(spark, output_dir)
    points = Tables(spark, tables_dir).points().select("point_id", "features")
    sample, unsampled = split_sample(points, SETTINGS.sample_fraction, SETTINGS.seed)
    main, labelled = initialize_main_clusters(sample, SETTINGS)
    outputs.write(
        "cluster_summaries.parquet", Tiers(main, _NO_CLUSTERS).to_frame(spark)
    )
    return labelled.unionByName(
        outputs.write("unsampled", unsampled), allowMissingColumns=True
    ).drop("features")


def init_compression_set(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Over-cluster the points into side clusters and write the clusters, their members and the singletons."""
    outputs = Outputs(spark, output_dir)
    side, placements = overcluster(Tables(spark, tables_dir).points(), SETTINGS)
    return _save_stage(outputs, Tiers(_NO_CLUSTERS, side), placements)


def route_chunk(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign points to the stored clusters and write the placements, updated summaries and retained points."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    tiers = tables.tiers()
    with temporary_path(spark, "routed") as path:
        routed = write_and_read(
            route_with_partial_totals(tables.points(), tiers), path, partition_by="kind"
        )
        deltas, _ = merge_partial_totals(routed.filter(F.col("kind") == TOTALS), tiers)
        return _save_materialized_stage(
            outputs, tiers + deltas, routed.filter(F.col("kind") != TOTALS)
        )


def route_chunk_adaptive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign points in arrival order with online summary updates, and write the updated summaries."""
    tables = Tables(spark, tables_dir)
    tiers = tables.tiers()
    placements, deltas = route_adaptively(
        tables.points(), tiers, [F.isnull("round_no"), "round_no", "point_id"]
    )
    Outputs(spark, output_dir).write(
        "cluster_summaries.parquet", (tiers + deltas).to_frame(spark)
    )
    return placements.drop("features")


def cluster_stats_update(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accepted points into a stored copy of the summaries. Idempotent for the same batch."""
    tables = Tables(spark, tables_dir)
    path = Outputs(spark, output_dir).path("cluster_summaries")
    summaries = merge_batch_into_summaries(path, tables.tiers(), tables.points())
    dimension_stats = by_dimension(summaries, sum_x="sums", sum_sq="sumsqs")
    return dimension_stats.select("tier", "cluster_id", "dim", "n", "sum_x", "sum_sq")


def pool_append(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append points rejected by every cluster to a stored copy of the retained points."""
    tables = Tables(spark, tables_dir)
    path = Outputs(spark, output_dir).path("retained_points")
    return append_rejected(
        path, tables["retained_points"], tables.points(), tables.tiers()
    )


def recluster_retained(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recluster the retained points if the pool is too large, and write the groups and remaining points."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    retained = tables["retained_points"]
    groups = _NO_CLUSTERS
    assigned = retained.selectExpr(
        "*", f"'{RETAINED}' AS tier", "bigint(NULL) AS cluster_id"
    )
    if SETTINGS.regroup_due(retained.count(), tables.tiers()):
        groups, assigned = overcluster(retained, SETTINGS)
    placements = _save_stage(outputs, Tiers(_NO_CLUSTERS, groups), assigned)
    return placements.selectExpr("point_id", "int(cluster_id) AS group_no")


def merge_compression(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the labelled groups into the stored side clusters and write the summaries and new memberships."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    with cached(
        tables.members().select("point_id", "cluster_id", "features")
    ) as members:
        groups = Summaries.from_frame(summarize(members, DIMENSION), DIMENSION)
        (min_new_id,) = (
            tables.archived().selectExpr("zeroifnull(max(cluster_id) + 1)").first()
        )
        side, decision_table = merge_groups(
            tables.tiers().side, groups, min_new_id=min_new_id, spark=spark
        )
        decisions = spark.createDataFrame(
            decision_table.append_column("n", [groups.counts])
        )
        remapped = skew_aware_join(
            members.withColumnRenamed("cluster_id", "group_id"),
            decisions,
            ["group_id"],
            "n",
        )
        outputs.write(
            "memberships",
            remapped.filter("cluster_id IS NOT NULL").select("point_id", "cluster_id"),
        )
    outputs.write(
        "cluster_summaries.parquet", Tiers(_NO_CLUSTERS, side).to_frame(spark)
    )
    return decisions.drop("n")


def final_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final label of every point in the saved run without modifying its state.

    Clusters archived by compaction get the same labels as in the run itself.
    """
    tables = Tables(spark, tables_dir)
    tiers = tables.tiers()
    labels = label_archived_clusters(
        final_labels(latest_placements(tables["placements"]), tiers), tiers
    )
    return Outputs(spark, output_dir).write(
        "labels", labels.select("point_id", "cluster_id", "outcome")
    )


def final_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points that finalizing the saved run would label as outliers (-1)."""
    placements = latest_placements(Tables(spark, tables_dir)["placements"])
    return placements.filter(F.col("tier") == RETAINED).selectExpr(
        "point_id", f"{OUTLIER}L AS cluster_id"
    )


def side_cluster_consolidation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping side clusters, write their combined summaries and relabel their members."""
    tables = Tables(spark, tables_dir)
    side, relabelled = consolidate_side_clusters(
        latest_placements(tables["placements"]), tables.tiers(with_archived=True).side
    )
    Outputs(spark, output_dir).write(
        "cluster_summaries.parquet", Tiers(_NO_CLUSTERS, side).to_frame(spark)
    )
    return relabelled


def cluster_hierarchy(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Ward dendrogram of the saved clusters and each point's label at cuts of 3, 6 and 12 clusters."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    tiers = tables.tiers(with_archived=True)
    merges = ward_linkage(tiers)
    keys = [(row["tier"], row["cluster_id"]) for row in tiers.to_rows()]
    rows = [
        (step, *keys[merge.first], *keys[merge.second], merge.cost, merge.n)
        for step, merge in enumerate(merges, 1)
    ]
    schema = "step int, first_tier string, first_id long, second_tier string, second_id long, cost double, n long"
    outputs.write("tree", create_local_df(spark, rows, schema))
    return outputs.write(
        "labels",
        label_at_cuts(
            latest_placements(tables["placements"]), tiers, merges, TREE_CUTS
        ),
    )


def saved_state_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the saved run's placements, summaries and retained points for consistency. Recommended before resuming."""
    tables = Tables(spark, tables_dir)
    return audit_state(
        tables["placements"], tables["cluster_summaries"], tables["retained_points"]
    )


def round_report_csv_sink(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the tier report from the saved placements, write it as CSV and read it back."""
    path = Outputs(spark, output_dir).path("report")
    write_report_csv(tier_report(Tables(spark, tables_dir)["placements"]), path)
    return read_report_csv(spark, path)


def _fit(tables: Tables, outputs: Outputs, settings: Settings) -> DataFrame:
    run = IncrementalRun(tables.spark, outputs.path("state"), settings)
    run.add_table(tables.points())
    return _publish_labels(outputs, run)


def _export_checked(run: IncrementalRun, output_dir: str | None) -> Tables:
    exported = run.export(output_dir)
    if (
        finding := saved_state_audit(run.spark, exported.folder)
        .filter("finding IS NOT NULL")
        .first()
    ):
        raise ValueError(f"the tables at {exported.folder} disagree: {finding}")
    return exported


def _publish_labels(outputs: Outputs, run: IncrementalRun) -> DataFrame:
    """Publish the labels to a versioned table, since the run can be resumed."""
    return publish(
        run.labels().select("point_id", "tier", "cluster_id"), outputs.path("labels")
    )


def _save_stage(outputs: Outputs, tiers: Tiers, placements: DataFrame) -> DataFrame:
    """Materialize the placements so that points are scored only once, then call `_save_materialized_stage`."""
    df = placements.selectExpr(
        "point_id",
        "tier",
        "cluster_id",
        f"IF(tier = '{RETAINED}', features, NULL) AS features",
    )
    with temporary_path(placements.sparkSession, "placed") as path:
        return _save_materialized_stage(
            outputs, tiers, write_and_read(df, path, partition_by="tier")
        )


def _save_materialized_stage(
    outputs: Outputs, tiers: Tiers, placements: DataFrame
) -> DataFrame:
    """Save a stage as a single-chunk run that the saved-run jobs can read, and return its placements."""
    placement_log = placements.withColumn("round_no", F.lit(1))
    retained = placements.filter(F.col("tier") == RETAINED)
    return save_state(
        outputs, tiers.to_frame(placements.sparkSession), placement_log, retained
    )["placements"].drop("round_no")
