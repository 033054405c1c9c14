"""End-to-end incremental clustering job."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pointfold.operators.incremental import Settings
from pointfold.operators.lines import infer_dimension
from pointfold.operators.seeding import check_cluster_count
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.session import run_concurrently
from pointfold.sources.label_json import write_label_json
from pointfold.sources.report_csv import write_report_csv
from pointfold.sources.text import read_lines
from pointfold.storage import cached, check_replaceable, scratch_path


def run_incremental_job(
    spark: SparkSession,
    input_folder: str,
    k: int,
    labels_path: str,
    report_path: str,
    *,
    dimension: int | None = None,
    state_path: str | None = None,
    **settings,
) -> IncrementalRun:
    """Cluster a folder of text files one file at a time, and write the labels and the tier report.

    Invalid lines are dropped and counted. The dimension is inferred if not provided. If
    `state_path` is set, an interrupted job resumes after its last completed file. Additional
    keyword arguments are passed to `Settings`.
    """
    check_cluster_count(k, dimension or 1)
    check_replaceable(spark, labels_path)
    check_replaceable(spark, report_path)
    lines = read_lines(spark, input_folder)
    run_settings = Settings(k, dimension or infer_dimension(lines), **settings)
    run = IncrementalRun(
        spark, state_path or scratch_path(spark, "incremental"), run_settings
    )
    run.add_text(lines)
    if not run.started:
        raise ValueError(f"{input_folder} holds no valid point")
    export_run(run, labels_path, report_path)
    return run


def export_run(run: IncrementalRun, labels_path: str, report_path: str) -> None:
    """Write a run's labels as JSON and its report as CSV, using the label from each id's latest chunk."""
    latest_labels = (
        run.labels()
        .groupBy("point_id")
        .agg(F.max_by("cluster_id", "round_id").alias("cluster_id"))
    )
    with cached(latest_labels) as labels:
        run_concurrently(
            labels.sparkSession,
            lambda: write_label_json(labels, labels_path),
            lambda: write_report_csv(run.report(), report_path),
        )
