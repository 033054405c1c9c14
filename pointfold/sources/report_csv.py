"""Read and write the tier report of an incremental clustering run as a CSV file with one row per chunk."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.storage import staged_overwrite

# CSV header columns, in output order.
REPORT_COLUMNS = (
    "round_id",
    "nof_cluster_discard",
    "nof_point_discard",
    "nof_cluster_compression",
    "nof_point_compression",
    "nof_point_retained",
)
REPORT_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'round_id' else 'long'}" for name in REPORT_COLUMNS
)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report to a directory as a single CSV file, overwriting any existing output."""
    sorted_df = (
        report.select(*REPORT_COLUMNS).repartition(1).sortWithinPartitions("round_id")
    )
    with staged_overwrite(report.sparkSession, path) as staging_path:
        sorted_df.write.csv(staging_path, header=True)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report, failing on a header mismatch or a malformed row."""
    return spark.read.csv(
        str(path),
        schema=REPORT_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
