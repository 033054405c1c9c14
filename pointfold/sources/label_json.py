"""Read and write labels as a single JSON object mapping point ID to label, in ascending ID order.

The object is written in parallel; concatenating its part files in name order yields the JSON document.
Each entry is on its own line, so it can also be read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.models import OUTLIER
from pointfold.sources.text import read_lines, with_line_numbers
from pointfold.storage import materialize, staged_overwrite

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
MAX_PARTS = 100_000


def write_label_json(labels: DataFrame, path: str) -> None:
    """Write (point_id, cluster_id) rows, overwriting any existing output. Point IDs must be unique.

    A null label is written as -1.
    """
    min_id, max_id = labels.selectExpr("min(point_id)", "max(point_id)").first()
    if min_id is None:
        text_df = labels.sparkSession.range(1, numPartitions=1).select(F.lit("{}"))
    else:
        prefix_expr = f"IF(point_id = {min_id}, '{{', '')"
        suffix_expr = f"IF(point_id = {max_id}, '}}', ',')"
        entry_expr = f"""concat({prefix_expr}, '"', point_id, '": ', coalesce(cluster_id, {OUTLIER}), {suffix_expr})"""
        text_df = _sort_by_point_id(labels.select("point_id", "cluster_id")).selectExpr(
            entry_expr
        )
    with staged_overwrite(labels.sparkSession, path) as staging_path:
        text_df.write.text(staging_path)


def read_label_json(
    spark: SparkSession, path: str, with_entry_no: bool = False
) -> DataFrame:
    """Read the output of `write_label_json`, optionally adding each entry's 1-based position as `entry_no`."""
    entries_df = (
        read_lines(spark, path)
        .filter("line != '{}'")
        .selectExpr(
            "file_name",
            "position",
            """bigint(btrim(substring_index(line, ':', 1), '{" ')) AS point_id""",
            "bigint(btrim(substring_index(line, ':', -1), ' ,}')) AS cluster_id",
        )
    )
    if with_entry_no:
        numbered_df = with_line_numbers(
            materialize(entries_df, "entries"), per_file=False
        )
        return numbered_df.selectExpr("point_id", "cluster_id", "line_no AS entry_no")
    return entries_df.select("point_id", "cluster_id")


def _sort_by_point_id(labels: DataFrame) -> DataFrame:
    if int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_PARTS:
        return labels.repartitionByRange(MAX_PARTS, "point_id").sortWithinPartitions(
            "point_id"
        )
    return labels.orderBy("point_id")
