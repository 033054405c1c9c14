"""Exactly-once ingestion of incoming text files into a points table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.operators.lines import BLANK, parse_lines, rejected_lines, valid_points
from pointfold.session import run_concurrently
from pointfold.sources.journal import Journal
from pointfold.sources.text import with_line_numbers, with_positions
from pointfold.storage import temporary_path, write_and_read
from pointfold.streaming.runner import start

_SCHEMAS = {
    "points": "file_name string, point_id long, features array<double>",
    "quarantine": "file_name string, line_no long, line string, reason string",
    "files": "file_name string, n_accepted long, n_rejected long, n_blank long",
}


def ingest_stream(
    lines: DataFrame, dimension: int, path: str, every: str | None = None
) -> StreamingQuery:
    """Append the files from `stream_lines` to the three tables exposed by `read_ingested`.

    Each micro-batch commits to all three in a single journal record, so the tables are always consistent.
    """
    journal = Journal(lines.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if journal.items_done(batch_id):
            return
        parsed_df = parse_lines(with_positions(batch_df), dimension)
        with temporary_path(journal.spark, "parsed") as staging_path:
            parsed_df = write_and_read(
                parsed_df.withColumn("line", F.expr("IF(fault IS NULL, NULL, line)")),
                staging_path,
            )
            tables = {
                "points": valid_points(parsed_df),
                "quarantine": rejected_lines(with_line_numbers(parsed_df)),
                "files": _count_lines_per_file(parsed_df),
            }
            parts = run_concurrently(
                journal.spark,
                *(partial(journal.write, *table) for table in tables.items()),
            )
        journal.commit({"appended": parts}, batch_id)

    return start(lines, path, process_batch, every)


def read_ingested(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an ingested table: `points`, `quarantine` (rejected lines) or `files` (line counts per file)."""
    return Journal(spark, path).table(table_name, _SCHEMAS[table_name])


def _count_lines_per_file(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name").agg(
        F.expr("count_if(fault IS NULL) AS n_accepted"),
        F.expr(f"count_if(fault != '{BLANK}') AS n_rejected"),
        F.expr(f"count_if(fault = '{BLANK}') AS n_blank"),
    )
