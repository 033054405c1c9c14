"""Ingest folders of text files into typed tables."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from pointfold.bounded import create_local_df
from pointfold.operators.lines import parse_lines, valid_points
from pointfold.sources.chunks import stage_text
from pointfold.sources.text import read_lines
from pointfold.storage import write_and_read


def ingest_points(
    spark: SparkSession,
    input_path: str,
    dimension: int,
    table_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write (file_name, point_id, features) for every valid line and return the resulting table.

    Invalid lines are dropped. In `strict` mode they raise `InvalidPointError` before anything is written.
    """
    return write_and_read(
        valid_points(parse_lines(read_lines(spark, input_path), dimension), strict),
        table_path,
    )


def ingest_chunks(
    spark: SparkSession, input_folder: str, dimension: int, table_path: str
) -> DataFrame:
    """Write each file's points to a separate `round_id` partition and return a manifest of the chunks.

    The manifest has each file's valid line count, its distinct id count, and a running total of the id counts.
    """
    chunks, files = stage_text(read_lines(spark, input_folder), dimension, table_path)
    rows = [
        (round_id, file.file_name, file.n_lines, file.n_points, points_seen)
        for round_id, file, points_seen in zip(
            chunks.ids, files, itertools.accumulate(file.n_points for file in files)
        )
    ]
    return create_local_df(
        spark,
        rows,
        "round_id int, file_name string, n_lines long, n_points long, points_seen long",
    )
