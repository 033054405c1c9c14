"""Stage input as numbered chunks, with one Parquet partition directory per chunk.

Without staging, incremental jobs would scan the full input once per chunk.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import create_local_df
from pointfold.operators.blocks import choose_task_count
from pointfold.operators.lines import BLANK, deduplicate_lines, parse_lines
from pointfold.operators.points import signature
from pointfold.storage import cached, write_and_read

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextFileStats:
    """A text file's counts of valid lines, distinct point IDs and rejected lines, and its content `signature`."""

    file_name: str
    n_lines: int
    n_points: int
    n_rejected: int
    signature: str


@dataclass(frozen=True)
class Chunks:
    """Staged points and the `signature` of each non-empty chunk, keyed by `round_id`."""

    frame: DataFrame
    signatures: dict[int, str]

    @property
    def ids(self) -> list[int]:
        return sorted(self.signatures)

    def __getitem__(self, round_id: int) -> DataFrame:
        return self.frame.filter(f"round_id = {round_id}").drop("round_id")


def stage_table(points: DataFrame, path: str) -> Chunks:
    """Stage points partitioned by `round_no`, dropping rows where it is null."""
    chunked_df = points.filter("round_no IS NOT NULL").selectExpr(
        "point_id", "features", "round_no AS round_id"
    )
    staged_df = write_and_read(chunked_df, path, partition_by="round_id")
    return Chunks(
        staged_df, dict(staged_df.groupBy("round_id").agg(signature()).collect())
    )


def stage_text(
    lines: DataFrame,
    dimension: int,
    path: str,
    keep_order: bool = False,
    skip: Mapping[str, str] | None = None,
) -> tuple[Chunks, list[TextFileStats]]:
    """Stage each file with at least one valid line as a chunk, numbered from 1 in byte order of file name.

    Points are deduplicated by ID within each file, keeping the last valid line. With `keep_order`, the
    `position` column is preserved. Files whose name and current signature match an entry in `skip`
    are skipped. Returns the chunks and the stats of each chunk's source file.
    """
    deduplicated_df = deduplicate_lines(parse_lines(lines, dimension))
    with cached(
        deduplicated_df if keep_order else deduplicated_df.drop("position")
    ) as points:
        file_stats = [stats for stats in _collect_file_stats(points) if stats.n_points]
        file_stats = [
            stats
            for stats in file_stats
            if (skip or {}).get(stats.file_name) != stats.signature
        ]
        file_names_by_round = dict(
            enumerate((stats.file_name for stats in file_stats), 1)
        )
        round_ids_df = create_local_df(
            lines.sparkSession,
            file_names_by_round.items(),
            "round_id int, file_name string",
        )
        chunked_df = points.filter("fault IS NULL").join(round_ids_df, "file_name")
        num_partitions = choose_task_count(
            lines.sparkSession, dimension * sum(stats.n_points for stats in file_stats)
        )
        output_df = chunked_df.drop("file_name", "fault", "n_lines").coalesce(
            num_partitions
        )
        staged_df = write_and_read(output_df, path, partition_by="round_id")
    return (
        Chunks(
            staged_df,
            {
                round_id: stats.signature
                for round_id, stats in zip(file_names_by_round, file_stats)
            },
        ),
        file_stats,
    )


def _collect_file_stats(points: DataFrame) -> list[TextFileStats]:
    """Collect per-file stats to the driver and log rejected line counts.

    The result has one row per file, so it is smaller than the file listing Spark already holds.
    """
    stats_df = points.groupBy("file_name").agg(
        F.expr("sum(IF(fault IS NULL, n_lines, 0)) AS n_lines"),
        F.expr("count(point_id) AS n_points"),
        F.expr(f"sum(IF(fault != '{BLANK}', n_lines, 0)) AS n_rejected"),
        signature("fault IS NULL"),
    )
    file_stats = [TextFileStats(*row) for row in sorted(stats_df.collect())]
    for stats in file_stats:
        if stats.n_rejected:
            logger.info(
                "Dropped %d invalid lines of %s", stats.n_rejected, stats.file_name
            )
    return file_stats
