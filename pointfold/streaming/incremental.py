"""Run incremental clustering on a stream, one chunk at a time.

Every point is compared with every cluster, so the state is not keyed, and Spark's keyed state
would send all points through a single task. The run manages its own state instead, and each
micro-batch uses the same code path as a batch job.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pointfold.operators.compaction import Compaction
from pointfold.operators.incremental import Settings
from pointfold.operators.lines import first_file_dimension
from pointfold.operators.seeding import check_cluster_count
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.sources.journal import Journal
from pointfold.sources.text import with_positions
from pointfold.storage import checkpoint_by_key
from pointfold.streaming.rounds import Chunk, PendingPointBuffer, start_round_stream
from pointfold.streaming.runner import start


def cluster_file_stream(
    lines: DataFrame,
    k: int,
    path: str,
    *,
    dimension: int | None = None,
    compaction: Compaction | None = None,
    every: str | None = None,
    **settings,
) -> StreamingQuery:
    """Cluster the files from `stream_lines` into the run at `path`, one chunk per file.

    Files in the same micro-batch are processed in name order. If `dimension` is omitted, it is
    inferred from the first file that contains a point and saved with the run. Additional keyword
    arguments are passed to `Settings`.
    """
    spark = lines.sparkSession
    check_cluster_count(k, dimension or 1)

    def open_run(n_features: int | None) -> IncrementalRun | None:
        return (
            IncrementalRun(spark, path, Settings(k, n_features, **settings), compaction)
            if n_features
            else None
        )

    saved_state = Journal(spark, path).latest
    run = open_run(dimension or (saved_state and saved_state["settings"]["dimension"]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal run
        if run := run or open_run(first_file_dimension(batch_df)):
            run.add_text(with_positions(batch_df), batch_id)

    return start(lines, str(path), process_batch, every)


def cluster_chunk_stream(
    points: DataFrame, run: IncrementalRun, every: str | None = None
) -> StreamingQuery:
    """Cluster a stream of (point_id, round_no, features), one chunk per complete round (see `start_round_stream`).

    Points adopted from a saved run are skipped. Their ids are bucketed once after the stream
    starts, so each later round shuffles only its own points, regardless of how many were adopted.
    """
    return start_round_stream(
        points, run.settings.dimension, run.path, _make_chunk_handler(run), every
    )


def finish_chunk_stream(run: IncrementalRun) -> None:
    """Cluster the points still buffered by a stopped `cluster_chunk_stream`, treating their round as complete."""
    PendingPointBuffer(run.spark, run.path).flush(_make_chunk_handler(run))


def _make_chunk_handler(run: IncrementalRun) -> Callable[[Chunk], None]:
    @cache
    def get_adopted_ids() -> DataFrame:
        return checkpoint_by_key(run.adopted_ids(), "point_id")

    return lambda chunk: run.add_chunk(
        chunk.points.join(get_adopted_ids(), "point_id", "left_anti"), chunk.round_no
    )
