"""Cluster dense vectors on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pointfold.functions.draws import DEFAULT_SEED
from pointfold.models import DEFAULT_GATE, Gate
from pointfold.operators.compaction import Compaction
from pointfold.operators.incremental import Settings
from pointfold.operators.periods import DAYS_PER_WEEK
from pointfold.plans.incremental_job import export_run, run_incremental_job
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.plans.kmeans_job import FirstSeed, run_kmeans_job
from pointfold.queries import (
    approximate,
    clusters,
    incremental,
    kmeans,
    labels,
    preparation,
    scoring,
)
from pointfold.session import build_session
from pointfold.sources.tables import stream_table
from pointfold.sources.text import stream_lines
from pointfold.storage import Outputs, staged_overwrite, write_table
from pointfold.streaming.fates import point_statuses
from pointfold.streaming.feed import FeedClustering
from pointfold.streaming.incremental import (
    cluster_chunk_stream,
    cluster_file_stream,
    finish_chunk_stream,
)

_COMPACTION_OPTIONS = ("max_main_clusters", "max_side_clusters", "patience")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pointfold").setLevel(logging.INFO)
    try:
        arguments.handler(build_session(arguments.master), arguments)
    except (ValueError, LookupError, OSError, AnalysisException) as error:
        print(f"pointfold: {error}", file=sys.stderr)
        return 1
    return 0


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs in `pointfold.queries`, keyed by name."""
    return {
        name: function
        for module in (
            approximate,
            clusters,
            incremental,
            kmeans,
            labels,
            preparation,
            scoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "tables_dir" in inspect.signature(function).parameters
    }


def _cmd_kmeans(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster text files with k-means and write the labels as one JSON object."""
    result = run_kmeans_job(
        spark,
        arguments.input,
        arguments.k,
        arguments.labels,
        dimension=arguments.dimension,
        first_seed=arguments.first_seed,
        seed=arguments.seed,
    )
    fit = result.fit
    print(
        f"{fit.members.n_points} points in {len(fit.model)} clusters after {fit.iterations} iterations"
    )


def _cmd_incremental(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster a folder one file at a time and write the labels and the tier report."""
    run_incremental_job(
        spark,
        arguments.input,
        arguments.k,
        arguments.labels,
        arguments.report,
        dimension=arguments.dimension,
        state_path=arguments.state,
        **_get_tuning_options(arguments),
    )


def _cmd_watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster files as they arrive in a folder."""
    cluster_file_stream(
        stream_lines(spark, arguments.input),
        arguments.k,
        arguments.state,
        dimension=arguments.dimension,
        compaction=_build_compaction(arguments),
        every=arguments.every,
        **_get_tuning_options(arguments),
    ).awaitTermination()


def _cmd_rounds(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster a Parquet stream of (point_id, round_no, features), one round at a time."""
    run = _create_streaming_run(spark, arguments)
    cluster_chunk_stream(
        stream_table(spark, arguments.arrivals, "points"), run, arguments.every
    ).awaitTermination()
    if arguments.finish:
        finish_chunk_stream(run)


def _cmd_feed(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cluster a Parquet stream of (update_id, point_id, measured_at, features), one period at a time."""
    feed = FeedClustering(_create_streaming_run(spark, arguments), arguments.days)
    feed.start(
        stream_table(spark, arguments.arrivals, "point_updates"), arguments.every
    ).awaitTermination()
    if arguments.finish:
        feed.finish()


def _cmd_fates(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the status of each row ingested by a stopped `rounds` or `feed` stream and print counts by status."""
    with staged_overwrite(spark, arguments.fates) as staging_path:
        write_table(
            point_statuses(IncrementalRun.open(spark, arguments.state)), staging_path
        )
    for status, count in sorted(
        spark.read.parquet(arguments.fates).groupBy("fate").count().collect()
    ):
        print(status, count)


def _cmd_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a snapshot of a run's labels and tier report, even while the run is active."""
    export_run(_open_run(spark, arguments), arguments.labels, arguments.report)


def _cmd_changes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the labels inserted or updated since a given run version and print the current version."""
    run = IncrementalRun.open(spark, arguments.state)
    with staged_overwrite(spark, arguments.changes) as staging_path:
        write_table(run.changes(arguments.since), staging_path)
    print(run.version)


def _cmd_save(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export a run as the standard tables read by the saved-run jobs."""
    _open_run(spark, arguments).export(arguments.tables)


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of the standard tables and write its result as Parquet."""
    job = get_table_jobs()[arguments.job]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, arguments.tables, arguments.output)
        if has_output_dir
        else job(spark, arguments.tables)
    )
    Outputs(spark, arguments.output).write("result", result_df)


def _open_run(spark: SparkSession, arguments: argparse.Namespace) -> IncrementalRun:
    run = IncrementalRun.open(spark, arguments.state)
    return run if arguments.as_of is None else run.as_of(arguments.as_of)


def _create_streaming_run(
    spark: SparkSession, arguments: argparse.Namespace
) -> IncrementalRun:
    if arguments.finish and arguments.every:
        raise ValueError("--finish needs a stream that ends, so leave out --every")
    settings = Settings(
        arguments.k, arguments.dimension, **_get_tuning_options(arguments)
    )
    return IncrementalRun(
        spark, arguments.state, settings, _build_compaction(arguments)
    )


def _build_compaction(arguments: argparse.Namespace) -> Compaction | None:
    limits = {
        name: value
        for name in _COMPACTION_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    return (
        Compaction.for_clusters(arguments.k, **limits)
        if arguments.compact or limits
        else None
    )


def _get_tuning_options(arguments: argparse.Namespace) -> dict:
    return {
        "seed": arguments.seed,
        "gate": Gate(arguments.alpha),
        "adaptive": arguments.adaptive,
    }


def _parse_first_seed(text: str) -> FirstSeed:
    return text if text in ("lowest", "random") else int(text)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "input": {"help": "headerless text with one point per line: id,x1,...,xd"},
        "arrivals": {
            "help": "folder in which Parquet files arrive, or 'folder/*' if they come in subfolders"
        },
        "k": {"type": int, "help": "number of clusters"},
        "dimension": {"type": int, "help": "coordinates per point"},
        "labels": {"help": "folder for the JSON object of labels"},
        "report": {"help": "folder for the CSV tier report"},
        "state": {"help": "folder that keeps the run, so that it can be continued"},
        "as-of": {"type": int, "help": "read the run as it stood after this round"},
        "changes": {"help": "folder for the Parquet table of changed labels"},
        "fates": {"help": "folder for the Parquet table of fates"},
        "since": {
            "type": int,
            "default": 0,
            "help": "the version that the last call printed (default: the start)",
        },
        "first-seed": {
            "type": _parse_first_seed,
            "default": "random",
            "help": "a point id, 'lowest' or 'random'",
        },
        "seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "seed of the random choices",
        },
        "alpha": {
            "type": float,
            "default": DEFAULT_GATE.alpha,
            "help": "the gate is alpha * sqrt(dimension)",
        },
        "adaptive": {
            "action": "store_true",
            "help": "let the summaries follow the points within a file",
        },
        "every": {
            "help": "look for files at this interval, such as '1 minute', instead of once"
        },
        "days": {
            "type": int,
            "default": DAYS_PER_WEEK,
            "help": "days per round (default: a week from Monday)",
        },
        "finish": {
            "action": "store_true",
            "help": "at the end, also cluster the round that is still open",
        },
        "compact": {
            "action": "store_true",
            "help": "keep the number of clusters and loose points bounded",
        },
        "max-main-clusters": {
            "type": int,
            "help": "compact, promoting no more than this (default: 4 * k)",
        },
        "max-side-clusters": {
            "type": int,
            "help": "compact, archiving side clusters beyond this (default: 5 * k)",
        },
        "patience": {
            "type": int,
            "help": "compact, settling loose points after this many files (default: 2)",
        },
        "job": {
            "choices": sorted(get_table_jobs()),
            "metavar": "job",
            "help": "one of %(choices)s",
        },
        "tables": {"help": "folder of <table>.parquet"},
        "output": {"help": "folder for the result and the job's other tables"},
    }
    streaming_flags = "--every --seed --alpha --adaptive --compact --max-main-clusters --max-side-clusters --patience"
    commands = {
        "kmeans": (_cmd_kmeans, "input k labels --dimension --first-seed --seed"),
        "incremental": (
            _cmd_incremental,
            "input k labels report --dimension --state --seed --alpha --adaptive",
        ),
        "watch": (_cmd_watch, f"input k state --dimension {streaming_flags}"),
        "rounds": (
            _cmd_rounds,
            f"arrivals k dimension state --finish {streaming_flags}",
        ),
        "feed": (
            _cmd_feed,
            f"arrivals k dimension state --days --finish {streaming_flags}",
        ),
        "fates": (_cmd_fates, "state fates"),
        "export": (_cmd_export, "state labels report --as-of"),
        "changes": (_cmd_changes, "state changes --since"),
        "save": (_cmd_save, "state tables --as-of"),
        "run": (_cmd_run, "job tables output"),
    }
    parser = argparse.ArgumentParser(prog="pointfold", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, usage) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in usage.split():
            subparser.add_argument(argument, **options[argument.removeprefix("--")])
    return parser
