"""Persist the state of an incremental run as three tables for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pointfold.session import run_concurrently
from pointfold.sources.tables import MARKER_COLUMNS, SCHEMAS, Tables
from pointfold.storage import Outputs


def save_state(
    outputs: Outputs,
    summaries: DataFrame,
    placement_log: DataFrame,
    retained: DataFrame,
    marked: bool = False,
) -> Tables:
    """Write `cluster_summaries`, `placements` and `retained_points` as standard tables, overwriting existing ones.

    If `marked` is true, the columns in `MARKER_COLUMNS` are also written.
    """
    dfs_by_table = {
        "cluster_summaries": summaries.coalesce(1),
        "placements": placement_log,
        "retained_points": retained,
    }
    schemas = SCHEMAS | {
        name: f"{SCHEMAS[name]}, {marker_ddl}"
        for name, marker_ddl in MARKER_COLUMNS.items()
        if marked
    }
    write_actions = [
        partial(
            outputs.write, f"{name}.parquet", df.to(StructType.fromDDL(schemas[name]))
        )
        for name, df in dfs_by_table.items()
    ]
    run_concurrently(summaries.sparkSession, *write_actions)
    return Tables(summaries.sparkSession, outputs.folder)
