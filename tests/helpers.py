"""Helpers for reading tables without Spark and comparing results."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pointfold.models import Summaries
from tests import brute_force, made_up


def read_rows(folder, table, suffix=".parquet"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}{suffix}").to_pylist()
    ]


def is_valid(vector, dimension=9):
    return (
        vector is not None
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def read_points(folder, table="points", column=-1, dimension=9):
    """Return the valid vectors of a table, keyed by its first column."""
    return {
        row[0]: np.array(row[column])
        for row in read_rows(folder, table)
        if is_valid(row[column], dimension)
    }


def read_points_by(folder, column):
    """Return the valid points, grouped by `source_id` (column 1) or `round_no` (column 2)."""
    groups = defaultdict(dict)
    for row in read_rows(folder, "points"):
        if is_valid(row[3]):
            groups[row[column]][row[0]] = np.array(row[3])
    return groups


def read_chunks(folder):
    return sorted(
        (round_no, chunk)
        for round_no, chunk in read_points_by(folder, 2).items()
        if round_no is not None
    )


def read_members(folder):
    points = read_points(folder)
    clusters = defaultdict(dict)
    for id_, label in read_rows(folder, "assignments"):
        if label is not None and label >= 0 and id_ in points:
            clusters[label][id_] = points[id_]
    return dict(sorted(clusters.items()))


def read_model(folder, name):
    return {
        id_: np.array(centroid)
        for model, id_, centroid in sorted(read_rows(folder, "centroids"))
        if model == name
    }


def read_saved_run(folder):
    run = brute_force.IncrementalClustering(k=6)
    for tier, id_, count, sums, sums_of_squares in read_rows(
        folder, "cluster_summaries"
    ):
        (run.main if tier == "DS" else run.side)[id_] = np.array(
            [[count] * 9, sums, sums_of_squares]
        )
    for id_, _, tier, cluster_id in sorted(
        read_rows(folder, "placements"), key=lambda row: row[1]
    ):
        run.places[id_, 0] = (tier, cluster_id)
    run.loose = {
        (id_, 0): vector
        for id_, vector in read_points(folder, "retained_points").items()
    }
    return run


def read_ids_missing_cluster(folder):
    """Return the IDs of points whose saved placement has tier DS or CS but a null cluster ID."""
    return {
        id_
        for (id_, _), placement in read_saved_run(folder).places.items()
        if placement in (("DS", None), ("CS", None))
    }


def classify_points(run, points):
    """Return (point_id, tier, cluster_id) for each point without updating the brute-force run."""
    placements = {(id_, None): run.place_for(vector) for id_, vector in points.items()}
    return [
        (id_, tier, label)
        for _, id_, tier, _, label in replace(run, places=placements).labels()
    ]


def expected_clustered_statuses(run):
    return [
        (id_, round_id, "clustered", tier, label)
        for round_id, id_, tier, _, label in run.labels()
    ]


def continue_saved_run(folder):
    run = read_saved_run(folder)
    for round_no, chunk in read_chunks(folder):
        run.add(
            round_no,
            {
                id_: vector
                for id_, vector in chunk.items()
                if (id_, 0) not in run.places
            },
        )
    return run


def run_on_chunks(k, chunks, one_by_one=False):
    run = brute_force.IncrementalClustering(k, one_by_one)
    for round_id, chunk in chunks:
        run.add(round_id, chunk)
    return run


def expected_weekly_labels(folder, updates=None):
    """Process updates sequentially and return (update_id, point_id, round_id, is_late, tier, cluster_id) rows."""
    saved_run = read_saved_run(folder)
    chunks = defaultdict(dict)
    arrivals = {}
    latest_week = None
    round_id = 1
    updates_by_id = {
        row[0]: row
        for row in (read_rows(folder, "point_updates") if updates is None else updates)
    }
    for update_id, point_id, event_time, vector in map(
        updates_by_id.get, sorted(updates_by_id)
    ):
        if point_id is not None and is_valid(vector):
            week = event_time and event_time.date() - timedelta(event_time.weekday())
            if week and (latest_week is None or week > latest_week):
                latest_week, round_id = week, round_id + (latest_week is not None)
            chunks[round_id][update_id] = np.array(vector)
            arrivals[update_id] = (
                update_id,
                point_id,
                round_id,
                week is None or week < latest_week,
            )
    run = brute_force.IncrementalClustering(
        k=6, main=saved_run.main, side=saved_run.side
    )
    for round_id, chunk in chunks.items():
        run.add(round_id, chunk)
    return [(*arrivals[id_], tier, label) for _, id_, tier, _, label in run.labels()]


def make_summaries(*clusters):
    """Build summaries, numbered from 0, from clusters given as lists of vectors."""
    totals = [
        [len(cluster), *brute_force.summarize(cluster)[1:].ravel()]
        for cluster in clusters
    ]
    return Summaries(np.arange(len(clusters)), np.array(totals, dtype=float))


def summary_rows(tier, summaries):
    """Convert brute-force summaries to rows matching the `cluster_summaries` schema."""
    return [
        (tier, cluster_id, int(totals[0, 0]), *totals[1:].tolist())
        for cluster_id, totals in summaries.items()
    ]


def make_points_df(spark, points, **columns):
    vectors = pa.array(
        [list(map(float, vector)) for vector in points.values()], made_up.VECTOR
    )
    ids = pa.array(list(points), made_up.ID)
    return spark.createDataFrame(
        pa.table({"point_id": ids, "features": vectors, **columns})
    )


def read_part_files(folder):
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert not mismatches[:3], f"{len(mismatches)} of {len(actual)} rows differ"


def assert_matches_sql(df, sql, folder):
    with duckdb.connect() as conn:
        for table in made_up.SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, [tuple(row.values()) for row in expected.to_pylist()])


def _sort_rows(rows):
    def floats_last_key(row):
        return [
            str(value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=floats_last_key)


def _values_match(left, right):
    if isinstance(left, (tuple, list)) and right is not None:
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
