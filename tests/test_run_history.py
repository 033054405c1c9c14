"""Tests for the persisted state of an incremental run: write-once finalized points, time travel and exports."""

from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from pointfold.operators.incremental import Settings
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.queries import incremental as jobs
from pointfold.sources.report_csv import REPORT_COLUMNS
from pointfold.sources.tables import Tables
from tests import made_up
from tests.helpers import assert_rows_equal, make_points_df, read_chunks, run_on_chunks


def make_chunks_df(spark, chunks):
    points = {id_: vector for _, chunk in chunks for id_, vector in chunk.items()}
    return make_points_df(
        spark, points, round_no=[round_no for round_no, chunk in chunks for _ in chunk]
    ).coalesce(1)


def get_finalized_steps(df):
    path_parts = [Path(file).parts for file in df.inputFiles()]
    return {
        int(parts[-4].removeprefix("step="))
        for parts in path_parts
        if parts[-2] == "kind=settled"
    }


def groups(labels_df):
    """Return each cluster's set of (point_id, outcome) pairs, ignoring cluster IDs."""
    members = defaultdict(set)
    for row in labels_df.collect():
        members[row.cluster_id].add((row.point_id, row.outcome))
    return set(map(frozenset, members.values()))


def test_long_run_writes_finalized_points_once_and_prunes_partitions(
    spark, tmp_path, fail_commit
):
    points = list(enumerate(made_up.make_blobs(400 + 5 * 65, 2, clusters=2)[0]))
    chunks = [
        (1, dict(points[:400])),
        *((2 + i, dict(points[400 + i :: 65])) for i in range(65)),
    ]
    run = IncrementalRun(spark, tmp_path, Settings(2, 2))
    fail_commit(65)
    with pytest.raises(ConnectionError):
        run.add_table(make_chunks_df(spark, chunks))
    run.add_table(make_chunks_df(spark, chunks))

    expected = run_on_chunks(2, chunks)
    reopened_run = IncrementalRun.open(spark, tmp_path)
    for actual_run in (run, reopened_run):
        assert_rows_equal(actual_run.labels().drop("outcome"), expected.labels())
    scan_sql = f"read_parquet('{tmp_path}/placements/*/*/kind=settled/*.parquet', hive_partitioning = true)"
    written = duckdb.sql(
        f"SELECT point_id, min(step), count(*) FROM {scan_sql} GROUP BY ALL"
    ).fetchall()
    # The failed attempt's files remain on disk alongside those of the committed attempt.
    assert_rows_equal(
        written,
        [
            (id_, step, 1 + (step == 65))
            for step, id_, tier, *_ in expected.labels()
            if tier != "RS"
        ],
    )

    recent_df = reopened_run.labels(after=63)
    snapshot = reopened_run.as_of(3)
    assert_rows_equal(
        recent_df.drop("outcome"), [row for row in expected.labels() if row[0] > 63]
    )
    assert_rows_equal(
        snapshot.labels().drop("outcome"), run_on_chunks(2, chunks[:3]).labels()
    )
    assert_rows_equal(snapshot.report().select(*REPORT_COLUMNS), expected.report[:3])
    assert (get_finalized_steps(recent_df), get_finalized_steps(snapshot.labels())) == (
        {64, 65, 66},
        {1, 2, 3},
    )
    assert reopened_run.as_of(0).labels().isEmpty()


def test_label_history_matches_runs_stopped_after_each_round(spark, tables_dir):
    chunks, expected = read_chunks(tables_dir), []
    final_labels = {row[1]: row[4] for row in run_on_chunks(6, chunks).labels()}
    for n_chunks, (round_no, _) in enumerate(chunks, 1):
        labels = {
            row[1]: row[4] for row in run_on_chunks(6, chunks[:n_chunks]).labels()
        }
        changed = [label for id_, label in labels.items() if label != final_labels[id_]]
        n_outliers = [*labels.values()].count(-1)
        cluster_ids = {*labels.values()} - {-1}
        n_later_assigned = changed.count(-1)
        expected.append(
            (
                round_no,
                len(labels),
                n_outliers,
                len(cluster_ids),
                n_later_assigned,
                len(changed) - n_later_assigned,
            )
        )
    assert_rows_equal(jobs.incremental_label_history(spark, tables_dir), expected)


@pytest.fixture(scope="module")
def compacted(spark, folders, tmp_path_factory):
    run = IncrementalRun(
        spark, tmp_path_factory.mktemp("compacted"), jobs.SETTINGS, jobs.TIGHT_LIMITS
    )
    run.add_table(Tables(spark, folders["tiny"]).points())
    return run


def test_compacted_run_export_reproduces_final_labels(
    spark, folders, compacted, tmp_path
):
    labels_df = jobs.compacted_state_export(spark, folders["tiny"], tmp_path)
    assert_rows_equal(
        labels_df.drop("retired"),
        compacted.labels().select("point_id", "cluster_id", "outcome"),
    )
    latest_report = max(compacted.report().collect())
    assert labels_df.filter("retired").count() == latest_report.n_retired > 0
    assert (
        labels_df.filter("outcome = 'archived'").count() == latest_report.n_archived > 0
    )
    assert (
        Tables(spark, str(tmp_path)).tiers().side.ids.tolist()
        == compacted.tiers.side.ids.tolist()
    )


def test_compacted_run_resumes_from_export(spark, folders, compacted, tmp_path):
    snapshot = compacted.as_of(3)
    assert all(max(snapshot.report().select("n_retired", "n_archived").collect()))
    resumed_run = IncrementalRun(
        spark, tmp_path / "state", jobs.SETTINGS, jobs.TIGHT_LIMITS
    )
    resumed_run.adopt(snapshot.export(tmp_path / "tables"))
    assert_rows_equal(
        resumed_run.labels().drop("round_id"), snapshot.labels().drop("round_id")
    )
    resumed_run.add_table(
        Tables(spark, folders["tiny"]).points().filter("round_no > 3")
    )
    assert groups(resumed_run.labels()) == groups(compacted.labels())
    assert_rows_equal(resumed_run.report(), compacted.report().filter("round_id > 3"))
