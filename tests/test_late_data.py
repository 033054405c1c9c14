"""Tests that every valid point is labelled regardless of arrival time, and that late points are reported."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from pointfold.models import Centroids
from pointfold.operators.incremental import Settings
from pointfold.operators.periods import assign_rounds
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.queries.incremental import SETTINGS
from pointfold.queries.preparation_sql import FEED_LATENESS
from pointfold.sources.report_csv import REPORT_COLUMNS
from pointfold.sources.tables import Tables
from pointfold.streaming.feed import FeedClustering
from pointfold.streaming.incremental import cluster_chunk_stream, finish_chunk_stream
from pointfold.streaming.online_kmeans import (
    finish_training,
    train_on_stream,
    published_models,
)
from pointfold.streaming.rounds import arrival_report, late_points, start_round_stream
from tests import brute_force, helpers, made_up
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    run_on_chunks,
)
from tests.made_up import make_point_rows, split_into_thirds


def test_late_points_are_reported_and_buffered_only_while_round_is_open(
    spark, tmp_path, deliver
):
    processed_chunks = []
    state_path = f"{tmp_path}/state"

    def record_chunk(chunk):
        processed_chunks.append(
            (
                chunk.number,
                chunk.round_no,
                sorted(row.point_id for row in chunk.points.collect()),
            )
        )

    def send_chunks(*chunks):
        rows = make_point_rows(
            *((round_no, dict.fromkeys(ids, [1.0])) for round_no, ids in chunks)
        )
        start_round_stream(
            deliver("points", rows), 1, state_path, record_chunk, None
        ).awaitTermination()

    send_chunks((1, [1]), (2, [2]), (2, []))
    send_chunks((1, [3]), (2, [4]), (3, []))
    assert processed_chunks == [(1, 1, [1]), (2, 2, [2]), (3, 2, [3, 4])]
    send_chunks((2, [5]), (5, [6]))
    assert_rows_equal(
        arrival_report(spark, state_path), [(1, 1, 0), (2, 2, 1), (5, 0, 1)]
    )
    send_chunks((5, []))
    assert processed_chunks[3:] == [(4, 5, [5, 6])]
    assert_rows_equal(late_points(spark, state_path), [(3, 1, 2), (4, 2, 2), (5, 2, 3)])
    assert_rows_equal(arrival_report(spark, state_path), [(1, 1, 0), (2, 2, 0)])


@pytest.mark.parametrize(
    "at_commit", [1, 2, 3], ids=["receiving", "clustering", "handing over"]
)
def test_points_after_last_marker_are_clustered_exactly_once(
    spark, tmp_path, deliver, crash_and_restart, at_commit
):
    first, second, _ = made_up.make_drifting_chunks()
    on_time, late_round_1, late_round_2 = split_into_thirds(second)

    def start_query(stream):
        return cluster_chunk_stream(
            stream, IncrementalRun(spark, tmp_path / "state", Settings(2, 3))
        )

    start_query(
        deliver("points", make_point_rows((1, first), (2, on_time), (2, {})))
    ).awaitTermination()
    stream = deliver("points", make_point_rows((1, late_round_1), (2, late_round_2)))
    crash_and_restart(lambda: start_query(stream), at_commit)

    run = IncrementalRun.open(spark, tmp_path / "state")
    expected = run_on_chunks(
        2, [(1, first), (2, on_time), (2, late_round_1 | late_round_2)]
    )
    assert_rows_equal(run.labels().drop("outcome"), expected.labels())
    assert_rows_equal(run.report().select(*REPORT_COLUMNS), expected.report[::2])
    assert_rows_equal(
        arrival_report(spark, run.path),
        [(1, len(late_round_1), 0), (2, len(late_round_2), 0)],
    )


def test_failed_flush_is_completed_before_processing_new_points(
    spark, tmp_path, deliver, fail_commit
):
    first, second, _ = made_up.make_drifting_chunks()
    before_flush, after_flush, _ = split_into_thirds(second)

    def open_run():
        return IncrementalRun(spark, tmp_path / "state", Settings(2, 3))

    cluster_chunk_stream(
        deliver("points", make_point_rows((1, first), (2, before_flush))), open_run()
    ).awaitTermination()
    assert_rows_equal(
        arrival_report(spark, open_run().path), [(2, 0, len(before_flush))]
    )
    fail_commit(3)
    with pytest.raises(ConnectionError):
        finish_chunk_stream(open_run())
    cluster_chunk_stream(
        deliver("points", make_point_rows((2, after_flush))), open_run()
    ).awaitTermination()
    finish_chunk_stream(open_run())
    assert_rows_equal(
        open_run().labels().drop("outcome"),
        run_on_chunks(2, [(1, first), (2, before_flush), (2, after_flush)]).labels(),
    )


def test_online_kmeans_trains_on_flushed_and_late_points(
    spark, tmp_path, deliver, crash_and_restart
):
    chunks = list(zip([1, 2, 2], split_into_thirds(made_up.make_drifting_chunks()[0])))
    path = f"{tmp_path}/model"
    model = Centroids.numbered(np.array([[0.0] * 3, [20.0] * 3]))
    train_on_stream(
        deliver("points", make_point_rows(*chunks[:2])), model, path
    ).awaitTermination()
    finish_training(spark, model, path)
    stream = deliver("points", make_point_rows((1, chunks[2][1])))
    crash_and_restart(lambda: train_on_stream(stream, model, path), at_commit=3)
    history = brute_force.online_kmeans(dict(enumerate(model.centres)), chunks)
    assert_rows_equal(published_models(spark, path), history[:2] + history[4:])


@pytest.mark.parametrize("cut", [0, 1, 2, 4, 6])
def test_rounds_start_on_monday_regardless_of_time_zone_and_batch_split(
    spark, sql_settings, tmp_path, cut
):
    sql_settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    monday = datetime(1969, 12, 29)
    epsilon = timedelta(microseconds=1)
    offsets = [
        None,
        -epsilon,
        timedelta(-8),
        timedelta(0),
        -epsilon,
        timedelta(7) - epsilon,
        timedelta(21),
        None,
    ]
    rows = [
        (2**62 + i, 0, None if offset is None else monday + offset, [])
        for i, offset in enumerate(offsets)
    ]
    updates_df = Tables(
        spark, made_up.write_tables(tmp_path, {"point_updates": rows[::-1]})
    )["point_updates"]
    first_batch_df, clock = assign_rounds(
        updates_df.filter(f"update_id < {2**62 + cut}")
    )
    second_batch_df, _ = assign_rounds(
        updates_df.filter(f"update_id >= {2**62 + cut}"), clock=clock
    )
    actual = sorted(first_batch_df.union(second_batch_df).collect())
    assert [row.round_id for row in actual] == [1, 1, 1, 2, 2, 2, 3, 3]
    assert [row.is_late for row in actual] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
        True,
    ]
    assert [row.period for row in actual[::3]] == [
        None,
        date(1969, 12, 29),
        date(1970, 1, 19),
    ]


def test_feed_matches_sequential_processing_across_batches_and_crashes(
    spark, tables_dir, tmp_path, deliver, crash_and_restart
):
    updates = sorted(read_rows(tables_dir, "point_updates"), key=lambda row: row[0])
    IncrementalRun(spark, tmp_path / "state", SETTINGS).start_from(
        Tables(spark, tables_dir).tiers()
    )

    def open_feed():
        return FeedClustering(IncrementalRun.open(spark, tmp_path / "state"))

    open_feed().start(deliver("point_updates", updates[:1])).awaitTermination()
    for batch, at_commit in (
        (updates[1 : len(updates) // 2], 3),
        (updates[:9] + updates[len(updates) // 2 :], 1),
    ):
        stream = deliver("point_updates", batch[::-1])
        crash_and_restart(lambda stream=stream: open_feed().start(stream), at_commit)

    expected = helpers.expected_weekly_labels(tables_dir)
    last_round = max(row[2] for row in expected)
    pending_counts = Counter(
        row.round_id
        for row in open_feed().labels().filter("cluster_id IS NULL").collect()
    )
    assert pending_counts == Counter(row[2] for row in expected if row[2] == last_round)
    open_feed().finish()
    assert_rows_equal(open_feed().export(tmp_path / "out"), expected)
    late_ids = [row[0] for row in read_rows(tmp_path / "out", "late_updates", "")]
    assert sorted(late_ids) == sorted(row[0] for row in expected if row[3]) != []
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/lateness"), FEED_LATENESS, tables_dir
    )
    with pytest.raises(ValueError, match="periods of 7 days"):
        FeedClustering(open_feed().run, days=1).start(stream)
