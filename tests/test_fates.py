"""Test that every row ingested by a typed stream gets exactly one status and, where possible, a cluster label."""

import math
from datetime import datetime

import pytest

from pointfold.cli import main
from pointfold.operators.incremental import Settings
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.sources.tables import Tables
from pointfold.streaming.fates import point_statuses
from pointfold.streaming.feed import FeedClustering
from pointfold.streaming.incremental import cluster_chunk_stream
from pointfold.streaming.rounds import rejected_points
from tests import made_up
from tests.helpers import (
    assert_rows_equal,
    classify_points,
    expected_clustered_statuses,
    read_rows,
    run_on_chunks,
)
from tests.made_up import make_point_rows, split_into_thirds

SETTINGS = Settings(2, 3)
# Synthetic invalid rows (point_id, round_no, features, fault). One is duplicated, and some have a far-future round.
INVALID_CASES = [
    (None, 9, [1.0, 2.0, 3.0], "no_id"),
    (None, None, None, "no_id"),
    (-1, 9, None, "missing"),
    (-2, 1, [], "missing"),
    (-3, 9, [1.0], "wrong_length"),
    (-3, 9, [1.0], "wrong_length"),
    (-4, None, [1.0, None, 3.0], "not_finite"),
    (-5, 2, [1.0, 2.0, -math.inf], "not_finite"),
]
INVALID_ROWS = [
    (id_, 0, round_no, vector) for id_, round_no, vector, _ in INVALID_CASES
]
INVALID_OUTCOMES = [
    (id_, round_no, fault, None, None) for id_, round_no, _, fault in INVALID_CASES
]


def make_update_rows(day, chunk):
    return [
        (id_, 0, datetime(2024, 1, day), list(vector)) for id_, vector in chunk.items()
    ]


def test_classify_matches_brute_force_without_modifying_state(spark, tmp_path):
    first_chunk, second_chunk, third_chunk = made_up.make_drifting_chunks()
    input_dir = made_up.write_tables(
        tmp_path,
        {
            "points": make_point_rows(
                (1, first_chunk), (2, second_chunk), (3, third_chunk)
            )
        },
    )
    points_df = Tables(spark, input_dir)["points"]
    run = IncrementalRun(spark, tmp_path / "state", SETTINGS)
    run.add_table(points_df.filter("round_no < 3"))
    labelled_df = run.classify(
        points_df.filter("round_no = 3").selectExpr(
            "*", "'clash' AS cluster_id", "0 AS outcome"
        )
    )
    expected = classify_points(
        run_on_chunks(2, [(1, first_chunk), (2, second_chunk)]), third_chunk
    )
    assert_rows_equal(labelled_df.select("point_id", "tier", "cluster_id"), expected)
    assert {tier for _, tier, _ in expected} == {"DS", "CS", "RS"}
    assert IncrementalRun.open(spark, run.path).version == 2


@pytest.mark.parametrize("at_commit", [1, 3], ids=["receiving", "handing over"])
def test_each_row_has_exactly_one_status_after_crash(
    spark, tmp_path, deliver, crash_and_restart, at_commit
):
    first_chunk, second_chunk, _ = made_up.make_drifting_chunks()
    pending_points, null_round_points, _ = split_into_thirds(second_chunk)
    stream = deliver(
        "points",
        make_point_rows(
            (1, first_chunk), (2, pending_points), (None, null_round_points)
        )
        + INVALID_ROWS,
    )
    state_path = f"{tmp_path}/state"
    crash_and_restart(
        lambda: cluster_chunk_stream(
            stream, IncrementalRun(spark, state_path, SETTINGS)
        ),
        at_commit,
    )

    model = run_on_chunks(2, [(1, first_chunk)])
    expected = expected_clustered_statuses(model) + INVALID_OUTCOMES
    expected += [
        (id_, 2, "waiting", *label)
        for id_, *label in classify_points(model, pending_points)
    ]
    expected += [
        (id_, None, "no_round", *label)
        for id_, *label in classify_points(model, null_round_points)
    ]
    statuses_df = point_statuses(IncrementalRun.open(spark, state_path))
    assert_rows_equal(statuses_df, expected)
    assert (
        "hashpartitioning"
        not in statuses_df._jdf.queryExecution().executedPlan().toString()
    )
    rejected_df = (
        rejected_points(spark, state_path)
        .filter("fault != 'no_round'")
        .select("point_id", "round_no", "features")
    )
    assert sorted(repr(tuple(row)) for row in rejected_df.collect()) == sorted(
        repr(row[:3]) for row in INVALID_CASES
    )


def test_valid_points_are_outliers_until_first_round_completes(
    spark, tmp_path, deliver
):
    run = IncrementalRun(spark, tmp_path / "state", SETTINGS)
    assert point_statuses(run).isEmpty()
    for rows in (INVALID_ROWS, make_point_rows((1, {7: [0.0] * 3}))):
        cluster_chunk_stream(deliver("points", rows), run).awaitTermination()
    assert_rows_equal(
        point_statuses(run), [*INVALID_OUTCOMES, (7, 1, "waiting", "RS", -1)]
    )


def test_rejected_update_does_not_advance_watermark_and_can_be_resent(
    spark, tmp_path, deliver, crash_and_restart
):
    def make_feed():
        return FeedClustering(IncrementalRun(spark, tmp_path / "state", SETTINGS))

    invalid_updates = [
        (2, 0, datetime(2030, 1, 1), [1.0]),
        (3, None, datetime(2030, 1, 1), [1.0] * 3),
    ]
    stream = deliver(
        "point_updates", make_update_rows(1, {1: [0.0] * 3}) + invalid_updates
    )
    crash_and_restart(lambda: make_feed().start(stream))
    make_feed().start(
        deliver("point_updates", invalid_updates + make_update_rows(2, {2: [1.0] * 3}))
    ).awaitTermination()
    assert_rows_equal(
        make_feed().export(tmp_path / "out"),
        [(id_, 0, 1, False, None, None) for id_ in (1, 2)],
    )
    rejected_rows = sorted(read_rows(tmp_path / "out", "rejected_updates", ""))
    assert rejected_rows == [(2, [1.0], "wrong_length"), (3, [1.0] * 3, "no_id")]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", ["rounds", "feed"])
def test_cli_runs_typed_streams_and_reports_point_statuses(
    tmp_path, deliver, capsys, command
):
    first_chunk, second_chunk, _ = made_up.make_drifting_chunks()
    second_chunk = {id_ + 10_000: vector for id_, vector in second_chunk.items()}
    if command == "rounds":
        deliver(
            "points", make_point_rows((1, first_chunk), (2, second_chunk | {-1: []}))
        )
    else:
        deliver(
            "point_updates",
            make_update_rows(1, first_chunk)
            + make_update_rows(8, second_chunk | {-1: []}),
        )
    stream_args = [command, f"{tmp_path}/inbox", "2", "3", f"{tmp_path}/state"]
    status_args = ["fates", f"{tmp_path}/state", f"{tmp_path}/fates"]
    assert main(stream_args) == main(status_args) == 0
    assert (
        capsys.readouterr().out
        == f"clustered {len(first_chunk)}\nmissing 1\nwaiting {len(second_chunk)}\n"
    )
    assert main([*stream_args, "--finish"]) == main(status_args) == 0
    expected = expected_clustered_statuses(
        run_on_chunks(2, [(1, first_chunk), (2, second_chunk)])
    )
    expected.append((-1, 2 if command == "rounds" else None, "missing", None, None))
    assert_rows_equal(read_rows(tmp_path, "fates", ""), expected)
    assert main([*stream_args, "--finish", "--every", "1 minute"]) == 1
