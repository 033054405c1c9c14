"""Rerunning a job on the same output directory processes new input or fails with a clear error."""

from collections import Counter
from itertools import permutations

import pytest

from pointfold.bounded import create_local_df
from pointfold.plans.incremental_job import run_incremental_job
from pointfold.plans.incremental_run import ChangedInputError
from pointfold.plans.merges import upsert_points
from pointfold.queries import clusters, incremental, kmeans, labels
from pointfold.sources.journal import Journal
from pointfold.sources.keyed_table import KeyedTable
from pointfold.sources.tables import SCHEMAS
from tests import brute_force, made_up
from tests.helpers import (
    assert_rows_equal,
    continue_saved_run,
    make_points_df,
    read_members,
    read_points,
    read_rows,
    read_saved_run,
    summary_rows,
)


@pytest.fixture
def tables_with(tmp_path):
    """Return a function that writes the synthetic tables to a fixed directory, filtering points by a predicate."""

    def write_filtered_tables(predicate):
        tables = made_up.make_edge_case_tables()
        tables["points"] = [row for row in tables["points"] if predicate(*row[:3])]
        return made_up.write_tables(tmp_path, tables)

    return write_filtered_tables


def test_resume_processes_new_rounds_and_rejects_changed_rounds(
    spark, tables_with, tmp_path
):
    incremental.incremental_resume(
        spark, tables_with(lambda _, source, round_no: round_no == 2), tmp_path / "out"
    )
    input_dir = tables_with(
        lambda _, source, round_no: round_no == 2 or round_no == 6 and source == 17
    )
    expected = [
        (id_, tier, label)
        for _, id_, tier, _, label in continue_saved_run(input_dir).labels()
    ]
    assert_rows_equal(
        incremental.incremental_resume(spark, input_dir, tmp_path / "out"), expected
    )
    for rounds in ((2, 6), (2, 5)):
        input_dir = tables_with(
            lambda *row, included_rounds=rounds: row[2] in included_rounds
        )
        with pytest.raises(ChangedInputError, match=f"past round {rounds[1]}"):
            incremental.incremental_resume(spark, input_dir, tmp_path / "out")
    assert Journal(spark, tmp_path / "out" / "state").version == 3


@pytest.mark.parametrize(
    "changed", [{1: [1], 2: [2], 3: [3]}, {1: [1], 2: [5]}], ids=["grown", "edited"]
)
def test_file_job_skips_replayed_file_and_rejects_changed_file(
    spark, tmp_path, changed
):
    def run_job(points):
        made_up.write_text(tmp_path / "in" / "data", points)
        output_paths = tmp_path / "labels", tmp_path / "report"
        return run_incremental_job(
            spark, tmp_path / "in", 1, *output_paths, state_path=tmp_path / "state"
        )

    run_job({1: [1], 2: [2]})
    assert run_job({2: [2], 1: [1]}).report().count() == 1
    with pytest.raises(ChangedInputError, match="data has changed"):
        run_job(changed)


def test_new_points_at_same_path_are_merged_exactly_once(spark, tables_with, tmp_path):
    reference_run = read_saved_run(tables_with(lambda *_: True))
    for parity, is_new in ((0, True), (1, True), (0, False)):
        input_dir = tables_with(lambda id_, *_, parity=parity: id_ % 2 == parity)
        reference_run.route(read_points(input_dir) if is_new else {})
        expected = [
            row[:3]
            for row in summary_rows("DS", reference_run.main)
            + summary_rows("CS", reference_run.side)
        ]
        stats_df = incremental.cluster_stats_update(
            spark, input_dir, tmp_path / "out"
        ).filter("dim = 0")
        assert_rows_equal(stats_df.select("tier", "cluster_id", "n"), expected)


def test_warm_start_refits_on_current_points(spark, tables_with, tmp_path):
    kmeans.kmeans_warm_start(
        spark, tables_with(lambda _, source, round_no: round_no == 2), tmp_path / "out"
    )
    input_dir = tables_with(lambda *_: True)
    refitted_rows = kmeans.kmeans_warm_start(
        spark, input_dir, tmp_path / "out"
    ).collect()
    assert sum(row.n for row in refitted_rows if row.dim == 0) == len(
        read_points(input_dir)
    )


@pytest.mark.parametrize(
    "order", [*permutations([[0], [1], [2]]), [[0, 1, 2]], [[2, 0], [1]]]
)
def test_upsert_is_independent_of_update_order_and_batching(spark, tmp_path, order):
    updates = [(1, 9, 100, [1.0]), (2, 9, 200, [2.0]), (3, 7, None, [3.0])]
    for batch_indices in order:
        updates_df = create_local_df(
            spark, [updates[i] for i in batch_indices], SCHEMAS["point_updates"]
        )
        merged_df = upsert_points(
            tmp_path, make_points_df(spark, {7: [0], 8: [0]}), updates_df
        )
    expected = [
        (7, [3.0], 3, "updated"),
        (8, [0.0], None, "kept"),
        (9, [2.0], 2, "inserted"),
    ]
    assert_rows_equal(merged_df.drop("measured_at"), expected)


def test_corrections_are_persisted_and_idempotent(spark, folders, tmp_path):
    input_dir = folders["awkward"]
    first_result = clusters.cluster_corrections(spark, input_dir, tmp_path).collect()
    assert_rows_equal(
        clusters.cluster_corrections(spark, input_dir, tmp_path), first_result
    )

    initial_stats = {
        id_: brute_force.summarize(list(members.values()))
        for id_, members in read_members(input_dir).items()
    }
    vectors = read_points(input_dir, "point_updates")
    expected = dict(read_rows(input_dir, "assignments"))
    sorted_updates = sorted(
        read_rows(input_dir, "point_updates"),
        key=lambda row: (row[2] is not None, row[2], row[0]),
    )
    for update_id, point_id, *_ in sorted_updates:
        if point_id is not None and update_id in vectors:
            cluster_id = brute_force.match(vectors[update_id], initial_stats)
            expected[point_id] = -1 if cluster_id is None else cluster_id
    assert_rows_equal(
        KeyedTable(spark, tmp_path / "assignments").read(), expected.items()
    )


def test_split_corrections_match_single_batch_and_labels_match_summaries(
    spark, folders, tmp_path
):
    tables = made_up.make_edge_case_tables()
    for parity in (1, 0):
        updates = [row for row in tables["point_updates"] if row[0] % 2 == parity]
        input_dir = made_up.write_tables(tmp_path, tables | {"point_updates": updates})
        summaries = clusters.cluster_corrections(
            spark, input_dir, tmp_path / "out"
        ).collect()
    assert_rows_equal(
        summaries,
        clusters.cluster_corrections(spark, folders["awkward"], tmp_path / "whole"),
    )
    assignments = KeyedTable(spark, tmp_path / "out" / "assignments").read().collect()
    assert_rows_equal(
        assignments, KeyedTable(spark, tmp_path / "whole" / "assignments").read()
    )
    measured_ids = read_points(input_dir).keys() | {
        row[1] for row in tables["point_updates"]
    }
    cluster_sizes = Counter(label for id_, label in assignments if id_ in measured_ids)
    assert all(row.n == cluster_sizes[row.cluster_id] for row in summaries)


def test_rerun_overwrites_partitioned_output(spark, folders, tmp_path):
    first_result = labels.member_lookup(spark, folders["awkward"], tmp_path).collect()
    assert_rows_equal(
        labels.member_lookup(spark, folders["awkward"], tmp_path), first_result
    )
