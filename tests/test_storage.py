from pathlib import Path
from types import SimpleNamespace

import pytest

from pointfold.bounded import create_local_df
from pointfold.plans.merges import upsert_points
from pointfold.queries import incremental, labels, preparation
from pointfold.sources.journal import Journal
from pointfold.sources.keyed_table import KeyedTable
from pointfold.storage import (
    materialize,
    scratch_path,
    scratch_root,
    scratch_scope,
    temporary_path,
)
from tests.helpers import assert_rows_equal, make_points_df, read_rows

LABELS_SCHEMA = "point_id long, cluster_id long"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with temporary_path(spark, "short-lived") as path:
        spark.range(1).write.parquet(path)
    assert not Path(path).exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(2), "before")
    initial_paths = set(Path(scratch_root(spark)).iterdir())
    with scratch_scope(spark, "stage"):
        assert materialize(outer_df, "within").count() == 2
    assert (
        set(Path(scratch_root(spark)).iterdir()) == initial_paths
        and materialize(outer_df, "after").count() == 2
    )


def test_non_local_master_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        applicationId="made-up", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, tmp_path)
    second_writer = Journal(spark, tmp_path)
    first_writer.commit({"writer": 1}, delivery=0, item="b", signature="made-up")
    with pytest.raises(FileExistsError):
        second_writer.commit({"writer": 2}, delivery=0, item="a")
    reopened = Journal(spark, tmp_path)
    assert_rows_equal(reopened.history("writer int"), [(1, 1)])
    assert (reopened.items_done(0), reopened.items_done(1)) == ({"b": "made-up"}, {})


def test_journal_reopens_at_latest_version(spark, tmp_path):
    for version in range(1, 19):
        Journal(spark, tmp_path).commit({"number": version})
        assert Journal(spark, tmp_path).latest["version"] == version


def test_journal_table_reads_only_committed_attempts(spark, tmp_path):
    for step in range(1, 6):
        journal = Journal(spark, tmp_path)
        journal.write("labels", create_local_df(spark, [(step, -1)], LABELS_SCHEMA))
        parts = (
            [
                journal.write(
                    "labels", create_local_df(spark, [(step, None)], LABELS_SCHEMA)
                )
            ]
            if step != 3
            else []
        )
        journal.commit({"appended": parts})
    journal.write("labels", create_local_df(spark, [(6, -1)], LABELS_SCHEMA))
    assert_rows_equal(
        journal.table("labels", f"{LABELS_SCHEMA}, step long"),
        [(step, None, step) for step in (1, 2, 4, 5)],
    )
    assert journal.table("others", LABELS_SCHEMA).isEmpty()

    version_range_df = Journal(spark, tmp_path, version=4).table(
        "labels", LABELS_SCHEMA, after=1
    )
    assert_rows_equal(version_range_df, [(2, None), (4, None)])
    assert sorted(Path(file).parts[-3] for file in version_range_df.inputFiles()) == [
        "step=2",
        "step=4",
    ]


def test_journal_rejects_out_of_order_batch(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    journal.commit({}, delivery=3)
    with pytest.raises(ValueError, match="past delivery 0"):
        journal.items_done(0)


def test_journal_discards_only_its_own_parts(spark, tmp_path):
    other_writer_part = Journal(spark, tmp_path).write("rows", spark.range(1))
    journal = Journal(spark, tmp_path)
    own_part = journal.write("rows", spark.range(1))
    journal.discard([other_writer_part, own_part, "..", "rows"])
    assert (tmp_path / other_writer_part).exists() and not (
        tmp_path / own_part
    ).exists()


@pytest.mark.parametrize(("rewrite_fraction", "versions_on_disk"), [(0, 2), (100, 1)])
def test_latest_upsert_wins_before_and_after_rewrite(
    spark, tmp_path, rewrite_fraction, versions_on_disk
):
    table = KeyedTable(spark, tmp_path, rewrite_fraction=rewrite_fraction)
    for rows in ([(1, 1), (2, 1), (3, 1)], [(2, 2), (4, 2)], [], [(2, None), (3, 4)]):
        table.upsert(create_local_df(spark, rows, LABELS_SCHEMA))
    assert_rows_equal(
        KeyedTable(spark, tmp_path).read(), [(1, 1), (2, None), (3, 4), (4, 2)]
    )
    assert len(list(tmp_path.glob("rows/step=*/attempt=*"))) == versions_on_disk


def test_small_upserts_do_not_rewrite_existing_rows(spark, tmp_path):
    for i in range(5):
        table = KeyedTable(spark, tmp_path, rewrite_fraction=100)
        table.upsert(create_local_df(spark, [(i, i), (-1, i)], LABELS_SCHEMA))
    assert_rows_equal(table.read(), [(-1, 4), *((i, i) for i in range(5))])
    assert (
        spark.read.parquet(f"{tmp_path}/rows").count()
        + spark.read.parquet(f"{tmp_path}/upserts").count()
        == 10
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.points_upsert,
        incremental.pool_append,
        incremental.cluster_stats_update,
    ],
)
def test_merge_is_idempotent(spark, folders, tmp_path, job):
    first_result = job(spark, folders["awkward"], tmp_path).collect()
    assert_rows_equal(job(spark, folders["awkward"], tmp_path), first_result)


def test_late_update_does_not_overwrite_newer_record(spark, tmp_path):
    schema = "update_id long, point_id long, measured_at timestamp_ntz, features array<double>"
    for update in [(1, 7, 200, [1.0]), (2, 7, 100, [2.0]), (3, 7, None, [3.0])]:
        merged_df = upsert_points(
            tmp_path,
            make_points_df(spark, {7: [0]}),
            create_local_df(spark, [update], schema),
        )
    assert_rows_equal(merged_df.drop("measured_at"), [(7, [1.0], 1, "updated")])


def test_backfill_preserves_existing_labels_and_is_idempotent(spark, folders, tmp_path):
    new_labels = (
        labels.assignment_backfill(spark, folders["awkward"], tmp_path)
        .drop("distance")
        .collect()
    )
    assert labels.assignment_backfill(spark, folders["awkward"], tmp_path).isEmpty()
    existing_labels = dict(read_rows(folders["awkward"], "assignments"))
    assert all(existing_labels.get(id_) is None for id_, _ in new_labels)
    assert_rows_equal(
        KeyedTable(spark, tmp_path / "assignments").read(),
        (existing_labels | dict(new_labels)).items(),
    )
