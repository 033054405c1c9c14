"""Tests that the changes reported between two versions of a run match the diff of their labels."""

import json
import re
from itertools import combinations

import pytest

from pointfold.cli import main
from pointfold.operators.incremental import Settings
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.queries import incremental as jobs
from pointfold.sources.tables import Tables
from tests import made_up
from tests.helpers import (
    assert_rows_equal,
    read_part_files,
    make_points_df,
    read_chunks,
    read_rows,
    run_on_chunks,
)


def index_labels_by_point(labels):
    return {(row[0], row[1]): row[4] for row in labels}


def diff_labels(old, new):
    def get_change_type(key):
        return (
            "new" if key not in old else "rescued" if old[key] == -1 else "relabelled"
        )

    changed_keys = [key for key in new if key not in old or old[key] != new[key]]
    return [
        (*key, get_change_type(key), old.get(key), new[key]) for key in changed_keys
    ]


def labels_by_version(k, chunks):
    return [
        {},
        *(
            index_labels_by_point(run_on_chunks(k, chunks[: i + 1]).labels())
            for i in range(len(chunks))
        ),
    ]


@pytest.fixture(scope="module")
def straggling(spark, tmp_path_factory):
    """Return a run whose second round arrived in two chunks, and the expected labels for each version."""
    first, second, third = made_up.make_drifting_chunks()
    halves = [dict(list(second.items())[offset::2]) for offset in range(2)]
    chunks = [(1, first), (2, halves[0]), (2, halves[1]), (3, third)]
    run = IncrementalRun(spark, tmp_path_factory.mktemp("straggling"), Settings(2, 3))
    for round_no, chunk in chunks:
        run.add_chunk(make_points_df(spark, chunk), round_no)
    return run, labels_by_version(2, chunks)


def test_changes_between_any_two_versions_include_late_points(straggling):
    run, labels = straggling
    for old, new in combinations(range(run.version + 1), 2):
        assert_rows_equal(
            run.at_version(new).changes(old), diff_labels(labels[old], labels[new])
        )
    assert run.changes(run.version).isEmpty()


@pytest.mark.parametrize("version", [-1, 5])
def test_rejects_out_of_range_version(straggling, version):
    with pytest.raises(ValueError, match="versions 0 to 4"):
        straggling[0].changes(version)


def test_cli_writes_changes_and_historical_snapshots(straggling, tmp_path, capsys):
    run, labels = straggling
    assert main(["changes", run.path, f"{tmp_path}/changes", "--since", "2"]) == 0
    assert capsys.readouterr().out == "4\n"
    assert_rows_equal(
        read_rows(tmp_path, "changes", ""), diff_labels(labels[2], labels[4])
    )
    assert (
        main(
            [
                "export",
                run.path,
                f"{tmp_path}/labels",
                f"{tmp_path}/report",
                "--as-of",
                "2",
            ]
        )
        == 0
    )
    expected = {str(id_): label for (_, id_), label in sorted(labels[3].items())}
    assert json.loads(read_part_files(tmp_path / "labels")) == expected


def test_changes_reflect_compaction_and_push_down_tier_filter(
    spark, folders, tmp_path, capsys
):
    tables = Tables(spark, folders["tiny"])
    run = IncrementalRun(spark, tmp_path, jobs.SETTINGS, jobs.TIGHT_LIMITS)
    run.adopt(tables)
    run.add_table(run.without_adopted(tables.points().filter("round_no <= 3")))
    current_labels = index_labels_by_point(run.labels().collect())
    change_types = set()
    for version in (1, 3):
        expected = diff_labels(
            index_labels_by_point(run.at_version(version).labels().collect()),
            current_labels,
        )
        assert_rows_equal(changes_df := run.changes(version), expected)
        change_types |= {row[2] for row in expected}
    assert change_types == {"new", "rescued", "relabelled"}
    changes_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(tier,CS)" in plan
    assert not re.search("ReadSchema: .*features", plan)


def test_retained_points_from_compacted_export_are_not_reported_as_new(
    spark, folders, tmp_path
):
    points_df = Tables(spark, folders["tiny"]).points()
    original, resumed = (
        IncrementalRun(spark, tmp_path / name, jobs.SETTINGS, jobs.TIGHT_LIMITS)
        for name in "ab"
    )
    original.add_table(points_df.filter("round_no <= 2"))
    resumed.adopt(original.export(tmp_path / "tables"))
    imported_labels = index_labels_by_point(resumed.labels().collect())
    assert not resumed.retained().filter("round_id = 2").isEmpty()
    resumed.add_table(points_df.filter("round_no = 3"))
    assert_rows_equal(
        resumed.changes(1),
        diff_labels(imported_labels, index_labels_by_point(resumed.labels().collect())),
    )


@pytest.mark.parametrize("name", ["given", "awkward", "barren"])
def test_label_changes_job_matches_diff_after_each_chunk(spark, folders, name):
    labels = labels_by_version(6, read_chunks(folders[name]))
    expected = [
        (version, *row)
        for version in range(1, len(labels))
        for row in diff_labels(labels[version - 1], labels[version])
    ]
    assert_rows_equal(jobs.incremental_label_changes(spark, folders[name]), expected)
