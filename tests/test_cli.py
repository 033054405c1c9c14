import json

import pytest

from pointfold.cli import main
from tests import made_up
from tests.helpers import read_part_files

pytestmark = pytest.mark.usefixtures("spark")


def pointfold(*args):
    return main([str(arg) for arg in args])


def test_kmeans_recovers_separated_clusters_from_random_seed(tmp_path):
    vectors, true_labels = made_up.make_blobs(200, 5, clusters=3)
    made_up.write_text(tmp_path / "points.txt", dict(enumerate(vectors)))
    assert pointfold("kmeans", tmp_path / "points.txt", 3, tmp_path / "labels") == 0
    labels = list(json.loads(read_part_files(tmp_path / "labels")).values())
    assert len(set(zip(labels, true_labels))) == len(set(labels)) == 3


def test_watch_then_export_matches_batch_job(tmp_path):
    for i, chunk in enumerate(made_up.make_drifting_chunks()[:2]):
        made_up.write_text(tmp_path / "in" / f"data{i}", chunk)
    assert (
        pointfold(
            "incremental",
            tmp_path / "in",
            2,
            tmp_path / "batch/labels",
            tmp_path / "batch/report",
        )
        == 0
    )
    assert pointfold("watch", tmp_path / "in", 2, tmp_path / "state") == 0
    assert (
        pointfold(
            "export",
            tmp_path / "state",
            tmp_path / "stream/labels",
            tmp_path / "stream/report",
        )
        == 0
    )
    for output in ("labels", "report"):
        assert (
            read_part_files(tmp_path / "stream" / output)
            == read_part_files(tmp_path / "batch" / output)
            != ""
        )
    assert pointfold("save", tmp_path / "state", tmp_path / "tables") == 0
    assert (
        pointfold(
            "run", "round_report_csv_sink", tmp_path / "tables", tmp_path / "rebuilt"
        )
        == 0
    )
    assert read_part_files(tmp_path / "rebuilt/report") == read_part_files(
        tmp_path / "batch/report"
    )


def test_table_job_writes_output_tables_and_can_be_rerun(folders, tmp_path):
    assert pointfold("run", "route_chunk", folders["tiny"], tmp_path) == 0
    output_tables = {path.stem for path in tmp_path.iterdir()}
    assert output_tables == {
        "cluster_summaries",
        "placements",
        "retained_points",
        "result",
    }
    assert pointfold("run", "route_chunk", folders["tiny"], tmp_path) == 0


def test_error_prints_one_line_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert pointfold("kmeans", tmp_path, 0, tmp_path / "labels") == 1
    assert capsys.readouterr().err == "pointfold: k must be at least 1, got 0\n"
