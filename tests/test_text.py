"""Tests for reading point files and writing label files. All input lines, valid and malformed, are synthetic."""

import gzip
import itertools
import json
import re

import pytest
from pyspark.errors import PySparkException

from pointfold.bounded import create_local_df
from pointfold.operators.lines import infer_dimension, deduplicate_lines, parse_lines
from pointfold.operators.points import InvalidPointError
from pointfold.plans.ingest import ingest_chunks, ingest_points
from pointfold.plans.kmeans_job import run_kmeans_job
from pointfold.sources.label_json import read_label_json, write_label_json
from pointfold.sources.report_csv import REPORT_COLUMNS, REPORT_SCHEMA, write_report_csv
from pointfold.sources.text import read_lines, with_line_numbers
from pointfold.storage import materialize
from tests import brute_force, made_up
from tests.helpers import assert_rows_equal, read_part_files


def test_line_grammar(spark):
    lines_df = create_local_df(
        spark,
        enumerate(line for line, _ in made_up.LINE_VALIDATION_CASES),
        "position long, line string",
    )
    parsed_rows = sorted(parse_lines(lines_df, 9).collect())
    assert [
        (row.line, row.fault) for row in parsed_rows
    ] == made_up.LINE_VALIDATION_CASES
    for row in parsed_rows:
        if row.fault is None:
            id_, *feature_fields = row.line.split(",")
            assert (row.point_id, row.features) == (
                int(id_),
                list(map(float, feature_fields)),
            )
    assert infer_dimension(lines_df) == 9


def test_parser_matches_grammar_for_all_short_fields(spark):
    fields = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("+-.1eE \t", repeat=length)
    ]
    expected = {
        f"{field},2": re.fullmatch(r"[+-]?1+", field.strip()) for field in fields
    }
    expected |= {
        f"2,{field}": re.fullmatch(r"[+-]?(1+\.?1*|\.1+)([eE][+-]?1+)?", field.strip())
        for field in fields
    }
    parsed_df = parse_lines(create_local_df(spark, zip(expected), "line string"), 1)
    valid_lines = {row.line for row in parsed_df.filter("fault IS NULL").collect()}
    assert valid_lines == {line for line, is_valid in expected.items() if is_valid}


def test_read_lines_preserves_directory_entry_names(spark, tmp_path):
    input_dir = tmp_path / "a folder+100%"
    names = ["a b", "50%25+x", "k=v", "[1]", "Zed"]
    for name in [
        *names,
        "_SUCCESS",
        "_tmp=1",
        ".hidden",
        "parts/part-0",
        "parts/_SUCCESS",
    ]:
        made_up.write_text(input_dir / name, {1: [2]})
    (input_dir / "packed.gz").write_bytes(gzip.compress(b"1,2\r\n"))
    assert_rows_equal(
        read_lines(spark, input_dir).drop("position"),
        [(name, "1,2") for name in [*names, "parts", "packed.gz"]],
    )
    assert_rows_equal(
        read_lines(spark, input_dir / "a b").drop("position"), [("a b", "1,2")]
    )
    assert_rows_equal(
        read_lines(spark, input_dir / "pa*/part-?").drop("position"), [("parts", "1,2")]
    )


@pytest.mark.usefixtures("fragmented")
def test_line_order_is_preserved_across_splits_and_part_files(spark, tmp_path):
    lines = [f"{i % 3},{i}\n" for i in range(1, 4001)]
    (tmp_path / "whole").write_text("".join(lines))
    for i, start in enumerate(range(0, 4000, 1500)):
        made_up.write_text(
            tmp_path / "parted" / f"part-{i}",
            {},
            extra="".join(lines[start : start + 1500]),
        )
    lines_df = read_lines(spark, tmp_path)
    names = ("whole", "parted")
    numbered_df = with_line_numbers(materialize(lines_df, "lines")).select(
        "file_name", "line_no", "line"
    )
    assert_rows_equal(
        numbered_df,
        [(name, i, line.strip()) for name in names for i, line in enumerate(lines, 1)],
    )
    deduplicated_df = deduplicate_lines(parse_lines(lines_df, 1)).select(
        "file_name", "point_id", "features"
    )
    assert_rows_equal(
        deduplicated_df,
        [(name, i % 3, [float(i)]) for name in names for i in (3998, 3999, 4000)],
    )


def test_strict_ingestion_reports_malformed_line_and_writes_nothing(spark, tmp_path):
    made_up.write_text(tmp_path / "in" / "a", {1: [2.0]}, extra="\n2,oops\n")
    with pytest.raises(InvalidPointError, match="bad_number.*2,oops"):
        ingest_points(spark, tmp_path / "in", 1, f"{tmp_path}/out", strict=True)
    assert_rows_equal(
        ingest_points(spark, tmp_path / "in", 1, f"{tmp_path}/out"), [("a", 1, [2.0])]
    )


def test_chunks_follow_file_name_byte_order_and_are_partitioned_by_round(
    spark, tmp_path
):
    files = {
        "data2": "1,2\n",
        "data10": "1,5\n01,6\n1,x\n3,4\n",
        "data1": "",
        "Data3": "9,9\n",
        "b": "x",
    }
    for name, text in files.items():
        made_up.write_text(tmp_path / "in" / name, {}, extra=text)
    manifest_df = ingest_chunks(spark, tmp_path / "in", 1, f"{tmp_path}/out")
    assert_rows_equal(
        manifest_df,
        [(1, "Data3", 1, 1, 1), (2, "data10", 3, 2, 3), (3, "data2", 1, 1, 4)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/round_id=2"), [(1, [6.0]), (3, [4.0])]
    )


@pytest.mark.usefixtures("fragmented")
def test_label_part_files_concatenate_into_sorted_json_object(spark, tmp_path):
    labels = {
        2**63 - 1: 4,
        -(2**63): None,
        **{id_: id_ % 5 - 1 for id_ in range(300, -20, -1)},
    }
    labels_df = create_local_df(spark, labels.items(), "point_id long, cluster_id long")
    path = tmp_path / "labels"
    write_label_json(labels_df, path)
    expected = [
        (id_, -1 if label is None else label) for id_, label in sorted(labels.items())
    ]
    assert len(list(path.glob("part-*"))) > 1
    assert [
        (int(id_), label) for id_, label in json.loads(read_part_files(path)).items()
    ] == expected
    assert_rows_equal(read_label_json(spark, path), expected)

    for count in (1, 0):
        write_label_json(labels_df.limit(count), path)
        assert (
            len(json.loads(read_part_files(path)))
            == read_label_json(spark, path).count()
            == count
        )


def test_overwriting_export_causes_no_data_loss(spark, tmp_path):
    def export_labels(label_expr, name):
        write_label_json(
            spark.range(1).selectExpr("id AS point_id", f"{label_expr} AS cluster_id"),
            tmp_path / name,
        )

    export_labels("1", "labels")
    with pytest.raises(PySparkException, match="made-up failure"):
        export_labels("int(raise_error('made-up failure'))", "labels")
    export_labels("2", "labels")
    assert [read_part_files(path) for path in sorted(tmp_path.iterdir())] == [
        '{"0": 2}\n',
        '{"0": 1}\n',
    ]

    made_up.write_text(tmp_path / "input" / "points.txt", {1: [2]})
    for existing_path in ("input", "input/points.txt"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            export_labels("3", existing_path)


def test_report_is_single_file_in_chunk_order(spark, tmp_path):
    report_df = create_local_df(
        spark, [(round_id, 1, 2, 3, 4, 5) for round_id in (10, 2, 1)], REPORT_SCHEMA
    )
    write_report_csv(report_df, tmp_path / "report")
    expected_rows = [f"{round_id},1,2,3,4,5" for round_id in (1, 2, 10)]
    assert read_part_files(tmp_path / "report").splitlines() == [
        ",".join(REPORT_COLUMNS),
        *expected_rows,
    ]


@pytest.mark.parametrize("first_seed", ["lowest", 17])
def test_kmeans_job_uses_last_valid_line_per_id(spark, tmp_path, first_seed):
    points = dict(enumerate(made_up.make_blobs(300, 4)[0]))
    made_up.write_text(
        tmp_path / "in" / "data10",
        {**points, 5: points[5] * 50},
        extra="id,a,b,c,d\n\n",
    )
    made_up.write_text(tmp_path / "in" / "data2", {5: points[5]}, extra="5,1,2,3\n")
    result = run_kmeans_job(
        spark, tmp_path / "in", 4, tmp_path / "out", first_seed=first_seed
    )
    expected = brute_force.kmeans(
        points, 4, first=None if first_seed == "lowest" else first_seed
    ).labels
    assert json.loads(read_part_files(tmp_path / "out")) == {
        str(id_): label for id_, label in expected.items()
    }
    assert result.n_rejected == 2


@pytest.mark.parametrize(
    ("text", "k", "options", "message"),
    [
        ("1,2\n", 0, {}, "k must be at least 1"),
        ("id,x\n", 2, {}, "no valid point"),
        ("1,2\n", 2, {"dimension": 3}, "no valid point"),
        ("1,2\n", 2, {"first_seed": 7}, "point 7, is not in the input"),
    ],
)
def test_kmeans_job_raises_descriptive_errors(
    spark, tmp_path, text, k, options, message
):
    (tmp_path / "points.txt").write_text(text)
    with pytest.raises(ValueError, match=message):
        run_kmeans_job(spark, tmp_path / "points.txt", k, tmp_path / "out", **options)
