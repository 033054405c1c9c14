"""Tests for the tables that jobs write in addition to their returned results."""

from collections import defaultdict

import numpy as np

from pointfold.operators.families import connected_components
from pointfold.queries import clusters, incremental, labels, preparation
from pointfold.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    read_points,
    read_rows,
    read_saved_run,
    summary_rows,
)


def test_routing_writes_updated_summaries_and_retained_points(
    spark, tables_dir, tmp_path
):
    run = read_saved_run(tables_dir)
    output_tables = Tables(spark, tmp_path)
    run.loose = {}
    run.route(read_points(tables_dir))
    incremental.route_chunk(spark, tables_dir, tmp_path)
    assert_rows_equal(
        output_tables["cluster_summaries"],
        summary_rows("DS", run.main) + summary_rows("CS", run.side),
    )
    assert_rows_equal(
        output_tables["retained_points"],
        [(id_, vector.tolist()) for id_, vector in run.loose.items()],
    )
    assert_rows_equal(
        incremental.final_outliers(spark, tmp_path), [(id_, -1) for id_ in run.loose]
    )


def test_consolidation_writes_one_summary_per_connected_component(
    spark, tables_dir, tmp_path
):
    side_summaries = read_saved_run(tables_dir).side
    expected = defaultdict(int)
    for cluster_id, component_id in zip(
        sorted(side_summaries),
        connected_components(Tables(spark, tables_dir).tiers().side).tolist(),
    ):
        expected[component_id] += side_summaries[cluster_id]
    incremental.side_cluster_consolidation(spark, tables_dir, tmp_path)
    assert_rows_equal(
        Tables(spark, tmp_path)["cluster_summaries"], summary_rows("CS", expected)
    )


def test_classifier_writes_one_summary_per_class(spark, tables_dir, tmp_path):
    points = read_points(tables_dir)
    classes_by_point = defaultdict(set)
    vectors_by_class = defaultdict(list)
    for id_, class_id in read_rows(tables_dir, "point_labels"):
        classes_by_point[id_] |= {class_id} - {None}
    for id_ in classes_by_point.keys() & points.keys():
        if len(classes_by_point[id_]) == 1:
            vectors_by_class[min(classes_by_point[id_])].append(points[id_])
    clusters.summary_classifier(spark, tables_dir, tmp_path)
    expected = summary_rows(
        None,
        {
            class_id: brute_force.summarize(vectors)
            for class_id, vectors in vectors_by_class.items()
        },
    )
    assert_rows_equal(
        read_rows(tmp_path, "class_summaries", suffix=""), [row[1:] for row in expected]
    )


def test_imputation_splits_rows_into_points_and_quarantine(spark, tables_dir, tmp_path):
    imputed_features = {
        row.point_id: row.features
        for row in preparation.points_impute(spark, tables_dir, tmp_path).collect()
    }
    rows = read_rows(tables_dir, "points")
    assert_rows_equal(
        Tables(spark, tmp_path)["points"],
        [
            (*row[:3], imputed_features[row[0]])
            for row in rows
            if imputed_features[row[0]]
        ],
    )
    quarantined = read_rows(tmp_path, "quarantine", suffix="")
    assert sorted(map(str, quarantined)) == sorted(
        str(row) for row in rows if not imputed_features[row[0]]
    )


def test_assignments_are_sorted_by_point_id(spark, folders, fragmented):
    ids = [
        row.point_id
        for row in labels.assignments_sorted(spark, folders["awkward"]).collect()
    ]
    assert (
        ids
        == np.sort(
            [id_ for id_, _ in read_rows(folders["awkward"], "assignments")]
        ).tolist()
    )
