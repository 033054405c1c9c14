import json
import math
from dataclasses import replace

import numpy as np
import pytest

from pointfold.bounded import create_local_df
from pointfold.models import DEFAULT_GATE, Summaries, Tiers
from pointfold.operators import adaptive
from pointfold.operators.adaptive import route_adaptively
from pointfold.operators.classes import (
    compute_agreement_metrics,
    get_unambiguous_classes,
)
from pointfold.operators.families import connected_components
from pointfold.operators.incremental import Settings
from pointfold.operators.merging import merge_groups, side_labels
from pointfold.operators.placements import audit_state
from pointfold.operators.scoring import match_summary, route
from pointfold.plans.incremental_job import run_incremental_job
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.queries import incremental as jobs
from pointfold.sources.journal import Journal
from pointfold.sources.report_csv import REPORT_COLUMNS, read_report_csv
from pointfold.sources.tables import SCHEMAS, Tables
from pointfold.sources.text import read_lines
from tests import brute_force, made_up
from tests.helpers import (
    assert_rows_equal,
    continue_saved_run,
    read_part_files,
    make_points_df,
    read_points_by,
    read_chunks,
    read_members,
    read_points,
    read_saved_run,
    run_on_chunks,
    make_summaries,
    summary_rows,
)


def one_by_one(folder):
    """Return a reference run that routes points sequentially, updating the summaries after each point."""
    run = read_saved_run(folder)
    chunks = read_points_by(folder, 2)
    run.places = {}
    for round_no in sorted(chunks, key=lambda x: math.inf if x is None else x):
        for id_, vector in sorted(chunks[round_no].items()):
            run.route({id_: vector})
    return run


def test_match_summary_uses_strict_threshold_skips_singletons_and_floors_variance(
    spark,
):
    clusters = make_summaries([[1] * 4, [-1] * 4], [[50] * 4], [[100] * 4] * 2)
    points = dict(
        enumerate([[1] * 4, [2] * 4, [50] * 4, [100] * 4, [100.001, 100, 100, 100]])
    )
    matched_df = match_summary(make_points_df(spark, points), clusters).select(
        "point_id", "cluster_id", "distance"
    )
    assert_rows_equal(
        matched_df,
        [(0, 0, 2.0), (1, -1, None), (2, -1, None), (3, 2, 0.0), (4, -1, None)],
    )


def test_only_adaptive_routing_updates_summaries_within_chunk(spark):
    tiers = Tiers(make_summaries([[1], [-1]]), Summaries.empty(1))
    chunk_df = make_points_df(spark, {1: [1.9], 2: [2.5]})
    assert_rows_equal(
        route(chunk_df, tiers).drop("features"), [(1, "DS", 0), (2, "RS", None)]
    )
    assert_rows_equal(
        route_adaptively(chunk_df, tiers, ["point_id"])[0].drop("features"),
        [(1, "DS", 0), (2, "DS", 0)],
    )


def test_merge_groups_updates_clusters_sequentially():
    groups = make_summaries([[-3], [3]], [[100], [102]], [[101.5], [103.5]], [[500]])
    side_clusters, decisions = merge_groups(make_summaries([[1], [-1]]), groups)
    assert side_clusters.totals.tolist() == [[4, 0, 20], [4, 407, 41418.5]]
    assert decisions["action"].to_pylist() == ["merged", "new", "merged", "retained"]


def test_overlapping_promoted_clusters_are_not_merged():
    tiers = Tiers(
        make_summaries([[1], [-1]]),
        make_summaries([[0.5], [1.5]], [[99], [101]], [[100], [102]]),
    )
    assert [values.tolist() for values in side_labels(tiers)] == [
        [0, 1, 2],
        [False, True, True],
    ]


def test_connected_components_handles_long_chains_and_asymmetric_edges():
    chain = [
        [[1.5 * position - 1], [1.5 * position + 1]]
        for position in (9, 0, 7, 2, 5, 4, 3, 6, 1, 8)
    ]
    side_clusters = make_summaries([[500]], *chain, [[480], [520]], [[900]], [[900]])
    assert connected_components(side_clusters).tolist() == [0, *[1] * 10, 0, 12, 13]
    assert connected_components(side_clusters, DEFAULT_GATE, mutual=True).tolist() == [
        0,
        *[1] * 10,
        11,
        12,
        13,
    ]


@pytest.mark.parametrize(
    ("retained", "clustered", "due"),
    [(300, 2, False), (301, 2, True), (400, 39_600, False), (400, 39_599, True)],
)
def test_reclustering_requires_exceeding_both_thresholds(retained, clustered, due):
    tiers = Tiers(make_summaries([[0]] * clustered), Summaries.empty(1))
    assert Settings(6, 1).regroup_due(retained, tiers) is due


def test_fit_from_scratch(spark, tables_dir):
    expected = [
        (id_, tier, label)
        for _, id_, tier, _, label in run_on_chunks(6, read_chunks(tables_dir)).labels()
    ]
    assert_rows_equal(jobs.incremental_fit_repeatable(spark, tables_dir), expected)


def test_adaptive_fit_approximates_sequential_fit(spark, tables_dir):
    chunks = [
        (round_no, dict(sorted(chunk.items())))
        for round_no, chunk in read_chunks(tables_dir)
    ]
    expected = {
        (id_, tier, label)
        for _, id_, tier, _, label in run_on_chunks(6, chunks, one_by_one=True).labels()
    }
    actual = set(jobs.incremental_fit_adaptive(spark, tables_dir).collect())
    assert len(actual) == len(expected) and len(actual - expected) <= 0.01 * len(
        expected
    )


def test_incremental_clustering_recovers_ground_truth_classes(spark, folders):
    scores = {
        row.method: row
        for row in jobs.method_comparison(spark, folders["given"]).collect()
    }
    assert scores["incremental"].n == scores["kmeans"].n > 500
    assert scores["incremental"].nmi > max(0.8, scores["kmeans"].nmi)

    chunks = read_chunks(folders["given"])
    expected = {
        "incremental": {row[1]: row[4] for row in run_on_chunks(6, chunks).labels()},
        "kmeans": brute_force.kmeans(
            {id_: vector for _, chunk in chunks for id_, vector in chunk.items()}, 6
        ).labels,
    }
    classes_df = get_unambiguous_classes(
        Tables(spark, folders["given"])["point_labels"]
    )
    for method, labels in expected.items():
        assignments_df = create_local_df(spark, labels.items(), SCHEMAS["assignments"])
        assert_rows_equal(
            [scores[method][1:]], compute_agreement_metrics(assignments_df, classes_df)
        )


def test_exported_state_records_every_placement_and_reassignment(
    spark, tables_dir, tmp_path
):
    run, placement_log = brute_force.IncrementalClustering(6), []
    for round_no, chunk in read_chunks(tables_dir):
        previous = dict(run.places)
        placement_log += [
            (key, round_no, placement)
            for key, placement in run.add(round_no, chunk).places.items()
            - previous.items()
        ]
    summaries = summary_rows("DS", run.main) + summary_rows("CS", run.side)
    sizes = {row[:2]: row[2] for row in summaries}
    final_labels = {row[1]: row[4] for row in run.labels()}
    expected = [
        (
            key[0],
            log_round,
            *placement,
            sizes.get(placement),
            key in run.loose,
            final_labels[key[0]],
        )
        for key, log_round, placement in placement_log
    ]
    assert_rows_equal(
        jobs.incremental_state_export(spark, tables_dir, tmp_path), expected
    )
    assert_rows_equal(Tables(spark, tmp_path)["cluster_summaries"], summaries)
    assert_rows_equal(
        Tables(spark, tmp_path)["retained_points"],
        [(key[0], vector.tolist()) for key, vector in run.loose.items()],
    )
    assert_rows_equal(
        jobs.final_merge(spark, tmp_path).drop("outcome"), final_labels.items()
    )


def test_audit_reports_every_inconsistency_type(spark):
    placements = [("DS", 0), ("DS", 1), ("CS", 0), ("CS", 5), ("RS", None)]
    placements_df = create_local_df(
        spark,
        [(id_, 1, *placement) for id_, placement in enumerate(placements)],
        SCHEMAS["placements"],
    )
    summaries_df = Tiers(
        make_summaries([[1]], [[1], [2]]), make_summaries([[1]])
    ).to_frame(spark)
    findings_df = audit_state(
        placements_df, summaries_df, make_points_df(spark, {2: [0], 9: [0]})
    ).select("tier", "cluster_id", "finding")
    expected = [
        None,
        "count_differs",
        "still_pooled",
        "no_summary",
        "vectors_missing",
        "never_placed",
    ]
    assert_rows_equal(
        findings_df,
        [
            (*placement, finding)
            for placement, finding in zip([*placements, (None, None)], expected)
        ],
    )


def test_resume_from_saved_tables(spark, tables_dir, tmp_path):
    expected = continue_saved_run(tables_dir)
    labels_df = jobs.incremental_resume(spark, tables_dir, tmp_path)
    assert_rows_equal(
        labels_df, [(id_, tier, label) for _, id_, tier, _, label in expected.labels()]
    )
    assert_rows_equal(
        IncrementalRun.open(spark, tmp_path / "state").report().select(*REPORT_COLUMNS),
        expected.report,
    )


def test_init_discard_set_matches_brute_force(spark, tables_dir, tmp_path):
    labels = dict(jobs.init_discard_set(spark, tables_dir, tmp_path).collect())
    points = read_points(tables_dir)
    fit = brute_force.kmeans(
        {id_: v for id_, v in points.items() if labels[id_] is not None},
        6,
        **brute_force.EARLY_STOP_PARAMS,
    )
    assert labels == {id_: fit.labels.get(id_) for id_ in points}
    assert abs(len(fit.labels) - len(points) / 10) < 1.5 * math.sqrt(len(points))
    assert spark.read.parquet(f"{tmp_path}/unsampled").count() == len(points) - len(
        fit.labels
    )
    saved_summaries = Tables(spark, tmp_path).tiers().main
    assert np.allclose(
        saved_summaries.totals,
        make_summaries(
            *([points[id_] for id_ in group] for group in fit.groups)
        ).totals,
    )


def assign_group_ids(points):
    groups = [
        group
        for group in brute_force.kmeans(
            points, 30, **brute_force.EARLY_STOP_PARAMS
        ).groups
        if len(group) > 1
    ]
    return {id_: group_id for group_id, group in enumerate(groups) for id_ in group}


def assert_saved_groups(tables, points, group_ids):
    members = {
        group_id: [points[id_] for id_, label in group_ids.items() if label == group_id]
        for group_id in set(group_ids.values())
    }
    summaries = {
        group_id: brute_force.summarize(vectors)
        for group_id, vectors in members.items()
    }
    assert_rows_equal(tables["cluster_summaries"], summary_rows("CS", summaries))
    assert_rows_equal(
        tables["retained_points"],
        [(id_, points[id_].tolist()) for id_ in points.keys() - group_ids.keys()],
    )
    assert (
        jobs.saved_state_audit(tables.spark, tables.folder)
        .filter("finding IS NOT NULL")
        .isEmpty()
    )


def test_init_compression_set_matches_brute_force(spark, tables_dir, tmp_path):
    points = read_points(tables_dir)
    group_ids = assign_group_ids(points)
    expected = [
        (id_, "CS" if id_ in group_ids else "RS", group_ids.get(id_)) for id_ in points
    ]
    assert_rows_equal(jobs.init_compression_set(spark, tables_dir, tmp_path), expected)
    assert_saved_groups(Tables(spark, tmp_path), points, group_ids)


def test_recluster_retained_matches_brute_force(spark, tables_dir, tmp_path):
    retained_points = read_points(tables_dir, "retained_points")
    group_ids = assign_group_ids(retained_points)
    assert_rows_equal(
        jobs.recluster_retained(spark, tables_dir, tmp_path),
        [(id_, group_ids.get(id_)) for id_ in retained_points],
    )
    assert_saved_groups(Tables(spark, tmp_path), retained_points, group_ids)


def test_small_retained_set_is_not_reclustered(spark, folders):
    retained_points = read_points(folders["tiny"], "retained_points")
    assert_rows_equal(
        jobs.recluster_retained(spark, folders["tiny"]),
        [(id_, None) for id_ in retained_points],
    )


def test_merge_compression_matches_brute_force(spark, tables_dir, tmp_path):
    run = read_saved_run(tables_dir)
    expected = []
    memberships = []
    for group_id, members in read_members(tables_dir).items():
        action, cluster_id = run.add_group(members)
        expected.append(
            (
                group_id,
                action,
                cluster_id,
                None if cluster_id is None else int(run.side[cluster_id][0, 0]),
            )
        )
        memberships += [(id_, cluster_id) for id_ in members if cluster_id is not None]
    assert_rows_equal(jobs.merge_compression(spark, tables_dir, tmp_path), expected)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/memberships"), memberships)
    assert_rows_equal(
        Tables(spark, tmp_path)["cluster_summaries"], summary_rows("CS", run.side)
    )


@pytest.mark.parametrize(
    "slice_values", [adaptive.SLICE_VALUES, 9 * 300], ids=["one_slice", "many_slices"]
)
def test_adaptive_routing_approximates_sequential_routing(
    spark, tables_dir, tmp_path, monkeypatch, slice_values
):
    monkeypatch.setattr(adaptive, "SLICE_VALUES", slice_values)
    expected = one_by_one(tables_dir).places
    actual = jobs.route_chunk_adaptive(spark, tables_dir, tmp_path).collect()
    mismatches = [
        (tier, expected[id_][0])
        for id_, tier, cluster_id in actual
        if (tier, cluster_id) != expected[id_]
    ]
    assert len(actual) == len(expected)
    assert len(mismatches) <= 0.01 * len(expected)
    assert sum("DS" in tiers for tiers in mismatches) <= 0.0005 * len(expected)
    updated_tiers = Tables(spark, tmp_path).tiers()
    assert updated_tiers.n_points == Tables(spark, tables_dir).tiers().n_points + sum(
        row.tier != "RS" for row in actual
    )


@pytest.mark.usefixtures("fragmented")
def test_adaptive_routing_with_zero_tolerance_matches_sequential_routing(
    spark, folders
):
    tables = Tables(spark, folders["tiny"])
    points_df = tables.points()
    sort_keys = [points_df.round_no.isNull(), "round_no", "point_id"]
    zero_tolerances = {"max_growth": 0, "main_tolerance": 0, "side_tolerance": 0}
    routed_df, _ = route_adaptively(
        points_df, tables.tiers(), sort_keys, slice_points=250, **zero_tolerances
    )
    assert_rows_equal(
        routed_df.drop("features"),
        [
            (id_, *placement)
            for id_, placement in one_by_one(folders["tiny"]).places.items()
        ],
    )


@pytest.mark.usefixtures("fragmented")
def test_adaptive_routing_is_independent_of_partition_count(
    spark, folders, sql_settings
):
    tables = Tables(spark, folders["given"])
    results = []
    for num_partitions in (1, 8, 64):
        sql_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        points_df = tables.points().repartition(num_partitions)
        routed_df, _ = route_adaptively(
            points_df, tables.tiers(), ["point_id"], slice_points=2500
        )
        results.append(set(routed_df.drop("features").collect()))
    assert results[0] == results[1] == results[2]


@pytest.fixture
def chunk_folder(tmp_path):
    # The trailing lines are deliberately invalid test data.
    for name, chunk in zip(
        ["data1", "data10", "data2"], made_up.make_drifting_chunks()
    ):
        made_up.write_text(
            tmp_path / "in" / name, chunk, extra="\nid,x,y,z\n5,1,nan,2\n"
        )
    made_up.write_text(tmp_path / "in" / "data11", {}, extra="# nothing here\n")
    made_up.write_text(tmp_path / "in" / ".data0", {1: np.zeros(3)})
    return tmp_path / "in"


def test_file_job_writes_labels_and_report(spark, chunk_folder, tmp_path):
    run = run_incremental_job(
        spark, chunk_folder, 2, tmp_path / "labels", tmp_path / "report"
    )
    expected = run_on_chunks(2, enumerate(made_up.make_drifting_chunks(), 1))
    assert_rows_equal(run.labels().drop("outcome"), expected.labels())
    assert {row.outcome for row in run.labels().collect()} == {
        "main",
        "merged",
        "promoted",
        "outlier",
    }
    assert json.loads(read_part_files(tmp_path / "labels")) == {
        str(row[1]): row[4] for row in sorted(expected.labels())
    }
    assert [
        tuple(row) for row in read_report_csv(spark, tmp_path / "report").collect()
    ] == expected.report
    assert_rows_equal(
        run.report().select("file_name", "n_rejected"),
        [("data1", 2), ("data10", 2), ("data2", 2)],
    )


def test_adaptive_file_job_routes_points_in_line_order(spark, tmp_path):
    # The cluster's variance grows as ids decrease, so its summary only tracks the points if they are routed in line order.
    chunks = [
        {id_: [id_ % 3 - 1.0] for id_ in range(100)},
        {999 - n: [(-1) ** n * 1.01**n] for n in range(120)},
    ]
    for i, chunk in enumerate(chunks):
        made_up.write_text(tmp_path / "in" / f"data{i}", chunk)
    run = run_incremental_job(
        spark,
        tmp_path / "in",
        1,
        tmp_path / "labels",
        tmp_path / "report",
        adaptive=True,
    )
    expected = run_on_chunks(1, enumerate(chunks, 1), one_by_one=True)
    assert_rows_equal(run.labels().drop("outcome"), expected.labels())
    non_adaptive_run = run_on_chunks(1, enumerate(chunks, 1))
    assert run.tiers.main.n_points > non_adaptive_run.size(non_adaptive_run.main)


def test_late_arriving_file_is_not_treated_as_already_processed(spark, tmp_path):
    for name, id_ in (("b", 1), ("a", 2)):
        made_up.write_text(tmp_path / "in" / name, {id_: [id_]})
        run = IncrementalRun(spark, tmp_path / "state", Settings(1, 1))
        run.add_text(read_lines(spark, tmp_path / "in"))
    assert_rows_equal(
        run.report().select("round_id", "file_name", "points_seen"),
        [(1, "b", 1), (2, "a", 2)],
    )


def test_file_job_resumes_after_crash_before_commit(
    spark, chunk_folder, tmp_path, fail_commit
):
    job_args = (spark, chunk_folder, 2, tmp_path / "labels", tmp_path / "report")
    fail_commit(2)
    with pytest.raises(ConnectionError):
        run_incremental_job(*job_args, state_path=tmp_path / "state")
    run = run_incremental_job(*job_args, state_path=tmp_path / "state")
    assert_rows_equal(
        run.labels().drop("outcome"),
        run_on_chunks(2, enumerate(made_up.make_drifting_chunks(), 1)).labels(),
    )
    assert Journal(spark, tmp_path / "state").version == 3
    with pytest.raises(ValueError, match="other settings"):
        IncrementalRun(spark, tmp_path / "state", replace(run.settings, k=3))


def test_file_job_initializes_main_cluster_when_sample_is_empty(spark, tmp_path):
    made_up.write_text(tmp_path / "in" / "a", {1: [0, 0], 2: [5, 5]})
    run = run_incremental_job(
        spark,
        tmp_path / "in",
        3,
        tmp_path / "labels",
        tmp_path / "report",
        sample_fraction=0,
    )
    assert_rows_equal(run.report().select(*REPORT_COLUMNS), [(1, 1, 1, 0, 0, 1)])


@pytest.mark.parametrize(
    ("k", "message"), [(0, "k must be at least 1"), (2, "no valid point")]
)
def test_file_job_raises_descriptive_error_on_invalid_input(
    spark, tmp_path, k, message
):
    made_up.write_text(tmp_path / "in" / "a", {}, extra="id,x\n1,nan\n")
    with pytest.raises(ValueError, match=message):
        run_incremental_job(
            spark, tmp_path / "in", k, tmp_path / "labels", tmp_path / "report"
        )
