from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from pointfold.bounded import ModelTooLargeError
from pointfold.models import Centroids
from pointfold.operators import blocks as packing
from pointfold.operators import iteration, per_group, seeding
from pointfold.operators.kmeans import fit_each_k, fit_kmeans
from pointfold.operators.lloyd import EARLY_STOP, StopRule
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.seeding import Traversal, traverse
from pointfold.plans.warm_start import warm_start
from pointfold.queries import kmeans as jobs
from pointfold.sources.journal import Journal
from pointfold.sources.keyed_table import KeyedTable
from pointfold.sources.model_store import load_model
from pointfold.sources.tables import Tables
from tests import brute_force, made_up
from tests.helpers import (
    assert_rows_equal,
    make_points_df,
    read_points_by,
    read_model,
    read_points,
    read_rows,
    read_saved_run,
    make_summaries,
)

SQUARES = dict(
    zip(
        [0, 1, 2, 3, 10, 11, 12, 13],
        [(x + s, y + s) for s in (0, 10) for x in (0, 2) for y in (0, 2)],
    )
)


@pytest.fixture
def many_tasks(monkeypatch, fragmented):
    """Force the code paths used on a large Spark cluster: multiple tasks with results reduced in a shuffle."""
    monkeypatch.setattr(packing, "MIN_TASK_VALUES", 16)
    monkeypatch.setattr(packing, "DIRECT_RESULT_VALUES", 0)


@pytest.fixture
def scanned(monkeypatch):
    """Force the large-input code paths and record the blocks read by each scan."""
    scans = []
    original_scan = packing.PointBlocks.scan
    monkeypatch.setattr(packing, "LARGE_VALUES", 0)
    monkeypatch.setattr(packing, "OFFERS_PER_BLOCK", 500)
    monkeypatch.setattr(
        packing.PointBlocks,
        "scan",
        lambda self, *args: scans.append(self) or original_scan(self, *args),
    )
    return scans


def test_two_squares_match_hand_computed_fit(spark):
    fit = fit_kmeans(make_points_df(spark, SQUARES), 2, 2)
    assert fit.iterations == 2
    assert fit.model.centres.tolist() == [[1, 1], [11, 11]]
    assert fit.summaries.totals.tolist() == [[4, 4, 4, 8, 8], [4, 44, 44, 488, 488]]
    assert (
        nearest_centroid(make_points_df(spark, {5: (6, 6)}), fit.model)
        .first()
        .cluster_id
        == 0
    )


def test_early_stop_runs_one_iteration_on_small_input(spark):
    assert fit_kmeans(make_points_df(spark, SQUARES), 2, 2, EARLY_STOP).iterations == 1


def test_first_seed_determines_cluster_order(spark):
    fit = fit_kmeans(
        make_points_df(spark, SQUARES),
        2,
        2,
        first=Row(point_id=13, features=[12.0, 12.0]),
    )
    assert fit.model.centres.tolist() == [[11, 11], [1, 1]]


def test_identical_points_form_one_cluster(spark):
    assert (
        len(
            fit_kmeans(
                make_points_df(spark, dict.fromkeys(range(5), (4, 4))), 3, 2
            ).model
        )
        == 1
    )


@pytest.mark.parametrize(("k", "error"), [(0, ValueError), (10**8, ModelTooLargeError)])
def test_rejects_invalid_k(spark, k, error):
    with pytest.raises(error):
        fit_kmeans(make_points_df(spark, SQUARES), k, 2)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("shortlist", [1, 9])
def test_seeding_is_exact_with_few_candidates_and_many_ties(
    spark, monkeypatch, shortlist
):
    monkeypatch.setattr(seeding, "SHORTLIST_POINTS", shortlist)
    points = dict(
        enumerate(np.random.default_rng(0).integers(3, size=(400, 2)).astype(float))
    )
    with packing.packed(make_points_df(spark, points), 2) as blocks:
        traversal = Traversal.from_lowest_id(12, blocks)
        traverse(blocks, [traversal])
    assert blocks.tasks > 1
    assert traversal.ids == brute_force.farthest_first_seeds(points, 12)[0]


def test_seeding_with_pruning_is_exact_and_scans_less_data(spark, monkeypatch, scanned):
    monkeypatch.setattr(seeding, "SHORTLIST_POINTS", 8)
    rng = np.random.default_rng(0)
    # Three groups: heavy-tailed data, mostly duplicate values, and a single point.
    datasets = [
        rng.standard_cauchy((2000, 2)).round(),
        rng.integers(2, size=(500, 2)).astype(float),
        np.zeros((1, 2)),
    ]
    points = dict(enumerate(np.vstack(datasets)))
    groups = np.repeat(range(3), list(map(len, datasets)))
    points_df = make_points_df(spark, points, group=groups)
    with packing.packed(points_df, 2, points_df.group) as blocks:
        traversals = [Traversal.from_lowest_id(12, blocks, group) for group in range(3)]
        traverse(blocks, traversals)
    for group, traversal in enumerate(traversals):
        assert (
            traversal.ids
            == brute_force.farthest_first_seeds(
                {id_: points[id_] for id_ in np.flatnonzero(groups == group)}, 12
            )[0]
        )
    assert min(scan.n_values for scan in scanned) < blocks.n_values / 2


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("partitions", [1, 7])
def test_fit_does_not_depend_on_partitioning(spark, partitions):
    points = dict(enumerate(made_up.make_blobs(600, 3, clusters=2)[0]))
    fit = fit_kmeans(make_points_df(spark, points).repartition(partitions), 5, 3)
    expected = brute_force.kmeans(points, 5)
    assert_rows_equal([vars(step).values() for step in fit.trace], expected.trace)


@pytest.mark.parametrize("ks", [(10,), (30,), (4, 6, 16)])
def test_boundary_only_iteration_matches_brute_force(spark, folders, scanned, ks):
    fits = fit_each_k(Tables(spark, folders["given"]).points(), ks, 9)
    points = read_points(folders["given"])
    for k, fit in fits.items():
        expected = brute_force.kmeans(points, k)
        expected_summaries = make_summaries(
            *([points[id_] for id_ in group] for group in expected.groups)
        )
        assert_rows_equal([vars(step).values() for step in fit.trace], expected.trace)
        assert np.allclose(fit.summaries.totals, expected_summaries.totals, rtol=1e-9)
    assert scanned[-1].n_values < 9 * len(points) / 3


@pytest.mark.parametrize("seed", range(4))
def test_boundary_points_are_recomputed_when_centroids_drift(
    spark, monkeypatch, scanned, seed
):
    monkeypatch.setattr(iteration, "BORDER_SHARE", 0.3)
    points = dict(
        enumerate(
            np.random.default_rng(seed).integers(60, size=(3000, 2)).astype(float)
        )
    )
    fit = fit_kmeans(make_points_df(spark, points), 7, 2)
    assert_rows_equal(
        [vars(step).values() for step in fit.trace], brute_force.kmeans(points, 7).trace
    )


def test_farthest_first_seeds(spark, tables_dir):
    ids, distances = brute_force.farthest_first_seeds(read_points(tables_dir), 30)
    assert_rows_equal(
        jobs.farthest_first_seeds(spark, tables_dir),
        zip(range(30), ids, [None, *distances]),
    )


def test_convergence_trace(spark, tables_dir):
    assert_rows_equal(
        jobs.kmeans_convergence_trace(spark, tables_dir),
        brute_force.kmeans(read_points(tables_dir), 10).trace,
    )


def test_early_stop(spark, tables_dir):
    fit = brute_force.kmeans(
        read_points(tables_dir), 10, **brute_force.EARLY_STOP_PARAMS
    )
    assert_rows_equal(
        jobs.kmeans_early_stop(spark, tables_dir),
        [(*row, len(fit.trace)) for row in fit.labels.items()],
    )


def test_embeddings(spark, tables_dir):
    labels = brute_force.kmeans(read_points(tables_dir, "embeddings", 1, 64), 10).labels
    sizes = Counter(labels.values())
    expected = [(id_, label, sizes[label]) for id_, label in labels.items()]
    assert_rows_equal(jobs.embeddings_kmeans(spark, tables_dir), expected)


def test_wide_vectors(spark, tables_dir):
    fit = brute_force.kmeans(read_points(tables_dir, "wide_points", 1, 256), 20)
    expected = [(id_, label, fit.distances[id_]) for id_, label in fit.labels.items()]
    assert_rows_equal(jobs.kmeans_wide(spark, tables_dir), expected)


def test_k_sweep(spark, tables_dir):
    fits = {
        k: brute_force.kmeans(read_points(tables_dir), k) for k in (2, 4, 6, 8, 12, 16)
    }
    expected = [
        (k, len(fit.groups), max(fit.sizes.values()), fit.cost)
        for k, fit in fits.items()
    ]
    assert_rows_equal(jobs.kmeans_k_sweep(spark, tables_dir), expected)


def make_model_rows(model_name, fit):
    non_empty_centres = [
        centre.tolist()
        for label, centre in sorted(fit.centres.items())
        if fit.sizes[label]
    ]
    return [
        (model_name, cluster_id, centre)
        for cluster_id, centre in enumerate(non_empty_centres)
    ]


def test_best_restart_selects_lowest_cost_fit(spark, tables_dir, tmp_path):
    runs = jobs.kmeans_best_restart(spark, tables_dir, tmp_path).collect()
    points = read_points(tables_dir)
    fits = [brute_force.kmeans(points, 10, first=run.first_id) for run in runs]
    assert [run.first_id for run in runs] == sorted({run.first_id for run in runs})
    assert [run.cost for run in runs] == pytest.approx([fit.cost for fit in fits])
    (best,) = [run for run in runs if run.is_best]
    assert best.cost == min(run.cost for run in runs)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/assignments"),
        fits[best.run_no - 1].labels.items(),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/centroids"),
        make_model_rows("best_restart", fits[best.run_no - 1]),
    )


def test_soft_memberships(spark, tables_dir, tmp_path):
    points = read_points(tables_dir)
    initial_centres = read_model(tables_dir, "current")
    model, responsibilities, log_densities = brute_force.mixture(
        np.array(list(points.values())), initial_centres
    )
    expected = zip(
        points,
        model[0][responsibilities.argmax(axis=1)],
        responsibilities.max(axis=1),
        log_densities,
    )
    assert_rows_equal(jobs.soft_membership_fit(spark, tables_dir, tmp_path), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/mixture"),
        zip(*(column.tolist() for column in model)),
    )


def test_warm_start_writes_updated_model(spark, tables_dir, tmp_path):
    fit = brute_force.kmeans(
        read_points(tables_dir), centres=read_model(tables_dir, "current")
    )
    expected = [
        (id_, dim, centre[dim], fit.sizes[id_])
        for id_, centre in fit.centres.items()
        for dim in range(9)
    ]
    assert_rows_equal(jobs.kmeans_warm_start(spark, tables_dir, tmp_path), expected)
    centroids_df = KeyedTable(spark, tmp_path / "centroids").read()
    assert load_model(centroids_df, "current", 9).ids.tolist() == sorted(fit.centres)


def test_warm_start_resumes_from_checkpoint(spark, tmp_path):
    points = dict(enumerate(made_up.make_blobs(400, 2, clusters=1)[0]))
    points_df = make_points_df(spark, points)
    seeds = {cluster_id: points[cluster_id] for cluster_id in range(4)}
    model = Centroids.numbered(np.array(list(seeds.values())))
    expected = brute_force.kmeans(points, centres=seeds)
    assert (
        warm_start(points_df, model, tmp_path, StopRule(max_iterations=2)).iterations
        == 2
        < len(expected.trace)
    )
    assert_rows_equal(
        [vars(step).values() for step in warm_start(points_df, model, tmp_path).trace],
        expected.trace,
    )
    assert Journal(spark, tmp_path).version == len(expected.trace)
    with pytest.raises(ValueError, match="another model"):
        warm_start(points_df, model.take([0, 1]), tmp_path)


def test_fit_and_score(spark, tables_dir):
    fit = brute_force.kmeans(read_points(tables_dir), 10)
    updates = read_points(tables_dir, "point_updates")
    centres = [
        centre
        for cluster_id, centre in sorted(fit.centres.items())
        if fit.sizes[cluster_id]
    ]
    sq_distances = brute_force.squared_distances(list(updates.values()), centres)
    expected = zip(
        updates, sq_distances.argmin(axis=1), np.sqrt(sq_distances.min(axis=1))
    )
    assert_rows_equal(jobs.kmeans_fit_and_score(spark, tables_dir), expected)


def test_standardized(spark, tables_dir, tmp_path):
    points = read_points(tables_dir)
    vectors = np.array(list(points.values()))
    mu = vectors.mean(axis=0)
    sigma = vectors.std(axis=0)
    expected = brute_force.kmeans(dict(zip(points, (vectors - mu) / sigma)), 10)
    assert_rows_equal(
        jobs.kmeans_standardized(spark, tables_dir, tmp_path), expected.labels.items()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/centroids"),
        make_model_rows("standardized", expected),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/scaling"), zip(range(9), mu, sigma)
    )


def test_without_outliers(spark, tables_dir):
    run = read_saved_run(tables_dir)
    points = read_points(tables_dir)
    labels = brute_force.kmeans(
        {id_: v for id_, v in points.items() if run.place_for(v)[0] != "RS"}, 10
    ).labels
    assert_rows_equal(
        jobs.kmeans_without_outliers(spark, tables_dir),
        [(id_, labels.get(id_, -1)) for id_ in points],
    )


def test_on_summaries(spark, tables_dir):
    points = read_points(tables_dir)
    codebook = read_model(tables_dir, "codebook")
    cell_ids = list(codebook)
    centres = np.array(list(codebook.values()))
    cells = defaultdict(list)
    for id_, vector in points.items():
        cells[
            cell_ids[brute_force.squared_distances([vector], centres).argmin()]
        ].append(id_)
    means = {
        cell: np.mean([points[id_] for id_ in ids], axis=0)
        for cell, ids in cells.items()
    }
    labels = brute_force.kmeans(
        means, 10, weights={cell: len(ids) for cell, ids in cells.items()}
    ).labels
    expected = [(id_, cell, labels[cell]) for cell, ids in cells.items() for id_ in ids]
    assert_rows_equal(jobs.kmeans_on_summaries(spark, tables_dir), expected)


def test_class_transfer(spark, tables_dir):
    classes, expected = defaultdict(set), []
    for id_, class_id in read_rows(tables_dir, "point_labels"):
        classes[id_] |= {class_id} - {None}
    for label, group in enumerate(
        brute_force.kmeans(read_points(tables_dir), 30).groups
    ):
        votes = Counter(min(classes[id_]) for id_ in group if len(classes[id_]) == 1)
        top_class = max(sorted(votes), key=votes.get, default=None)
        expected += [
            (id_, label, top_class, votes[top_class] / votes.total() if votes else None)
            for id_ in group
        ]
    assert_rows_equal(jobs.cluster_class_transfer(spark, tables_dir), expected)


def test_stable_labels(spark, tables_dir):
    old_labels = {
        id_: label
        for id_, label in read_rows(tables_dir, "assignments")
        if label is not None and label >= 0
    }
    groups = brute_force.kmeans(read_points(tables_dir), 10).groups
    overlaps = [
        Counter(old_labels[id_] for id_ in group if id_ in old_labels)
        for group in groups
    ]
    best_matches = [
        max(sorted(counts), key=counts.get, default=None) for counts in overlaps
    ]
    expected, max_label = [], max(old_labels.values())
    for cluster_id, (group, best_match) in enumerate(zip(groups, best_matches)):
        candidates = [
            other for other in range(len(groups)) if best_matches[other] == best_match
        ]
        is_inherited = best_match is not None and cluster_id == max(
            candidates, key=lambda other: overlaps[other][best_match]
        )
        max_label += not is_inherited
        expected += [
            (id_, best_match if is_inherited else max_label, is_inherited)
            for id_ in group
        ]
    assert_rows_equal(jobs.kmeans_stable_labels(spark, tables_dir), expected)


def expected_labels_per_source(tables_dir):
    groups = read_points_by(tables_dir, 1).items()
    return [
        (id_, source, label)
        for source, points in groups
        for id_, label in brute_force.kmeans(points, 3).labels.items()
    ]


def test_per_source(spark, tables_dir):
    assert_rows_equal(
        jobs.kmeans_per_source(spark, tables_dir),
        expected_labels_per_source(tables_dir),
    )


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize("groups_per_wave", [1, 100])
def test_large_groups_split_across_tasks_match_brute_force(
    spark, folders, monkeypatch, groups_per_wave
):
    monkeypatch.setattr(per_group, "max_model_rows", lambda _: groups_per_wave)
    points_df = Tables(spark, folders["awkward"]).points()
    labels_df = per_group.kmeans_per_group(
        points_df, "source_id", 3, 9, max_task_points=100
    )
    assert_rows_equal(labels_df, expected_labels_per_source(folders["awkward"]))
