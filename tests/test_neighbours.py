from collections import defaultdict

import numpy as np
import pytest

from pointfold.functions import boxes
from pointfold.functions.boxes import KDTreeNode
from pointfold.functions.kernels import squared_distances
from pointfold.operators import neighbours
from pointfold.operators.neighbours import NeighbourIndex
from pointfold.queries.approximate import approx_neighbour_search
from tests import made_up
from tests.helpers import make_points_df, read_points, read_rows


def validate_and_compute_recall(rows, points, queries, k):
    """Assert the invariants of the search results, then return recall@k against the exact neighbours."""
    results_by_query = defaultdict(list)
    hits = []
    vectors = np.array(list(points.values()))
    for request_id, rank, neighbour_id, distance in sorted(rows):
        results_by_query[request_id].append((distance, neighbour_id))
        assert rank == len(results_by_query[request_id])
    assert results_by_query.keys() == queries.keys()
    for request_id, results in results_by_query.items():
        distances, ids = zip(*results)
        exact_distances = np.sort(
            np.linalg.norm(vectors - queries[request_id], axis=1)
        )[:k]
        assert results == sorted(results) and len(set(ids)) == len(results) == len(
            exact_distances
        )
        assert np.allclose(
            distances,
            np.linalg.norm([points[id_] - queries[request_id] for id_ in ids], axis=1),
        )
        assert exact_distances[0] > 0 or distances[0] == 0
        hits += [
            distance <= exact_distances[-1] * (1 + 1e-12) for distance in distances
        ]
    return np.mean(hits)


def search(spark, index_dir, points, queries, **options):
    index = NeighbourIndex.build(
        make_points_df(spark, points), len(next(iter(points.values()))), str(index_dir)
    )
    return index.search(
        make_points_df(spark, queries).withColumnRenamed("point_id", "request_id"),
        **options
    ).collect()


def test_search_job_has_high_recall_and_indexes_every_point(
    spark, tables_dir, tmp_path
):
    rows = approx_neighbour_search(spark, tables_dir, tmp_path).collect()
    points = read_points(tables_dir)
    assert (
        validate_and_compute_recall(
            rows, points, read_points(tables_dir, "point_updates"), 10
        )
        > 0.98
    )
    assert sorted(
        row[0] for row in read_rows(tmp_path / "index", "points", "")
    ) == sorted(points)


def test_full_recall_is_exact_with_ties_duplicate_vectors_and_split_clusters(
    spark, fragmented, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 16)
    vectors = made_up.make_blobs(1500, 3, clusters=3)[0] + 1e9
    vectors[::3], vectors[1:1500:200] = vectors[0], vectors[1:1500:200] * 1.001
    points = dict(enumerate(vectors[:1200], 2**62))
    queries = dict(enumerate(vectors[1100:], -5))
    assert (
        validate_and_compute_recall(
            search(spark, tmp_path, points, queries, count=7, recall=1),
            points,
            queries,
            7,
        )
        == 1
    )
    assert NeighbourIndex.open(spark, str(tmp_path), 3).sizes.sum() < 820


def test_search_adapts_to_target_recall_on_uniform_data(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "EXACT_REQUESTS", 150)
    vectors = np.random.default_rng(0).random((4000, 20))
    points = dict(enumerate(vectors[:3000]))
    queries = dict(enumerate(vectors[3000:]))
    assert (
        0.88
        < validate_and_compute_recall(
            search(spark, tmp_path, points, queries, recall=0.9), points, queries, 10
        )
        < 0.96
    )


@pytest.mark.parametrize("size", [1, 14])
def test_search_has_full_recall_when_clusters_are_smaller_than_k(
    spark, monkeypatch, tmp_path, size
):
    monkeypatch.setattr(neighbours, "EXACT_REQUESTS", 10)
    vectors = made_up.make_blobs(60, 2)[0]
    points = dict(enumerate(vectors[:size]))
    queries = dict(enumerate(vectors))
    assert (
        validate_and_compute_recall(
            search(spark, tmp_path, points, queries), points, queries, 10
        )
        == 1
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        NeighbourIndex.open(spark, str(tmp_path), 2).search(spark.range(0), count=11)


def test_only_lowest_ids_of_duplicate_vectors_are_searchable(spark, tmp_path):
    points = {id_: np.array([0.0 if id_ % 2 else -0.0, 1.0]) for id_ in range(14)}
    points |= {id_: np.array([5.0, 5.0]) for id_ in range(20, 30)}
    index = NeighbourIndex.build(make_points_df(spark, points), 2, str(tmp_path))
    assert dict(index.points.select("point_id", "is_spare").collect()) == {
        id_: 10 <= id_ < 14 for id_ in points
    }


def test_materialized_row_count_does_not_grow_with_probed_clusters(
    spark, monkeypatch, tmp_path
):
    vectors = np.random.default_rng(0).random((1200, 20))
    original_write = neighbours.write_and_read
    row_counts = []
    points = dict(enumerate(vectors[:900]))
    queries = dict(enumerate(vectors[900:]))
    index = NeighbourIndex.build(make_points_df(spark, points), 20, str(tmp_path))

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(neighbours, "write_and_read", write_and_count)
    rows = index.search(
        make_points_df(spark, queries).withColumnRenamed("point_id", "request_id"),
        recall=1,
    ).collect()
    assert validate_and_compute_recall(rows, points, queries, 10) == 1 and max(
        row_counts
    ) <= len(queries)


def test_queries_are_compared_only_to_nearby_centroids():
    rng = np.random.default_rng(0)
    centres = rng.random((3000, 3))
    queries = rng.random((400, 3))
    radii = np.full(400, 0.03)
    sq_distances = squared_distances(queries[:, None], centres)
    nearest_clusters = sq_distances.argmin(axis=1)
    centre_distances = np.sqrt(
        squared_distances(centres[nearest_clusters, None], centres)
    )
    required = set(
        zip(
            *np.nonzero(
                sq_distances - sq_distances.min(axis=1, keepdims=True)
                < 2 * centre_distances * radii[:, None]
            )
        )
    )
    candidates = neighbours._candidate_clusters(
        queries, nearest_clusters, radii, KDTreeNode(centres), np.ones(3000)
    )
    compared = [
        pair for rows, clusters, _ in candidates for pair in zip(rows, clusters)
    ]
    assert (
        required
        and required <= set(compared)
        and len(set(compared)) == len(compared) < sq_distances.size / 100
    )


@pytest.mark.parametrize("count", [1, 10, 700])
@pytest.mark.parametrize(
    "shape", ["even", "ties", "offset", "outliers", "overflow", "underflow"]
)
def test_kd_tree_search_matches_brute_force(monkeypatch, shape, count):
    monkeypatch.setattr(boxes, "BOX_VECTORS", 16)
    monkeypatch.setattr(boxes, "TILE_PAIRS", 64)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 3))
    is_outlier = rng.random((1500, 1)) < 0.05
    datasets = {
        "even": base,
        "ties": base.round(),
        "offset": base + 1e12,
        "underflow": base * 1e-162,
    }
    datasets |= {
        "outliers": base * np.where(is_outlier, 1e15, 1),
        "overflow": base * np.where(is_outlier, 1e200, 1),
    }
    vectors = datasets[shape][:600]
    queries = datasets[shape][500:]
    ids = rng.permutation(600)
    distances = np.sqrt(squared_distances(queries[:, None], vectors))
    radii = np.where(
        rng.random(1000) < 0.5,
        np.inf,
        np.sort(distances)[np.arange(1000), rng.integers(0, 60, 1000)],
    )
    expected = [
        (row, distances[row, column], ids[column])
        for row in range(1000)
        for column in np.lexsort([ids, distances[row]])[:count]
        if distances[row, column] <= radii[row]
    ]
    assert (
        list(zip(*KDTreeNode(vectors).nearest(queries, radii, count, ids))) == expected
    )


def test_kd_tree_comparisons_scale_near_linearly(monkeypatch):
    original_screen = KDTreeNode._screen
    pair_counts = []

    def screen_and_count(node, terms, cutoffs):
        pair_counts[-1] += len(cutoffs) * len(node.vectors)
        return original_screen(node, terms, cutoffs)

    monkeypatch.setattr(KDTreeNode, "_screen", screen_and_count)
    for size in (8000, 64000):
        vectors = np.random.default_rng(0).random((size, 3))
        pair_counts.append(0)
        KDTreeNode(vectors).nearest(
            vectors[::4], np.full(size // 4, np.inf), 10, np.arange(size)
        )
    assert pair_counts[1] < 12 * pair_counts[0]
