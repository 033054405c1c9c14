import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointfold.functions.borders import may_change_cluster
from pointfold.functions.kernels import (
    match_by_tier,
    nearest,
    select_farthest_points,
    compute_cluster_stats,
    to_matrix,
    uniform_draws,
)
from pointfold.models import Summaries
from tests import brute_force


@settings(max_examples=150, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    k=st.integers(1, 90),
    dimension=st.sampled_from([1, 2, 9, 70]),
    offset=st.sampled_from([0, 0.1, 1e9]),
    scale=st.sampled_from([1e-7, 0.1, 1, 1e12]),
    weighted=st.booleans(),
)
def test_nearest_matches_brute_force(seed, k, dimension, offset, scale, weighted):
    rng = np.random.default_rng(seed)
    points, centres = (
        offset + scale * rng.integers(-3, 4, (count, dimension)).astype(float)
        for count in (700, k)
    )
    centres[rng.integers(k)] *= rng.choice([1, 1e6])
    variances = rng.choice([1e-10, 1, 9], centres.shape) if weighted else None
    pairwise_distances = brute_force.squared_distances(
        points, centres, 1.0 if variances is None else variances
    )
    labels, distances = nearest(points, centres, variances)
    assert np.array_equal(labels, pairwise_distances.argmin(axis=1))
    assert np.array_equal(distances, pairwise_distances.min(axis=1))


@pytest.mark.parametrize("k", [3, 80])
def test_distance_overflow_does_not_affect_other_points(k):
    points = np.array([[1e200, 0], [1.0, 0], [-1e300, 1e300]] * 1000)
    labels, _ = nearest(points, np.array([[9.0, 0]] * (k - 2) + [[1e200, 0], [0, 0]]))
    assert labels[:3].tolist() == [k - 2, k - 1, 0]


@settings(max_examples=50, deadline=None, database=None)
@given(seed=st.integers(0, 2**32), k=st.integers(1, 8))
def test_stable_points_keep_cluster_under_bounded_centroid_shifts(seed, k):
    rng = np.random.default_rng(seed)
    points = np.arange(60.0)[:, None]
    centres = rng.integers(60, size=(k, 1)) * 1.0
    max_shifts = rng.integers(4, size=k)
    stable = points[~may_change_cluster(points, centres, max_shifts)]
    for directions in rng.integers(-1, 2, (30, k)):
        assert np.array_equal(
            nearest(stable, centres + (directions * max_shifts)[:, None])[0],
            nearest(stable, centres)[0],
        )


@pytest.mark.parametrize(
    "vectors", [[[1.0] * 4], [[1.0], [2.0] * 3]], ids=["twice_as_long", "ragged"]
)
def test_to_matrix_rejects_dimension_mismatch(vectors):
    with pytest.raises(ValueError, match="2 coordinates"):
        to_matrix(pa.array(vectors), 2)


def test_preferred_tier_takes_priority_over_nearer_cluster():
    points = np.array([[1.5], [2.0], [9.0]])
    means = np.array([[0.0], [1.5]])
    assert match_by_tier(points, means, np.ones((2, 1)), 2.0, preferred=1).tolist() == [
        0,
        1,
        -1,
    ]


def test_select_farthest_points_skips_duplicates():
    assert select_farthest_points(
        np.array([[1.0], [5.0], [1.0], [5.0], [2.0]]), 5
    ).tolist() == [0, 1, 4]


def test_summaries_of_disjoint_points_are_additive():
    rng = np.random.default_rng(0)
    points = rng.integers(9, size=(50, 3)).astype(float)
    labels = rng.integers(4, size=50)
    first = Summaries(np.arange(4), compute_cluster_stats(labels[:20], points[:20], 4))
    second = Summaries(np.arange(4), compute_cluster_stats(labels[20:], points[20:], 4))
    assert np.array_equal(
        (first + second).totals, compute_cluster_stats(labels, points, 4)
    )


def test_draws_are_uniform_and_differ_by_seed():
    ids = np.arange(-10_000, 10_000) * 1024
    first = uniform_draws(ids, 1)
    second = uniform_draws(ids, 2)
    assert np.abs(np.histogram(first, 10, (0, 1))[0] - 2000).max() < 200
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
