import numpy as np
import pytest

from pointfold.operators.projection import PrincipalAxes, fit_axes, project
from pointfold.queries.preparation import wide_points_reduce
from tests.helpers import make_points_df, read_points


def project_vectors(spark, vectors, model):
    return np.array(
        [
            row.features
            for row in sorted(project(make_points_df(spark, vectors), model).collect())
        ]
    )


def test_pca_job_matches_svd_and_saves_reusable_model(spark, tables_dir, tmp_path):
    points = dict(sorted(read_points(tables_dir, "wide_points", dimension=256).items()))
    centred = np.array(list(points.values())) - np.mean(list(points.values()), axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    expected = (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:9]]).T
    )

    rows = sorted(wide_points_reduce(spark, tables_dir, tmp_path).collect())
    assert [row[:2] for row in rows] == [
        (id_, dim) for id_ in points for dim in range(9)
    ]
    assert np.allclose([row.value for row in rows], expected.ravel(), atol=1e-7)
    assert [row.variance_share for row in rows[:9]] == pytest.approx(
        singular_values[:9] ** 2 / (singular_values**2).sum()
    )
    saved_model = PrincipalAxes.from_frame(spark.read.parquet(f"{tmp_path}/axes"))
    assert np.allclose(project_vectors(spark, points, saved_model), expected, atol=1e-7)


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize("shift", [0, 1e12])
def test_collinear_points_have_one_component_at_any_offset_and_first_tied_loading_sets_sign(
    spark, shift
):
    points = {
        step: shift + step * np.array([1.0, -2.0, 2.0, 0.0]) for step in range(-50, 51)
    }
    model = fit_axes(make_points_df(spark, points), 4, 3)
    assert model.axes[0] == pytest.approx([-1 / 3, 2 / 3, -2 / 3, 0])
    assert model.variance_shares.tolist() == [pytest.approx(1), 0, 0]
    assert project_vectors(spark, points, model).tolist() == [
        [pytest.approx(-3 * step), 0, 0] for step in points
    ]


def test_identical_points_have_zero_explained_variance(spark):
    points = dict.fromkeys(range(7), [0.1, 1e15])
    model = fit_axes(make_points_df(spark, points), 2, 2)
    assert (
        not model.variance_shares.any()
        and not project_vectors(spark, points, model).any()
    )
