"""Unit tests for individual operators, focusing on code paths that only large inputs trigger."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointfold import bounded
from pointfold.bounded import ModelTooLargeError, create_local_df
from pointfold.functions.draws import random_rank
from pointfold.models import Centroids, Summaries
from pointfold.operators import labels as label_operators
from pointfold.operators.classes import (
    compute_agreement_metrics,
    classify,
    compute_class_summaries,
)
from pointfold.operators.joins import skew_aware_join
from pointfold.operators.points import (
    InvalidPointError,
    as_points,
    random_point,
    random_points,
    split_sample,
)
from pointfold.operators.ranking import number_rows
from pointfold.operators.scoring import (
    euclidean_distances,
    nearest_centroid,
    nearest_in_table,
)
from pointfold.operators.statistics import fit_scaling, standardize, summarize
from pointfold.queries.preparation import random_seed_point
from pointfold.sources.tables import Tables
from tests import brute_force, made_up
from tests.helpers import assert_rows_equal, make_points_df, read_points, make_summaries


def test_invalid_vectors_are_dropped_nulled_or_rejected(spark):
    df = create_local_df(
        spark,
        enumerate([[0.5] * 9, *made_up.INVALID_VECTORS]),
        "key int, vector array<float>",
    )
    assert_rows_equal(as_points(df, 9, "key", "vector"), [(0, [0.5] * 9)])
    assert as_points(df, 9, "key", "vector", "null").filter(
        "features IS NULL"
    ).count() == len(made_up.INVALID_VECTORS)
    with pytest.raises(InvalidPointError):
        as_points(df, 9, "key", "vector", "error")


def test_sampling_does_not_depend_on_order_or_other_rows(spark):
    points_df = make_points_df(spark, {id_**2: [id_] for id_ in range(2000)})
    shuffled_df = points_df.orderBy(F.desc("point_id")).repartition(7)
    sample, remainder = (
        set(split_df.select("point_id").collect())
        for split_df in split_sample(points_df, 0.1)
    )
    assert (
        len(sample | remainder) == 2000
        and not sample & remainder
        and 150 < len(sample) < 250
    )
    assert (
        set(split_sample(shuffled_df.limit(500), 0.1)[0].select("point_id").collect())
        < sample
    )
    assert (
        random_point(points_df).first().point_id
        == random_points(shuffled_df, 1).first().point_id
    )


def test_points_are_sampled_uniformly(spark):
    points_df = make_points_df(spark, {0: [1], 1: [1], 2**62: [2]})
    ranks = np.array(
        points_df.select(
            *(random_rank("point_id", seed) for seed in range(300))
        ).collect()
    )
    assert all(
        70 < count < 130 for count in np.bincount(ranks.argmin(axis=0), minlength=3)
    )


def test_random_seed_point_comes_from_input(spark, tables_dir):
    (seed_row,), points = random_seed_point(spark, tables_dir).collect(), read_points(
        tables_dir
    )
    assert (seed_row.features, seed_row.n_candidates) == (
        points[seed_row.point_id].tolist(),
        len(points),
    )


def test_loop_based_expressions_handle_high_dimensional_vectors(spark):
    vectors, true_labels = made_up.make_blobs(40, 70, clusters=2)
    points_df = make_points_df(spark, dict(enumerate(vectors)), cluster_id=true_labels)
    expected = make_summaries(vectors[true_labels == 0], vectors[true_labels == 1])
    assert np.array_equal(
        Summaries.from_frame(summarize(points_df, 70), 70).totals, expected.totals
    )
    distances = np.sqrt(brute_force.squared_distances(vectors, expected.means))
    distances_df = euclidean_distances(points_df, Centroids.numbered(expected.means))
    assert_rows_equal(
        distances_df,
        [(*pair, distance) for pair, distance in np.ndenumerate(distances)],
    )
    scaled_df = standardize(points_df, *fit_scaling(points_df, 70)).drop("cluster_id")
    assert_rows_equal(
        scaled_df,
        enumerate(((vectors - vectors.mean(axis=0)) / vectors.std(axis=0)).tolist()),
    )


@pytest.mark.usefixtures("fragmented")
def test_skew_aware_join_handles_too_many_groups_to_broadcast(spark):
    keys = [0] * 300 + [1] * 200 + list(range(2, 100)) * 2
    df = create_local_df(spark, enumerate(keys), "id long, key long")
    joined_df = skew_aware_join(
        df, df.groupBy("key").count(), ["key"], "count", broadcast_values=40
    )
    assert_rows_equal(
        joined_df, [(key, id_, Counter(keys)[key]) for id_, key in enumerate(keys)]
    )


@pytest.mark.usefixtures("fragmented")
def test_rows_of_skewed_group_are_numbered_across_partitions(spark):
    df = spark.range(1000).selectExpr(
        "-id AS value", "IF(id < 990, 'large', 'small') AS name"
    )
    expected = [(-id_, "large", 990 - id_, 990) for id_ in range(990)]
    expected += [(-id_, "small", 1000 - id_, 10) for id_ in range(990, 1000)]
    assert_rows_equal(number_rows(df, ["value"], within=["name"]), expected)


def test_distributed_dense_relabel_matches_single_task(spark, folders, monkeypatch):
    assignments_df = Tables(spark, folders["awkward"])["assignments"]
    expected = label_operators.dense_relabel(assignments_df).collect()
    monkeypatch.setattr(label_operators, "FEW_CLUSTERS", 2)
    assert_rows_equal(label_operators.dense_relabel(assignments_df), expected)


def test_model_too_large_to_broadcast_is_applied_in_batches(
    spark, folders, monkeypatch
):
    tables = Tables(spark, folders["awkward"])
    points_df = as_points(tables["points"], 9, on_invalid="null")
    model = tables.model("current")
    expected = nearest_centroid(points_df, model).collect()
    model_df = model.to_frame(spark).orderBy(F.desc("cluster_id"))
    monkeypatch.setattr(bounded, "MAX_MODEL_VALUES", 3 * 9)
    assert_rows_equal(nearest_in_table(points_df, model_df, 9), expected)


def test_loading_oversized_or_missing_model_raises(spark, folders, monkeypatch):
    tables = Tables(spark, folders["awkward"])
    with pytest.raises(LookupError, match="unknown"):
        tables.model("unknown")
    monkeypatch.setattr(bounded, "MAX_MODEL_VALUES", 100)
    assert len(tables.model("current")) == 9
    with pytest.raises(ModelTooLargeError):
        tables.model("codebook")


@pytest.mark.parametrize(
    ("clusters", "classes", "scores"),
    [
        ([5, 5, -1, -1], [1, 1, 0, 0], (1.0, 1.0, 1.0)),
        ([0, 0, 1, 1], [0, 1, 0, 1], (0.5, 0.0, -0.5)),
        ([3] * 7, [4] * 7, (1.0, 1.0, 1.0)),
        ([0, 1, 2], [2, 1, 0], (1.0, 1.0, 1.0)),
        ([0], [0], (None, None, None)),
    ],
)
def test_agreement_metrics_match_hand_computed_values(spark, clusters, classes, scores):
    labels_df = create_local_df(
        spark, enumerate(clusters), "point_id long, cluster_id long"
    )
    classes_df = create_local_df(
        spark, enumerate(classes), "point_id long, class_id long"
    )
    assert_rows_equal(
        compute_agreement_metrics(labels_df, classes_df), [(len(clusters), *scores)]
    )


def test_classifier_predicts_held_out_points_and_rejects_outliers(spark):
    vectors, true_labels = made_up.make_blobs(600)
    points_df = make_points_df(
        spark, {**dict(enumerate(vectors)), 600: np.full(9, 500)}
    )
    classes_df = create_local_df(
        spark, enumerate(true_labels[:300]), "point_id long, class_id long"
    )
    class_summaries = compute_class_summaries(points_df, classes_df, 9)
    predictions_df = classify(
        points_df.filter("point_id >= 300"), class_summaries
    ).drop("distance")
    assert_rows_equal(predictions_df, [*enumerate(true_labels[300:], 300), (600, None)])
