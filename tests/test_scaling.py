"""Tests for properties that only matter on a Spark cluster: query plan shape and fault tolerance."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from pointfold.bounded import create_local_df
from pointfold.cli import get_table_jobs
from pointfold.operators import blocks as packing
from pointfold.operators import lloyd, routing
from pointfold.operators.blocks import packed
from pointfold.operators.compaction import MOVE_SCHEMA, resolve_moves
from pointfold.operators.incremental import Settings
from pointfold.operators.iteration import iterate, refine
from pointfold.operators.seeding import Traversal, traverse
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.storage import checkpoint_by_key
from tests import brute_force, made_up
from tests.helpers import assert_rows_equal, make_points_df, run_on_chunks


@pytest.fixture
def plan_of(spark, folders, capsys, fragmented):
    def explain(job_name):
        get_table_jobs()[job_name](spark, folders["tiny"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def fail_first_task_attempt(df):
    """Return the same rows, but make each task fail partway through its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up failure")

    return df.mapInArrow(inject_failure, df.schema)


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when their executor is lost."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "nearest_centroid",
        "mahalanobis_assign",
        "euclidean_distances",
        "approx_codebook_assign",
        "sample_split",
    ],
)
def test_scoring_prunes_columns_and_avoids_joins_and_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan
    assert not re.search("Exchange|Join|Cartesian|BatchEvalPython", plan)


def test_bucketed_ids_survive_executor_loss_and_join_without_shuffle_or_sort(
    spark, capsys, fragmented
):
    known_ids_df = checkpoint_by_key(
        spark.range(0, 3000, 3).toDF("point_id"), "point_id"
    )
    simulate_executor_loss(spark)
    new_ids_df = (
        spark.range(100).toDF("point_id").join(known_ids_df, "point_id", "left_anti")
    )
    new_ids_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert sorted(row.point_id for row in new_ids_df.collect()) == [
        id_ for id_ in range(100) if id_ % 3
    ]


def test_chained_moves_of_skewed_side_cluster_resolve_without_shuffle(
    spark, capsys, fragmented
):
    moves_df = create_local_df(
        spark, [(1, "CS", 2), (2, "CS", 3), (3, "DS", 0)], MOVE_SCHEMA
    )
    unchanged_rows = [(-1, "DS", 1), (-2, "CS", 9), (-3, "CS", None), (-4, "RS", None)]
    rows = unchanged_rows + [(id_, "CS", 1) for id_ in range(500)]
    resolved_df = resolve_moves(
        create_local_df(spark, rows, "point_id long, tier string, cluster_id long"),
        moves_df,
    )
    resolved_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(resolved_df.collect()) == sorted(
        unchanged_rows + [(id_, "DS", 0) for id_ in range(500)]
    )


def test_score_filter_evaluates_udf_once(plan_of):
    assert len(re.findall(r"\) ArrowEvalPython", plan_of("top_outliers"))) == 1


def test_id_filter_is_pushed_down_through_scoring_to_scan(spark, folders, capsys):
    get_table_jobs()["nearest_centroid"](spark, folders["tiny"]).filter(
        "point_id = 5 AND distance > 1"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(point_id,5)" in plan
        and len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    )


def test_chunk_is_scored_once_and_retained_set_is_stored_separately(
    spark, tmp_path, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)
    match_fn = routing.match_by_tier
    monkeypatch.setattr(
        routing,
        "match_by_tier",
        lambda points, *args: n_scored.add(len(points)) or match_fn(points, *args),
    )
    chunks = made_up.make_drifting_chunks()
    run = IncrementalRun(spark, tmp_path, Settings(2, 3, retained_per_cluster=999))
    for round_no, chunk in enumerate(chunks):
        run.add_table(make_points_df(spark, chunk, round_no=[round_no] * len(chunk)))
    assert n_scored.value == sum(map(len, chunks[1:]))
    assert {
        row.tier for row in spark.read.parquet(*run.retained().inputFiles()).collect()
    } == {"RS"}


def test_parse_error_filter_does_not_reparse_lines(plan_of):
    assert not re.search(r"Condition.*split\(", plan_of("points_dedupe"))


def test_cluster_stats_use_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of("cluster_stats")
    assert "GreaterThanOrEqual(cluster_id,0)" in plan and "partial_sum" in plan


@pytest.mark.parametrize("name", ["split_by_cluster_size", "dense_relabel"])
def test_labels_are_not_shuffled_by_cluster(plan_of, name):
    assert "hashpartitioning" not in plan_of(name)


def test_fit_recovers_from_task_failures_and_cache_loss(spark):
    points = dict(enumerate(made_up.make_blobs(300, 2, clusters=3)[0]))
    with packed(
        fail_first_task_attempt(make_points_df(spark, points).coalesce(1)), 2
    ) as blocks:
        traversal = Traversal.from_lowest_id(3, blocks)
        traverse(blocks, [traversal])
        spark.catalog.clearCache()
        (fit,) = refine(blocks, [traversal.start()], lloyd.UNTIL_STABLE)
    assert_rows_equal(
        [vars(step).values() for step in fit.trace], brute_force.kmeans(points, 3).trace
    )


def test_fit_recovers_from_executor_loss_after_every_iteration(
    spark, monkeypatch, fragmented
):
    monkeypatch.setattr(packing, "MIN_TASK_VALUES", 16)
    points = dict(enumerate(made_up.make_blobs(300, 2, clusters=1)[0]))
    with packed(make_points_df(spark, points).repartition(4, "point_id"), 2) as blocks:
        traversal = Traversal.from_lowest_id(3, blocks)
        traverse(blocks, [traversal])
        for fits in iterate(
            blocks, lloyd.assign(blocks, [traversal.start()]), lloyd.UNTIL_STABLE
        ):
            trace = fits[0].trace
            simulate_executor_loss(spark)
    assert_rows_equal(
        [vars(step).values() for step in trace], brute_force.kmeans(points, 3).trace
    )


def test_rebalanced_blocks_recompute_deterministically_from_unordered_source(
    spark, monkeypatch, fragmented
):
    monkeypatch.setattr(packing, "MIN_TASK_VALUES", 16)
    monkeypatch.setattr(packing, "BLOCK_VALUES", 16)
    points_df = make_points_df(spark, {id_: [id_] for id_ in range(400)}).coalesce(1)

    def randomize_row_order(batches):
        table = pa.Table.from_batches(batches)
        yield from table.take(
            np.random.default_rng().permutation(len(table))
        ).to_batches()

    def list_ids_in_partition(blocks):
        yield [[sorted(id_ for _, ids, _ in blocks for id_ in ids)]]

    schema = pa.schema({"ids": pa.list_(pa.int64())})
    with packed(
        points_df.mapInArrow(randomize_row_order, points_df.schema), 1
    ) as blocks:
        initial_partitions = sorted(
            blocks.scan(list_ids_in_partition, schema).collect()
        )
        spark.catalog.clearCache()
        assert (
            len(initial_partitions) > 1
            and sorted(blocks.scan(list_ids_in_partition, schema).collect())
            == initial_partitions
        )


def test_task_retries_do_not_double_count_points_or_leak_cache(spark, tmp_path):
    chunks = list(enumerate(made_up.make_drifting_chunks(), 1))
    run = IncrementalRun(spark, tmp_path, Settings(2, 3))
    for round_no, chunk in chunks:
        run.add_table(
            fail_first_task_attempt(
                make_points_df(spark, chunk, round_no=[round_no] * len(chunk)).coalesce(
                    1
                )
            )
        )
    assert_rows_equal(run.labels().drop("outcome"), run_on_chunks(2, chunks).labels())
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
