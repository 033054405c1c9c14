"""Per-key k-means for skewed data with many small groups and a few very large ones.

Each small group is shuffled to a single task, which fits all of its groups at once. Large groups
are never collected in one task: they are distributed across tasks and fitted in shared passes.
Both strategies produce the same labels.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.bounded import max_model_rows, create_local_df
from pointfold.functions.kernels import nearest, to_matrix
from pointfold.functions.segmented import segmented_kmeans
from pointfold.operators.blocks import FULL_TASK_VALUES, MIN_TASK_VALUES, Block, packed
from pointfold.operators.kmeans import fit_groups
from pointfold.operators.lloyd import StopRule
from pointfold.operators.seeding import check_cluster_count
from pointfold.storage import cached, materialize

# Fraction of all points above which a group is worth distributing across tasks.
LARGE_SHARE = 0.001

_LABEL_SCHEMA = pa.schema(
    {"point_id": pa.int64(), "_group": pa.int32(), "cluster_id": pa.int64()}
)


def kmeans_per_group(
    points: DataFrame,
    key: str,
    k: int,
    dimension: int,
    max_iterations: int = 20,
    max_task_points: int | None = None,
) -> DataFrame:
    """Fit k-means per group and return (point_id, key, cluster_id), numbering clusters from 0 in seed order.

    Null keys form their own group. `max_task_points` is the maximum group size for a single task;
    the default is derived from the table size and the per-task memory budget.
    """
    check_cluster_count(k, dimension)
    spark = points.sparkSession
    remaining = points.select("point_id", key, "features")
    results = []
    with cached(
        remaining.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_size"))
    ) as group_sizes:
        total, max_size = group_sizes.agg(F.sum("_size"), F.max("_size")).first()
        limit = max_task_points or _task_limit(total or 0, k, dimension)
        large_groups = (
            group_sizes.filter(F.col("_size") > limit).toLocalIterator()
            if (max_size or 0) > limit
            else []
        )
        # Process large groups in batches, since their models might not all fit in memory at once.
        for group_batch in itertools.batched(
            large_groups, max_model_rows(4 * k * (2 * dimension + 3))
        ):
            group_rows = [(*row, group_id) for group_id, row in enumerate(group_batch)]
            groups = F.broadcast(
                create_local_df(
                    spark, group_rows, group_sizes.withColumn("_group", F.lit(0)).schema
                )
            )
            join_condition = F.col(key).eqNullSafe(F.col("_key"))
            labels = _fit_across_tasks(
                remaining.join(groups, join_condition),
                k,
                dimension,
                max_iterations,
                limit,
            )
            results.append(
                labels.join(groups, "_group").select(
                    "point_id", F.col("_key").alias(key), "cluster_id"
                )
            )
            remaining = remaining.join(groups, join_condition, "left_anti")
    return reduce(
        DataFrame.unionByName,
        results,
        _fit_within_tasks(remaining, key, k, dimension, max_iterations),
    )


def _task_limit(total: int, k: int, dimension: int) -> int:
    values_per_point = dimension + k
    return int(
        np.clip(
            LARGE_SHARE * total,
            MIN_TASK_VALUES / values_per_point,
            FULL_TASK_VALUES / values_per_point,
        )
    )


def _fit_across_tasks(
    points: DataFrame, k: int, dimension: int, max_iterations: int, limit: int
) -> DataFrame:
    # Salt each group into buckets well below the per-task limit.
    salt = F.expr(f"pmod(xxhash64(point_id), ceil(64 * _size / {limit}))")
    salted = points.repartition("_group", salt).sortWithinPartitions("_group")
    with packed(salted, dimension, F.col("_group")) as blocks:
        fits = fit_groups(blocks, lambda _: k, StopRule(max_iterations))
        centres = {group: fit.model.centres for group, fit in fits.items()}

        def assign_labels(task_blocks: Iterator[Block]) -> Iterator[list]:
            for group, ids, vectors in task_blocks:
                yield [
                    ids,
                    np.full(len(ids), group),
                    nearest(vectors, centres[group])[0],
                ]

        return materialize(blocks.scan(assign_labels, _LABEL_SCHEMA), "large-groups")


def _fit_within_tasks(
    points: DataFrame, key: str, k: int, dimension: int, max_iterations: int
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            vectors = to_matrix(table["features"], dimension)
            start_mask = table["_opens"].to_numpy()
            labels = segmented_kmeans(
                vectors, np.cumsum(start_mask) - 1, k, max_iterations
            )
            yield from table.select(["point_id", key]).append_column(
                "cluster_id", pa.array(labels)
            ).to_batches()

    is_group_start = (
        F.row_number().over(Window.partitionBy(key).orderBy("point_id")) == 1
    )
    schema = points.select(
        "point_id", key, F.lit(None).cast("long").alias("cluster_id")
    ).schema
    return (
        points.withColumn("_opens", is_group_start)
        .sortWithinPartitions(key, "point_id")
        .mapInArrow(fit_partition, schema)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches on group boundaries so that no group spans two batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["_opens"].to_numpy(zero_copy_only=False))
        if len(starts) and (pending or starts[-1]):
            yield pa.Table.from_batches([*pending, batch.slice(0, starts[-1])])
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)
