"""Packed point storage for multi-pass algorithms.

Each row of the packed DataFrame holds thousands of points in two binary columns, which tasks read as
zero-copy NumPy views. A pass returns a few partial aggregates per task, so the points are neither
shuffled nor collected. The cache keeps its lineage, so blocks are recomputed after executor loss.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.functions.kernels import rows_by_label, to_matrix
from pointfold.session import override_conf
from pointfold.storage import cached, checkpoint

# Sizes in coordinate values: a block, the minimum that justifies a task, and a full task (128 MiB).
BLOCK_VALUES = 1 << 16
MIN_TASK_VALUES = 1 << 19
FULL_TASK_VALUES = 1 << 24
# Task results are collected directly to the driver if they total at most this many values.
DIRECT_RESULT_VALUES = 1 << 20
# Number of coordinate values above which reading the data dominates the cost of a pass.
LARGE_VALUES = 1 << 24
# Maximum sample size per group, and number of sample candidates per block.
SAMPLE_POINTS = 2048
OFFERS_PER_BLOCK = 16

_BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "ids": pa.binary(),
        "coordinates": pa.binary(),
        "size": pa.int32(),
        "lowest_id": pa.int64(),
        "lowest_features": pa.list_(pa.float64()),
        "task_size_so_far": pa.int64(),
        "offers": pa.list_(pa.list_(pa.float64())),
    }
)
_TOTAL_SCHEMA = pa.schema({"key": pa.int32(), "values": pa.list_(pa.float64())})

# (group id, point ids, coordinate matrix)
Block = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class PointGroup:
    """The size and lowest-id point of an independently clustered group of points."""

    size: int
    lowest_id: int
    lowest_features: np.ndarray


@dataclass(frozen=True, eq=False)
class PointBlocks:
    """Packed points in at most `tasks` partitions. `groups` holds the metadata of each non-empty group."""

    frame: DataFrame
    dimension: int
    tasks: int
    groups: dict[int, PointGroup] = field(default_factory=dict)

    @property
    def n_values(self) -> int:
        return self.dimension * sum(group.size for group in self.groups.values())

    @property
    def is_large(self) -> bool:
        """Whether a full scan is expensive enough to justify caching a `subset`."""
        return self.n_values > LARGE_VALUES

    @cached_property
    def samples(self) -> dict[int, np.ndarray]:
        """A sample of each group, drawn across its blocks, for estimating subset sizes."""
        n_buckets = max(
            1,
            min(
                SAMPLE_POINTS,
                DIRECT_RESULT_VALUES // (len(self.groups) * self.dimension),
            ),
        )
        # Hash each block's candidates into a fixed number of buckets and keep one point per bucket.
        candidates = self.frame.selectExpr(
            "group", "lowest_id", "posexplode(offers) AS (offer, features)"
        )
        hashed = candidates.selectExpr(
            "group", "features", "xxhash64(lowest_id, offer) AS draw"
        )
        sampled = hashed.groupBy("group", F.pmod("draw", n_buckets)).agg(
            F.min_by("features", "draw").alias("features")
        )
        table = sampled.toArrow()
        points = to_matrix(table["features"], self.dimension)
        return {
            group: points[rows]
            for group, rows in rows_by_label(table["group"].to_numpy())
        }

    def subset(
        self, predicate: Callable[[Block], np.ndarray]
    ) -> AbstractContextManager[Self]:
        """Cache the points that match `predicate` as new blocks for the duration of the context."""
        dimension = self.dimension

        def filter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for group, ids, points in _deserialize_blocks(batches, dimension):
                if (mask := predicate((group, ids, points))).any():
                    yield group, ids[mask], points[mask]

        frame = self._points.mapInArrow(
            lambda batches: _serialize_blocks(filter_blocks(batches)),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        return _cached_blocks(frame, dimension)

    def scan(
        self, map_fn: Callable[[Iterator[Block]], Iterable[list]], schema: pa.Schema
    ) -> DataFrame:
        """Apply `map_fn` to each partition's blocks. It must yield lists of columns that match `schema`."""
        dimension = self.dimension

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in map_fn(_deserialize_blocks(batches, dimension)):
                yield pa.record_batch(columns, schema=schema)

        return self._points.mapInArrow(map_partition, from_arrow_schema(schema))

    def total(
        self,
        map_fn: Callable[[Iterator[Block]], Iterable[tuple[int, np.ndarray]]],
        shapes: list[tuple[int, ...]],
    ) -> list[np.ndarray]:
        """Apply `map_fn` to each partition's blocks and sum its (index into `shapes`, array) pairs by index."""

        def aggregate_partition(blocks: Iterator[Block]) -> Iterator[list]:
            totals = {}
            for key, values in map_fn(blocks):
                totals[key] = totals.get(key, 0.0) + values
            yield [list(totals), [values.ravel() for values in totals.values()]]

        partial_totals = self.scan(aggregate_partition, _TOTAL_SCHEMA)
        offsets = np.cumsum([0, *map(math.prod, shapes)])
        flat_totals = np.zeros(offsets[-1])
        if self.returns_little(len(flat_totals)):
            for key, values in partial_totals.collect():
                flat_totals[offsets[key] : offsets[key + 1]] += values
        else:
            summed = (
                partial_totals.select("key", F.posexplode("values"))
                .groupBy("key", "pos")
                .sum("col")
            )
            keys, positions, sums = (
                column.to_numpy() for column in summed.toArrow().columns
            )
            flat_totals[offsets[keys] + positions] = sums
        return [
            values.reshape(shape)
            for values, shape in zip(np.split(flat_totals, offsets[1:-1]), shapes)
        ]

    def returns_little(self, values_per_task: int) -> bool:
        """Return whether the task results are small enough to collect without first reducing them in a shuffle."""
        return self.tasks * values_per_task <= DIRECT_RESULT_VALUES

    @cached_property
    def _points(self) -> DataFrame:
        return self.frame.selectExpr("group", "ids", "coordinates")


def packed(
    points: DataFrame, dimension: int, group: Column | None = None
) -> AbstractContextManager[PointBlocks]:
    """Pack and cache points for the duration of the context. `group` identifies independent sets of points."""
    return _cached_blocks(
        pack_points(points, dimension, F.lit(0) if group is None else group), dimension
    )


def pack_points(points: DataFrame, dimension: int, group: Column) -> DataFrame:
    """Pack points into one row per block, preserving each group's point order within a partition."""
    return points.select(
        group.cast("int").alias("group"), "point_id", "features"
    ).mapInArrow(
        lambda batches: _serialize_blocks(_split_groups(batches, dimension)),
        from_arrow_schema(_BLOCK_SCHEMA),
    )


def choose_task_count(spark: SparkSession, values: int) -> int:
    """Return the task count for `values` coordinates: up to one per core, and more once tasks reach full size."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, values // MIN_TASK_VALUES), values // FULL_TASK_VALUES)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to about one block. A default 64 MiB batch costs more to copy than to process."""
    return override_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "640k")


@contextmanager
def _cached_blocks(frame: DataFrame, dimension: int) -> Iterator[PointBlocks]:
    spark = frame.sparkSession
    with use_small_batches(spark), cached(frame), ExitStack() as stack:
        group_stats = frame.groupBy("group").agg(
            F.expr("sum(size) AS size"),
            F.expr("min(struct(lowest_id, lowest_features)) AS lowest"),
            F.expr("max(task_size_so_far) AS largest_task"),
        )
        rows = sorted(group_stats.collect())
        n_points = sum(row.size for row in rows)
        max_partition_size = max((row.largest_task for row in rows), default=0)
        n_tasks = choose_task_count(spark, dimension * n_points)
        if max_partition_size > 2 * n_points / min(
            n_tasks, spark.sparkContext.defaultParallelism
        ):
            # A skewed partition would cause a straggler in every pass. Recomputing a lost partition
            # might produce different blocks, so checkpoint before repartitioning.
            frame = stack.enter_context(
                cached(checkpoint(frame).repartition(n_tasks, "lowest_id"))
            )
        groups = {
            row.group: PointGroup(row.size, row.lowest[0], np.array(row.lowest[1]))
            for row in rows
        }
        yield PointBlocks(frame.coalesce(n_tasks), dimension, n_tasks, groups)


def _split_groups(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[Block]:
    for batch in batches:
        ids = batch["point_id"].to_numpy()
        points = to_matrix(batch["features"], dimension)
        for group, rows in rows_by_label(batch["group"].to_numpy()):
            yield group, ids[rows], points[rows]


def _serialize_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    cumulative_size = 0
    for group, ids, points in _coalesce_blocks(blocks):
        cumulative_size += len(ids)
        row = {
            "group": group,
            "ids": ids.tobytes(),
            "coordinates": points.tobytes(order="F"),
            "size": len(ids),
            "lowest_id": ids.min(),
            "lowest_features": min(points[ids == ids.min()].tolist()),
            "task_size_so_far": cumulative_size,
            "offers": list(points[:: math.ceil(len(ids) / OFFERS_PER_BLOCK)]),
        }
        yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate each group's small blocks to reduce the per-block overhead of every pass."""
    buffers, buffered_values = defaultdict(list), 0

    def flush() -> Iterator[Block]:
        while buffers:
            group, parts = buffers.popitem()
            yield group, *map(np.concatenate, zip(*parts))

    for group, ids, points in blocks:
        buffers[group].append((ids, points))
        buffered_values += points.size
        if buffered_values >= BLOCK_VALUES:
            yield from flush()
            buffered_values = 0
    yield from flush()


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[Block]:
    for batch in batches:
        for group, ids, coordinates in zip(
            batch["group"], batch["ids"], batch["coordinates"]
        ):
            points = np.frombuffer(coordinates.as_buffer()).reshape(
                (-1, dimension), order="F"
            )
            yield group.as_py(), np.frombuffer(ids.as_buffer(), dtype=np.int64), points
