"""Connected components of overlapping clusters, computed without an all-pairs comparison."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pointfold.bounded import max_model_rows
from pointfold.functions.kernels import squared_distances
from pointfold.models import DEFAULT_GATE, Gate, Summaries

# Minimum number of clusters per task to justify a distributed edge search.
MIN_TASK_CLUSTERS = 256


def connected_components(
    side: Summaries,
    gate: Gate = DEFAULT_GATE,
    mutual: bool = False,
    spark: SparkSession | None = None,
) -> np.ndarray:
    """Return the lowest cluster id in each cluster's connected component.

    Two clusters share an edge if either would accept the other's mean. If `mutual`, both must, which
    prevents one diffuse cluster from connecting all the tight ones inside it. If `spark` is given,
    the edge search can be distributed, and each task returns at most one edge per cluster.
    """
    n_tasks = min(len(side) // MIN_TASK_CLUSTERS, max_model_rows(2 * len(side)))
    if spark is None or n_tasks < 2:
        return side.ids[_local_components(side, np.arange(len(side)), gate, mutual)]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = _local_components(
            side, np.concatenate([batch["id"] for batch in batches]), gate, mutual
        )
        non_roots = np.flatnonzero(roots != np.arange(len(side)))
        yield pa.record_batch([non_roots, roots[non_roots]], names=["one", "other"])

    sources = spark.range(
        len(side), numPartitions=min(n_tasks, spark.sparkContext.defaultParallelism)
    )
    edges = sources.mapInArrow(find_edges, "one long, other long").toArrow()
    return side.ids[
        _union_edges(
            np.arange(len(side)),
            np.array([column.to_numpy() for column in edges.columns]),
        )
    ]


def _local_components(
    side: Summaries, sources: np.ndarray, gate: Gate, mutual: bool
) -> np.ndarray:
    """Return the lowest index in each cluster's component, using only the edges that start at `sources`.

    An accepted mean is within the gate on every axis, so each source does a range scan of the
    sorted means along its most selective axis.
    """
    means = side.means
    variances = side.variances(gate.variance_floor)
    is_non_singleton = side.counts > 1
    radius, sources = gate.radius(side.dimension), sources[is_non_singleton[sources]]
    orders = means.argsort(axis=0).T
    half_widths = (1 + 1e-9) * radius * np.sqrt(variances[sources])
    starts, stops = (
        np.array(
            [
                values[order].searchsorted(bound, end)
                for values, order, bound in zip(means.T, orders, bounds.T)
            ]
        )
        for bounds, end in (
            (means[sources] - half_widths, "left"),
            (means[sources] + half_widths, "right"),
        )
    )
    roots = np.arange(len(side))
    edges = [np.zeros((2, 0), dtype=int)]
    n_pending = 0
    for i, (source, axis) in enumerate(zip(sources, (stops - starts).argmin(axis=0))):
        targets = orders[axis, starts[axis, i] : stops[axis, i]]
        targets = targets[roots[targets] != roots[source]]
        if len(targets):
            targets = targets[
                np.sqrt(
                    squared_distances(means[targets], means[source], variances[source])
                )
                < radius
            ]
            if mutual:
                reverse_distances = np.sqrt(
                    squared_distances(means[targets], means[source], variances[targets])
                )
                targets = targets[
                    is_non_singleton[targets] & (reverse_distances < radius)
                ]
            edges.append(np.array(np.broadcast_arrays(source, targets)))
            n_pending += len(targets)
        if n_pending > len(side):
            roots = _union_edges(roots, np.hstack(edges))
            edges = edges[:1]
            n_pending = 0
    return _union_edges(roots, np.hstack(edges))


def _union_edges(parents: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add `edges`, a (2, n) array of indices, to a union-find forest in which every node points directly to its root."""
    while not np.array_equal(*(roots := parents[edges])):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents
