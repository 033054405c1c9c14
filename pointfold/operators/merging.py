"""Cluster merging. Decisions use only the summaries and are applied to points with a broadcast join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.kernels import (
    compute_moments,
    nearest,
    nearest_with_bound,
    squared_distances,
    to_matrix,
    to_vectors,
)
from pointfold.models import (
    DEFAULT_GATE,
    MAIN,
    OUTLIER,
    RETAINED,
    SIDE,
    Gate,
    Summaries,
    Tiers,
)
from pointfold.operators.families import connected_components

# Batch size for nearest-cluster searches, and the minimum (group, cluster) pair count that justifies a Spark job.
GROUPS_PER_SEARCH = 2048
MIN_JOB_PAIRS = 1 << 22

_DECISION_SCHEMA = pa.schema(
    {
        "group_id": pa.int64(),
        "action": pa.string(),
        "cluster_id": pa.int64(),
        "n_after": pa.int64(),
    }
)


def merge_groups(
    side: Summaries,
    groups: Summaries,
    gate: Gate = DEFAULT_GATE,
    min_new_id: int = 0,
    spark: SparkSession | None = None,
) -> tuple[Summaries, pa.Table]:
    """Merge groups of points into the side clusters sequentially, in ascending id order.

    Singletons stay `retained`. Any other group is `merged` into the nearest cluster within the
    gate's distance threshold of its mean, taking earlier merges into account. With no match, it
    becomes a `new` cluster with an id above all existing ids and at least `min_new_id`. Returns the
    updated side clusters and one row per group: group_id, action, the target cluster_id and its n_after.

    The nearest-cluster search is batched, and can be distributed if a session is given. Each group
    is then rechecked only against the clusters that have changed since that search.
    """
    ids = np.concatenate(
        [side.ids, max(side.next_id, min_new_id) + np.arange(len(groups))]
    )
    clusters = _MutableSummaries(side, len(groups), gate)
    decisions = []
    for offset in range(0, len(groups), GROUPS_PER_SEARCH):
        batch = groups.take(slice(offset, offset + GROUPS_PER_SEARCH))
        search_results = clusters.search(batch.means, spark)
        for group_id, totals, mean, *search_result in zip(
            batch.ids, batch.totals, batch.means, *search_results
        ):
            if totals[0] < 2:
                decisions.append({"group_id": group_id, "action": "retained"})
                continue
            matched_row = clusters.accepting(mean, *search_result)
            action, row = (
                ("new", clusters.size)
                if matched_row is None
                else ("merged", matched_row)
            )
            n_after = clusters.add(row, totals)
            decisions.append(
                {
                    "group_id": group_id,
                    "action": action,
                    "cluster_id": ids[row],
                    "n_after": n_after,
                }
            )
    return Summaries(ids, clusters.totals).take(
        slice(clusters.size)
    ), pa.Table.from_pylist(decisions, _DECISION_SCHEMA)


def side_labels(
    tiers: Tiers, gate: Gate = DEFAULT_GATE
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side cluster's final label and whether it was promoted.

    A side cluster whose mean matches a main cluster takes that cluster's id. Unmatched clusters are
    promoted: they get consecutive labels after the highest main id and never merge with each other.
    """
    labels = gate.match(tiers.side.means, tiers.main)
    is_promoted = labels == OUTLIER
    labels[is_promoted] = tiers.main.next_id + np.arange(is_promoted.sum())
    return labels, is_promoted


def final_labels(
    placements: DataFrame, tiers: Tiers, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Resolve each point's placement (`tier`, `cluster_id`) to its final label.

    The cluster id within the tier is renamed to `tier_cluster`, `cluster_id` holds the final label,
    and `outcome` is main, merged, promoted or outlier. Retained points get -1 without being rescored.
    Rows that reference a missing side cluster are kept with a null label.
    """
    labels, is_promoted = side_labels(tiers, gate)
    outcomes = np.where(is_promoted, "promoted", "merged")
    mapping = pa.table(
        {"_side_id": tiers.side.ids, "_label": labels, "_outcome": outcomes}
    )
    joined = placements.withColumnRenamed("cluster_id", "tier_cluster").join(
        F.broadcast(placements.sparkSession.createDataFrame(mapping)),
        F.expr(f"tier = '{SIDE}' AND tier_cluster = _side_id"),
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (_side_id, _label, _outcome)",
        f"CASE tier WHEN '{MAIN}' THEN tier_cluster WHEN '{SIDE}' THEN _label ELSE {OUTLIER} END AS cluster_id",
        f"CASE tier WHEN '{MAIN}' THEN 'main' WHEN '{SIDE}' THEN _outcome ELSE 'outlier' END AS outcome",
    )


def consolidate_side_clusters(
    placements: DataFrame, side: Summaries, gate: Gate = DEFAULT_GATE
) -> tuple[Summaries, DataFrame]:
    """Merge each connected component of side clusters into a single cluster.

    Returns the merged summaries, and (point_id, old_cluster_id, cluster_id, family_n) for the
    points in side clusters.
    """
    component_ids = connected_components(side, gate, spark=placements.sparkSession)
    merged = side.relabel(component_ids)
    sizes = merged.counts[np.searchsorted(merged.ids, component_ids)]
    mapping = pa.table(
        {"old_cluster_id": side.ids, "cluster_id": component_ids, "family_n": sizes}
    )
    relabelled = (
        placements.filter(F.col("tier") == SIDE)
        .selectExpr("point_id", "cluster_id AS old_cluster_id")
        .join(
            F.broadcast(placements.sparkSession.createDataFrame(mapping)),
            "old_cluster_id",
            "left",
        )
    )
    return merged, relabelled.select("point_id", *mapping.column_names)


def split_singletons(groups: Summaries) -> tuple[Summaries, pa.Array]:
    """Return the groups of two or more points renumbered from 0, and each group's new id (null for singletons)."""
    is_multi_point = groups.counts > 1
    return groups.take(is_multi_point).renumber(), pa.array(
        np.cumsum(is_multi_point) - 1, pa.int64(), mask=~is_multi_point
    )


def placements_from_side_ids(cluster_ids: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Return (tier, cluster_id) for each side cluster id, mapping null ids to the retained tier."""
    tiers = [
        RETAINED if cluster_id is None else SIDE
        for cluster_id in cluster_ids.to_pylist()
    ]
    return pa.table({"tier": pa.array(tiers, pa.string()), "cluster_id": cluster_ids})


class _MutableSummaries:
    """Cluster summaries that are updated in place and track which rows have changed since the last search."""

    def __init__(self, start: Summaries, extra_capacity: int, gate: Gate) -> None:
        self.size = len(start)
        self.totals, self._means, self._variances = (
            np.pad(values, ((0, extra_capacity), (0, 0)))
            for values in (
                start.totals,
                *compute_moments(start.totals, gate.variance_floor),
            )
        )
        self._floor = gate.variance_floor
        self._radius = gate.radius(start.dimension)
        self._changed = np.zeros(0, dtype=np.intp)

    def search(
        self, vectors: np.ndarray, spark: SparkSession | None
    ) -> list[np.ndarray]:
        """Find each vector's nearest cluster among those with two or more points.

        Returns its row index (-1 if there is none) and a lower bound on the distance to any other.
        """
        self._changed, rows = self._changed[:0], np.flatnonzero(self.totals[:, 0] > 1)
        means = self._means[rows]
        variances = self._variances[rows]
        if not len(rows):
            return [np.full(len(vectors), -1), np.full(len(vectors), np.inf)]

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, _, bounds = nearest_with_bound(
                    to_matrix(batch["mean"], means.shape[1]), means, variances
                )
                yield pa.record_batch(
                    [batch["number"], rows[indices], np.sqrt(bounds)],
                    ["number", "row", "others"],
                )

        queries = pa.table(
            {"number": np.arange(len(vectors)), "mean": to_vectors(vectors)}
        )
        if spark is None or len(vectors) * len(rows) < MIN_JOB_PAIRS:
            results = pa.Table.from_batches(find_nearest(queries.to_batches()))
        else:
            results = (
                spark.createDataFrame(queries)
                .mapInArrow(find_nearest, "number long, row long, others double")
                .toArrow()
            )
        return [column.to_numpy() for column in results.sort_by("number").columns[1:]]

    def accepting(
        self, vector: np.ndarray, nearest_row: int, runner_up_bound: float
    ) -> int | None:
        """Return the row now nearest to the vector within the threshold, or None, reusing the last search result."""
        rows = (
            self._changed if nearest_row < 0 else np.append(self._changed, nearest_row)
        )
        distances = np.sqrt(
            squared_distances(vector, self._means[rows], self._variances[rows])
        )
        min_distance = np.fmin.reduce(distances, initial=np.inf)
        if runner_up_bound <= min_distance and runner_up_bound < self._radius:
            rows = np.flatnonzero(self.totals[:, 0] > 1)
            (index,), (squared_distance,) = nearest(
                vector[None], self._means[rows], self._variances[rows]
            )
            return rows[index] if np.sqrt(squared_distance) < self._radius else None
        return (
            rows[distances == min_distance].min()
            if min_distance < self._radius
            else None
        )

    def add(self, row: int, totals: np.ndarray) -> int:
        """Add a group's totals to an existing row or the next free one. Returns the updated point count."""
        self.totals[row] += totals
        self._means[[row]], self._variances[[row]] = compute_moments(
            self.totals[[row]], self._floor
        )
        self.size = max(self.size, row + 1)
        if row not in self._changed:
            self._changed = np.append(self._changed, row)
        return int(self.totals[row, 0])
