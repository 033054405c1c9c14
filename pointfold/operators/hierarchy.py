"""Hierarchical merging of a run's clusters with Ward linkage, and point labelling at dendrogram cuts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import squared_distances
from pointfold.models import OUTLIER, RETAINED, Tiers


class ClusterMerge(NamedTuple):
    """A merge of two groups, each identified by its first summary's index, with the merge cost and combined size."""

    first: int
    second: int
    cost: float
    n: int


def ward_linkage(tiers: Tiers) -> list[ClusterMerge]:
    """Return all merges in order. Main clusters are indexed before side clusters, and ties go to the lowest indices.

    Each group caches its nearest higher-indexed neighbour, so only a few need recomputing after a merge.
    """
    totals = tiers.totals[:, : 1 + tiers.dimension].copy()
    counts = totals[:, 0]
    means = np.asfortranarray(totals[:, 1:] / totals[:, :1])
    size = len(totals)
    is_active = np.ones(size, dtype=bool)
    neighbours = np.zeros(size, dtype=int)
    min_costs = np.full(size, np.inf)

    def compute_merge_costs(group: int) -> np.ndarray:
        costs = (
            counts[group]
            * counts
            / (counts[group] + counts)
            * squared_distances(means, means[group])
        )
        return np.where(is_active, costs, np.inf)

    merges, stale = [], range(size - 1)
    while len(merges) < size - 1:
        for group in stale:
            candidate_costs = compute_merge_costs(group)[group + 1 :]
            neighbours[group], min_costs[group] = (
                group + 1 + candidate_costs.argmin(),
                candidate_costs.min(),
            )
        first = int(min_costs.argmin())
        second = int(neighbours[first])
        totals[first] += totals[second]
        merges.append(
            ClusterMerge(first, second, float(min_costs[first]), int(counts[first]))
        )
        means[first], is_active[second], min_costs[second] = (
            totals[first, 1:] / counts[first],
            False,
            np.inf,
        )
        is_affected = np.isin(neighbours, (first, second)) | (
            np.arange(size) < first
        ) & (compute_merge_costs(first) <= min_costs)
        stale = np.flatnonzero((is_active & is_affected)[:-1])
    return merges


def cut_tree(merges: Sequence[ClusterMerge], n_leaves: int, k: int) -> np.ndarray:
    """Cut the dendrogram into at most `k` groups and return each leaf's group, numbered by first appearance."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    groups = np.arange(n_leaves)
    for merge in reversed(merges[: max(n_leaves - k, 0)]):
        groups[merge.second] = groups[merge.first]
    return np.unique(groups, return_inverse=True)[1]


def label_at_cuts(
    placements: DataFrame,
    tiers: Tiers,
    merges: Sequence[ClusterMerge],
    ks: Sequence[int],
) -> DataFrame:
    """Return `point_id` and one `label_<k>` column per cut: -1 for retained points, null if no summary matches."""
    cuts = {f"label_{k}": cut_tree(merges, len(tiers.totals), k) for k in ks}
    clusters = tiers.to_table()
    labels = pa.table(
        {"tier": clusters["tier"], "cluster_id": clusters["cluster_id"], **cuts}
    ).combine_chunks()
    label_lookup = F.broadcast(placements.sparkSession.createDataFrame(labels))
    joined = placements.join(label_lookup, ["tier", "cluster_id"], "left")
    return joined.selectExpr(
        "point_id",
        *(f"IF(tier = '{RETAINED}', {OUTLIER}, {name}) AS {name}" for name in cuts),
    )
