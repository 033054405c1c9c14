"""Exact farthest-first traversal (Gonzalez, 1985) that selects multiple seeds per pass.

Each pass shortlists the points farthest from the current seeds. Adding seeds can only reduce
distances, so no point outside the shortlist can outrank its last entry. Seeds are selected from
the shortlist while they rank at least that high, and only then is another pass needed.

On large datasets the shortlist is concentrated in one region and yields few seeds. The same bound
is then applied at a second level: the farthest few percent of points (the fringe) are cached
separately, and passes scan only that subset while the next seed is farther than every excluded point.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from pointfold.bounded import check_model_size, create_local_df
from pointfold.functions.kernels import farthest_first, nearest
from pointfold.models import Centroids
from pointfold.operators.blocks import Block, PointBlocks, packed
from pointfold.operators.shortlist import (
    Scorer,
    TopCandidates,
    rank_order,
    collect_top_candidates,
)

SHORTLIST_POINTS = 1024
# Budget of coordinate values across all shortlists in a pass; more traversals mean shorter lists.
SHORTLIST_VALUES = 1 << 21
# Fraction of the points cached as the fringe.
FRINGE_SHARE = 0.02


@dataclass(eq=False)
class Traversal:
    """The seeds selected so far in one group, each with its squared distance to the nearest earlier seed.

    `reach` is an upper bound on any point's squared distance to its nearest seed.
    """

    group: int
    k: int
    ids: list[int]
    vectors: list[np.ndarray]
    distances: list[float]
    reach: float = np.inf

    @classmethod
    def from_point(
        cls, k: int, point_id: int, features: Sequence[float], group: int = 0
    ) -> Self:
        check_cluster_count(k, len(features))
        return cls(group, k, [point_id], [np.array(features, dtype=float)], [np.nan])

    @classmethod
    def from_lowest_id(cls, k: int, blocks: PointBlocks, group: int = 0) -> Self:
        return cls.from_point(
            k,
            blocks.groups[group].lowest_id,
            blocks.groups[group].lowest_features,
            group,
        )

    @property
    def missing(self) -> int:
        """The maximum number of seeds left to select."""
        return self.k - len(self.ids) if self.reach > 0 else 0

    @property
    def finished(self) -> bool:
        return not self.missing

    def start(self, k: int | None = None) -> tuple[int, Centroids]:
        """Return the group and its first `k` seeds, which match the result of a shorter traversal."""
        return self.group, Centroids.numbered(np.array(self.vectors[:k]))

    def scorer(self) -> tuple[int, Scorer]:
        """Return the group and a function that computes each point's squared distance to its nearest seed."""
        seeds = np.array(self.vectors)
        return self.group, lambda _, points: nearest(points, seeds)[1]

    def extend(self, candidates: TopCandidates, threshold: float) -> None:
        """Add seeds from `candidates` while the selection is guaranteed to be exact.

        The candidates only account for points whose squared distance exceeds `threshold`.
        """
        distances, ids, points = candidates.certain()
        cutoff_key = (-distances[-1], ids[-1])
        id_order = rank_order(np.zeros(len(ids)), ids, points)
        ids = ids[id_order]
        points = np.asfortranarray(points[id_order])
        for index, distance in farthest_first(points, distances[id_order]):
            if (-distance, ids[index]) > cutoff_key:
                return
            self.reach = max(distance, threshold)
            if self.finished or distance <= threshold:
                return
            self.ids.append(int(ids[index]))
            self.vectors.append(points[index].copy())
            self.distances.append(distance)


def check_cluster_count(k: int, dimension: int) -> None:
    """Fail fast if `k` is less than 1 or the model would exceed the size limit."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    check_model_size(k * (2 * dimension + 1), f"{k} clusters")


def traverse(blocks: PointBlocks, traversals: Sequence[Traversal]) -> None:
    """Run all traversals to completion using shared passes. Ties go to the lowest id.

    A traversal ends early once every point coincides with a seed.
    """
    while unfinished := [
        traversal for traversal in traversals if not traversal.finished
    ]:
        missing_counts = [traversal.missing for traversal in unfinished]
        if blocks.is_large and max(missing_counts) > 2:
            _traverse_farthest_points(blocks, unfinished)
        # The fringe can be empty (e.g. when the farthest points are all tied), but a full pass always makes progress.
        if [traversal.missing for traversal in unfinished] == missing_counts:
            _extend_traversals(blocks, dict.fromkeys(unfinished, -np.inf))


def farthest_first_seeds(points: DataFrame, k: int, dimension: int) -> DataFrame:
    """Select up to `k` seeds, starting from the point with the lowest id.

    Returns (seed_no, point_id, distance), where `distance` is to the nearest earlier seed.
    """
    with packed(points, dimension) as blocks:
        traversals = [
            Traversal.from_lowest_id(k, blocks, group) for group in blocks.groups
        ]
        traverse(blocks, traversals)
    rows = [
        (seed_no, point_id, np.sqrt(distance) if seed_no else None)
        for traversal in traversals
        for seed_no, (point_id, distance) in enumerate(
            zip(traversal.ids, traversal.distances)
        )
    ]
    return create_local_df(
        points.sparkSession, rows, "seed_no int, point_id long, distance double"
    )


def _extend_traversals(blocks: PointBlocks, thresholds: dict[Traversal, float]) -> None:
    """Extend each traversal with seeds whose squared distance exceeds its threshold."""
    limit = max(
        1,
        min(SHORTLIST_POINTS, SHORTLIST_VALUES // (len(thresholds) * blocks.dimension)),
    )
    shortlists = collect_top_candidates(
        blocks, [traversal.scorer() for traversal in thresholds], limit
    )
    for (traversal, threshold), candidates in zip(thresholds.items(), shortlists):
        traversal.extend(candidates, threshold)


def _traverse_farthest_points(blocks: PointBlocks, traversals: list[Traversal]) -> None:
    """Extend the traversals using only the fringe, until an excluded point could be the next seed."""
    thresholds, filters_by_group = {}, defaultdict(list)
    for traversal in traversals:
        seeds = np.array(traversal.vectors)
        sample_distances = nearest(blocks.samples[traversal.group], seeds)[1]
        thresholds[traversal] = np.quantile(
            sample_distances, 1 - FRINGE_SHARE, method="lower"
        )
        filters_by_group[traversal.group].append((seeds, thresholds[traversal]))

    def exceeds_threshold(block: Block) -> np.ndarray:
        group, _, points = block
        return np.any(
            [
                nearest(points, seeds)[1] > threshold
                for seeds, threshold in filters_by_group[group]
            ],
            axis=0,
        )

    with blocks.subset(exceeds_threshold) as fringe:
        while thresholds := {
            traversal: threshold
            for traversal, threshold in thresholds.items()
            if traversal.group in fringe.groups
            and not traversal.finished
            and traversal.reach > threshold
        }:
            _extend_traversals(fringe, thresholds)
