"""Lloyd's algorithm for any number of fits at once, with one pass over the points per iteration.

Each iteration updates the centroids to their cluster means, drops empty clusters, and reassigns
the points. The assignment pass also aggregates the means for the next iteration.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np

from pointfold.functions.borders import ROUNDING_SAFETY_FACTOR
from pointfold.functions.kernels import (
    nearest,
    nearest_with_bound,
    squared_distances,
    compute_cluster_stats,
)
from pointfold.models import Centroids, Summaries
from pointfold.operators.blocks import Block, PointBlocks


@dataclass(frozen=True)
class Iteration:
    """Metrics from one iteration's assignment step. The first iteration counts every point as moved."""

    iteration: int
    n_clusters: int
    n_moved: int
    cost: float


@dataclass(frozen=True, eq=False)
class Fit:
    """K-means state for one group of points: the centroids and their per-cluster statistics.

    `members` summarises each cluster's points, `costs` holds their sum of squared distances, and
    `departures` counts the points that left each cluster in the last iteration. Clusters may be empty.
    """

    group: int
    centroids: Centroids
    members: Summaries
    costs: np.ndarray
    departures: np.ndarray
    trace: tuple[Iteration, ...] = ()

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def iterations(self) -> int:
        return len(self.trace)

    @property
    def model(self) -> Centroids:
        """The centroids of the non-empty clusters, renumbered from 0 in order."""
        return Centroids.numbered(self.centroids.centres[self.members.counts > 0])

    @property
    def summaries(self) -> Summaries:
        """The summaries of the clusters in `model`."""
        return self.members.take(self.members.counts > 0).renumber()

    @property
    def next_centroids(self) -> Centroids:
        """The centroids for the next iteration: the means of the non-empty clusters."""
        nonempty = self.members.take(self.members.counts > 0)
        return Centroids(nonempty.ids, nonempty.means)

    @classmethod
    def empty(cls, dimension: int) -> Self:
        """Return the fit for an empty input."""
        empty_array = np.zeros(0, dtype=np.int64)
        return cls(
            0,
            Centroids.numbered(np.zeros((0, dimension))),
            Summaries.empty(dimension),
            empty_array,
            empty_array,
        )

    def to_record(self) -> dict:
        """Serialize the state needed to resume the fit as plain Python values."""
        return {
            "iteration": self.iterations,
            "centres": self.centroids.centres.tolist(),
            "members": self.members.to_rows(),
            "costs": self.costs.tolist(),
            "departures": self.departures.tolist(),
            "trace": [asdict(entry) for entry in self.trace],
        }

    @classmethod
    def from_record(cls, record: dict) -> Self:
        centres = np.array(record["centres"])
        members = Summaries.from_rows(record["members"], centres.shape[1])
        trace = tuple(Iteration(**entry) for entry in record["trace"])
        costs = np.array(record["costs"])
        departures = np.array(record["departures"])
        return cls(
            0, Centroids(members.ids, centres), members, costs, departures, trace
        )


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria: a fit stops after `max_iterations` or on convergence.

    A fit has converged when an iteration reassigns at most `moved_count` points or at most
    `moved_fraction` of them, or when the relative decrease in cost is below `cost_tolerance`.
    At least one iteration always runs.
    """

    max_iterations: int = 20
    moved_count: int = 0
    moved_fraction: float = 0.0
    cost_tolerance: float | None = None

    def is_met(self, fit: Fit) -> bool:
        if not fit.trace:
            return False
        n_moved = fit.trace[-1].n_moved
        if fit.iterations >= self.max_iterations or n_moved <= self.moved_count:
            return True
        if self.cost_tolerance is not None and fit.iterations > 1:
            if fit.cost >= (1 - self.cost_tolerance) * fit.trace[-2].cost:
                return True
        return n_moved / fit.members.n_points <= self.moved_fraction


UNTIL_STABLE = StopRule(max_iterations=20)
EARLY_STOP = StopRule(max_iterations=10, moved_count=100, moved_fraction=0.02)


def assign(
    blocks: PointBlocks, initial_centroids: Sequence[tuple[int, Centroids]]
) -> list[Fit]:
    """Initialize one fit per (group, centroids) pair by assigning the group's points to the centroids."""
    return _compute_assignment_stats(
        blocks, [(group, model, model.centres) for group, model in initial_centroids]
    )


def step(
    blocks: PointBlocks, fits: Sequence[Fit], interiors: Sequence[Fit] = ()
) -> list[Fit]:
    """Run one iteration of every fit.

    If `blocks` excludes points that cannot change cluster, `interiors` supplies each fit's
    aggregates for those points.
    """
    updates = [(fit.group, fit.next_centroids, fit.model.centres) for fit in fits]
    updated_fits = _compute_assignment_stats(blocks, updates)
    if interiors:
        updated_fits = [
            _merge_fits(fit, interior) for fit, interior in zip(updated_fits, interiors)
        ]
    return [_extend_trace(before, after) for before, after in zip(fits, updated_fits)]


def _merge_fits(fit: Fit, interior: Fit) -> Fit:
    """Merge in statistics computed against earlier centroids, deriving the updated cost from their aggregates."""
    mask = np.isin(interior.centroids.ids, fit.centroids.ids)
    members = interior.members.take(mask)
    old_centres = interior.centroids.centres[mask]
    counts = members.counts[:, None]
    shift = old_centres - fit.centroids.centres
    delta = (shift * (2 * (members.sums - counts * old_centres) + counts * shift)).sum(
        axis=1
    )
    return replace(
        fit,
        members=fit.members + members,
        costs=fit.costs + np.maximum(interior.costs[mask] + delta, 0),
    )


def _extend_trace(before: Fit, after: Fit) -> Fit:
    n_moved = int(after.departures.sum()) if before.trace else after.members.n_points
    entry = Iteration(
        before.iterations + 1,
        int(np.count_nonzero(after.members.counts)),
        n_moved,
        after.cost,
    )
    return replace(after, trace=(*before.trace, entry))


def _compute_assignment_stats(
    blocks: PointBlocks, updates: list[tuple[int, Centroids, np.ndarray]]
) -> list[Fit]:
    """Assign points and aggregate cluster statistics for each (group, centroids, previous centroids).

    Labels are never stored: previous assignments are recomputed from the previous centroids.
    """
    if not updates:
        return []
    updates_by_group = defaultdict(list)
    for i, (group, centroids, old_centres) in enumerate(updates):
        shifts = np.sqrt(squared_distances(centroids.centres, old_centres))
        updates_by_group[group].append((i, centroids.centres, old_centres, shifts))

    def compute_partition_stats(
        partition_blocks: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for group, _, points in partition_blocks:
            for i, *update in updates_by_group[group]:
                yield i, _compute_block_stats(points, *update)

    totals = blocks.total(
        compute_partition_stats,
        [(len(model), 3 + 2 * blocks.dimension) for _, model, _ in updates],
    )
    fits = []
    for (group, centroids, _), total in zip(updates, totals):
        members = Summaries(centroids.ids, total[:, 2:])
        fits.append(
            Fit(
                group,
                centroids,
                members,
                costs=total[:, 1],
                departures=total[:, 0].astype(np.int64),
            )
        )
    return fits


def _compute_block_stats(
    points: np.ndarray, centres: np.ndarray, old_centres: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: the number of points that left it, its cost, and its summary statistics."""
    labels, distances, runner_up_bounds = nearest_with_bound(points, centres)
    departures = np.zeros(len(centres))
    if shifts.any():
        # A point can only have changed cluster if its margin to the next-nearest centroid is within the shifts.
        thresholds = ROUNDING_SAFETY_FACTOR * (
            np.sqrt(distances) + shifts[labels] + shifts.max()
        )
        candidate_idx = np.flatnonzero(~(np.sqrt(runner_up_bounds) > thresholds))
        old_labels = nearest(points[candidate_idx], old_centres)[0]
        departures = np.bincount(
            old_labels[old_labels != labels[candidate_idx]], minlength=len(centres)
        )
    costs = np.bincount(labels, distances, len(centres))
    return np.column_stack(
        [departures, costs, compute_cluster_stats(labels, points, len(centres))]
    )
