"""Run k-means fits to completion while scanning as few points as possible.

Once the centroids stabilize, most points are too far from a cluster boundary to be reassigned.
On large inputs these interior points are replaced by their aggregates, and each pass scans only
the boundary points as long as every centroid stays within its drift bound. The result is the same
as with full scans (cf. Jin, Goswami and Agrawal, 2006).
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

import numpy as np

from pointfold.functions.borders import choose_drift_bounds, may_change_cluster
from pointfold.functions.kernels import squared_distances
from pointfold.models import Centroids, Summaries
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.lloyd import Fit, StopRule, assign, step

# Target fraction of points in the boundary set.
BORDER_SHARE = 0.05
# Fits share one boundary set, which rarely stays valid for all of them above this limit.
MAX_BORDER_FITS = 16


def refine(
    blocks: PointBlocks,
    initial_centroids: Sequence[tuple[int, Centroids]],
    rule: StopRule,
) -> list[Fit]:
    """Run one fit per (group, initial centroids) pair until it meets the stop rule."""
    fits = assign(blocks, initial_centroids)
    for updated_fits in iterate(blocks, fits, rule):
        fits = updated_fits
    return fits


def iterate(
    blocks: PointBlocks, fits: Sequence[Fit], rule: StopRule
) -> Iterator[list[Fit]]:
    """Yield the state of all fits after each iteration, until they all meet the stop rule."""
    state = dict(enumerate(fits))

    def get_active_fits() -> dict[int, Fit]:
        return {i: fit for i, fit in state.items() if not rule.is_met(fit)}

    while active := get_active_fits():
        drift_bounds = _shift_margins_if_stable(blocks, active)
        if drift_bounds is None:
            state.update(zip(active, step(blocks, list(active.values()))))
            yield list(state.values())
            continue
        with _boundary_points(blocks, active, drift_bounds) as boundary_blocks:
            boundary_fits = assign(
                boundary_blocks, [(fit.group, fit.centroids) for fit in active.values()]
            )
            interiors = {
                i: _subtract_fit(active[i], boundary_fit)
                for i, boundary_fit in zip(active, boundary_fits)
            }
            while active and all(
                _is_within_margins(active[i], interiors[i].centroids, drift_bounds[i])
                for i in active
            ):
                updated_fits = step(
                    boundary_blocks,
                    list(active.values()),
                    [interiors[i] for i in active],
                )
                state.update(zip(active, updated_fits))
                yield list(state.values())
                active = get_active_fits()


def _shift_margins_if_stable(
    blocks: PointBlocks, fits: dict[int, Fit]
) -> dict[int, np.ndarray] | None:
    """Return each fit's drift bounds, or None if a boundary set is not worth building.

    The next update must use at most half of each bound, so that the set is likely to stay valid.
    """
    if not blocks.is_large or len(fits) > MAX_BORDER_FITS:
        return None
    drift_bounds = {}
    for i, fit in fits.items():
        sample = blocks.samples[fit.group]
        drift_bounds[i] = choose_drift_bounds(
            sample, fit.centroids.centres, fit.members.counts, BORDER_SHARE
        )
        if not _is_within_margins(fit, fit.centroids, drift_bounds[i] / 2):
            return None
    return drift_bounds


def _is_within_margins(
    fit: Fit, reference: Centroids, drift_bounds: np.ndarray
) -> bool:
    """Check whether the fit's next centroids are all within their drift bounds of the reference centroids."""
    updated = fit.next_centroids
    mask = np.isin(reference.ids, updated.ids)
    return bool(
        (
            np.sqrt(squared_distances(updated.centres, reference.centres[mask]))
            <= drift_bounds[mask]
        ).all()
    )


def _boundary_points(
    blocks: PointBlocks, fits: dict[int, Fit], drift_bounds: dict[int, np.ndarray]
) -> AbstractContextManager[PointBlocks]:
    checks = [
        (fit.group, fit.centroids.centres, drift_bounds[i]) for i, fit in fits.items()
    ]

    def is_near_boundary(block: Block) -> np.ndarray:
        group, _, points = block
        return np.any(
            [
                may_change_cluster(points, *args)
                for fit_group, *args in checks
                if fit_group == group
            ],
            axis=0,
        )

    return blocks.subset(is_near_boundary)


def _subtract_fit(full_fit: Fit, part: Fit) -> Fit:
    """Subtract a subset's statistics from a fit with the same centroids.

    Clusters that become empty are zeroed so that no floating-point error remains.
    """
    is_nonempty = full_fit.members.counts > part.members.counts
    totals = np.where(
        is_nonempty[:, None], full_fit.members.totals - part.members.totals, 0
    )
    costs = np.where(is_nonempty, full_fit.costs - part.costs, 0)
    return replace(
        full_fit, members=Summaries(full_fit.members.ids, totals), costs=costs
    )
