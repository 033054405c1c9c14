"""K-means with farthest-first seeding over a point table.

Ties are broken by lowest point id during seeding and by earliest seed afterwards. Empty clusters
are dropped, so a fit can end with fewer than `k`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row

from pointfold.functions.draws import DEFAULT_SEED
from pointfold.operators.blocks import PointBlocks, packed
from pointfold.operators.iteration import refine
from pointfold.operators.lloyd import UNTIL_STABLE, Fit, StopRule
from pointfold.operators.points import random_points
from pointfold.operators.seeding import Traversal, check_cluster_count, traverse


def fit_kmeans(
    points: DataFrame,
    k: int,
    dimension: int,
    rule: StopRule = UNTIL_STABLE,
    first: Row | None = None,
) -> Fit:
    """Fit up to `k` clusters. Seeding starts from `first`, which defaults to the point with the lowest id.

    Label points with `nearest_centroid(points, fit.model)`.
    """
    check_cluster_count(k, dimension)
    with packed(points, dimension) as blocks:
        if not blocks.groups:
            return Fit.empty(dimension)
        if first is None:
            return fit_groups(blocks, lambda _: k, rule)[0]
        return _seed_and_refine(
            blocks, [Traversal.from_point(k, first.point_id, first.features)], rule
        )[0]


def fit_groups(
    blocks: PointBlocks, k_for_group: Callable[[int], int], rule: StopRule
) -> dict[int, Fit]:
    """Fit each group independently, seeding from its lowest point id. The fits share passes over the data."""
    traversals = [
        Traversal.from_lowest_id(k_for_group(group), blocks, group)
        for group in blocks.groups
    ]
    return {fit.group: fit for fit in _seed_and_refine(blocks, traversals, rule)}


def fit_each_k(
    points: DataFrame,
    k_values: Sequence[int],
    dimension: int,
    rule: StopRule = UNTIL_STABLE,
) -> dict[int, Fit]:
    """Fit one model per value of k. The fits share one seeding traversal and all passes over the data."""
    check_cluster_count(min(k_values), dimension)
    with packed(points, dimension) as blocks:
        if not blocks.groups:
            return dict.fromkeys(k_values, Fit.empty(dimension))
        traversal = Traversal.from_lowest_id(max(k_values), blocks)
        traverse(blocks, [traversal])
        return dict(
            zip(k_values, refine(blocks, [traversal.start(k) for k in k_values], rule))
        )


def fit_restarts(
    points: DataFrame,
    k: int,
    dimension: int,
    restarts: int,
    seed: int = DEFAULT_SEED,
    rule: StopRule = UNTIL_STABLE,
) -> dict[int, Fit]:
    """Run random restarts in shared passes. Returns the fits keyed by starting point id, in ascending order."""
    check_cluster_count(k * restarts, dimension)
    start_points = sorted(
        random_points(points.select("point_id", "features"), restarts, seed).collect()
    )
    traversals = [
        Traversal.from_point(k, point.point_id, point.features)
        for point in start_points
    ]
    with packed(points, dimension) as blocks:
        fits = _seed_and_refine(blocks, traversals, rule)
    return {point.point_id: fit for point, fit in zip(start_points, fits)}


def _seed_and_refine(
    blocks: PointBlocks, traversals: list[Traversal], rule: StopRule
) -> list[Fit]:
    traverse(blocks, traversals)
    return refine(blocks, [traversal.start() for traversal in traversals], rule)
