"""Order-dependent routing of a chunk, with cluster summaries updated as points are assigned.

The point-by-point algorithm is sequential. To parallelise it, the ordered chunk is split into slices
that are processed concurrently, each from an estimate of the summaries at its start. Each iteration
computes per-slice deltas that refine the estimates for the next, until they converge. The first slice
is exact after one iteration, the second after at most two, and so on; in practice all converge within
a few iterations (the parallel-in-time scheme of Lions, Maday and Turinici, 2001).
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.bounded import create_local_df
from pointfold.functions.kernels import (
    match_by_tier,
    compute_moments,
    compute_cluster_stats,
    to_matrix,
)
from pointfold.models import DEFAULT_GATE, Gate, Summaries, Tiers
from pointfold.operators.ranking import number_rows
from pointfold.operators.scoring import placement_table
from pointfold.storage import cached, materialize

# Default slice size, in coordinate values.
SLICE_VALUES = 1 << 19
# Maximum number of points matched in one batch before the summaries are updated.
MAX_STRIDE = 8192

# One row per slice and summary cell: the estimated cumulative delta of earlier slices, this slice's delta, and
# the absolute change in that delta since the previous iteration.
_GAIN_SCHEMA = "slice long, cell long, before double, gain double, change double"

# Takes points and summary rows, adds accepted points to the rows in place, and returns each point's row index.
AbsorbFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def route_adaptively(
    points: DataFrame,
    tiers: Tiers,
    order: Sequence[Column | str],
    gate: Gate = DEFAULT_GATE,
    max_growth: float = 0.005,
    main_tolerance: float = 0.0001,
    side_tolerance: float = 0.003,
    slice_points: int | None = None,
) -> tuple[DataFrame, Tiers]:
    """Return (point_id, features, tier, cluster_id) for every point, and the per-cluster summary deltas.

    Slices are split at fixed ranks of `order`, so labels do not depend on Spark settings. Within a slice,
    the summaries are updated before any has grown by more than `max_growth` of its size. Iteration stops
    once each tier's deltas change by at most its tolerance, as a fraction of all accepted points. Setting
    all three to 0 is equivalent to updating after every point.
    """
    eligible = Tiers(gate.eligible(tiers.main), gate.eligible(tiers.side))
    stored = eligible.totals
    n_main = len(eligible.main)
    placement_lookup = placement_table(tiers, gate)
    radius = gate.radius(tiers.dimension)
    floor = gate.variance_floor
    absorb_fn = partial(
        _absorb_in_order,
        n_main=n_main,
        radius=radius,
        variance_floor=floor,
        max_growth=max_growth,
    )
    output_schema = pa.schema(
        [
            ("point_id", pa.int64()),
            ("features", pa.list_(pa.float64())),
            *placement_lookup.schema,
        ]
    )

    def compute_deltas(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        before, previous_delta = (
            _sum_by_cell(estimates, name, stored.size) for name in ("before", "gain")
        )
        delta = _advance(rows.sort_by("row_no"), stored, before, absorb_fn)[1]
        keys = {
            "slice": pa.repeat(rows["slice"][0], stored.size),
            "cell": np.arange(stored.size),
        }
        return pa.table(
            {
                **keys,
                "before": before,
                "gain": delta,
                "change": np.abs(delta - previous_delta),
            }
        )

    def assign_points(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        rows = rows.sort_by("row_no")
        matches = placement_lookup.take(
            _advance(
                rows, stored, _sum_by_cell(estimates, "before", stored.size), absorb_fn
            )[0]
            + 1
        )
        return pa.table(
            [rows["point_id"], rows["features"], *matches.columns], schema=output_schema
        )

    spark = points.sparkSession
    slice_size = slice_points or math.ceil(SLICE_VALUES / tiers.dimension)
    numbered = number_rows(
        points.select("point_id", "features", F.struct(*order).alias("rank")), ["rank"]
    )
    slices = numbered.selectExpr(
        f"(row_no - 1) DIV {slice_size} AS slice", "row_no", "point_id", "features"
    )
    last_slice = (numbered.count() - 1) // slice_size
    width = stored.shape[1]
    exceeds_tolerance = " OR ".join(
        f"sum(IF(slice < {last_slice} AND cell {op} {n_main * width}, change, 0)) > {tolerance} * sum(gain)"
        for op, tolerance in (("<", main_tolerance), (">=", side_tolerance))
    )
    preceding_window = (
        Window.partitionBy("cell")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = create_local_df(spark, [], _GAIN_SCHEMA)
    # Cache the points partitioned by slice, so each iteration shuffles only the per-slice summaries.
    with cached(
        slices.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "slice")
    ) as by_slice:
        for _ in range(last_slice + 1):
            estimates = deltas.withColumn(
                "before", F.zeroifnull(F.sum("gain").over(preceding_window))
            )
            updated = (
                by_slice.groupBy("slice")
                .cogroup(estimates.groupBy("slice"))
                .applyInArrow(compute_deltas, _GAIN_SCHEMA)
            )
            deltas = materialize(updated, "gains")
            if (
                not last_slice
                or not deltas.where(f"cell % {width} = 0")
                .selectExpr(exceeds_tolerance)
                .first()[0]
            ):
                break

    totals = deltas.groupBy("cell").agg(F.sum("gain").alias("gain")).toArrow()
    main_delta, side_delta = np.split(
        _sum_by_cell(totals, "gain", stored.size).reshape(stored.shape), [n_main]
    )
    tier_deltas = Tiers(
        Summaries(eligible.main.ids, main_delta),
        Summaries(eligible.side.ids, side_delta),
    )
    cogrouped = slices.groupBy("slice").cogroup(deltas.groupBy("slice"))
    return (
        cogrouped.applyInArrow(assign_points, from_arrow_schema(output_schema)),
        tier_deltas,
    )


def _sum_by_cell(table: pa.Table, column: str, size: int) -> np.ndarray:
    return np.bincount(table["cell"].to_numpy(), table[column].to_numpy(), size).astype(
        float
    )


def _advance(
    rows: pa.Table, stored: np.ndarray, before: np.ndarray, absorb_fn: AbsorbFn
) -> tuple[np.ndarray, np.ndarray]:
    """Process one slice. Return each point's summary row index and the flattened summary deltas."""
    points = to_matrix(rows["features"], stored.shape[1] // 2)
    assignments = absorb_fn(points, stored + before.reshape(stored.shape))
    return (
        assignments,
        compute_cluster_stats(assignments + 1, points, len(stored) + 1)[1:].ravel(),
    )


def _absorb_in_order(
    points: np.ndarray,
    totals: np.ndarray,
    n_main: int,
    radius: float,
    variance_floor: float,
    max_growth: float,
) -> np.ndarray:
    """Return each point's row index in `totals`, or -1 if unmatched. Add accepted points to `totals` in place."""
    assignments = np.empty(len(points), dtype=np.int64)
    start = 0
    stride = 64
    while start < len(points):
        batch = points[start : start + stride]
        matches = match_by_tier(
            batch, *compute_moments(totals, variance_floor), radius, n_main
        )
        limits = np.maximum(1, max_growth * totals[:, 0]).astype(int)
        match_counts = np.bincount(matches + 1, minlength=len(totals) + 1)[1:]
        # Matches are valid up to and including the first point that brings a cluster to its growth limit.
        at_limit = np.flatnonzero(match_counts >= limits)
        n_valid = min(
            (np.flatnonzero(matches == row)[limits[row] - 1] + 1 for row in at_limit),
            default=len(matches),
        )
        accepted = np.flatnonzero(matches[:n_valid] >= 0)
        totals += compute_cluster_stats(matches[accepted], batch[accepted], len(totals))
        assignments[start : start + n_valid] = matches[:n_valid]
        start = start + n_valid
        stride = min(2 * n_valid + 16, MAX_STRIDE)
    return assignments
