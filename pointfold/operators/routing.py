"""Assign a chunk's points to clusters and compute cluster statistics in a single pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.functions.kernels import (
    match_by_tier,
    compute_cluster_stats,
    to_matrix,
    to_vectors,
)
from pointfold.models import DEFAULT_GATE, Gate, Summaries, Tiers
from pointfold.operators.scoring import placement_table

# Row kinds: an assigned point, a retained point with its vector, and a task's partial totals for one destination.
SETTLED = "settled"
PENDING = "pending"
TOTALS = "totals"

_ROUTED_SCHEMA = pa.schema(
    {
        "point_id": pa.int64(),
        "tier": pa.string(),
        "cluster_id": pa.int64(),
        "features": pa.list_(pa.float64()),
        "kind": pa.string(),
    }
)


def route_with_partial_totals(
    points: DataFrame, tiers: Tiers, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Route points as in `scoring.route`, returning (point_id, tier, cluster_id, features, kind).

    The output is meant to be written partitioned by `kind`. Each task emits its `TOTALS` rows last.
    They are committed with its assignments, so a retried task is never counted twice.
    `merge_partial_totals` aggregates them into summaries.
    """
    destinations = placement_table(tiers, gate).combine_chunks()
    dimension = tiers.dimension
    _, means, variances = gate.targets(tiers)
    radius = gate.radius(dimension)
    n_main = len(gate.eligible(tiers.main))

    def build_batches(
        ids: pa.Array, indices: np.ndarray, vectors: pa.Array, kinds: pa.Array
    ) -> list[pa.RecordBatch]:
        return pa.table(
            [ids, *destinations.take(indices).columns, vectors, kinds],
            schema=_ROUTED_SCHEMA,
        ).to_batches()

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(destinations), 2 * dimension + 1))
        for batch in batches:
            vectors = to_matrix(batch["features"], dimension)
            indices = match_by_tier(vectors, means, variances, radius, n_main) + 1
            totals += compute_cluster_stats(indices, vectors, len(destinations))
            retained = to_vectors(vectors).take(
                pa.array(np.arange(len(indices)), mask=indices > 0)
            )
            yield from build_batches(
                batch["point_id"],
                indices,
                retained,
                pa.array([PENDING, SETTLED]).take(np.sign(indices)),
            )
        nonempty = np.flatnonzero(totals[:, 0])
        yield from build_batches(
            pa.array(nonempty),
            nonempty,
            to_vectors(totals[nonempty]),
            pa.repeat(TOTALS, len(nonempty)),
        )

    return points.select("point_id", "features").mapInArrow(
        route_partition, from_arrow_schema(_ROUTED_SCHEMA)
    )


def merge_partial_totals(
    totals: DataFrame, tiers: Tiers, gate: Gate = DEFAULT_GATE
) -> tuple[Tiers, int]:
    """Sum the partial totals and return the per-cluster deltas and the number of retained points.

    `TOTALS` rows store their index into the placement table in `point_id`.
    """
    element_sums = (
        totals.select("point_id", F.posexplode("features"))
        .groupBy("point_id", "pos")
        .sum("col")
    )
    destination_indices, positions, sums = (
        column.to_numpy() for column in element_sums.toArrow().columns
    )
    main = gate.eligible(tiers.main)
    side = gate.eligible(tiers.side)
    deltas = np.zeros((1 + len(main) + len(side), 2 * tiers.dimension + 1))
    deltas[destination_indices, positions] = sums
    retained, main_deltas, side_deltas = np.split(deltas, [1, 1 + len(main)])
    return Tiers(
        Summaries(main.ids, main_deltas), Summaries(side.ids, side_deltas)
    ), int(retained[0, 0])
