"""Applying point updates to a clustering without double counting."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded
from pointfold.models import DEFAULT_GATE, OUTLIER, Gate, Summaries
from pointfold.operators.scoring import match_summary
from pointfold.operators.statistics import summarize
from pointfold.storage import materialize


def correct_clusters(
    members: DataFrame, updates: DataFrame, dimension: int, gate: Gate = DEFAULT_GATE
) -> tuple[DataFrame, DataFrame]:
    """Remove each updated point from its cluster and reassign it using its new vector.

    `updates` must have one row per id, and is matched against the pre-update clusters. Returns
    (cluster_id, n, sums, sumsqs, n_removed, n_added) for each of those clusters, and (point_id, cluster_id)
    for the updated ids, with -1 if unmatched. Unchanged and removed members are aggregated separately,
    which avoids the floating-point error of subtracting an extreme vector.
    """
    flagged = members.join(
        updates.selectExpr("point_id", "true AS leaves"), "point_id", "left"
    )
    partial_summaries = summarize(flagged, dimension, ["cluster_id", "leaves"])
    rows = collect_bounded(
        partial_summaries, 2 * dimension + 1, "the cluster summaries"
    )
    unchanged = Summaries.from_rows([row for row in rows if not row.leaves], dimension)
    removed = Summaries.from_rows([row for row in rows if row.leaves], dimension)
    original = unchanged + removed
    matched = materialize(
        match_summary(updates, original, gate).select(
            "point_id", "features", "cluster_id"
        ),
        "matches",
    )
    added = Summaries.from_frame(
        summarize(matched.filter(F.col("cluster_id") != OUTLIER), dimension), dimension
    )
    zeros = Summaries(original.ids, np.zeros_like(original.totals))
    table = (zeros + unchanged + added).to_table()
    for name, delta in (("n_removed", removed), ("n_added", added)):
        table = table.append_column(name, [(zeros + delta).counts])
    return members.sparkSession.createDataFrame(table), matched.drop("features")
