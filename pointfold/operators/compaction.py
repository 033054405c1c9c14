"""Compaction to keep the number of clusters bounded as new chunks arrive."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.models import MAIN, OUTLIER, SIDE, Gate, Summaries, Tiers
from pointfold.operators.families import connected_components
from pointfold.operators.joins import skew_aware_join
from pointfold.storage import materialize

# Maps a side cluster to the cluster it was merged into or promoted to.
MOVE_SCHEMA = "old_id long, tier string, cluster_id long"
Move = tuple[int, str, int]


@dataclass(frozen=True)
class Compaction:
    """Limits on the state carried between chunks.

    A side cluster is promoted once it holds `promote_fraction` of all clustered points, provided
    there are fewer than `max_main_clusters`. A point still retained `patience` chunks after its
    arrival is matched against all clusters one last time, and remains an outlier if none accepts it.
    """

    max_main_clusters: int
    max_side_clusters: int
    promote_fraction: float = 0.02
    patience: int = 2

    def __post_init__(self) -> None:
        if self.max_side_clusters < 1 or self.patience < 0:
            raise ValueError(
                "max_side_clusters must be at least 1 and patience at least 0"
            )

    @classmethod
    def for_clusters(cls, k: int, **overrides: float) -> Self:
        """Create limits of 4 * k main clusters and 5 * k side clusters (one regrouping's output), unless overridden."""
        return cls(
            **{"max_main_clusters": 4 * k, "max_side_clusters": 5 * k, **overrides}
        )


def compact(
    tiers: Tiers, limits: Compaction, gate: Gate
) -> tuple[Tiers, list[Move], Summaries]:
    """Reduce the number of side clusters to the limit, merging only where the gate allows.

    Side clusters accepted by a main cluster are merged into it. Of the rest, overlapping ones are merged
    and large ones are promoted. If too many remain, the smallest are archived: they keep their points and
    their own label, but accept no new points. Returns the new tiers, the moves and the archived summaries.
    """
    main, side, moves = tiers.main, tiers.side, []

    def move_clusters(mask: np.ndarray, tier: str, target_ids: np.ndarray) -> None:
        nonlocal main, side
        moved, side = side.take(mask), side.take(~mask)
        if tier == MAIN:
            main += moved.relabel(target_ids)
        else:
            side += moved.relabel(target_ids)
        moves.extend(
            (old_id, tier, new_id)
            for old_id, new_id in zip(moved.ids.tolist(), target_ids.tolist())
        )

    matched_ids = gate.match(side.means, main)
    move_clusters(matched_ids != OUTLIER, MAIN, matched_ids[matched_ids != OUTLIER])

    component_ids = connected_components(side, gate, mutual=True)
    move_clusters(
        component_ids != side.ids, SIDE, component_ids[component_ids != side.ids]
    )

    is_large = side.counts >= limits.promote_fraction * tiers.n_points
    is_promoted = is_large & (
        _rank_by_size(side) < limits.max_main_clusters - len(main)
    )
    move_clusters(is_promoted, MAIN, main.next_id + np.arange(is_promoted.sum()))

    is_active = _rank_by_size(side) < limits.max_side_clusters
    return Tiers(main, side.take(is_active)), moves, side.take(~is_active)


def resolve_moves(placements: DataFrame, moves: DataFrame) -> DataFrame:
    """Remap side-cluster placements to their final clusters by following `moves` transitively.

    Each self-join of `moves` halves the longest chain (pointer jumping).
    """
    while not moves.join(
        _key_by_source_cluster(moves), ["tier", "cluster_id"], "left_semi"
    ).isEmpty():
        moves = materialize(_remap_clusters(moves, moves), "moves")
    return _remap_clusters(placements, moves)


def label_archived_clusters(labels: DataFrame, tiers: Tiers) -> DataFrame:
    """Assign each side cluster left unlabelled by `final_labels` a label above those of all active clusters."""
    is_archived = F.expr(
        f"tier = '{SIDE}' AND cluster_id IS NULL AND tier_cluster IS NOT NULL"
    )
    archived_label = F.col("tier_cluster") + tiers.main.next_id + len(tiers.side)
    return labels.withColumns(
        {
            "cluster_id": F.when(is_archived, archived_label).otherwise(
                F.col("cluster_id")
            ),
            "outcome": F.when(is_archived, "archived").otherwise(F.col("outcome")),
        }
    )


def _key_by_source_cluster(moves: DataFrame) -> DataFrame:
    return moves.selectExpr(
        "tier AS _tier",
        "cluster_id AS _id",
        f"'{SIDE}' AS tier",
        "old_id AS cluster_id",
    )


def _remap_clusters(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply `moves` once, joining only side-cluster rows. Large clusters are not shuffled, even with many moves."""
    join_keys = ["tier", "cluster_id"]
    is_side = F.expr(f"tier = '{SIDE}' AND cluster_id IS NOT NULL")
    side = df.filter(is_side)
    mapping = (
        side.groupBy(*join_keys)
        .agg(F.count("*").alias("_size"))
        .join(_key_by_source_cluster(moves), join_keys, "left")
    )
    remapped = skew_aware_join(
        side, mapping, join_keys, "_size", values_per_group=8
    ).withColumns(
        {
            "tier": F.coalesce("_tier", "tier"),
            "cluster_id": F.coalesce("_id", "cluster_id"),
        }
    )
    return df.filter(~is_side).unionByName(remapped.select(*df.columns))


def _rank_by_size(clusters: Summaries) -> np.ndarray:
    return np.argsort(np.argsort(-clusters.counts, kind="stable"))
