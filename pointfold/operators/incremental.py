"""Stages of incremental BFR clustering, based on Bradley, Fayyad and Reina (1998).

A sample of the first chunk initializes the main clusters, and the remainder is over-clustered into
side clusters. Points in later chunks are assigned to a matching cluster (see `scoring.route`) or
retained. Retained points are reclustered into side clusters once their count exceeds a threshold.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.draws import DEFAULT_SEED, in_sample
from pointfold.models import DEFAULT_GATE, MAIN, Gate, Summaries, Tiers
from pointfold.operators.blocks import packed
from pointfold.operators.kmeans import fit_groups, fit_kmeans
from pointfold.operators.lloyd import EARLY_STOP, Fit, StopRule
from pointfold.operators.merging import (
    merge_groups,
    placements_from_side_ids,
    split_singletons,
)
from pointfold.operators.points import random_points
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.seeding import check_cluster_count


@dataclass(frozen=True)
class Settings:
    """Parameters for incremental clustering.

    Up to `k` main clusters are initialized from `sample_fraction` of the first chunk. If the sample
    is empty and `require_main` is set, one random point is used instead. Each fit adds at most
    `overcluster_factor` * k side clusters. Retained points are reclustered once their count exceeds
    both `retained_per_cluster` * k and `retained_fraction` of all points seen.

    By default, each chunk is matched against the summaries as of the start of that chunk. If
    `adaptive` is set, the summaries are updated with its points in line or id order, which tracks
    drift within a chunk but takes more passes.
    """

    k: int
    dimension: int
    seed: int = DEFAULT_SEED
    sample_fraction: float = 0.1
    require_main: bool = True
    overcluster_factor: int = 5
    retained_per_cluster: int = 50
    retained_fraction: float = 0.01
    adaptive: bool = False
    gate: Gate = DEFAULT_GATE
    rule: StopRule = EARLY_STOP

    def __post_init__(self) -> None:
        check_cluster_count(self.k, self.dimension)
        check_cluster_count(self.side_k, self.dimension)

    @classmethod
    def from_record(cls, record: dict) -> Self:
        """Deserialize settings from the output of `dataclasses.asdict`."""
        return cls(
            **{
                **record,
                "gate": Gate(**record["gate"]),
                "rule": StopRule(**record["rule"]),
            }
        )

    @property
    def side_k(self) -> int:
        return self.overcluster_factor * self.k

    def regroup_due(self, n_retained: int, tiers: Tiers) -> bool:
        if n_retained <= self.retained_per_cluster * self.k:
            return False
        return n_retained / (n_retained + tiers.n_points) > self.retained_fraction


def initialize_tiers(
    chunk: DataFrame, settings: Settings
) -> tuple[Tiers, int, DataFrame]:
    """Cluster the first chunk. Returns the tiers, the retained point count, and the point placements.

    The sample and the remaining points are fitted in the same passes over the data.
    """
    is_sampled = in_sample("point_id", settings.sample_fraction, settings.seed)
    main_fit, rest_fit = _fit_sample_and_rest(chunk, is_sampled, settings)
    if settings.require_main and len(rest_fit.model) and not len(main_fit.model):
        is_sampled = (
            F.col("point_id") == random_points(chunk, 1, settings.seed).first().point_id
        )
        main_fit, rest_fit = _fit_sample_and_rest(chunk, is_sampled, settings)
    side, side_ids = split_singletons(rest_fit.summaries)
    main_lookup = pa.table(
        {"tier": pa.repeat(MAIN, len(main_fit.model)), "cluster_id": main_fit.model.ids}
    )
    placements = nearest_centroid(
        chunk.filter(is_sampled), main_fit.model, main_lookup
    ).unionByName(
        nearest_centroid(
            chunk.filter(~is_sampled),
            rest_fit.model,
            placements_from_side_ids(side_ids),
        )
    )
    return (
        Tiers(main_fit.summaries, side),
        side_ids.null_count,
        placements.drop("distance"),
    )


def initialize_main_clusters(
    sample: DataFrame, settings: Settings
) -> tuple[Summaries, DataFrame]:
    """Fit the main clusters on a sample, keeping singletons. Returns summaries and points with `cluster_id`."""
    fit = fit_kmeans(sample, settings.k, settings.dimension, settings.rule)
    return fit.summaries, nearest_centroid(sample, fit.model).drop("distance")


def overcluster(points: DataFrame, settings: Settings) -> tuple[Summaries, DataFrame]:
    """Over-cluster points into new side clusters, marking singletons as retained.

    Returns the summaries, numbered from 0, and the points with their `tier` and `cluster_id`.
    """
    fit = fit_kmeans(points, settings.side_k, settings.dimension, settings.rule)
    side, side_ids = split_singletons(fit.summaries)
    return side, nearest_centroid(
        points, fit.model, placements_from_side_ids(side_ids)
    ).drop("distance")


def recluster_retained(
    retained: DataFrame, side: Summaries, settings: Settings, min_new_id: int = 0
) -> tuple[Summaries, DataFrame]:
    """Recluster retained points as in `overcluster`, merging each group into a matching side cluster if any."""
    fit = fit_kmeans(retained, settings.side_k, settings.dimension, settings.rule)
    side, decisions = merge_groups(
        side, fit.summaries, settings.gate, min_new_id, retained.sparkSession
    )
    return side, nearest_centroid(
        retained, fit.model, placements_from_side_ids(decisions["cluster_id"])
    ).drop("distance")


def _fit_sample_and_rest(
    chunk: DataFrame, is_sampled: Column, settings: Settings
) -> tuple[Fit, Fit]:
    with packed(chunk, settings.dimension, is_sampled) as blocks:
        fits = fit_groups(
            blocks,
            lambda is_sample: settings.k if is_sample else settings.side_k,
            settings.rule,
        )
    empty_fit = Fit.empty(settings.dimension)
    return fits.get(1, empty_fit), fits.get(0, empty_fit)
