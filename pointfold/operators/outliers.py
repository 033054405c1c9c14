"""Outlier reports for points outside every cluster's distance threshold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.models import DEFAULT_GATE, Gate, Summaries, Tiers
from pointfold.operators.scoring import match_summary, nearest_summary


def top_outliers(
    points: DataFrame, tiers: Tiers, count: int, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Return the `count` outliers farthest from their nearest cluster, ranked from 1 (lowest id first on ties)."""
    sort_keys = [F.desc("score"), F.col("point_id")]
    return (
        nearest_summary(points, tiers, gate)
        .filter(F.col("distance") >= gate.radius(tiers.dimension))
        .selectExpr("point_id", "distance AS score")
        .orderBy(*sort_keys)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("outlier_rank"),
            "point_id",
            "score",
        )
    )


def sweep_gate_thresholds(
    points: DataFrame, tiers: Tiers, alphas: Sequence[float], gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Count the points that would be assigned to each tier for each `alpha`. Distances are computed only once."""
    main_distances = nearest_summary(points, tiers.main, gate).selectExpr(
        "features", "distance AS to_main"
    )
    distances = nearest_summary(main_distances, tiers.side, gate).selectExpr(
        "to_main", "least(to_main, distance) AS to_any"
    )
    struct_exprs = []
    for alpha in alphas:
        radius = replace(gate, alpha=alpha).radius(tiers.dimension)
        main_count = f"count_if(to_main < {radius!r}D)"
        matched_count = f"count_if(to_any < {radius!r}D)"
        struct_exprs.append(
            f"struct({alpha!r}D AS alpha, {main_count} AS n_discard,"
            f" {matched_count} - {main_count} AS n_compression, count(*) - {matched_count} AS n_retained)"
        )
    return distances.selectExpr(
        f"array({', '.join(struct_exprs)}) AS sweep"
    ).selectExpr("inline(sweep)")


def outlier_rates(
    points: DataFrame, key: str, summaries: Summaries, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Return row, null-vector and outlier counts, the outlier rate and the most frequent cluster per `key`.

    Both aggregations use map-side partial aggregation, so a skewed key shuffles only a few rows per task.
    """
    matched = match_summary(
        points.withColumn("broken", F.col("features").isNull()),
        summaries,
        gate,
        unmatched=None,
    )
    return (
        matched.groupBy(key, "broken", "cluster_id")
        .agg(F.count("*").alias("n"))
        .groupBy(key)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(broken, n, 0)) AS n_broken"),
            F.expr("sum(IF(NOT broken AND cluster_id IS NULL, n, 0)) AS n_outliers"),
            F.expr(
                "min_by(cluster_id, struct(-n, cluster_id)) FILTER (WHERE cluster_id IS NOT NULL) AS top"
            ),
        )
        .select(
            key,
            "n_rows",
            "n_broken",
            "n_outliers",
            F.expr("try_divide(n_outliers, n_rows - n_broken) AS outlier_rate"),
            F.col("top").alias("top_cluster_id"),
        )
    )
