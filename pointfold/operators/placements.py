"""Reading a placement log: (point_id, round_no, tier, cluster_id) for each arrival or move.

A point has at most one distinct row per `round_no`, but any row may have been replayed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.models import MAIN, RETAINED, SIDE

_TIERS = f"array('{MAIN}', '{SIDE}', '{RETAINED}')"


def latest_placements(log: DataFrame) -> DataFrame:
    """(point_id, tier, cluster_id) as each point stands at the end of the log."""
    # With the tier as a number, the aggregate has a fixed width and is hashed instead of sorted.
    return log.groupBy("point_id").agg(
        F.expr(
            f"element_at({_TIERS}, int(max_by(array_position({_TIERS}, tier), round_no))) AS tier"
        ),
        F.expr("max_by(cluster_id, round_no) AS cluster_id"),
    )


def tier_report(log: DataFrame) -> DataFrame:
    """The clusters and points in each tier after every `round_no` of the log.

    Each stay of a point becomes an arrival and, if the point moves on, a departure. Running sums
    of those give all totals, so the log is not copied once per chunk.
    """
    stays = (
        log.groupBy("point_id")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(round_no, tier, cluster_id))) AS stays"
            )
        )
        .selectExpr("stays", "posexplode(stays) AS (position, stay)")
        .selectExpr("stay.*", "get(stays, position + 1).round_no AS left_in")
    )
    changes = (
        stays.selectExpr(
            "tier",
            "cluster_id",
            "stack(2, round_no, 1, left_in, -1) AS (round_id, change)",
        )
        .filter("round_id IS NOT NULL")
        .groupBy("tier", "cluster_id", "round_id")
        .agg(F.sum("change").alias("points"))
        .withColumn(
            "size",
            F.sum("points").over(
                Window.partitionBy("tier", "cluster_id").orderBy("round_id")
            ),
        )
        .withColumn(
            "clusters",
            F.expr("IF(cluster_id IS NULL, 0, int(size > 0) - int(size - points > 0))"),
        )
    )
    counters = {
        "nof_cluster_discard": (MAIN, "clusters"),
        "nof_point_discard": (MAIN, "points"),
        "nof_cluster_compression": (SIDE, "clusters"),
        "nof_point_compression": (SIDE, "points"),
        "nof_point_retained": (RETAINED, "points"),
    }
    per_chunk = changes.groupBy("round_id").agg(
        *(
            F.expr(f"sum(IF(tier = '{tier}', {change}, 0)) AS {name}")
            for name, (tier, change) in counters.items()
        )
    )
    so_far = Window.orderBy("round_id")
    return per_chunk.select(
        "round_id", *(F.sum(name).over(so_far).alias(name) for name in counters)
    )


def audit_state(log: DataFrame, summaries: DataFrame, pool: DataFrame) -> DataFrame:
    """Check that a run's placement log, summaries and pool of retained points tell the same story.

    One row per `tier` and `cluster_id`: the points that stand there (`n_placed`), those of them
    that are in the pool (`n_pooled`), the summary's count (`n_summarised`) and the first `finding`
    that applies, or null. Pooled points that were never placed have a row without a tier.
    """
    pooled = pool.selectExpr("point_id", "true AS pooled")
    counts = (
        latest_placements(log)
        .join(pooled, "point_id", "full")
        .unionByName(
            summaries.select("tier", "cluster_id", "n"), allowMissingColumns=True
        )
        .groupBy("tier", "cluster_id")
        .agg(
            F.expr("count(point_id, tier) AS n_placed"),
            F.expr("count(pooled) AS n_pooled"),
            F.expr("sum(n) AS n_summarised"),
        )
    )
    finding = f"""CASE
        WHEN tier IS NULL THEN 'never_placed'
        WHEN tier = '{RETAINED}' THEN IF(n_pooled < n_placed, 'vectors_missing', NULL)
        WHEN n_summarised IS NULL THEN 'no_summary'
        WHEN n_pooled > 0 THEN 'still_pooled'
        WHEN n_placed != n_summarised THEN 'count_differs' END"""
    return counts.withColumn("finding", F.expr(finding))
