"""Continuously updated tables over a stream of measurements: (update_id, point_id, measured_at, features).

Late updates are never dropped, so there is no watermark and the state grows with the number of
ids. State is stored on disk in RocksDB. Each job publishes a `KeyedTable` at its `path`, which can
be read at any time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.models import DEFAULT_GATE, Centroids, Gate, Summaries
from pointfold.operators.scoring import nearest_centroid, check_acceptance
from pointfold.operators.statistics import summarize
from pointfold.operators.updates import (
    RECENCY,
    deduplicate_updates,
    latest_updates,
    filter_valid_updates,
)
from pointfold.sources.keyed_table import KeyedTable
from pointfold.streaming.runner import start


def track_assignments(
    updates: DataFrame, model: Centroids, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain (point_id, update_id, cluster_id, distance, measured_at) for the latest update of each point.

    Each micro-batch upserts only the points it contains. The table keeps the latest row per key,
    so the query itself is stateless.
    """
    scored_df = nearest_centroid(filter_valid_updates(updates, model.dimension), model)
    scored_df = scored_df.select(
        "point_id", "update_id", "cluster_id", "distance", "measured_at"
    )
    table = KeyedTable(updates.sparkSession, path, recency=RECENCY).declare_if_absent(
        scored_df
    )
    return start(
        scored_df,
        path,
        lambda batch_df, _: table.upsert(latest_updates(batch_df)),
        every,
    )


def track_cluster_stats(
    updates: DataFrame, model: Centroids, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain (cluster_id, n, sums, sumsqs) over all deduplicated updates."""
    scored_df = nearest_centroid(filter_valid_updates(updates, model.dimension), model)
    stats_df = summarize(
        deduplicate_updates(scored_df.select("update_id", "cluster_id", "features")),
        model.dimension,
    )
    return _publish_complete_output(stats_df, "cluster_id", path, every)


def track_daily_outliers(
    updates: DataFrame,
    summaries: Summaries,
    path: str,
    gate: Gate = DEFAULT_GATE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain (measured_on, n_updates, n_outliers, outlier_rate). Late updates count towards their event date."""
    valid_df = filter_valid_updates(updates, summaries.dimension).filter(
        "measured_at IS NOT NULL"
    )
    scored_df = check_acceptance(valid_df, summaries, gate).selectExpr(
        "update_id", "date(measured_at) AS measured_on", "accepted"
    )
    daily_stats_df = (
        deduplicate_updates(scored_df)
        .groupBy("measured_on")
        .agg(
            F.count("*").alias("n_updates"),
            F.expr("count_if(NOT accepted) AS n_outliers"),
        )
        .withColumn("outlier_rate", F.expr("n_outliers / n_updates"))
    )
    return _publish_complete_output(daily_stats_df, "measured_on", path, every)


def _publish_complete_output(
    aggregate_df: DataFrame, key: str, path: str, every: str | None
) -> StreamingQuery:
    """Overwrite the table with the full result of a small streaming aggregation after every micro-batch."""
    table = KeyedTable(aggregate_df.sparkSession, path, key).declare_if_absent(
        aggregate_df
    )
    return start(
        aggregate_df,
        path,
        lambda batch_df, _: table.replace(batch_df),
        every,
        "complete",
    )
