"""Idempotent jobs that merge new data into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.models import DEFAULT_GATE, Gate, Tiers
from pointfold.operators.points import signature
from pointfold.operators.scoring import nearest_in_table, check_acceptance, route
from pointfold.operators.statistics import centroids, summarize_routed
from pointfold.operators.updates import RECENCY, latest_updates
from pointfold.sources.journal import Journal
from pointfold.sources.keyed_table import KeyedTable
from pointfold.sources.model_store import SUMMARY_SCHEMA
from pointfold.storage import cached, materialize


def upsert_points(path: str, initial: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert valid updates into the point table at `path`, creating it from `initial` if absent.

    Each row records the update that last set it, so stale updates that arrive late are ignored.
    Its `action` is kept, inserted or updated. Returns the merged table.
    """
    base_rows = initial.selectExpr(
        "point_id",
        "features",
        f"CAST(NULL AS {dict(updates.dtypes)['measured_at']}) AS measured_at",
        "bigint(NULL) AS update_id",
        "'kept' AS action",
    )
    table = KeyedTable(initial.sparkSession, path).create_if_absent(base_rows)
    stored = table.read().selectExpr(
        "point_id", f"{RECENCY} AS stored", "action AS earlier_action"
    )
    upserts = (
        latest_updates(updates)
        .join(stored, "point_id", "left")
        .filter(f"stored IS NULL OR {RECENCY} > stored")
    )
    action = F.expr("IF(earlier_action IN ('kept', 'updated'), 'updated', 'inserted')")
    table.upsert(upserts.withColumn("action", action).select(base_rows.columns))
    return table.read()


def append_rejected(
    path: str,
    initial: DataFrame,
    chunk: DataFrame,
    tiers: Tiers,
    gate: Gate = DEFAULT_GATE,
) -> DataFrame:
    """Upsert points that no cluster accepts into the pool at `path`, creating it from `initial` if absent.

    `is_new` flags the rows that came from a chunk. Returns the merged pool.
    """
    pool = KeyedTable(chunk.sparkSession, path)
    pool.create_if_absent(initial.selectExpr("point_id", "features", "false AS is_new"))
    pool.upsert(
        check_acceptance(chunk, tiers, gate)
        .filter("NOT accepted")
        .selectExpr("point_id", "features", "true AS is_new")
    )
    return pool.read()


def backfill_labels(
    path: str, initial: DataFrame, points: DataFrame, dimension: int
) -> DataFrame:
    """Backfill missing labels in the label table at `path`, creating it from `initial` if absent.

    Each unlabelled point is assigned to the cluster with the nearest centroid. Existing labels,
    including -1, are never modified. Returns the new labels with their distances.
    """
    table = KeyedTable(points.sparkSession, path).create_if_absent(
        initial.select("point_id", "cluster_id")
    )
    with cached(
        points.select("point_id", "features").join(table.read(), "point_id", "left")
    ) as joined:
        means = centroids(joined.filter("cluster_id >= 0"), dimension)
        new_labels = nearest_in_table(
            joined.filter("cluster_id IS NULL"), means, dimension
        )
        new_labels = materialize(
            new_labels.select("point_id", "cluster_id", "distance"), "backfill"
        )
    table.upsert(new_labels.filter("cluster_id IS NOT NULL").drop("distance"))
    return new_labels


def merge_batch_into_summaries(
    path: str, initial: Tiers, points: DataFrame, gate: Gate = DEFAULT_GATE
) -> DataFrame:
    """Merge a batch's accepted points into the summaries at `path`, starting from `initial` if absent.

    A replay would be double-counted in the sums, so the signature of each merged batch is recorded
    and a batch with exactly the same points as an earlier one is skipped. Returns the stored summaries.
    """
    spark = points.sparkSession
    journal = Journal(spark, path)

    def read_summaries() -> DataFrame:
        return journal.read([journal.latest["summaries"]], SUMMARY_SCHEMA)

    batch_signature = points.agg(signature()).first().signature
    if (
        journal.history("signature string")
        .filter(F.col("signature") == batch_signature)
        .isEmpty()
    ):
        tiers = (
            Tiers.from_frame(read_summaries(), initial.dimension)
            if journal.latest
            else initial
        )
        tiers += summarize_routed(route(points, tiers, gate), tiers.dimension)[0]
        journal.commit(
            {"summaries": journal.write("summaries", tiers.to_frame(spark))},
            signature=batch_signature,
        )
    return read_summaries()
