"""Validate and deduplicate update feeds with schema (update_id, point_id, measured_at, features).

Updates can arrive late, out of order and more than once; duplicates share the same `update_id`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.operators.points import as_points

# Sort key that orders a point's updates from oldest to newest. Null timestamps sort first.
RECENCY = "struct(measured_at, update_id)"


def filter_valid_updates(updates: DataFrame, dimension: int) -> DataFrame:
    """Return the updates with a non-null `point_id` and a valid vector."""
    return as_points(updates.filter("point_id IS NOT NULL"), dimension)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per point, regardless of duplicates or arrival order, in batch or streaming."""
    value_cols = [name for name in updates.columns if name != "point_id"]
    latest = F.max_by(F.struct(*value_cols), F.expr(RECENCY)).alias("newest")
    return updates.groupBy("point_id").agg(latest).select("point_id", "newest.*")


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate by `update_id`. Streams keep every id in state, because duplicates can be arbitrarily late."""
    if updates.isStreaming:
        # Unlike batch deduplication, streaming deduplication would shuffle all duplicates of a key to one task.
        updates = updates.mapInArrow(_deduplicate_within_batches, updates.schema)
    return updates.dropDuplicates(["update_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["update_id"].to_numpy(), return_index=True)[1])
