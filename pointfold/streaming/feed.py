"""Cluster a feed of measurements by calendar period without dropping late data."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.operators.periods import (
    DAYS_PER_WEEK,
    RoundClock,
    assign_rounds,
    lateness_report,
)
from pointfold.operators.points import vector_error_reason
from pointfold.operators.updates import deduplicate_updates
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.storage import Outputs, temporary_path, write_and_read
from pointfold.streaming.rounds import NO_ID, Chunk, PendingPointBuffer, rejected_points
from pointfold.streaming.runner import start

_ARRIVAL_SCHEMA = "update_id long, point_id long, measured_at timestamp_ntz, round_id int, period date, is_late boolean"


class FeedClustering:
    """Feeds a stream of (update_id, point_id, measured_at, features) to a run, one round per period of `days`.

    Valid updates are deduplicated, and each becomes a separate point keyed by `update_id`. See
    `assign_rounds` for round assignment. The clock and the open round are persisted with every micro-batch,
    so the result is independent of batch boundaries and restarts as long as updates arrive in ascending id
    order. Updates without a `point_id` or a valid vector are `rejected`. They do not advance the clock and
    can be corrected and resent with the same id.
    """

    def __init__(self, run: IncrementalRun, days: int = DAYS_PER_WEEK) -> None:
        self.run, self.days = run, days

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Spark tracks the seen update ids in its on-disk state store."""
        buffer = self._inbox()
        if buffer.notes.get("days", self.days) != self.days:
            raise ValueError(
                f"the feed at {self.run.path} was started with periods of {buffer.notes['days']} days"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Even a replayed batch must be fully consumed, or Spark would not commit its ids to the state store.
            with temporary_path(self.run.spark, "updates") as staging_path:
                staged_df = write_and_read(batch_df, staging_path)
                buffer.advance(
                    batch_id,
                    lambda: self._receive(buffer, staged_df, batch_id),
                    self._take,
                )

        error_reason = F.when(F.isnull("point_id"), NO_ID).otherwise(
            vector_error_reason(self.run.settings.dimension)
        )
        checked_df = updates.selectExpr(
            "update_id",
            "CAST(point_id AS long)",
            "CAST(measured_at AS timestamp_ntz)",
            "CAST(features AS array<double>)",
        ).withColumn("fault", error_reason)
        stream_df = deduplicate_updates(checked_df.filter("fault IS NULL")).union(
            checked_df.filter("fault IS NOT NULL")
        )
        return start(stream_df, self.run.path, process_batch, every)

    def finish(self) -> None:
        """Cluster the open round after the stream has stopped. Later arrivals for that round are added to it."""
        self._inbox().flush(self._take)

    def arrivals(self) -> DataFrame:
        """Return each valid update, without its vector, with its `round_id`, that round's `period` and `is_late`."""
        return self._inbox().table("arrivals", _ARRIVAL_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return the distinct (update_id, features, fault) rows of invalid updates. See `rejected_points`."""
        rejected_df = rejected_points(self.run.spark, self.run.path)
        return rejected_df.selectExpr(
            "point_id AS update_id", "features", "fault"
        ).distinct()

    def labels(self) -> DataFrame:
        """Return (update_id, point_id, round_id, is_late, tier, cluster_id). The last two are null in an open round."""
        labels_df = self.run.labels().selectExpr(
            "point_id AS update_id", "tier", "cluster_id"
        )
        return (
            self.arrivals()
            .drop("measured_at", "period")
            .join(labels_df, "update_id", "left")
        )

    def export(self, output_dir: str | None) -> DataFrame:
        """Write `rejected_updates`, `late_updates`, `lateness` (late update counts) and `labels`. Return `labels`."""
        outputs = Outputs(self.run.spark, output_dir)
        arrivals_df = self.arrivals()
        outputs.write("rejected_updates", self.rejected())
        outputs.write("late_updates", arrivals_df.filter("is_late").drop("is_late"))
        outputs.write("lateness", lateness_report(arrivals_df))
        return outputs.write("labels", self.labels())

    def _inbox(self) -> PendingPointBuffer:
        return PendingPointBuffer(self.run.spark, self.run.path)

    def _receive(
        self, buffer: PendingPointBuffer, updates: DataFrame, batch_id: int
    ) -> None:
        valid_df = updates.filter("fault IS NULL")
        invalid_df = updates.filter("fault IS NOT NULL")
        assigned_df, clock = assign_rounds(
            valid_df, self.days, RoundClock(**buffer.notes.get("clock", {}))
        )
        combined_df = assigned_df.unionByName(invalid_df, allowMissingColumns=True)
        points = combined_df.selectExpr(
            "update_id AS point_id", "features", "round_id AS round_no", "fault"
        )
        metadata = {"days": self.days, "clock": asdict(clock)}
        buffer.receive(
            points,
            batch_id,
            tables={"arrivals": assigned_df.drop("features", "fault")},
            notes=metadata,
        )

    def _take(self, chunk: Chunk) -> None:
        self.run.add_chunk(chunk.points, chunk.round_no)
