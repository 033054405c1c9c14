"""Buffer streaming rows until their round is complete, and route late rows to a later chunk."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.bounded import create_local_df
from pointfold.operators.points import vector_error_reason
from pointfold.sources.journal import Journal
from pointfold.streaming.runner import start

NO_ID = "no_id"
NO_ROUND = "no_round"

_POINT_SCHEMA = "point_id long, features array<double>, round_no int"
_REJECTED_SCHEMA = f"{_POINT_SCHEMA}, fault string"
_LATE_SCHEMA = "point_id long, round_no int, closed_up_to int"
_END_MARKER = "end"
_REJECTED = "rejected"
_NO_ROUND_SENTINEL = -(2**63)


class Chunk(NamedTuple):
    """Points emitted by a stream, with a sequence `number`. Late points may follow under the same `round_no`."""

    points: DataFrame
    round_no: int
    number: int


def end_marker(spark: SparkSession, round_no: int) -> DataFrame:
    """Create the marker row (null id and vector) that signals that all points up to this round have been sent."""
    return create_local_df(spark, [(None, None, round_no)], _POINT_SCHEMA)


def start_round_stream(
    points: DataFrame,
    dimension: int,
    path: str,
    handle_chunk: Callable[[Chunk], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream of (point_id, round_no, features) that passes each complete round to `handle_chunk`, in order.

    A round is complete once its `end_marker` or a point from a later round arrives. Until then its
    points stay in the `PendingPointBuffer` under `path`. Points that arrive afterwards are recorded in
    `late_points` and still emitted. Rows without an id, a valid vector or a round go to
    `rejected_points`; they neither open nor close a round.
    """
    buffer = PendingPointBuffer(points.sparkSession, path)
    is_marker = F.expr("point_id IS NULL AND features IS NULL AND round_no IS NOT NULL")
    errors = (
        F.when(F.isnull("point_id"), NO_ID),
        vector_error_reason(dimension),
        F.when(F.isnull("round_no"), NO_ROUND),
    )
    typed_df = points.selectExpr(
        "CAST(point_id AS long)", "CAST(features AS array<double>)", "round_no"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer.advance(
            batch_id, lambda: buffer.receive(batch_df, batch_id), handle_chunk
        )

    return start(
        typed_df.withColumn("fault", F.when(~is_marker, F.coalesce(*errors))),
        path,
        process_batch,
        every,
    )


def late_points(spark: SparkSession, path: str) -> DataFrame:
    """Return (point_id, round_no, closed_up_to) for each point that arrived after its round closed."""
    return PendingPointBuffer(spark, path).table("late", _LATE_SCHEMA)


def rejected_points(spark: SparkSession, path: str) -> DataFrame:
    """Return (point_id, features, round_no) for each invalid row, as received, so that it can be corrected.

    `fault` holds the first matching reason: no_id, missing, wrong_length, not_finite or no_round.
    """
    return PendingPointBuffer(spark, path).table(_REJECTED, _REJECTED_SCHEMA)


def arrival_report(spark: SparkSession, path: str) -> DataFrame:
    """Count the late and pending points per `round_no`, omitting rounds that have neither."""
    late_df = late_points(spark, path).selectExpr("round_no", "true AS is_late")
    grouped = late_df.union(
        PendingPointBuffer(spark, path).waiting().selectExpr("round_no", "false")
    ).groupBy("round_no")
    return grouped.agg(
        F.expr("count_if(is_late) AS n_late"),
        F.expr("count_if(NOT is_late) AS n_waiting"),
    )


class PendingPointBuffer:
    """A durable buffer of the points that the stream at `path` has received but not yet emitted.

    Late points are added to the open round. If no round is open, they form an additional chunk of the
    last emitted round, so a point is buffered only while the producer has yet to close a round. Delivery
    is at-least-once: after a failure, the last chunk may be emitted again with the same points and number.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, f"{path}/inbox")

    @property
    def notes(self) -> dict:
        """The caller's metadata, as committed with the last micro-batch."""
        return self._state["notes"]

    def advance(
        self,
        batch_id: int,
        receive_batch: Callable[[], None],
        handle_chunk: Callable[[Chunk], None],
    ) -> None:
        """Emit chunks left over from a failure, then store the batch and emit complete rounds unless it is a replay."""
        self._hand_over(handle_chunk)
        if not self._journal.items_done(batch_id):
            receive_batch()
            self._hand_over(handle_chunk)

    def receive(
        self,
        batch_df: DataFrame,
        batch_id: int,
        tables: Mapping[str, DataFrame] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Store a micro-batch of points, end markers and rows with a `fault`, reading it only once.

        Additional rows in `tables` and the metadata in `notes` are saved in the same commit.
        """
        state, tables = self._state, dict(tables or {})
        partition_expr = f"IF(fault IS NULL, concat(IF(point_id IS NULL, '{_END_MARKER}', ''), round_no), '{_REJECTED}') AS pile"
        tagged_df = batch_df.selectExpr(
            "point_id", "features", "CAST(round_no AS int)", "fault", partition_expr
        )
        partitions = self._journal.write_split("points", tagged_df, "pile")
        if _REJECTED in partitions:
            tables[_REJECTED] = self._journal.read(
                [partitions.pop(_REJECTED)], _REJECTED_SCHEMA
            )
        new_parts, last_complete_round = [], state["complete"]
        for name, part in partitions.items():
            round_no, is_marker = int(name.removeprefix(_END_MARKER)), name.startswith(
                _END_MARKER
            )
            last_complete_round = max(
                last_complete_round, round_no if is_marker else round_no - 1
            )
            new_parts += [] if is_marker else [(round_no, part)]
        if late_parts := [
            part for round_no, part in new_parts if round_no <= state["complete"]
        ]:
            late_df = self._journal.read(late_parts, _POINT_SCHEMA).drop("features")
            tables["late"] = late_df.withColumn(
                "closed_up_to", F.lit(state["complete"])
            )
        appended_parts = [self._journal.write(name, df) for name, df in tables.items()]
        changes = {
            "waiting": state["waiting"] + new_parts,
            "complete": last_complete_round,
            "notes": notes or {},
        }
        self._journal.commit({**state, **changes, "appended": appended_parts}, batch_id)

    def flush(self, handle_chunk: Callable[[Chunk], None]) -> None:
        """Close the open round and emit all pending points. The stream must be stopped, but can be restarted later."""
        if pending := self._state["waiting"]:
            self._amend(
                complete=max(
                    self._state["complete"], *(part_round for part_round, _ in pending)
                )
            )
            self._hand_over(handle_chunk)

    def waiting(self) -> DataFrame:
        """Return the (point_id, features, round_no) rows that have not been emitted yet."""
        return self._journal.read(
            [part for _, part in self._state["waiting"]], _POINT_SCHEMA
        )

    def table(self, name: str, schema: str) -> DataFrame:
        return self._journal.table(name, schema)

    @property
    def _state(self) -> dict:
        """The latest committed state.

        `waiting` lists the pending (round_no, part) pairs. Rounds up to `complete` are ready to emit,
        and rounds up to `taken` have been emitted.
        """
        empty = {
            "waiting": [],
            "complete": _NO_ROUND_SENTINEL,
            "taken": _NO_ROUND_SENTINEL,
            "chunks": 0,
            "notes": {},
        }
        return self._journal.latest or empty

    def _hand_over(self, handle_chunk: Callable[[Chunk], None]) -> None:
        while pending := (state := self._state)["waiting"]:
            round_no = min(
                (
                    part_round
                    for part_round, _ in pending
                    if part_round > state["taken"]
                ),
                default=state["taken"],
            )
            if round_no > state["complete"]:
                return
            points = self._journal.read(
                [part for part_round, part in pending if part_round <= round_no],
                _POINT_SCHEMA,
            )
            handle_chunk(Chunk(points.drop("round_no"), round_no, state["chunks"] + 1))
            remaining = [
                (part_round, part)
                for part_round, part in pending
                if part_round > round_no
            ]
            self._amend(waiting=remaining, taken=round_no, chunks=state["chunks"] + 1)
            self._journal.discard(
                _pending_batches(pending) - _pending_batches(remaining)
            )

    def _amend(self, **changes: object) -> None:
        self._journal.commit(
            {**self._state, **changes, "appended": []}, self._state["delivery"]
        )


def _pending_batches(pending: list[tuple[int, str]]) -> set[str]:
    return {part.rpartition("/")[0] for _, part in pending}
