"""Assign a feed of out-of-order measurements to rounds by calendar period."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded
from pointfold.functions.vectors import constant_array

DAYS_PER_WEEK = 7
# Periods are counted from 5 January 1970, so weeks start on a Monday.
_PERIOD_ORIGIN_DAY = 4


@dataclass(frozen=True)
class RoundClock:
    """Watermark for a feed: the current round and the start of the latest period seen, in days since the Unix epoch."""

    round_id: int = 1
    day: int | None = None


def assign_rounds(
    updates: DataFrame,
    period_days: int = DAYS_PER_WEEK,
    clock: RoundClock | None = None,
) -> tuple[DataFrame, RoundClock]:
    """Add `round_id`, `period` and `is_late` to updates that arrive in ascending `update_id` order.

    The first timestamped update initialises the clock, and each update from a later period starts a
    new round. All others join the current round, and are late if they belong to an earlier period or
    have no timestamp. Also returns the updated clock, so the next batch can resume from the same state.

    Only the first update of each period can advance the clock. Those are found by aggregation, which
    avoids sorting the feed.
    """
    if period_days < 1:
        raise ValueError("a period must have at least one day")
    period_start = _period_start_day(period_days)
    first_updates = collect_bounded(
        updates.groupBy(period_start).agg(F.min("update_id")).dropna(), 2, "the periods"
    )
    clocks, boundary_ids = [clock or RoundClock()], []
    for day, update_id in sorted(first_updates, key=lambda row: row[1]):
        if (current := clocks[-1]).day is None or day > current.day:
            clocks.append(RoundClock(current.round_id + (current.day is not None), day))
            boundary_ids.append(update_id)

    clock_idx = F.size(
        F.filter(
            constant_array(boundary_ids, "long"),
            lambda boundary: boundary <= F.col("update_id"),
        )
    )
    clock_state = constant_array(
        list(map(asdict, clocks)), "struct<round_id int, day int>"
    )[clock_idx]
    round_columns = {
        "round_id": F.col("_clock.round_id"),
        "period": F.date_from_unix_date("_clock.day"),
        "is_late": F.coalesce(period_start < F.col("_clock.day"), F.lit(True)),
    }
    return (
        updates.withColumn("_clock", clock_state)
        .withColumns(round_columns)
        .drop("_clock"),
        clocks[-1],
    )


def lateness_report(assigned: DataFrame) -> DataFrame:
    """Summarise `assign_rounds` output per round: total, late and undated updates, and the maximum delay.

    Undated updates also count as late. `max_days_late` is the number of days from the oldest
    measurement's date to the start of the round's period.
    """
    return assigned.groupBy("round_id").agg(
        F.max("period").alias("period"),
        F.count("*").alias("n_updates"),
        F.count_if("is_late").alias("n_late"),
        F.expr("count_if(measured_at IS NULL) AS n_undated"),
        F.expr(
            "max(IF(is_late, datediff(period, date(measured_at)), NULL)) AS max_days_late"
        ),
    )


def _period_start_day(period_days: int) -> Column:
    epoch_day = F.unix_date(F.col("measured_at").cast("date"))
    return epoch_day - F.pmod(epoch_day - _PERIOD_ORIGIN_DAY, F.lit(period_days))
