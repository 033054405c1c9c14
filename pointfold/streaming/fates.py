"""Status reporting for the rows that a clustering run received from a stream of typed chunks or measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.plans.incremental_run import IncrementalRun
from pointfold.streaming.rounds import NO_ROUND, PendingPointBuffer, rejected_points

CLUSTERED = "clustered"
WAITING = "waiting"


def point_statuses(run: IncrementalRun) -> DataFrame:
    """Return (point_id, round_no, fate, tier, cluster_id) for the run's points and all other rows from its stream.

    `fate` is the row's status: `clustered`, with the round that processed the point; `waiting`, while
    its round is open; or the rejection reason. Only rows with an id and a valid vector are labelled.
    Those that are pending or have no round get the cluster that would currently accept them. End
    markers are excluded, as are points skipped because the run had already adopted their id. For a
    feed, `point_id` holds the `update_id`.

    The run and the buffer are committed separately, so call this after the stream has stopped cleanly;
    otherwise the in-flight chunk may be missing or duplicated. Points are not shuffled.
    """
    pending_df = (
        PendingPointBuffer(run.spark, run.path)
        .waiting()
        .withColumn("fate", F.lit(WAITING))
    )
    rejected_df = rejected_points(run.spark, run.path).withColumnRenamed(
        "fault", "fate"
    )
    is_classifiable = F.col("fate") == NO_ROUND
    return (
        run.labels()
        .withColumns({"round_no": F.col("round_id"), "fate": F.lit(CLUSTERED)})
        .unionByName(
            run.classify(pending_df.unionByName(rejected_df.filter(is_classifiable))),
            allowMissingColumns=True,
        )
        .unionByName(rejected_df.filter(~is_classifiable), allowMissingColumns=True)
        .select("point_id", "round_no", "fate", "tier", "cluster_id")
    )
