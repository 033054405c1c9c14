"""Start streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pointfold.session import override_conf

# Store keyed state on disk in RocksDB instead of on the heap, unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under `path`.

    If `every` is a trigger interval such as "1 minute", the query runs until stopped. If it is None,
    the query processes the available data and terminates. After a failure Spark replays the last
    micro-batch with the same batch id, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    spark = stream_df.sparkSession
    with ExitStack() as stack:
        for key, value in STATE_DEFAULTS.items():
            stack.enter_context(override_conf(spark, key, spark.conf.get(key, value)))
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
