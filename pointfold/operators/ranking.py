"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.operators.joins import skew_aware_join
from pointfold.storage import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `row_no` ordered by `order_by`, and the row count `n_rows`, per `within` group.

    Equivalent to `row_number` and `count` over a window, but a large group is spread across
    multiple range partitions.
    """
    sort_cols = [*within, *order_by]
    sorted_df = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    return number_partitioned_rows(
        materialize(sorted_df, "numbering"), ["_piece"], "_serial", within
    ).drop("_piece", "_serial")


def number_partitioned_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    sequence_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `row_no` and `n_rows` to rows already split into ordered, task-sized partitions.

    `partition_cols` define the partition order, and `sequence_col` must increase by one per row
    within a partition. Only per-partition aggregates pass through a window. The input must be
    materialized, because Spark may choose different partition boundaries on each evaluation.
    """
    join_keys = [*within, *partition_cols]
    group_window = Window.partitionBy(*within)
    partition_stats = df.groupBy(*join_keys).agg(
        F.count("*").alias("_size"), F.max(sequence_col).alias("_last")
    )
    offsets = partition_stats.select(
        *join_keys,
        "_size",
        (
            F.sum("_size").over(group_window.orderBy(*partition_cols)) - F.col("_last")
        ).alias("_offset"),
        F.sum("_size").over(group_window).alias("n_rows"),
    )
    with_offsets = skew_aware_join(df, offsets, join_keys, "_size", values_per_group=16)
    return with_offsets.select(
        *df.columns, (F.col(sequence_col) + F.col("_offset")).alias("row_no"), "n_rows"
    )
