"""Helpers for materializing intermediate tables and joining on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pointfold.llm.documents import temp_column_name
from pointfold.session import override_conf
from pointfold.storage import scratch_path

# Keys with fewer rows than this are not worth salting, even in a small table.
MIN_ROWS_PER_SALT = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settle(frame: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, clean up its shuffle files, and read it back.

    The table survives executor loss. It lives as long as the application, or as long as `folder` if given.
    """
    spark = frame.sparkSession
    path = f"{folder}/{purpose}" if folder else scratch_path(spark, purpose)
    with override_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def group_round_robin(rows: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Group by `number`, a column of IDs from 0 to `num_groups - 1`, assigning groups to partitions round-robin.

    With only a few large groups per task, hash partitioning would give some tasks several times the average load.
    """
    num_tasks = min(num_groups, get_shuffle_partitions(rows.sparkSession))
    return (
        rows.withColumn(number, F.col(number).cast("int"))
        .repartitionById(num_tasks, F.col(number))
        .groupBy(number)
    )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    num_salts_col: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return keys with more than half an average partition's rows, with each key's salt count in `num_salts_col`.

    There are at most twice as many hot keys as partitions, so the result is safe to broadcast.
    `counts` may supply precomputed row counts per key in column `n`. Otherwise the counts are
    computed from `rows`, which should be cheap to scan.
    """
    if counts is None:
        total_rows = rows.count()
        counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    else:
        total_rows = counts.agg(F.sum("n")).first()[0] or 0
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, total_rows / (2 * get_shuffle_partitions(rows.sparkSession))
    )
    return counts.filter(F.col("n") > rows_per_salt).select(
        *keys, F.ceil(F.col("n") / rows_per_salt).alias(num_salts_col)
    )


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys in `rows` to avoid skewed tasks.

    Keys from `find_hot_keys` are salted by a hash of `salt_by`, and only their rows in `lookup_df` are replicated.
    """
    keys = list(keys)
    num_salts_col = temp_column_name()
    salt_col = temp_column_name()
    hot_keys_df = F.broadcast(find_hot_keys(rows, keys, num_salts_col, counts))
    num_salts = F.coalesce(F.col(num_salts_col).cast("int"), F.lit(1))
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn(
        salt_col, F.pmod(F.hash(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )
