from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pointfold.llm.shuffles import group_round_robin


@pytest.mark.parametrize("groups", [1, 3, 14])
def test_round_robin_balances_whole_groups_across_partitions_in_one_shuffle(
    spark, groups
):
    def count_rows(group):
        return pa.table({"number": group["number"][:1], "n": [len(group)]})

    df = spark.range(10 * groups).selectExpr(f"id % {groups} AS number")
    counts_df = group_round_robin(df, "number", groups).applyInArrow(
        count_rows, "number int, n long"
    )
    actual = counts_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (group_id, 10) for group_id in range(groups)
    ]
    groups_per_task = Counter(row.task for row in actual).values()
    assert (
        len(groups_per_task) == min(groups, 4)
        and max(groups_per_task) - min(groups_per_task) <= 1
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
