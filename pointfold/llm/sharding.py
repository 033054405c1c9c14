"""Assign documents to byte-balanced shards using the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size
from pointfold.llm.documents import (
    document_key,
    uniform,
    temp_column_name,
    text_or_empty,
)
from pointfold.llm.shuffles import join_skewed, settle, get_shuffle_partitions

# Groups larger than this fraction of a shard are never bundled with others.
HEAVY_SHARE = 1 / 64
# Ratio of the reserved weight per shard to the weight of the largest bundle.
BUNDLES_PER_SHARD = 16
_BUNDLE = -1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group: Column | str | None = None,
    size: Column | None = None,
    seed: int = 42,
    fan_in: int = 4096,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, balancing shard sizes without splitting any group.

    By default, documents are grouped by identical text (treating null as empty), and a document's size
    is its UTF-8 byte length plus one for a separator. Rows with a null `group` form one group, and a null
    `size` counts as 0. A group larger than the average shard size gets its own shard.

    `slot` is the zero-based position within the shard, in a random order determined by `seed`. Duplicate
    rows are ordered independently, so copies of an upsampled document are not read back to back.
    Assignments are computed on a narrow projection and joined back to the texts at the end.
    """
    if num_shards < 1 or fan_in < 2:
        raise ValueError(
            "there must be at least one shard, and fan_in must be at least 2"
        )
    item_col = temp_column_name()
    key_col = temp_column_name()
    id_col = temp_column_name()
    size = F.octet_length(text_or_empty()) + 1 if size is None else F.zeroifnull(size)
    new_cols = {
        item_col: F.xxhash64(text_or_empty() if group is None else group),
        key_col: document_key(),
        "size": size.cast("long"),
    }
    copy_no = F.row_number().over(Window.partitionBy(item_col, key_col).orderBy("size"))
    keyed_df = (
        documents.withColumns(new_cols)
        .withColumn(id_col, F.struct(item_col, key_col, copy_no))
        .drop("shard", "slot", key_col)
    )

    narrow_df = settle(
        keyed_df.select(
            id_col,
            F.col(item_col).alias("item"),
            "size",
            uniform(seed, id_col).alias("draw"),
        ),
        "rows",
    )
    groups_df = settle(
        narrow_df.groupBy("item").agg(
            F.sum("size").alias("weight"), F.count("*").alias("n")
        ),
        "groups",
    )
    assignments_df = settle(
        balance_groups(groups_df.drop("n"), num_shards, fan_in), "shards"
    )
    slots_df = _add_slots(
        join_skewed(narrow_df, assignments_df, ["item"], "draw", counts=groups_df),
        num_shards,
        id_col,
    )
    return keyed_df.join(
        settle(slots_df.select(id_col, "shard", "slot"), "slots"), id_col
    ).drop(item_col, id_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def balance_groups(groups_df: DataFrame, num_shards: int, fan_in: int) -> DataFrame:
    """Assign each `item` to a `shard` so that total `weight` is balanced across shards.

    Differencing runs as a tree reduction. Each task merges about `fan_in` partial partitions and passes
    only the resulting subset sums to the next level, until a single root task merges the rest.

    A balanced partition cannot offset a large group elsewhere in the tree, so enough small groups are
    reserved for the root task to outweigh the largest group in every shard. They are packed into bundles
    of decreasing size, so the number of bundles grows only logarithmically with the input.
    """
    count, total_weight, max_weight = groups_df.agg(
        F.count("*"), F.sum("weight"), F.max("weight")
    ).first()
    reserved_fraction = (
        min(1.0, 2 * num_shards * max_weight / total_weight) if total_weight else 1.0
    )
    depth = -F.log(uniform(0, "item") / reserved_fraction)
    is_reserved = (depth >= 0) & (
        F.col("weight") <= HEAVY_SHARE * (total_weight or 0) / num_shards
    )
    # Bundle IDs are negative to avoid colliding with tree node IDs in the `item` column.
    reserved_df = groups_df.filter(is_reserved).withColumn(
        "bundle", -1 - F.floor(depth * BUNDLES_PER_SHARD * num_shards)
    )
    bundles = reserved_df.groupBy(
        F.col("bundle").alias("item"), F.lit(_BUNDLE).alias("part")
    )
    check_model_size(
        math.ceil(BUNDLES_PER_SHARD * num_shards * math.log(1 << 53)),
        "the bundles of so many shards",
    )

    weight_sum = F.sum("weight").alias("weight")
    parts_df = groups_df.filter(~is_reserved).withColumn("part", F.lit(0))
    levels = []
    while count > fan_in:
        count = math.ceil(count / fan_in)
        levels.append(_run_differencing_level(parts_df, count, num_shards))
        parts_df = (
            levels[-1]
            .groupBy(F.col("node").alias("item"), F.col("shard").alias("part"))
            .agg(weight_sum)
        )
    root_df = _run_differencing_level(
        parts_df.unionByName(bundles.agg(weight_sum)), 1, num_shards
    )

    assignments_df = root_df.filter(F.col("part") != _BUNDLE)
    for level_df in reversed(levels):
        parent_df = assignments_df.selectExpr("item AS node", "part AS place", "shard")
        assignments_df = level_df.withColumnRenamed("shard", "place").join(
            parent_df, ["node", "place"]
        )
    bundle_shards_df = F.broadcast(
        root_df.filter(F.col("part") == _BUNDLE).selectExpr("item AS bundle", "shard")
    )
    return assignments_df.select("item", "shard").union(
        reserved_df.join(bundle_shards_df, "bundle").select("item", "shard")
    )


def largest_differencing(
    items: Sequence[int], weights: Sequence[int], num_shards: int
) -> list[int]:
    """Return the shard for each weight. Weights with the same item form a partial partition and get distinct shards.

    Repeatedly merges the two partial partitions with the largest spread, pairing the heaviest part of
    one with the lightest of the other, until one partition remains. Empty parts are not stored.
    """

    def make_heap_entry(order: int, parts: list[tuple[int, list[int]]]) -> tuple:
        parts.sort(key=itemgetter(0), reverse=True)
        return (
            (parts[-1][0] if len(parts) == num_shards else 0) - parts[0][0],
            order,
            parts,
        )

    parts_by_item = defaultdict(list)
    for row, (item, weight) in enumerate(zip(items, weights)):
        parts_by_item[item].append((weight, [row]))
    heap = sorted(
        make_heap_entry(order, parts)
        for order, parts in enumerate(parts_by_item.values())
    )
    while len(heap) > 1:
        (_, order, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        for index in range(num_shards - len(second), len(first)):
            (weight, rows), (other_weight, other_rows) = first[index], second.pop()
            rows += other_rows
            first[index] = weight + other_weight, rows
        heapq.heappush(heap, make_heap_entry(order, first + second))

    shard_by_row = {
        row: shard
        for _, _, parts in heap
        for shard, (_, rows) in enumerate(parts)
        for row in rows
    }
    return [shard_by_row[row] for row in range(len(weights))]


def _run_differencing_level(
    parts_df: DataFrame, num_nodes: int, num_shards: int
) -> DataFrame:
    """Distribute items across `num_nodes` tree nodes and assign each part a shard local to its node."""

    def merge_partitions(table: pa.Table) -> pa.Table:
        table = table.sort_by([("item", "ascending"), ("part", "ascending")])
        shard_ids = largest_differencing(
            table["item"].to_pylist(), table["weight"].to_pylist(), num_shards
        )
        return table.append_column("shard", pa.array(shard_ids, pa.int32()))

    by_node = parts_df.select(
        "item", "part", "weight", F.pmod("item", F.lit(num_nodes)).alias("node")
    ).groupBy("node")
    return settle(
        by_node.applyInArrow(
            merge_partitions, "item long, part int, weight long, node long, shard int"
        ),
        "differences",
    )


def _add_slots(sharded_df: DataFrame, num_shards: int, tiebreak_col: str) -> DataFrame:
    """Add `slot` by numbering rows within range buckets of `draw` and adding offsets from a small broadcast table."""
    num_buckets = math.ceil(
        16 * get_shuffle_partitions(sharded_df.sparkSession) / math.sqrt(num_shards)
    )
    check_model_size(3 * num_shards * num_buckets, "the stretches of so many shards")
    bucketed_df = sharded_df.withColumn("stretch", F.ceil(F.col("draw") * num_buckets))
    keys = ["shard", "stretch"]
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("draw", tiebreak_col)
    )
    joined_df = bucketed_df.join(F.broadcast(settle(offsets_df, "slot-offsets")), keys)
    return joined_df.withColumn("slot", F.col("before") + row_number - 1)
