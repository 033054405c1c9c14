"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import localize_if_small
from pointfold.storage import materialize

BROADCAST_VALUES = 1 << 19


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    size: str,
    values_per_group: int = 4,
    broadcast_values: int = BROADCAST_VALUES,
) -> DataFrame:
    """Inner-join `df` with a lookup table that has one row per key, without shuffling hot keys.

    `size` names the column of `lookup` that holds each key's row count. If the lookup table is
    small enough, all of it is broadcast. Otherwise only its hot keys, which are necessarily few,
    are broadcast, and the remaining keys use a regular shuffle join.
    """
    join_keys = list(join_keys)
    max_broadcast_rows = max(1, broadcast_values // values_per_group)
    if (local_lookup := localize_if_small(lookup, max_broadcast_rows)) is not None:
        return df.join(F.broadcast(local_lookup), join_keys)

    lookup = materialize(lookup, "group-facts")
    is_hot_key = F.col(size) > lookup.agg(F.sum(size)).first()[0] / max_broadcast_rows
    hot_lookup = F.broadcast(lookup.filter(is_hot_key))
    non_skewed_rows = df.join(hot_lookup, join_keys, "left_anti")
    return df.join(hot_lookup, join_keys).unionByName(
        non_skewed_rows.join(lookup.filter(~is_hot_key), join_keys)
    )
