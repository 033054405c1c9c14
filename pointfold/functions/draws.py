"""Deterministic, hash-based random values that depend only on an id and a seed.

Unlike `rand` and `DataFrame.sample`, they are stable across repartitioning and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def in_sample(id_column: str, fraction: float, seed: int) -> Column:
    """Return a predicate that samples about `fraction` of the ids, reproducible in any SQL engine.

    An id is sampled if the first 32 bits of the MD5 of '<seed>:<id>' are below `fraction * 2**32`.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    threshold = math.ceil(fraction * 2**32)
    if threshold == 2**32:
        return F.lit(True)
    return (
        F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")))
        < f"{threshold:08x}"
    )


def random_rank(id_column: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit sort key for each id."""
    return F.xxhash64(F.lit(seed).cast("long"), id_column)


def uniform(id_column: str, seed: int) -> Column:
    """Return a uniform pseudorandom value in [0, 1) for each id."""
    return F.shiftrightunsigned(random_rank(id_column, seed), 11) / float(1 << 53)
