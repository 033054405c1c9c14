"""Validation, profiling and sampling of point tables.

A point table has a `point_id` (bigint, never null) and `features` (array of doubles). Unless
documented otherwise, operators expect vectors that have been validated by `as_points`.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.draws import DEFAULT_SEED, in_sample, random_rank
from pointfold.functions.vectors import is_finite, is_valid


class InvalidPointError(ValueError):
    """Raised when strict validation finds an invalid point."""


def as_points(
    df: DataFrame,
    dimension: int,
    id_column: str = "point_id",
    features_column: str = "features",
    on_invalid: Literal["drop", "null", "error"] = "drop",
) -> DataFrame:
    """Convert a DataFrame with an id and a numeric array to a point table, keeping other columns.

    A valid vector has exactly `dimension` finite values. For an invalid one, `on_invalid` drops the
    row (`drop`), sets the vector to null (`null`) or raises `InvalidPointError` (`error`).
    """
    if dimension < 1:
        raise ValueError(f"dimension must be at least 1, got {dimension}")
    df = df.withColumnsRenamed({id_column: "point_id", features_column: "features"})
    valid = is_valid("features", dimension)
    features = F.col("features").cast("array<double>")
    if on_invalid == "drop":
        df = df.filter(valid)
    elif on_invalid == "null":
        features = F.when(valid, features)
    elif on_invalid != "error":
        raise ValueError(
            f"on_invalid must be 'drop', 'null' or 'error', got {on_invalid!r}"
        )
    elif invalid_row := df.filter(~valid).select("point_id").first():
        raise InvalidPointError(
            f"point {invalid_row.point_id} is not {dimension} finite numbers"
        )
    return df.withColumns(
        {"point_id": F.col("point_id").cast("long"), "features": features}
    )


def vector_error_reason(dimension: int) -> Column:
    """Return the reason `features` is invalid (missing, wrong_length or not_finite), or null if it is valid."""
    length = F.zeroifnull(F.array_size("features"))
    length_error = F.when(length == 0, "missing").when(
        length != dimension, "wrong_length"
    )
    return length_error.when(~is_finite("features"), "not_finite")


def profile(df: DataFrame) -> DataFrame:
    """Profile an unvalidated point table in one row: row count, inferred dimension and error counts by type.

    The dimension is the most frequent length of the non-empty vectors (smallest on ties). The
    table is scanned once; later steps operate on one row per distinct length.
    """
    length = F.coalesce(F.array_size("features"), F.lit(0))
    finite = F.col("finite")
    length_stats = (
        df.select(
            "point_id", length.alias("length"), is_finite("features").alias("finite")
        )
        .groupBy("length")
        .agg(
            F.count("*").alias("n"),
            F.count_if(finite).alias("n_finite"),
            F.min(F.when(finite, F.col("point_id"))).alias("min_id"),
            F.max(F.when(finite, F.col("point_id"))).alias("max_id"),
        )
    )
    modal_length = F.expr("max_by(length, IF(length > 0, struct(n, -length), NULL))")
    return length_stats.withColumn(
        "dimension", modal_length.over(Window.partitionBy())
    ).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "max(dimension) AS dimension",
        "coalesce(sum(n) FILTER (WHERE length = 0), 0) AS n_missing",
        "coalesce(sum(n) FILTER (WHERE length NOT IN (0, dimension)), 0) AS n_wrong_length",
        "coalesce(sum(n - n_finite) FILTER (WHERE length = dimension), 0) AS n_not_finite",
        "coalesce(sum(n_finite) FILTER (WHERE length = dimension), 0) AS n_valid",
        "min(min_id) FILTER (WHERE length = dimension) AS min_id",
        "max(max_id) FILTER (WHERE length = dimension) AS max_id",
    )


def signature(predicate: str = "true") -> Column:
    """Return an order-independent fingerprint aggregate (count and hash) of the points matching `predicate`."""
    checksum_expr = f"bit_xor(xxhash64(point_id, features)) FILTER (WHERE {predicate})"
    return F.expr(
        f"concat_ws(':', count_if({predicate}), hex({checksum_expr})) AS signature"
    )


def exclude_ids(points: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the points whose id is not in `excluded_ids`, which may contain duplicates."""
    return points.join(
        excluded_ids.select("point_id").distinct(), "point_id", "left_anti"
    )


def flag_sample(
    points: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `sampled` column that is true for each point with probability `fraction`."""
    return points.withColumn("sampled", in_sample("point_id", fraction, seed))


def split_sample(
    points: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return a Bernoulli sample and its complement. Both are filters, so no shuffle is needed."""
    is_sampled = in_sample("point_id", fraction, seed)
    return points.filter(is_sampled), points.filter(~is_sampled)


def random_points(points: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample `count` points uniformly without replacement."""
    ranked = points.withColumn("_rank", random_rank("point_id", seed))
    return ranked.orderBy("_rank", "point_id").limit(count).drop("_rank")


def random_point(points: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the first point that `random_points` would sample, with the input row count as `n_candidates`."""
    sampled_point = F.min_by(
        F.struct("point_id", "features"), random_rank("point_id", seed)
    )
    return (
        points.agg(sampled_point.alias("drawn"), F.count("*").alias("n_candidates"))
        .filter("n_candidates > 0")
        .select("drawn.*", "n_candidates")
    )
