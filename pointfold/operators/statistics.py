"""Per-cluster statistics. Map-side partial aggregation keeps large clusters from causing skew."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded
from pointfold.functions.vectors import UNROLL_LIMIT, constant_array
from pointfold.models import DEFAULT_GATE, RETAINED, Tiers

BY_CLUSTER = ("cluster_id",)


def aggregate_vectors(
    points: DataFrame, dimension: int, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return each group's count `n` and one vector per SQL aggregate, applied to each coordinate `{x}`."""
    if dimension <= UNROLL_LIMIT:
        vector_cols = [
            F.expr(
                f"array({', '.join(sql.format(x=f'features[{axis}]') for axis in range(dimension))}) AS {name}"
            )
            for name, sql in aggregates.items()
        ]
        return (
            points.groupBy(*keys)
            .agg(F.count("*").alias("n"), *vector_cols)
            .filter("n > 0")
        )

    axis_stats = (
        points.select(*keys, F.posexplode("features").alias("axis", "x"))
        .groupBy(*keys, "axis")
        .agg(
            F.count("*").alias("n"),
            *(
                F.expr(sql.format(x="x")).alias(name)
                for name, sql in aggregates.items()
            ),
        )
    )
    axes = F.sort_array(F.collect_list(F.struct("axis", *aggregates))).alias("axes")
    vector_cols = [F.col("axes")[name].alias(name) for name in aggregates]
    return axis_stats.groupBy(*keys, "n").agg(axes).select(*keys, "n", *vector_cols)


def summarize(
    points: DataFrame, dimension: int, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Return each cluster's sufficient statistics: `n`, `sums` and `sumsqs`."""
    return aggregate_vectors(
        points, dimension, keys, sums="sum({x})", sumsqs="sum({x} * {x})"
    )


def summarize_routed(routed: DataFrame, dimension: int) -> tuple[Tiers, int]:
    """Return summaries of the points `route` assigned to main and side clusters, and the retained count."""
    summaries = summarize(routed, dimension, ["tier", "cluster_id"])
    rows = collect_bounded(summaries, 2 * dimension + 1, "the cluster summaries")
    return Tiers.from_rows(rows, dimension), sum(
        row.n for row in rows if row.tier == RETAINED
    )


def centroids(
    points: DataFrame, dimension: int, keys: Sequence[str] = BY_CLUSTER
) -> DataFrame:
    """Return each cluster's size `n` and mean vector `centroid`."""
    return aggregate_vectors(points, dimension, keys, centroid="avg({x})")


def moments(
    points: DataFrame,
    dimension: int,
    keys: Sequence[str] = BY_CLUSTER,
    variance_floor: float = DEFAULT_GATE.variance_floor,
) -> DataFrame:
    """Return each cluster's size `n`, mean `mu` and population standard deviation `sigma`.

    Variances are clamped to at least `variance_floor`. Spark's running variance is exactly 0 for a
    constant coordinate, whereas sums of squares would introduce rounding error.
    """
    sigma_sql = f"sqrt(greatest(var_pop({{x}}), {variance_floor!r}D))"
    return aggregate_vectors(points, dimension, keys, mu="avg({x})", sigma=sigma_sql)


def fit_scaling(points: DataFrame, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the global `mu` and `sigma`, or zeros and ones for empty input."""
    global_stats = moments(points, dimension, keys=()).collect()
    if not global_stats:
        return np.zeros(dimension), np.ones(dimension)
    return np.array(global_stats[0].mu), np.array(global_stats[0].sigma)


def standardize(points: DataFrame, mu: np.ndarray, sigma: np.ndarray) -> DataFrame:
    """Replace `features` with (features - mu) / sigma."""
    pairs = list(zip(mu.tolist(), sigma.tolist()))
    if len(pairs) <= UNROLL_LIMIT:
        terms = (
            f"(features[{axis}] - double('{m}')) / double('{s}')"
            for axis, (m, s) in enumerate(pairs)
        )
        return points.withColumn("features", F.expr(f"array({', '.join(terms)})"))
    scales = constant_array(
        [{"mu": m, "sigma": s} for m, s in pairs], "struct<mu double, sigma double>"
    )
    return points.withColumn(
        "features",
        F.zip_with("features", scales, lambda x, scale: (x - scale.mu) / scale.sigma),
    )


def by_dimension(df: DataFrame, **vector_cols: str) -> DataFrame:
    """Explode vectors into one row per `dim`. Each keyword maps an output column to its source vector column."""
    zipped = F.arrays_zip(
        *(F.col(source_col).alias(name) for name, source_col in vector_cols.items())
    )
    other_cols = [name for name in df.columns if name not in vector_cols.values()]
    return df.select(*other_cols, F.posexplode(zipped).alias("dim", "_values")).select(
        *other_cols, "dim", "_values.*"
    )
