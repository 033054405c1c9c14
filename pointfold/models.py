"""Small, immutable clustering models that are shipped to every task.

Their size depends on the number of clusters, never on the number of points, and is validated
on construction.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from pointfold.bounded import check_model_size, collect_bounded
from pointfold.functions.kernels import (
    match,
    compute_moments,
    sums_by_label,
    to_vectors,
)

# BFR tier names: the discard set (main clusters), the compression set (side clusters) and the
# retained set (unassigned points).
MAIN = "DS"
SIDE = "CS"
RETAINED = "RS"

OUTLIER = -1


@dataclass(frozen=True, eq=False)
class Centroids:
    """A k-means model: centroids in ascending order of cluster id."""

    ids: np.ndarray
    centres: np.ndarray

    def __post_init__(self) -> None:
        check_model_size(self.centres.size, "the centroids")

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    @classmethod
    def numbered(cls, centres: np.ndarray) -> Self:
        """Build a model with consecutive cluster ids from 0, in the order of `centres`."""
        return cls(np.arange(len(centres)), np.asarray(centres, dtype=float))

    @classmethod
    def from_rows(cls, rows: Iterable[Row], dimension: int) -> Self:
        """Build a model from (cluster_id, centroid) rows in any order."""
        rows = sorted(rows, key=lambda row: row["cluster_id"])
        return cls(
            _column_to_int_array(rows, "cluster_id"),
            _column_to_matrix(rows, "centroid", dimension),
        )

    @classmethod
    def from_frame(cls, df: DataFrame, dimension: int) -> Self:
        return cls.from_rows(collect_bounded(df, dimension, "the centroids"), dimension)

    def take(self, selection: np.ndarray) -> Self:
        return type(self)(self.ids[selection], self.centres[selection])

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return a (cluster_id, centroid) DataFrame with any extra per-cluster `columns`."""
        table = pa.table(
            {"cluster_id": self.ids, "centroid": to_vectors(self.centres), **columns}
        )
        return spark.createDataFrame(table)


@dataclass(frozen=True, eq=False)
class Summaries:
    """Additive sufficient statistics for each cluster, in ascending order of cluster id.

    Each row of `totals` is a count, then a sum per coordinate, then a sum of squares per coordinate.
    """

    ids: np.ndarray
    totals: np.ndarray

    def __post_init__(self) -> None:
        check_model_size(self.totals.size, "the cluster summaries")

    def __len__(self) -> int:
        return len(self.ids)

    def __add__(self, other: Self) -> Self:
        """Merge two sets of summaries, summing their statistics by cluster id."""
        return self._pooled(
            np.concatenate([self.ids, other.ids]),
            np.vstack([self.totals, other.totals]),
        )

    @property
    def dimension(self) -> int:
        return self.totals.shape[1] // 2

    @property
    def counts(self) -> np.ndarray:
        return self.totals[:, 0].astype(np.int64)

    @property
    def sums(self) -> np.ndarray:
        return self.totals[:, 1 : 1 + self.dimension]

    @property
    def sumsqs(self) -> np.ndarray:
        return self.totals[:, 1 + self.dimension :]

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.totals[:, :1]

    @property
    def n_points(self) -> int:
        return int(self.counts.sum())

    @property
    def next_id(self) -> int:
        """The highest cluster id plus one, or 0 if there are no clusters."""
        return int(self.ids[-1]) + 1 if len(self) else 0

    def variances(self, floor: float) -> np.ndarray:
        """Return the population variance per coordinate, clamped to a minimum of `floor`."""
        return compute_moments(self.totals, floor)[1]

    def take(self, selection: np.ndarray | slice) -> Self:
        return type(self)(self.ids[selection], self.totals[selection])

    def relabel(self, ids: np.ndarray) -> Self:
        """Assign new cluster ids, merging summaries that map to the same id."""
        return self._pooled(np.asarray(ids, dtype=np.int64), self.totals)

    def renumber(self) -> Self:
        """Assign consecutive cluster ids starting from 0."""
        return type(self)(np.arange(len(self)), self.totals)

    @classmethod
    def empty(cls, dimension: int) -> Self:
        return cls.from_rows([], dimension)

    @classmethod
    def from_rows(cls, rows: list[Row] | list[dict], dimension: int) -> Self:
        """Build summaries from (cluster_id, n, sums, sumsqs) rows in any order."""
        rows = sorted(rows, key=lambda row: row["cluster_id"])
        stats = [
            _column_to_int_array(rows, "n"),
            _column_to_matrix(rows, "sums", dimension),
            _column_to_matrix(rows, "sumsqs", dimension),
        ]
        return cls(_column_to_int_array(rows, "cluster_id"), np.column_stack(stats))

    @classmethod
    def from_frame(cls, df: DataFrame, dimension: int) -> Self:
        return cls.from_rows(
            collect_bounded(df, 2 * dimension + 1, "the cluster summaries"), dimension
        )

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "cluster_id": self.ids,
                "n": self.counts,
                "sums": to_vectors(self.sums),
                "sumsqs": to_vectors(self.sumsqs),
            }
        )

    def to_rows(self) -> list[dict]:
        return self.to_table().to_pylist()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_table())

    @classmethod
    def _pooled(cls, ids: np.ndarray, totals: np.ndarray) -> Self:
        unique_ids, group_indices = np.unique(ids, return_inverse=True)
        return cls(
            unique_ids,
            sums_by_label(group_indices, totals, len(unique_ids)).astype(float),
        )


@dataclass(frozen=True, eq=False)
class Tiers:
    """The main and side clusters of an incremental (BFR) clustering. Each tier has its own id space."""

    main: Summaries
    side: Summaries

    def __add__(self, other: Self) -> Self:
        return type(self)(self.main + other.main, self.side + other.side)

    @property
    def dimension(self) -> int:
        return self.main.dimension

    @property
    def totals(self) -> np.ndarray:
        """The statistics of the main clusters, followed by those of the side clusters."""
        return np.vstack([self.main.totals, self.side.totals])

    @property
    def n_points(self) -> int:
        return self.main.n_points + self.side.n_points

    @classmethod
    def from_rows(cls, rows: list[Row] | list[dict], dimension: int) -> Self:
        """Build both tiers from (tier, cluster_id, n, sums, sumsqs) rows."""
        main_rows, side_rows = (
            [row for row in rows if row["tier"] == tier] for tier in (MAIN, SIDE)
        )
        return cls(
            Summaries.from_rows(main_rows, dimension),
            Summaries.from_rows(side_rows, dimension),
        )

    @classmethod
    def from_frame(cls, df: DataFrame, dimension: int) -> Self:
        return cls.from_rows(
            collect_bounded(df, 2 * dimension + 1, "the cluster summaries"), dimension
        )

    def to_table(self) -> pa.Table:
        tier_names = pa.array(
            [MAIN] * len(self.main) + [SIDE] * len(self.side), pa.string()
        )
        return pa.concat_tables(
            [self.main.to_table(), self.side.to_table()]
        ).add_column(0, "tier", tier_names)

    def to_rows(self) -> list[dict]:
        return self.to_table().to_pylist()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_table().combine_chunks())


@dataclass(frozen=True)
class Gate:
    """The Mahalanobis distance threshold for assigning a point to a cluster.

    The cluster must contain more than one point, and the diagonal Mahalanobis distance must be
    strictly below `alpha` times the square root of the dimension. Variances are clamped to at least
    `variance_floor`, so a cluster that is constant in a coordinate rejects points that differ in it.
    """

    alpha: float = 2.0
    variance_floor: float = 1e-10

    def __post_init__(self) -> None:
        if self.alpha <= 0 or self.variance_floor <= 0:
            raise ValueError("alpha and variance_floor must be positive")

    def radius(self, dimension: int) -> float:
        return self.alpha * math.sqrt(dimension)

    @staticmethod
    def eligible(summaries: Summaries) -> Summaries:
        """Return the clusters with at least two points, the minimum needed to estimate a variance."""
        return summaries.take(summaries.counts > 1)

    def targets(
        self, clusters: Summaries | Tiers
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the key columns, means and variances of the eligible clusters, in order of precedence."""
        is_eligible = clusters.totals[:, 0] > 1
        cluster_keys = (
            clusters.to_table()
            .drop_columns(["n", "sums", "sumsqs"])
            .filter(is_eligible)
        )
        return cluster_keys, *compute_moments(
            clusters.totals[is_eligible], self.variance_floor
        )

    def match(self, vectors: np.ndarray, summaries: Summaries) -> np.ndarray:
        """Return the id of the nearest eligible cluster within the threshold, or -1, for a small in-memory batch."""
        eligible = self.eligible(summaries)
        means, variances = compute_moments(eligible.totals, self.variance_floor)
        return np.append(eligible.ids, OUTLIER)[
            match(vectors, means, variances, self.radius(summaries.dimension))
        ]


DEFAULT_GATE = Gate()


def _column_to_int_array(rows: list, column: str) -> np.ndarray:
    return np.array([row[column] for row in rows], dtype=np.int64)


def _column_to_matrix(rows: list, column: str, dimension: int) -> np.ndarray:
    vectors = [row[column] for row in rows]
    if any(vector is None or len(vector) != dimension for vector in vectors):
        raise ValueError(f"every value of {column} must be {dimension} numbers")
    return np.array(vectors, dtype=float).reshape(len(rows), dimension)
