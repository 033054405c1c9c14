"""Vector compression to one byte per subvector, using fixed pivots to prune most distance evaluations.

Implements product quantisation (Jégou, Douze and Schmid, 2011) with LAESA search (Micó, Oncina and
Vidal, 1994). All comparisons use integers, so results do not depend on how the rows are partitioned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size, create_local_df
from pointfold.functions.kernels import (
    select_farthest_points,
    iter_tiles,
    to_matrix,
    to_vectors,
)
from pointfold.functions.vectors import constant_array, is_finite
from pointfold.llm.documents import temp_column_name
from pointfold.llm.shuffles import settle

# For integer components up to this magnitude, batch sums are exact and square root rounding error is barely over 1.
MAX_COMPONENT = 1 << 40
ROUNDING_TOLERANCE = 2
_MAX_LONG = np.iinfo(np.int64).max
_RESULT_COLUMNS = {"code": "binary", "error": "long", "evaluations": "int"}
CODEBOOK_SCHEMA = "part int, entry int, components array<long>, scale long"


class CompressionResult(NamedTuple):
    """The encoded rows and the integer `codebooks`, indexed by (part, entry, component)."""

    vectors: DataFrame
    codebooks: np.ndarray
    scale: int

    def restored(self, code_col: str = "code") -> Column:
        """Decode `code_col` into the reconstructed vector, in the units of the input."""
        codebooks = constant_array(
            (self.codebooks / self.scale).tolist(), "array<array<double>>"
        )

        def lookup_entry(codebook: Column, part: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code_col, part + 1, F.lit(1))), 16, 10).cast(
                    "int"
                )
            ]

        return F.flatten(F.transform(codebooks, lookup_entry))

    def codebook_table(self) -> DataFrame:
        """Return one row per codebook entry, to be stored with the codes and passed to `encode_vectors`."""
        indices = np.ndindex(self.codebooks.shape[:2])
        rows = [
            (*index, self.codebooks[index].tolist(), self.scale) for index in indices
        ]
        return create_local_df(self.vectors.sparkSession, rows, CODEBOOK_SCHEMA)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    pivots: int = 6,
) -> CompressionResult:
    """Split `embedding` into `parts` equal-length subvectors, train a codebook for each, and encode every row.

    Each component x is quantised to the integer floor(`scale` * x). Codebooks are initialised from the
    rows with the smallest `vec_id` (nulls last, ties broken by vector), and are smaller if there are
    fewer rows than `entries`. Each round assigns every subvector to its nearest entry (lowest index
    on ties) and updates each used entry to the floor of the mean of its subvectors.

    Distances from each subvector to a fixed set of `pivots` are precomputed and stored with the rows.
    They give a lower bound on the distance to every entry and do not affect the codes. Each round is
    a single scan that shuffles only the tasks' partial sums.

    Returns the rows with `code` (one byte per subvector), `error` (the squared distance in integer
    units, null if it overflows a long) and `evaluations` (the number of exact distance computations).
    Input columns with those names are replaced. Duplicate rows each count, and empty input gives empty
    codebooks. A row is dropped if its vector is null or empty, contains a null, NaN or infinity, or does
    not have the most common length divisible by `parts`. Raises `ValueError` if the magnitude of a
    scaled component exceeds `MAX_COMPONENT`.
    """
    if min(parts, entries, scale, pivots) < 1 or entries > 256 or rounds < 0:
        raise ValueError(
            "parts, entries, scale and pivots must be positive, entries at most 256, rounds not negative"
        )
    valid_df = _filter_valid_vectors(vectors, parts, scale).drop(*_RESULT_COLUMNS)
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .select("embedding")
        .collect()
    )
    if not seed_rows:
        empty_df = valid_df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in _RESULT_COLUMNS.items()}
        )
        return CompressionResult(
            empty_df, np.zeros((parts, 0, 0), dtype=np.int64), scale
        )

    codebooks = _to_integer_subvectors(
        np.array([row[0] for row in seed_rows], dtype=float), parts, scale
    )
    check_model_size(2 * codebooks.size, "the codebooks")
    search = _PivotSearch.among(codebooks, pivots, scale)
    distances_col = temp_column_name()
    distances_df = settle(
        valid_df.withColumn(distances_col, search.measure(F.col("embedding"))),
        "pivot-distances",
    )
    for _ in range(rounds):
        codebooks = search.improve(
            distances_df.select("embedding", distances_col), codebooks
        )
    encoded_cols = F.inline(
        F.array(search.encode(F.col("embedding"), F.col(distances_col), codebooks))
    )
    return CompressionResult(
        distances_df.select("*", encoded_cols).drop(distances_col), codebooks, scale
    )


def encode_vectors(
    vectors: DataFrame, codebook_table: DataFrame, pivots: int = 6
) -> CompressionResult:
    """Encode new rows with a stored `codebook_table`, so their codes are compatible with existing ones.

    Does not train, write data or shuffle the rows. Output columns and invalid-row handling match
    `compress_vectors`, except that the codebooks determine the required vector length. Raises
    `ValueError` if the codebook table is empty or has missing or duplicate entries.
    """
    if pivots < 1:
        raise ValueError("pivots must be positive")
    codebooks, scale = _load_codebooks(codebook_table)
    n_parts, _, subvector_dim = codebooks.shape
    valid_df = _filter_valid_vectors(
        vectors.filter(F.size("embedding") == n_parts * subvector_dim), n_parts, scale
    ).drop(*_RESULT_COLUMNS)
    search = _PivotSearch.among(codebooks, pivots, scale)
    embedding = F.col("embedding")
    encoded_cols = F.inline(
        F.array(search.encode(embedding, search.measure(embedding), codebooks))
    )
    return CompressionResult(valid_df.select("*", encoded_cols), codebooks, scale)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each subvector to each pivot, rounded down."""
    return np.stack(
        [_floor_sqrt(_squared_distances(parts, pivot)) for pivot in pivots], axis=1
    )


def nearest_entries(
    parts: np.ndarray,
    part_pivot_dists: np.ndarray,
    codebook: np.ndarray,
    entry_pivot_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each subvector's nearest entry (lowest index on ties), squared distance and evaluation count.

    By the triangle inequality, the distance from a subvector to an entry is at least the difference
    between their distances to any pivot. Entries are evaluated in ascending order of this lower bound
    until it exceeds the best distance found so far.
    """
    lower_bounds = (
        np.abs(part_pivot_dists.T[:, :, None] - entry_pivot_dists.T[:, None, :]).max(
            axis=0
        )
        - ROUNDING_TOLERANCE
    )
    nearest, *remaining_candidates = lower_bounds.argsort(
        axis=1, kind="stable"
    ).T.copy()
    min_sq_dists = _squared_distances(parts, codebook[nearest])
    active = np.arange(len(parts))
    evaluations = np.ones(len(parts), dtype=np.int32)
    for candidates in remaining_candidates:
        active = active[
            lower_bounds[active, candidates[active]]
            <= _floor_sqrt(min_sq_dists[active])
        ]
        if not len(active):
            break
        entry_ids = candidates[active]
        sq_dists = _squared_distances(parts[active], codebook[entry_ids])
        is_better = (sq_dists < min_sq_dists[active]) | (
            sq_dists == min_sq_dists[active]
        ) & (entry_ids < nearest[active])
        nearest[active[is_better]], min_sq_dists[active[is_better]] = (
            entry_ids[is_better],
            sq_dists[is_better],
        )
        evaluations[active] += 1
    return nearest, min_sq_dists, evaluations


class _PivotSearch(NamedTuple):
    """Distributed steps of the nearest-entry search. `pivots` is indexed by (part, pivot, component)."""

    pivots: np.ndarray
    scale: int

    @classmethod
    def among(cls, codebooks: np.ndarray, pivots: int, scale: int) -> Self:
        """Select pivots from each codebook by farthest-point sampling."""
        pivot_vectors = [
            codebook[
                np.resize(
                    select_farthest_points(codebook.astype(float), pivots), pivots
                )
            ]
            for codebook in codebooks
        ]
        return cls(np.array(pivot_vectors), scale)

    def measure(self, vectors: Column) -> Column:
        @F.arrow_udf("array<long>")
        def compute_pivot_distances(batch: pa.Array) -> pa.Array:
            return to_vectors(
                np.hstack(list(map(pivot_distances, self._parts(batch), self.pivots)))
            )

        return compute_pivot_distances(vectors)

    def improve(self, distances_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
        """Run one k-means iteration over (vector, pivot distances) rows and return the updated codebooks."""
        entry_pivot_dists = list(map(pivot_distances, codebooks, self.pivots))
        shape = (*codebooks.shape[:2], 1 + codebooks.shape[2])

        def compute_partial_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                totals = np.zeros(shape, dtype=np.int64)
                for part, _, subvectors, (nearest, *_) in self._search(
                    *batch.columns, codebooks, entry_pivot_dists
                ):
                    for column, values in zip(totals[part].T, [1, *subvectors.T]):
                        np.add.at(column, nearest, values)
                yield pa.record_batch(
                    [np.arange(totals.size), totals.ravel()], names=["cell", "total"]
                )

        grouped = distances_df.mapInArrow(
            compute_partial_totals, "cell long, total long"
        ).groupBy("cell")
        cell_totals = sorted(
            grouped.agg(F.sum(F.col("total").cast("decimal(38, 0)"))).collect()
        )
        counts, sums = np.split(
            np.array([int(total) for _, total in cell_totals], dtype=object).reshape(
                shape
            ),
            [1],
            axis=2,
        )
        return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
            np.int64
        )

    def encode(
        self, vectors: Column, distances: Column, codebooks: np.ndarray
    ) -> Column:
        entry_pivot_dists = list(map(pivot_distances, codebooks, self.pivots))

        @F.arrow_udf(", ".join(map(" ".join, _RESULT_COLUMNS.items())))
        def encode_batch(batch: pa.Array, batch_distances: pa.Array) -> pa.Array:
            codes = np.zeros((len(batch), len(codebooks)), dtype=np.uint8)
            errors = np.zeros(len(batch), dtype=object)
            evaluations = np.zeros(len(batch), dtype=np.int32)
            for part, rows, _, (nearest, min_sq_dists, n_evaluated) in self._search(
                batch, batch_distances, codebooks, entry_pivot_dists
            ):
                codes[rows, part] = nearest
                errors[rows] += min_sq_dists
                evaluations[rows] += n_evaluated
            errors = pa.array(np.where(errors <= _MAX_LONG, errors, None), pa.int64())
            columns = [
                pa.array(map(bytes, codes), pa.binary()),
                errors,
                pa.array(evaluations),
            ]
            return pa.StructArray.from_arrays(columns, list(_RESULT_COLUMNS))

        return encode_batch(vectors, distances)

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        n_parts, _, subvector_dim = self.pivots.shape
        return _to_integer_subvectors(
            to_matrix(vectors, n_parts * subvector_dim), n_parts, self.scale
        )

    def _search(
        self,
        vectors: pa.Array,
        distances: pa.Array,
        codebooks: np.ndarray,
        entry_pivot_dists: list[np.ndarray],
    ) -> Iterator[tuple[int, slice, np.ndarray, tuple]]:
        """Yield (part index, row slice, subvectors, `nearest_entries` result) for each part and tile of rows."""
        part_pivot_dists = (
            distances.flatten().to_numpy().reshape(len(vectors), *self.pivots.shape[:2])
        )
        for part, subvectors in enumerate(self._parts(vectors)):
            for rows in iter_tiles(len(subvectors), codebooks.shape[1]):
                result = nearest_entries(
                    subvectors[rows],
                    part_pivot_dists[rows, part],
                    codebooks[part],
                    entry_pivot_dists[part],
                )
                yield part, rows, subvectors[rows], result


def _load_codebooks(table: DataFrame) -> tuple[np.ndarray, int]:
    check_model_size(
        table.selectExpr("zeroifnull(sum(3 + size(components)))").first()[0],
        "the codebooks",
    )
    rows = sorted(table.select("part", "entry", "components", "scale").collect())
    if len({(row.scale, len(row.components)) for row in rows}) != 1:
        raise ValueError("the codebooks must have entries, all of one scale and length")
    shape = rows[-1].part + 1, rows[-1].entry + 1
    if shape[1] > 256 or [row[:2] for row in rows] != list(np.ndindex(shape)):
        raise ValueError(
            "every part must have the same entries, at most 256, each once and numbered from 0"
        )
    return (
        np.array([row.components for row in rows], dtype=np.int64).reshape(*shape, -1),
        rows[0].scale,
    )


def _filter_valid_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    length = F.size("embedding")
    finite_df = vectors.filter(is_finite("embedding") & (length % parts == 0))
    max_magnitude = F.max(
        F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    )
    length_stats = finite_df.groupBy(length.alias("length")).agg(
        F.count("*").alias("n"), max_magnitude.alias("largest")
    )
    most_common = length_stats.orderBy(F.desc("n"), "length").first()
    if most_common is None:
        return finite_df
    if most_common.largest * scale > MAX_COMPONENT:
        raise ValueError(
            f"a component of size {most_common.largest} is too large for the scale {scale}"
        )
    return finite_df.filter(length == most_common.length)


def _to_integer_subvectors(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Quantise vectors to integers and split them into an array indexed by (part, vector, component)."""
    return np.stack(
        np.split(
            np.floor(vectors.astype(float) * scale).astype(np.int64), parts, axis=1
        )
    )


def _squared_distances(parts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute exact squared distances, falling back to Python integers when int64 could overflow."""
    diffs = parts - targets
    if int(np.abs(diffs).max(initial=0)) ** 2 * diffs.shape[1] > _MAX_LONG:
        return (diffs.astype(object) ** 2).sum(axis=1)
    return np.einsum("ij,ij->i", diffs, diffs)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float)).astype(np.int64)
