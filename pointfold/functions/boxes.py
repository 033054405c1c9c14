"""Exact neighbour search within a task, using a k-d tree to avoid all-pairs comparison."""

from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np

from pointfold.functions.kernels import TILE_PAIRS, squared_distances, iter_tiles

# Leaf size: up to this many vectors, a matrix product is cheaper than splitting the node again.
BOX_VECTORS = 1024
# Number of pairs prefiltered per batch before the candidates are extracted.
SCREEN_PAIRS = 1 << 19


class KDTreeNode:
    """A non-empty k-d tree node with a bounding box, split lazily when that speeds up a search.

    A query visits only the leaves within its search radius. Each leaf prefilters pairs with a
    matrix product, allowing for rounding error.
    """

    def __init__(
        self, vectors: np.ndarray, positions: np.ndarray | None = None
    ) -> None:
        self.vectors = vectors
        self.positions = np.arange(len(vectors)) if positions is None else positions
        self.slack = 8 * (vectors.shape[1] + 4) * np.finfo(float).eps
        # Store one vector per column, since NumPy is only fast along long contiguous axes.
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1, keepdims=True), self.columns.max(
            axis=1, keepdims=True
        )
        sorted_sample = np.sort(vectors[:: len(vectors) // 128 + 1], axis=0)
        self.origin = sorted_sample[len(sorted_sample) // 2, :, None]
        tail = len(sorted_sample) // 8
        self.axis = (sorted_sample[-1 - tail] - sorted_sample[tail]).argmax()

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, count: int, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to `count` nearest neighbours within each query's radius.

        Returns (query index, distance, id) arrays, sorted by those keys in that order.
        """
        top_k = np.empty(0, dtype=np.intp), np.empty(0), ids[:0]
        for rows, indices in self.candidates(queries, radii, count):
            distances = np.sqrt(
                paired_squared_distances(queries, rows, self.vectors, indices)
            )
            hits = np.flatnonzero(distances <= radii[rows])
            rows, distances, nn_ids = map(
                np.concatenate,
                zip(top_k, (rows[hits], distances[hits], ids[indices[hits]])),
            )
            order = np.lexsort([nn_ids, distances, rows])
            sizes = np.bincount(rows)
            order = order[
                np.arange(len(rows)) - (sizes.cumsum() - sizes).repeat(sizes) < count
            ]
            top_k = rows[order], distances[order], nn_ids[order]
        return top_k

    def candidates(
        self, queries: np.ndarray, radii: np.ndarray, count: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, vector indices) that may be within the query's radius.

        If `count` is set, pairs that cannot be among a query's `count` nearest neighbours may be pruned.
        """
        queries_t = np.ascontiguousarray(queries.T, dtype=float)
        leaf_size = max(BOX_VECTORS, 4 * count)
        with np.errstate(over="ignore"):
            cutoffs = radii**2 * (1 + self.slack) + np.finfo(float).tiny
        if 0 < count <= len(self.vectors):
            for leaf, rows in self._own_parts(
                queries_t, np.flatnonzero(np.isinf(cutoffs)), leaf_size
            ):
                for batch, terms in leaf._terms(queries_t, rows):
                    cutoffs[batch] = np.fmin(cutoffs[batch], leaf._enough(terms, count))

        buffer, num_pairs = [], 0
        for leaf, rows in self._parts_in_reach(
            queries_t, np.arange(len(queries)), cutoffs, leaf_size
        ):
            for batch, terms in leaf._terms(queries_t, rows):
                query_idx, vector_idx = leaf._screen(terms, cutoffs[batch])
                if count and len(query_idx) > 2 * count * len(batch):
                    cutoffs[batch] = np.fmin(cutoffs[batch], leaf._enough(terms, count))
                    query_idx, vector_idx = leaf._screen(terms, cutoffs[batch])
                buffer.append((batch[query_idx], leaf.positions[vector_idx]))
                num_pairs += len(query_idx)
                if num_pairs > TILE_PAIRS + 4 * count * len(queries):
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, num_pairs = [], 0
        if num_pairs:
            yield tuple(map(np.concatenate, zip(*buffer)))

    @cached_property
    def _halves(self) -> list[Self]:
        middle = len(self.vectors) // 2
        halves = np.split(self.columns[self.axis].argpartition(middle), [middle])
        return [
            KDTreeNode(self.columns.take(half, axis=1).T, self.positions[half])
            for half in halves
        ]

    def _is_worth_halving(self, rows: np.ndarray, leaf_size: int) -> bool:
        return (
            len(self.vectors) > leaf_size
            and len(rows) > 64
            and len(rows) * len(self.vectors) > TILE_PAIRS
        )

    def _own_parts(
        self, queries_t: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Route each query to a single leaf and yield each leaf with its query indices."""
        if self._is_worth_halving(rows, leaf_size):
            lower, upper = self._halves
            is_upper = queries_t[self.axis, rows] >= upper.low[self.axis]
            yield from lower._own_parts(queries_t, rows[~is_upper], leaf_size)
            yield from upper._own_parts(queries_t, rows[is_upper], leaf_size)
        elif len(rows):
            yield self, rows

    def _parts_in_reach(
        self,
        queries_t: np.ndarray,
        rows: np.ndarray,
        cutoffs: np.ndarray,
        leaf_size: int,
    ) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield each leaf with the queries whose squared distance to its bounding box is within their cutoff."""
        deltas = queries_t.take(rows, axis=1)
        with np.errstate(over="ignore"):
            deltas -= deltas.clip(self.low, self.high)
            rows = rows[np.einsum("ij,ij->j", deltas, deltas) <= cutoffs[rows]]
        if self._is_worth_halving(rows, leaf_size):
            for child in self._halves:
                yield from child._parts_in_reach(queries_t, rows, cutoffs, leaf_size)
        elif len(rows):
            yield self, rows

    @cached_property
    def _factors(self) -> np.ndarray:
        with np.errstate(over="ignore"):
            centred = self.columns - self.origin
            norms = np.einsum("ij,ij->j", centred, centred) * (1 - self.slack)
            return np.vstack([-2 * centred, norms, np.ones_like(norms)])

    def _terms(
        self, queries_t: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of `rows` with terms whose product with `_factors` tightly lower-bounds squared distances."""
        with np.errstate(over="ignore"):
            centred = queries_t.take(rows, axis=1) - self.origin
            norms = np.einsum("ij,ij->j", centred, centred) * (1 - self.slack)
        terms = np.vstack([centred, np.ones_like(norms), norms])
        step = SCREEN_PAIRS // len(self.vectors) + 1
        return (
            (rows[start : start + step], terms[:, start : start + step])
            for start in range(0, len(rows), step)
        )

    def _screen(
        self, terms: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs whose squared distance may be within the query's cutoff."""
        num_pairs = len(cutoffs) * len(self.vectors)
        is_pruned = np.ones((-(-num_pairs // 8), 8), dtype=bool)
        pruned_by_query = is_pruned.ravel()[:num_pairs].reshape(len(cutoffs), -1)
        offset_terms = terms.T.copy()
        with np.errstate(over="ignore", invalid="ignore"):
            offset_terms[:, -1] -= cutoffs
            for tile in iter_tiles(len(cutoffs), len(self.vectors)):
                np.greater(
                    offset_terms[tile] @ self._factors, 0.0, out=pruned_by_query[tile]
                )
        # Candidates are sparse, so scan the mask one 64-bit word (eight flags) at a time.
        word_idx = np.flatnonzero(is_pruned.view(np.uint64) != 0x0101010101010101)
        hits = np.flatnonzero(~is_pruned.take(word_idx, axis=0))
        return np.divmod(8 * word_idx[hits >> 3] + (hits & 7), len(self.vectors))

    def _enough(self, terms: np.ndarray, count: int) -> np.ndarray:
        """Return an upper bound on each query's squared distance to its `count`-th nearest neighbour."""
        # The nearest neighbours usually fall in different buckets, so ranking only bucket minima keeps the bound tight.
        n_buckets = min(8 * count, len(self.vectors))
        kth = np.empty(terms.shape[1])
        factors = self._factors.T[: len(self.vectors) // n_buckets * n_buckets]
        with np.errstate(over="ignore", invalid="ignore"):
            for tile in iter_tiles(len(kth), len(factors)):
                minima = (
                    (factors @ terms[:, tile])
                    .reshape(len(factors) // n_buckets, n_buckets, -1)
                    .min(axis=0)
                )
                kth[tile] = (
                    minima.min(axis=0)
                    if count == 1
                    else np.partition(minima, count - 1, axis=0)[count - 1]
                )
            return (np.abs(kth) + 8 * self.slack * terms[-1]) * (
                1 + 8 * self.slack
            ) + np.finfo(float).tiny


def paired_squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the squared distance between `left[left_rows[i]]` and `right[right_rows[i]]` for each i."""
    distances = np.empty(len(left_rows))
    left = np.ascontiguousarray(left)
    right = np.ascontiguousarray(right)
    for tile in iter_tiles(len(distances), left.shape[1]):
        distances[tile] = squared_distances(
            left.take(left_rows[tile], axis=0), right.take(right_rows[tile], axis=0)
        )
    return distances
