"""Predict the next symbol by mixing order-0, order-1 and order-2 context models into one distribution.

Each order interpolates its own counts with the lower-order mixture, using a per-context weight learned
from how often that context was followed by a new symbol. Lower orders count distinct contexts, as in
Kneser-Ney smoothing. All values are integers, so an encoder and a decoder with the same history agree exactly.

Contexts and n-grams are symbols packed into an integer, with the most recent symbol in the lowest bits.
"""

from functools import cached_property

import numpy as np

from pointfold.llm.batches import HASH_BASE, find_run_starts

# A context assigns between 1/32 and 32/32 of its probability mass to the lower order.
WEIGHT_BITS = 5
# The discount moved from each count to the lower order, in eighths. N-grams below MIN_COUNT are fully discounted.
DISCOUNT, MIN_COUNT = 7, 3
# These limits keep all interval bounds within 32 bits.
MAX_SYMBOL_BITS, MAX_ORDER_ZERO_BITS = 19, 20
_GUIDE_BITS = 3

Intervals = tuple[np.ndarray, np.ndarray]


class OrderZero:
    """An order-0 model of symbol frequencies. Every symbol has a non-empty interval below 2 ** `bits`."""

    order = 0

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.symbol_bits = symbol_bits(alphabet_size)
        self.bits = min(self.symbol_bits + 4, MAX_ORDER_ZERO_BITS)
        counts = 2 * np.bincount(symbols, minlength=alphabet_size) + 1
        widths = 1 + counts * ((1 << self.bits) - alphabet_size) // counts.sum()
        self._bounds = np.append(0, widths).cumsum(dtype=np.int32)
        self._symbols = np.arange(
            alphabet_size, dtype=np.min_scalar_type(alphabet_size)
        ).repeat(widths)

    def intervals(self, contexts: np.ndarray, symbols: np.ndarray) -> Intervals:
        return _gather(self._bounds, symbols), _gather(self._bounds[1:], symbols)

    def locate(
        self, contexts: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, Intervals]:
        symbols = _gather(self._symbols, values).astype(np.int64)
        return symbols, self.intervals(contexts, symbols)


class ContextMixture:
    """Extends `backoff_model` by one symbol of context, given sorted distinct n-grams and their counts.

    Each context has a row with one entry per symbol it predicts directly: the midpoint of the symbol's
    lower-order interval, its scaled frequency, and the row's cumulative frequency up to and including it.
    A symbol's mixed interval is its lower-order interval, scaled by the row's backoff weight, widened by
    its own frequency and shifted by the cumulative frequency of the preceding entries.
    """

    def __init__(
        self,
        backoff_model: "OrderZero | Mixture",
        ngrams: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self._below = backoff_model
        self.symbol_bits = backoff_model.symbol_bits
        self.order = backoff_model.order + 1
        self.bits = backoff_model.bits + WEIGHT_BITS
        context_starts = find_run_starts(ngrams >> self.symbol_bits)
        frequent_indices = np.flatnonzero(counts >= MIN_COUNT)
        ngrams = ngrams[frequent_indices]
        masses = 8 * counts[frequent_indices] - DISCOUNT
        row_starts = find_run_starts(ngrams >> self.symbol_bits)
        context_totals = np.add.reduceat(counts, context_starts)[
            context_starts.searchsorted(frequent_indices[row_starts], side="right") - 1
        ]
        context_masses = np.add.reduceat(masses, row_starts)
        context_weights = np.append(
            0, (context_masses << WEIGHT_BITS) // (8 * context_totals)
        )

        # Row 0 is the fallback for unknown contexts, and every row starts with an all-zero entry.
        contexts = np.append(0, ngrams[row_starts] >> self.symbol_bits)
        row_starts = np.append(0, row_starts)
        ngrams = np.insert(ngrams, row_starts, contexts << self.symbol_bits)
        masses = np.insert(masses, row_starts, 0)
        row_starts += np.arange(len(row_starts))
        row_sizes = np.diff(row_starts, append=len(ngrams))
        freqs = (
            masses
            * (context_weights << backoff_model.bits).repeat(row_sizes)
            // np.append(1, context_masses).repeat(row_sizes)
        )
        self._lows, highs = backoff_model.intervals(
            ngrams >> self.symbol_bits, ngrams & (1 << self.symbol_bits) - 1
        )
        cum_freqs = freqs.cumsum()
        self._rows = row_starts, row_sizes, context_weights
        self._entries = (
            (masses > 0) * (self._lows + highs) >> 1,
            freqs,
            cum_freqs - cum_freqs[row_starts].repeat(row_sizes),
        )

        # Rows are looked up by context hash. On a collision, keep the most frequent context.
        self._slot_bits = min(
            self.order * self.symbol_bits, max(len(row_starts).bit_length() + 2, 12)
        )
        best_per_slot = np.zeros(1 << self._slot_bits, dtype=np.int64)
        np.maximum.at(
            best_per_slot,
            self._slots(contexts[1:]),
            context_totals << 32 | np.arange(1, len(row_starts)),
        )
        self._table = _gather(
            np.column_stack([*self._rows, contexts]).astype(np.int32),
            best_per_slot & (1 << 32) - 1,
        )

    def intervals(self, contexts: np.ndarray, symbols: np.ndarray) -> Intervals:
        """Return each symbol's interval in the cumulative distribution for its context."""
        lows, highs = self._below.intervals(contexts, symbols)
        row_starts, row_sizes, backoff_weights = self._rows_of(contexts)
        return _mix_intervals(
            backoff_weights,
            self._by_low_below.find(row_starts, row_sizes, (lows + highs) >> 1),
            lows,
            highs,
        )

    def locate(
        self, contexts: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, Intervals]:
        """Return the symbol whose interval contains each value, along with that interval."""
        row_starts, row_sizes, backoff_weights = self._rows_of(contexts)
        midpoints, _, cum_freqs = entries = self._by_mixed_low.find(
            row_starts, row_sizes, values
        )
        backoff_values = np.maximum(
            floor_divide(values - cum_freqs, backoff_weights), midpoints
        )
        symbols, intervals = self._below.locate(contexts, backoff_values)
        return symbols, _mix_intervals(backoff_weights, entries, *intervals)

    @cached_property
    def _by_low_below(self) -> "_Guide":
        return _Guide(*self._rows[:2], self._entries, self._lows, self._below.bits)

    @cached_property
    def _by_mixed_low(self) -> "_Guide":
        (row_starts, row_sizes, context_weights), (_, freqs, cum_freqs) = (
            self._rows,
            self._entries,
        )
        mixed_lows = (
            ((1 << WEIGHT_BITS) - context_weights).repeat(row_sizes) * self._lows
            + cum_freqs
            - freqs
        )
        return _Guide(row_starts, row_sizes, self._entries, mixed_lows, self.bits)

    def _slots(self, contexts: np.ndarray) -> np.ndarray:
        if self._slot_bits == self.order * self.symbol_bits:
            return contexts
        return (
            contexts.view(np.uint64) * np.uint64(HASH_BASE) >> 64 - self._slot_bits
        ).view(np.int64)

    def _rows_of(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, size and backoff weight of each context's row."""
        contexts = contexts & (1 << self.order * self.symbol_bits) - 1
        slots = self._slots(contexts)
        rows = _gather(self._table, slots).T.copy()
        if slots is not contexts:
            rows[:3] *= (rows[3] == contexts.astype(np.int32)).astype(np.int32)
        return rows[0], rows[1], (1 << WEIGHT_BITS) - rows[2]


def symbol_bits(alphabet_size: int) -> int:
    return (alphabet_size - 1).bit_length()


def fit_mixture(ngrams: np.ndarray, alphabet_size: int) -> ContextMixture:
    """Fit a mixture of orders 0 to 2 to packed trigrams. Empty input gives a uniform distribution."""
    bits = symbol_bits(alphabet_size)
    trigrams = np.unique(ngrams, return_counts=True)
    bigrams = np.unique(trigrams[0] & (1 << 2 * bits) - 1, return_counts=True)
    return ContextMixture(
        ContextMixture(
            OrderZero(bigrams[0] & (1 << bits) - 1, alphabet_size), *bigrams
        ),
        *trigrams
    )


def floor_divide(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Return 32-bit quotients. Exact for dividends from 0 to 2^53, and several times faster than integer division."""
    return (dividends / divisors).astype(np.int32)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, axis=0, mode="wrap")


def _mix_intervals(
    backoff_weights: np.ndarray,
    entries: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> Intervals:
    """Mix each lower-order interval with the last entry of its row at or below that interval."""
    midpoints, freqs, cum_freqs = entries
    return (
        backoff_weights * lows + cum_freqs - freqs * (midpoints >= lows),
        backoff_weights * highs + cum_freqs,
    )


class _Guide:
    """A guide table that finds the last entry of a row whose key does not exceed a value, usually without a search.

    The rows are concatenated, with each row's key range scaled by its number of entries. The table stores
    a starting index for every eighth of the average entry width (Chen and Asau, 1974).
    """

    def __init__(
        self,
        row_starts: np.ndarray,
        row_sizes: np.ndarray,
        entries: tuple,
        keys: np.ndarray,
        bits: int,
    ) -> None:
        self._bits, next_keys = bits, np.roll(keys, -1)
        next_keys[row_starts - 1] = 1 << bits
        self._entries = np.stack([*entries, keys], axis=1, dtype=np.int32)
        self._ends = self._places(
            row_starts.repeat(row_sizes), row_sizes.repeat(row_sizes), next_keys
        )
        cells_per_entry = np.diff(-(-self._ends >> bits - _GUIDE_BITS), prepend=0)
        self._starts = np.arange(len(keys), dtype=np.int32).repeat(cells_per_entry)

    def find(
        self, row_starts: np.ndarray, row_sizes: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        positions = self._places(row_starts, row_sizes, values)
        entry_indices = _gather(
            self._starts, positions >> self._bits - _GUIDE_BITS
        ).astype(np.int64)
        (misses,) = (_gather(self._ends, entry_indices) <= positions).nonzero()
        next_indices = entry_indices[misses] + 1
        positions = positions[misses]
        (remaining_misses,) = (self._ends[next_indices] <= positions).nonzero()
        next_indices[remaining_misses] = self._ends.searchsorted(
            positions[remaining_misses], side="right"
        )
        entry_indices[misses] = next_indices
        return _gather(self._entries, entry_indices).T[:-1].copy()

    def _places(
        self, row_starts: np.ndarray, row_sizes: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return (row_starts.astype(np.int64) << self._bits) + row_sizes.astype(
            np.int64
        ) * values
