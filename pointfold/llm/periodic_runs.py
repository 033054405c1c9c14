"""Detect and collapse consecutively repeated word sequences (periodic runs) of any period.

The roots of every run are longest Lyndon words under either the symbol order or its inverse (Bannai
et al., "The 'runs' theorem", 2017). Extending these roots in both directions therefore finds all runs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import (
    add_text_columns,
    to_list_array,
    find_run_starts,
    split_words,
)
from pointfold.llm.lyndon import lyndon_array

TEXT_BYTES_AT_ONCE = 2 << 20
# Approximate segment length in words. Texts are split because grouping takes one iteration
# per distinct Lyndon word in the longest segment.
STRING_WORDS = 256
COMPARISONS_AT_ONCE = 1 << 20

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULTS = pa.schema(
    {"runs": pa.list_(_RUN), "dropped_words": pa.int64(), "collapsed_text": pa.string()}
)


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """Find the periodic runs in each text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span that repeats
    with its smallest period and has at least `min_words` words and `min_periods` periods. Runs may
    overlap or be nested.

    `runs` lists each run's `start` (zero-based word offset), `length` and `period`, sorted by start and
    then period. A word is dropped if it falls after the first period of any run that contains it.
    `dropped_words` counts these words, and `collapsed_text` joins the rest with single spaces. Null or
    blank text has no runs and collapses to an empty string.

    Each row is processed independently and in full, so there is no shuffle, duplicate rows get the same
    result and empty input yields empty output. Task memory scales only with the longest text. Existing
    columns with the output names are overwritten.
    """
    if min_periods < 2:
        raise ValueError("a run must have at least two periods")

    def collapse_batch(texts: list[bytes]) -> list[pa.Array]:
        words, offsets = split_words(pa.array(texts, pa.binary()))
        # Delimit each text on both sides with unique negative separators.
        separators = offsets + np.arange(len(offsets))
        symbols = np.insert(
            words.dictionary_encode().indices.to_numpy().astype(np.int64),
            offsets,
            -1 - separators,
        )
        starts, lengths, periods = find_runs(symbols, min_words, min_periods)

        coverage_deltas = np.zeros(len(symbols), dtype=np.int64)
        np.add.at(coverage_deltas, starts + periods, 1)
        np.add.at(coverage_deltas, starts + lengths, -1)
        keep_mask = np.delete(coverage_deltas.cumsum() == 0, separators)
        collapsed_offsets = np.append(0, keep_mask.cumsum())[offsets]
        relative_starts = starts - 1 - separators[separators.searchsorted(starts) - 1]
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], fields=list(_RUN)
        )
        return [
            to_list_array(runs, starts.searchsorted(separators[:-1])),
            np.diff(offsets - collapsed_offsets),
            pc.binary_join(
                to_list_array(words.filter(keep_mask), collapsed_offsets[:-1]), " "
            ),
        ]

    return add_text_columns(documents, collapse_batch, _RESULTS, TEXT_BYTES_AT_ONCE)


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def find_runs(
    symbols: np.ndarray, min_length: int, min_periods: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of the runs in texts delimited by unique negative separators."""
    is_boundary = _find_boundaries(symbols, min_periods)
    inverted_symbols = symbols.max() - symbols
    lyndon_result = lyndon_array(
        np.concatenate([symbols, inverted_symbols]), np.tile(is_boundary, 2)
    )
    roots, periods = _find_first_lyndon_roots(*lyndon_result, min_periods - 1)
    roots %= len(symbols)
    starts = roots - _longest_common_extension(symbols, roots - 1, periods, -1)
    lengths = (
        roots + periods + _longest_common_extension(symbols, roots, periods, 1) - starts
    )
    is_run = lengths >= np.maximum(min_length, min_periods * periods)
    # Deduplicate, since a run at the end of a segment is found under both orderings.
    starts, periods, lengths = np.unique(
        np.stack([starts, periods, lengths])[:, is_run], axis=1
    )
    return starts, lengths, periods


def _find_boundaries(symbols: np.ndarray, min_periods: int) -> np.ndarray:
    """Mark segment boundaries: all separators and, at intervals, a word too rare in its text to be part of a run."""
    is_boundary = symbols < 0
    text_word_keys = is_boundary.cumsum() << 32 | symbols.clip(-1) + 1
    key_ids = pa.array(text_word_keys).dictionary_encode().indices.to_numpy()
    rare_positions = np.flatnonzero(np.bincount(key_ids)[key_ids] < min_periods)
    is_boundary[rare_positions[find_run_starts(rare_positions // STRING_WORDS)]] = True
    return is_boundary


def _find_first_lyndon_roots(
    lengths: np.ndarray, group_ids: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each Lyndon word that is the first of at least `copies` consecutive copies."""
    positions = np.flatnonzero(lengths)
    periods = lengths[positions]
    is_first = group_ids.take(positions - periods, mode="clip") != group_ids[positions]
    positions = positions[is_first]
    periods = periods[is_first]
    for copy_index in range(1, copies):
        is_repeated = (
            group_ids[positions + copy_index * periods] == group_ids[positions]
        )
        positions = positions[is_repeated]
        periods = periods[is_repeated]
    return positions, periods


def _longest_common_extension(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive symbols from each start that match the symbol one period later, using doubling windows."""
    match_lengths = np.zeros(len(starts), dtype=np.int64)
    pending = np.arange(len(starts))
    width = 2
    while len(pending):
        width = max(1, min(2 * width, COMPARISONS_AT_ONCE // len(pending)))
        indices = starts[pending, None] + direction * (
            match_lengths[pending, None] + np.arange(width)
        )
        mismatches = symbols.take(indices, mode="clip") != symbols.take(
            indices + periods[pending, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_lengths[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        pending = pending[~has_mismatch]
    return match_lengths
