"""Build the Burrows-Wheeler transform, longest common prefix (LCP) array and suffix array of many short strings on disk.

This is the column-wise construction of Bauer, Cox and Rosone. All strings are processed together from
right to left, one symbol per round. Each round is one sequential pass that reads the previous file,
merges in the new suffixes, writes the next file, and computes the ranks of the next round's suffixes.
"""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# One record per suffix: its preceding symbol, its LCP with the previous suffix in sort order, and its start position.
RECORD_DTYPE = np.dtype([("symbol", "<u2"), ("common", "<u2"), ("position", "<u4")])
BLOCK_RECORDS = 1 << 16


class StringCollection(NamedTuple):
    """Concatenated strings, each between two sentinels. The sentinel is the largest byte present plus one."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _RoundUpdates(NamedTuple):
    """One round's updates to the next file, sorted by `ranks`. Each sets an LCP value; some also insert a suffix."""

    ranks: np.ndarray
    common: np.ndarray
    positions: np.ndarray
    is_insertion: np.ndarray


def build_collection(strings: list[bytes]) -> StringCollection:
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    offsets = np.cumsum([0, *map(len, strings)])
    sentinel = int(data.max(initial=0)) + 1
    sentinel_positions = offsets + np.arange(len(offsets))
    return StringCollection(
        np.insert(data.astype(np.min_scalar_type(sentinel)), offsets, sentinel),
        sentinel_positions[:-1] + 1,
        sentinel_positions[1:],
    )


def sort_suffixes(
    collection: StringCollection,
    filesystem: FileSystem,
    directory: str,
    block_records: int = BLOCK_RECORDS,
) -> Iterator[np.ndarray]:
    """Yield blocks of `RECORD_DTYPE` records for all suffixes, including empty ones, in sorted order.

    At most two files exist in `directory` at a time. Besides the strings, memory holds one block and a
    few numbers per string. An LCP never extends past the end of a string. Shorter strings start in later
    rounds, which keeps the files small for longer, so equal suffixes are ordered by descending string length.
    """
    symbols, starts, ends = collection
    max_length = int((ends - starts).max(initial=0))
    if (
        max_length >= np.iinfo(RECORD_DTYPE["common"]).max
        or len(symbols) > np.iinfo(RECORD_DTYPE["position"]).max
    ):
        raise ValueError("the strings are too long or too many for one collection")
    scanner = _BlockScanner(int(symbols[0]), max_length)
    source = pa.BufferReader(b"")
    num_records = 0
    num_started = 0
    for column in range(max_length, -1, -1):
        new_string_ends = ends[ends - starts == column]
        updates = scanner.next_changes(num_started, new_string_ends)
        scanner = _BlockScanner(int(symbols[0]), max_length)
        num_records = num_records + int(updates.is_insertion.sum())
        num_started = num_started + len(new_string_ends)
        with source, filesystem.open_output_stream(f"{directory}/{column}") as target:
            for block, is_new in _merge_updates(
                source, updates, symbols, num_records, block_records
            ):
                target.write(block.view(np.uint8))
                scanner.read(block["symbol"].astype(symbols.dtype), block, is_new)
        if column < max_length:
            filesystem.delete_file(f"{directory}/{column + 1}")
        source = filesystem.open_input_stream(f"{directory}/{column}")
    with source:
        for offset in range(0, num_records, block_records):
            yield _read_records(source, min(block_records, num_records - offset)).view(
                RECORD_DTYPE
            )


def _read_records(source: BinaryIO, count: int) -> np.ndarray:
    return np.frombuffer(
        source.read(count * RECORD_DTYPE.itemsize), dtype=np.uint64, count=count
    )


def _merge_updates(
    source: BinaryIO,
    updates: _RoundUpdates,
    symbols: np.ndarray,
    num_records: int,
    block_records: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge `updates` with `source` and yield the next file's blocks, each with a mask of its inserted records."""
    new_ranks = updates.ranks[updates.is_insertion]
    new_positions = updates.positions[updates.is_insertion]
    new_records = np.zeros(len(new_ranks), dtype=RECORD_DTYPE)
    new_records["symbol"], new_records["position"] = (
        symbols[new_positions - 1],
        new_positions,
    )
    for offset in range(0, num_records, block_records):
        block = np.empty(min(block_records, num_records - offset), dtype=RECORD_DTYPE)
        insert_slice, update_slice = (
            slice(*ranks.searchsorted([offset, offset + len(block)]))
            for ranks in (new_ranks, updates.ranks)
        )
        insert_indices = new_ranks[insert_slice] - offset
        is_new = np.zeros(len(block), dtype=bool)
        is_new[insert_indices] = True
        block.view(np.uint64)[~is_new] = _read_records(
            source, len(block) - len(insert_indices)
        )
        block.view(np.uint64)[insert_indices] = new_records[insert_slice].view(
            np.uint64
        )
        block["common"][updates.ranks[update_slice] - offset] = updates.common[
            update_slice
        ]
        yield block, is_new


class _BlockScanner:
    """Scans a file block by block to rank the suffixes that extend its newly inserted ones by one symbol.

    By the LF mapping, the n-th suffix preceded by symbol c becomes the n-th suffix starting with c. Its
    LCP with its predecessor is one more than the minimum LCP since the previous occurrence of c.
    """

    def __init__(self, sentinel: int, max_length: int) -> None:
        self._unbounded = np.min_scalar_type(max_length + 1).type(max_length + 1)
        self._counts = np.zeros(sentinel, dtype=np.int64)
        self._since_last = np.zeros(sentinel, dtype=self._unbounded.dtype)
        self._found = [
            [
                np.zeros(0, dtype=dtype)
                for dtype in (np.uint8, np.int64, np.uint8, np.uint32, bool)
            ]
        ]

    def read(self, symbols: np.ndarray, block: np.ndarray, is_new: np.ndarray) -> None:
        order = symbols.argsort(kind="stable")
        bounds = symbols.searchsorted(
            np.arange(len(self._counts) + 1, dtype=symbols.dtype), sorter=order
        )
        order = order[: bounds[-1]]
        counts = np.diff(bounds)
        present_symbols = np.flatnonzero(counts)
        # An insertion also changes the next suffix's LCP, which may belong to a symbol's first occurrence in a later block.
        is_insertion = is_new.take(order)
        is_updated = is_insertion.copy()
        is_updated[1:] |= is_insertion[:-1]
        is_updated[bounds[present_symbols]] = True
        update_indices = np.flatnonzero(is_updated)

        record_indices = order[update_indices]
        gap_starts = order[update_indices - 1] + 1
        first_updates = update_indices.searchsorted(bounds[present_symbols])
        gap_starts[first_updates] = 0
        range_min = _RangeMinTable(
            np.append(
                block["common"].astype(self._unbounded.dtype) + 1, self._unbounded
            )
        )
        lcp = range_min.over(gap_starts, record_indices + 1)
        lcp[first_updates] = np.minimum(
            lcp[first_updates], self._since_last[present_symbols]
        )
        update_symbols = symbols[record_indices]
        ranks = update_indices + (self._counts - bounds[:-1]).take(update_symbols)
        self._found.append(
            [
                update_symbols,
                ranks,
                lcp,
                block["position"][record_indices] - 1,
                is_insertion[update_indices],
            ]
        )

        tail_starts = np.zeros_like(counts)
        tail_starts[present_symbols], self._since_last[present_symbols] = (
            order[bounds[present_symbols + 1] - 1] + 1,
            self._unbounded,
        )
        self._since_last = np.minimum(
            self._since_last, range_min.over(tail_starts, len(block) + 1)
        )
        self._counts += counts

    def next_changes(
        self, num_started: int, new_string_ends: np.ndarray
    ) -> _RoundUpdates:
        """Return the next round's updates.

        Empty suffixes sort first: the `num_started` existing ones, then those at `new_string_ends`.
        """
        symbols, ranks, *other_columns = map(np.concatenate, zip(*self._found))
        ranks += (
            num_started + len(new_string_ends) + np.cumsum(self._counts) - self._counts
        ).take(symbols)
        empty_suffixes = np.broadcast_arrays(
            num_started + np.arange(len(new_string_ends)),
            np.uint8(0),
            new_string_ends,
            True,
        )
        order = symbols.argsort(kind="stable")
        return _RoundUpdates(
            *(
                np.append(head, column.take(order))
                for head, column in zip(empty_suffixes, (ranks, *other_columns))
            )
        )


class _RangeMinTable:
    """A sparse table for range minimum queries: row k holds the minimum of the 2 ** k values starting at each position."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.empty(
            (len(values).bit_length(), len(values)), dtype=values.dtype
        )
        self._table[0] = values
        for level, row in enumerate(self._table[1:]):
            values = np.minimum(
                values[: -(1 << level)],
                values[1 << level :],
                out=row[: len(values) - (1 << level)],
            )

    def over(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        levels = ((ends - starts).astype(np.float64).view(np.int64) >> 52) - 1023
        row_offsets = levels * self._table.shape[1]
        return np.minimum(
            self._table.take(row_offsets + starts),
            self._table.take(row_offsets + ends - (1 << levels)),
        )
