"""Lyndon array construction using the first phase of Baier's suffix sorter (2016), vectorised across strings.

Positions are grouped by a Lyndon prefix, initially a single symbol. The highest unprocessed group cannot
be extended, so its prefix is the longest Lyndon word at its positions. That word is appended to the
preceding unprocessed prefix, and the extended prefixes move to new groups directly above their old ones.
"""

import numpy as np

from pointfold.llm.batches import find_run_starts


def lyndon_array(
    symbols: np.ndarray, is_sentinel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and group id of the longest Lyndon word starting at each position.

    Equal words within a string share a group id. Strings are delimited by sentinels, which must
    include the first and last positions, and symbols range from 0 to 2^31. Each iteration finalises
    the highest unprocessed group of every string at once.
    """
    groups = _SuffixGroups(
        is_sentinel.cumsum() << 32 | np.where(is_sentinel, 0, symbols + 1)
    )
    lengths = np.ones(len(symbols), dtype=np.int64)
    prev_starts = np.arange(len(symbols)) - 1
    # A string's slots are a permutation of its positions, with its sentinel always in the first slot.
    group_ends = np.flatnonzero(is_sentinel)[1:]
    while len(group_ends := group_ends[~is_sentinel[group_ends - 1]]):
        members, group_ends = groups.ending_at(group_ends)
        word_ends = members + lengths[members]
        breaks = np.flatnonzero(members[1:] != word_ends[:-1])
        parents = prev_starts[members[np.append(0, breaks + 1)]]
        word_ends = word_ends[np.append(breaks, -1)]
        prev_starts[word_ends], lengths[parents] = parents, word_ends - parents
        if len(parents := parents[~is_sentinel[parents]]):
            groups.lift(parents, lengths[parents])
    lengths[is_sentinel] = 0
    return lengths, groups.first_slot


class _SuffixGroups:
    """Suffix positions stored in slots in ascending group order. Each group is identified by its first slot."""

    def __init__(self, keys: np.ndarray) -> None:
        self._positions = keys.argsort()
        self._slot, self.first_slot, self._end = np.empty(
            (3, len(keys)), dtype=np.int64
        )
        self._name(
            self._positions,
            np.arange(len(keys)),
            find_run_starts(keys[self._positions]),
        )

    def ending_at(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted members and first slots of the groups with the given exclusive end slots."""
        first_slots = self.first_slot[self._positions[ends - 1]]
        return (
            np.sort(self._positions[_ranges_ending_at(ends, ends - first_slots)]),
            first_slots,
        )

    def lift(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move positions to the end of their groups and split them into one new group per rank."""
        keys = self.first_slot[positions] << 32 | ranks
        order = keys.argsort(kind="stable")
        positions, keys = positions[order], keys[order]
        starts = find_run_starts(keys >> 32)
        groups = keys[starts] >> 32
        counts = _sizes_from_starts(starts, len(keys))
        old_slots = self._slot[positions]
        new_slots = _ranges_ending_at(self._end[groups], counts)
        self._end[groups] -= counts

        self._positions[old_slots] = -1
        displaced = self._positions[new_slots]
        self._positions[new_slots] = positions
        displaced = displaced[displaced >= 0]
        free_slots = old_slots[self._positions[old_slots] < 0]
        self._positions[free_slots], self._slot[displaced] = displaced, free_slots
        self._name(positions, new_slots, find_run_starts(keys))

    def _name(
        self, positions: np.ndarray, slots: np.ndarray, starts: np.ndarray
    ) -> None:
        first_slots = slots[starts]
        sizes = _sizes_from_starts(starts, len(slots))
        self._slot[positions], self.first_slot[positions] = slots, first_slots.repeat(
            sizes
        )
        self._end[first_slots] = first_slots + sizes


def _sizes_from_starts(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts


def _ranges_ending_at(ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [end - count, end) for each pair of `ends` and `counts`."""
    cumulative_counts = counts.cumsum()
    return (ends - cumulative_counts).repeat(counts) + np.arange(cumulative_counts[-1])
