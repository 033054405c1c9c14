"""Brute-force reference implementations of the corpus operators, in plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import batched, groupby

import numpy as np
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(positions):
    """Return the maximal runs of consecutive positions as (start, end) pairs, with the end exclusive."""
    groups = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [(run[0], run[-1] + 1) for run in groups]


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[pos : pos + 3] for pos in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    component_by_node, unvisited = {}, set(nodes)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {node for node in unvisited if has_edge(member, node)}
            unvisited -= neighbors
            members += neighbors
        component_by_node |= dict.fromkeys(members, frozenset(members))
    return component_by_node


def find_repeated_byte_spans(rows, window_size):
    """Map each (doc_id, text) to its removed duplicate spans and its remaining bytes."""
    contents = {(doc_id, text): (text or "").encode() for doc_id, text, *_ in rows}
    first_doc_ids, results = {}, {}
    for (doc_id, text), content in sorted(
        contents.items(), key=lambda item: item[0][0] or 0
    ):
        starts = range(len(content) - window_size + 1 if doc_id is not None else 0)
        duplicate_starts = [
            pos
            for pos in starts
            if first_doc_ids.setdefault(content[pos : pos + window_size], doc_id)
            < doc_id
        ]
        removed = {
            pos
            for start, end in runs(duplicate_starts)
            for pos in range(start, end + window_size - 1)
        }
        results[doc_id, text] = runs(removed), bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
    return results


def overlaps(text, items):
    """Return the word spans that overlap any benchmark item, checking every alignment."""
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    covered = set()
    for item in items:
        item_tokens = re.findall(r"[^\W_]+", (item or "").lower())
        width, max_mismatches = (
            (13, 2)
            if len(item_tokens) >= 13
            else (len(item_tokens), int(len(item_tokens) >= 7))
        )
        for pos in range(len(tokens) - width + 1 if width else 0):
            for start in range(len(item_tokens) - width + 1):
                if (
                    sum(
                        map(
                            str.__ne__,
                            tokens[pos : pos + width],
                            item_tokens[start : start + width],
                        )
                    )
                    <= max_mismatches
                ):
                    covered.update(range(pos, pos + width))
    return runs(covered)


def find_periodic_runs(tokens, min_words=6, min_periods=4):
    """Return the periodic runs in a word list and the words left after collapsing them, checking every period."""
    token_ids = np.unique(np.array(tokens, dtype=object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(tokens) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_words, min_periods * period)):
            period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    periodic_runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        pos
        for start, length, period in periodic_runs
        for pos in range(start + period, start + length)
    }
    return periodic_runs, [
        word for pos, word in enumerate(tokens) if pos not in dropped
    ]


def product_quantize(vectors, parts=8, entries=16, rounds=6):
    """Return the codebooks and each vector's code and error, using exhaustive search. Vectors must already be ordered."""
    split_vectors = [
        list(batched((math.floor(4096 * x) for x in vector), len(vector) // parts))
        for vector in vectors
    ]
    codebooks = [
        [subvectors[subspace] for subvectors in split_vectors[:entries]]
        for subspace in range(parts)
    ]

    def find_nearest(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, entry)), index)
            for index, entry in enumerate(codebook)
        )

    for _ in range(rounds):
        for subspace, codebook in enumerate(codebooks):
            members = defaultdict(list)
            for subvectors in split_vectors:
                members[find_nearest(subvectors[subspace], codebook)[1]].append(
                    subvectors[subspace]
                )
            for index, group in members.items():
                codebook[index] = tuple(
                    sum(values) // len(group) for values in zip(*group)
                )
    assignments = [
        list(zip(*map(find_nearest, subvectors, codebooks)))
        for subvectors in split_vectors
    ]
    return codebooks, [(bytes(code), sum(errors)) for errors, code in assignments]
