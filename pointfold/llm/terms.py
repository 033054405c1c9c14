"""Hashed word and stem features, and selection of the terms that discriminate between a sample's classes."""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import check_model_size
from pointfold.llm.batches import (
    MAX_CHUNK_TEXTS,
    to_list_array,
    hash_words,
    find_run_starts,
    iter_text_chunks,
)
from pointfold.llm.shuffles import settle

# Prefixes of these lengths, taken from longer words, are also terms. They approximate stems in any language.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# A stem is "varied" if a text uses it with several suffixes, which is a stronger signal than a single use.
TERM_KINDS = (
    "words",
    *(f"stems of {length}" for length in STEM_LENGTHS),
    "varied stems",
)
KIND_BITS = 3
# Minimum fraction and number of positives, among the documents containing a term, for it to be informative.
MIN_PRECISION = 0.5
MIN_POSITIVES = 1.5
_OWNER_BITS = (MAX_CHUNK_TEXTS - 1).bit_length()
_PREFILTER_MASK = (1 << 19) - 1


class TermTable(NamedTuple):
    """A sample's sparse matrix of `counts` over its informative `terms`, with a target between 0 and 1 per row.

    `evidence` is each term's log-likelihood ratio against the base rate.
    """

    terms: np.ndarray
    evidence: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


class TermCounts:
    """The distinct terms of each text in a chunk.

    `owners` holds the text index and `counts` the number of distinct words containing the term.
    A term is a non-negative integer whose lowest bits encode its kind.
    """

    def __init__(self, texts: list[bytes]) -> None:
        text_indices, hashes = hash_words(texts, STEM_LENGTHS)
        hashes = (hashes >> _OWNER_BITS + KIND_BITS + 1).view(np.int64)
        pairs = (
            hashes << KIND_BITS | np.arange(len(hashes))[:, None]
        ) << _OWNER_BITS | text_indices
        order = pairs[0].argsort()
        is_counted = np.zeros(hashes.shape, dtype=bool)
        is_counted[0, order[find_run_starts(pairs[0, order])]] = True
        is_counted[1:] = is_counted[0] & (hashes[1:] != hashes[0])
        pairs, counts = np.unique(pairs[is_counted], return_counts=True)
        text_indices, terms, is_varied = (
            pairs & (1 << _OWNER_BITS) - 1,
            pairs >> _OWNER_BITS,
            counts > 1,
        )
        self.terms = np.append(
            terms,
            terms[is_varied] - get_term_kinds(terms[is_varied]) + len(TERM_KINDS) - 1,
        )
        self.owners, self.counts = (
            np.append(values, values[is_varied]) for values in (text_indices, counts)
        )

    def among(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, vocabulary index, count) arrays for terms in a sorted vocabulary, ordered by text."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, dtype=bool)
        prefilter[vocabulary & _PREFILTER_MASK] = True
        matches = np.flatnonzero(prefilter.take(self.terms & _PREFILTER_MASK))
        matches = matches[np.isin(self.terms[matches], vocabulary)]
        matches = matches[self.owners[matches].argsort(kind="stable")]
        return (
            self.owners[matches],
            vocabulary.searchsorted(self.terms[matches]),
            self.counts[matches],
        )


def get_term_kinds(terms: np.ndarray) -> np.ndarray:
    return terms & (1 << KIND_BITS) - 1


def select_informative_terms(
    sample: DataFrame, required_terms: Sequence[int] = ()
) -> TermTable:
    """Count the terms in a materialized sample and collect the informative ones to the driver.

    The sample needs `draw`, `target` and binary `text` columns. `required_terms` are always included,
    with zero evidence unless they are informative. Terms are never dropped to save memory: a sample
    with too many raises `ModelTooLargeError`.
    Targets must be multiples of a power of two, so that their sums do not depend on row order.
    """
    sample_size, total_positives = sample.agg(
        F.count("*"), F.zeroifnull(F.sum("target"))
    ).first()
    base_rate = (total_positives + 0.5) / (sample_size + 1)
    n_pos = F.col("positives")
    n_docs = F.col("documents")
    precision = (n_pos + base_rate / 100) / (n_docs + 1 / 100)
    evidence = n_pos * F.log(precision / base_rate) + (n_docs - n_pos) * F.log(
        (1 - precision) / (1 - base_rate)
    )
    informative_terms = settle(
        sample.mapInArrow(_count_terms, "term long, positives double, documents long")
        .groupBy("term")
        .agg(F.sum(n_pos).alias("positives"), F.sum(n_docs).alias("documents"))
        .filter(
            (n_pos >= MIN_POSITIVES)
            & (precision >= max(MIN_PRECISION, math.sqrt(base_rate)))
        )
        .select("term", evidence.alias("evidence")),
        "telling-terms",
    )
    check_model_size(2 * informative_terms.count(), "the sample's telling terms")
    selected = informative_terms.toArrow()
    terms = np.union1d(
        selected["term"].to_numpy(), np.array(required_terms, dtype=np.int64)
    )
    ratios = np.bincount(
        terms.searchsorted(selected["term"].to_numpy()),
        selected["evidence"].to_numpy(),
        len(terms),
    )

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            text_indices, *entries = TermCounts(texts).among(terms)
            lists = [
                to_list_array(values, text_indices.searchsorted(np.arange(len(texts))))
                for values in entries
            ]
            yield pa.record_batch(
                [chunk["draw"], chunk["target"], *lists],
                names=["draw", "target", "terms", "counts"],
            )

    vectorized = sample.mapInArrow(
        vectorize, "draw double, target double, terms array<long>, counts array<long>"
    )
    vectorized = settle(vectorized, "reduced-sample")
    check_model_size(
        vectorized.agg(F.sum(2 + 2 * F.size("terms"))).first()[0] or 0,
        "the sample's telling terms",
    )
    table = vectorized.toArrow().sort_by("draw")
    rows = pc.list_parent_indices(table["terms"].combine_chunks()).to_numpy()
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return TermTable(terms, ratios, rows, columns, counts, table["target"].to_numpy())


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_text_chunks(batches):
        term_counts = TermCounts(texts)
        starts = find_run_starts(term_counts.terms)
        targets = chunk["target"].to_numpy()[term_counts.owners]
        totals = np.add.reduceat(targets, starts), np.diff(starts, append=len(targets))
        yield pa.record_batch(
            [term_counts.terms[starts], *totals],
            names=["term", "positives", "documents"],
        )
