"""Utilities for passing texts to NumPy in bounded-size chunks and hashing them."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointfold.llm.documents import text_bytes

MAX_CHUNK_BYTES = 1 << 20
MAX_CHUNK_TEXTS = 1 << 12
# Hashing uses about 40 bytes of memory per character, so even a single text is hashed in slices.
SLICE_BYTES = 1 << 17

# Odd 64-bit multipliers with well-mixed bits: the golden ratio constant and the two SplitMix64 constants.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_GAP, _LETTER, _IDEOGRAPH = range(3)
# Kana and Han characters, which are written without spaces.
_CJK_RANGE = range(0x3040, 0xA000)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _GAP
    return _IDEOGRAPH if ord(character) in _CJK_RANGE else _LETTER


# Indexed by code point. The last entry covers everything beyond the Basic Multilingual Plane.
_CHARACTER_CLASSES = np.array(
    [*map(_classify_character, map(chr, range(1 << 16))), _IDEOGRAPH], dtype=np.uint8
)


def iter_chunks(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES, max_texts: int = MAX_CHUNK_TEXTS
) -> Iterator[slice]:
    """Yield slices of at most `max_bytes` bytes and `max_texts` texts. An oversized text gets its own chunk."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_texts)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches with a binary `text` column using `iter_chunks`, and yield each chunk with its texts."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"], max_bytes):
            yield batch[chunk], batch["text"][chunk].to_pylist()


def add_text_columns(
    documents_df: DataFrame,
    compute_columns: Callable[[list[bytes]], Sequence],
    schema: pa.Schema,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `compute_columns` returns for a list of UTF-8 texts. Only the text is sent to Python."""

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_columns_udf(texts: pa.Array) -> pa.Array:
        text_chunks = (
            texts[chunk].to_pylist() for chunk in iter_chunks(texts, max_bytes)
        )
        batches = [
            pa.record_batch(list(compute_columns(chunk_texts)), schema=schema)
            for chunk_texts in text_chunks
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    # Wrapping the UDF in a generator (`inline`) stops a filter on the new columns from evaluating it a second time.
    return documents_df.drop(*schema.names).select(
        "*", F.inline(F.array(compute_columns_udf(text_bytes())))
    )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split binary texts on ASCII whitespace. Return the words and per-text word offsets, ending with the total."""
    fields = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = fields.flatten()
    offsets = fields.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words if is_word.all() else words.filter(is_word), offsets - np.flatnonzero(
        ~is_word
    ).searchsorted(offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to unsigned 64-bit values, so that each input bit affects all output bits."""
    for multiplier in MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


class SpanHashes:
    """Computes the polynomial hash of any span of an array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(
            values * np.full(len(values), HASH_BASE, dtype=np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(
            len(values), pow(HASH_BASE, -1, 1 << 64), dtype=np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def hash_words(
    texts: Sequence[bytes], prefix_lengths: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of `texts` in order, returning each word's text index and a matrix of hashes.

    A word is a lowercased run of letters and digits, or a single ideograph. The first row of the matrix
    hashes whole words, and each further row hashes words truncated to one of `prefix_lengths` characters.
    """
    joined = b"\0".join(text.replace(b"\0", b" ") for text in texts) + b"\0"
    text_indices = []
    hashes = []
    start = 0
    texts_seen = 0
    while start < len(joined):
        stop = (
            re.compile(rb"[\0-/]")
            .search(joined, min(start + SLICE_BYTES, len(joined) - 1))
            .end()
        )
        code_points = np.frombuffer(
            joined[start:stop].decode(errors="replace").lower().encode("utf-32-le"),
            dtype="<u4",
        )
        classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
        boundaries = np.flatnonzero(
            (np.diff(classes, prepend=np.uint8(_GAP)) != 0) | (classes == _IDEOGRAPH)
        )
        word_runs = np.flatnonzero(classes[boundaries] != _GAP)
        starts, ends = boundaries[word_runs], boundaries[word_runs + 1]
        span_hashes = SpanHashes(code_points)
        text_ends = np.flatnonzero(code_points == 0)
        hashes.append(
            mix_hashes(
                span_hashes.between(
                    starts,
                    np.stack(
                        [ends, *(np.minimum(ends, starts + n) for n in prefix_lengths)]
                    ),
                )
            )
        )
        text_indices.append(texts_seen + np.searchsorted(text_ends, starts))
        start = stop
        texts_seen = texts_seen + len(text_ends)
    return np.concatenate(text_indices), np.concatenate(hashes, axis=1)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists beginning at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
