"""Corpus-wide deduplication of paragraphs, lines or clauses, keeping the first occurrence of each."""

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pointfold.llm.batches import add_text_columns
from pointfold.llm.documents import (
    KEY,
    join_results,
    document_key,
    text_bytes,
    temp_column_name,
)
from pointfold.llm.shuffles import join_skewed, settle
from pointfold.storage import temporary_path

PUNCTUATION = ".,;:!?"
# Each unit includes its trailing delimiter: a blank line, a newline, or for clauses also punctuation plus spaces.
UNIT_PATTERNS = {
    "paragraph": re.compile(r"(?=.).*?(?:\n[ \t-\r]*\n|\Z)", re.DOTALL),
    "line": re.compile(r"[^\n]*\n|.+"),
    "clause": re.compile(
        rf"(?=.)(?:[^\n{PUNCTUATION}]++|[{PUNCTUATION}](?! ))*+(?:\n|. +|\Z)", re.DOTALL
    ),
}
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")
_SPAN_TYPE = pa.struct({"unit_no": pa.int32(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {
        "removed_spans": pa.list_(_SPAN_TYPE),
        "removed_chars": pa.int64(),
        "kept_text": pa.string(),
    }
)


def remove_repeated_units(
    documents: DataFrame,
    unit: str = "line",
    rank: Column | str | None = None,
    min_words: int = 0,
) -> DataFrame:
    """Remove paragraphs, lines or clauses that already occurred earlier in the corpus or in the same text.

    Units of any length are compared by a 128-bit hash that ignores case, spacing and leading or
    trailing punctuation, but no other symbols. Units with no letter or digit, such as blank lines,
    are treated as formatting and kept. Documents are ordered by `rank` (nulls last), then by `doc_id`,
    then by text hash when different texts share an id.

    Consecutive duplicates, separated by nothing but formatting, form one passage, which is removed
    if it has at least `min_words` words. A value of 0 removes every duplicate, even a single word that
    recurs by chance. Clause-level deduplication also detects passages pasted into the middle of a line.

    Adds `removed_spans` (each removed unit's index, and its `start` and exclusive `end` in code
    points of the original text), `removed_chars` and `kept_text`, which is empty for a null text.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(
            f"unit must be one of {', '.join(UNIT_PATTERNS)}, got {unit!r}"
        )
    rank_cols = [] if rank is None else [F.col(rank) if isinstance(rank, str) else rank]
    duplicates_col = temp_column_name()
    with temporary_path(documents.sparkSession, "units") as temp_dir:
        units = settle(
            _hash_units(documents, UNIT_PATTERNS[unit], rank_cols), "all", temp_dir
        )
        digest_stats = units.groupBy("digest").agg(
            F.min("place").alias("first_place"), F.count("*").alias("n")
        )
        duplicate_digests = settle(digest_stats.where("n > 1"), "repeated", temp_dir)
        duplicates_by_doc = settle(
            join_skewed(
                units,
                duplicate_digests.drop("n"),
                ["digest"],
                "place",
                counts=duplicate_digests,
            )
            .where(F.col("place") != F.col("first_place"))
            .groupBy(F.col("place")[KEY].alias(KEY))
            .agg(F.sort_array(F.collect_set("place.unit_no")).alias(duplicates_col)),
            "later-units",
        )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_duplicates(texts: pa.Array, duplicate_indices: pa.Array) -> pa.Array:
        unit_lists = (
            UNIT_PATTERNS[unit].findall(text.as_py().decode(errors="replace"))
            for text in texts
        )
        index_lists = (
            indices.values.to_numpy().tolist() if indices.is_valid else []
            for indices in duplicate_indices
        )
        return pa.array(
            (
                _remove_repeated_passages(*row, min_words)
                for row in zip(unit_lists, index_lists)
            ),
            _RESULT_TYPE,
            size=len(texts),
        )

    joined = join_results(documents, duplicates_by_doc, *rank_cols).drop(
        *_RESULT_TYPE.names
    )
    return joined.select(
        "*", F.inline(F.array(remove_duplicates(text_bytes(), duplicates_col)))
    ).drop(duplicates_col)


def _hash_units(
    documents: DataFrame, pattern: re.Pattern, rank_cols: list[Column]
) -> DataFrame:
    """Return one row per non-formatting unit, with its hash (`digest`) and position in the corpus (`place`)."""

    def compute_digests(text: bytes) -> list[bytes | None]:
        units = pattern.findall(text.decode(errors="replace").lower())
        return [
            xxhash.xxh3_128_digest(content) if content else None
            for content in map(_normalise_unit, units)
        ]

    rank = (
        F.struct(rank_cols[0].isNull().alias("unranked"), rank_cols[0].alias("value"))
        if rank_cols
        else F.lit(0)
    )
    ranked = documents.select(
        document_key(*rank_cols).alias(KEY), rank.alias("rank"), "text"
    )
    return (
        add_text_columns(
            ranked,
            lambda texts: [list(map(compute_digests, texts))],
            pa.schema({"all": pa.list_(pa.binary())}),
        )
        .select(KEY, "rank", F.posexplode("all").alias("unit_no", "digest"))
        .where(F.col("digest").isNotNull())
        .select("digest", F.struct("rank", KEY, "unit_no").alias("place"))
    )


def _normalise_unit(unit: str) -> bytes:
    """Collapse whitespace and strip surrounding punctuation. Formatting-only units become empty."""
    return (
        " ".join(unit.split()).strip(f" {PUNCTUATION}").encode()
        if _LETTER_OR_DIGIT.search(unit)
        else b""
    )


def _remove_repeated_passages(
    units: list[str], duplicate_indices: list[int], min_words: int
) -> tuple[list[tuple], int, str]:
    """Return (removed_spans, removed_chars, kept_text) for one text. `duplicate_indices` must be sorted."""
    passages = []
    for index in duplicate_indices:
        if not passages or any(
            map(_LETTER_OR_DIGIT.search, units[passages[-1][-1] + 1 : index])
        ):
            passages.append([])
        passages[-1].append(index)
    offsets, spans = [0, *accumulate(map(len, units))], {}
    for passage in passages:
        if (
            sum(len(_normalise_unit(units[index]).split()) for index in passage)
            >= min_words
        ):
            spans |= {
                index: (index, offsets[index], offsets[index + 1]) for index in passage
            }
    kept_text = "".join(unit for index, unit in enumerate(units) if index not in spans)
    return list(spans.values()), offsets[-1] - len(kept_text), kept_text
