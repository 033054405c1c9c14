"""Exact substring deduplication: use suffix sorting to remove byte spans that occur in an earlier document."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.anchors import find_shared_fragments
from pointfold.llm.batches import find_run_starts
from pointfold.llm.collection_bwt import build_collection, sort_suffixes
from pointfold.llm.documents import (
    KEY,
    join_results,
    document_key,
    merge_spans,
    array_or_empty,
    text_bytes,
)
from pointfold.llm.shuffles import group_round_robin, join_skewed, settle
from pointfold.storage import HadoopPath, temporary_path

FRAGMENTS_PER_COLLECTION = 1 << 14
# Join key that identifies a fragment: its anchor and a hash of its bytes, 128 bits in total.
_NAME = ["anchor", "digest"]


def remove_repeated_substrings(
    documents: DataFrame, window: int = 50, anchor_limit: int = 1 << 15
) -> DataFrame:
    """Remove every span of `window` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Matches are computed on the original input and never cross document boundaries. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Column-wise index construction needs one pass per symbol of the longest string, so it runs on
    overlapping fragments instead of full texts. Fragment anchors partition the corpus into independent
    collections of bounded size, and duplicate texts or fragments are indexed once. An anchor with
    more than `anchor_limit` distinct fragments is split further, into single windows. None of this
    affects the result. Index files are written to the cluster's shared directory, which must be
    accessible to PyArrow, and each task cleans up its own files.

    Adds `removed_spans` (maximal spans, with `start` and exclusive `end` byte offsets) and `kept_bytes`,
    which is empty for a null text and may contain partial UTF-8 characters at span boundaries.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias(KEY), text_bytes().alias("text")
    )
    with temporary_path(documents.sparkSession, "suffixes") as temp_dir:
        originals, duplicates = _split_exact_duplicates(texts, window, temp_dir)
        occurrences = settle(
            find_shared_fragments(texts, originals, window, temp_dir),
            "occurrences",
            temp_dir,
        )
        doc_id = F.col(KEY).doc_id
        fragments = settle(
            _deduplicate_fragments(occurrences, doc_id, doc_id), "fragments", temp_dir
        )
        repeats = settle(
            _find_repeats_by_anchor(fragments, window, anchor_limit, temp_dir),
            "repeats",
            temp_dir,
        )
        repeated_spans = (
            join_skewed(
                _add_fragment_digest(occurrences),
                repeats,
                _NAME,
                F.struct(KEY, "start"),
                counts=_add_fragment_digest(fragments),
            )
            .filter(F.col("origin") < doc_id)
            .selectExpr(KEY, "start + since AS start", "start + until AS end")
        )
        full_text_spans = duplicates.selectExpr(KEY, "0 AS start", "length AS end")
        spans = settle(
            merge_spans(repeated_spans.union(full_text_spans), "removed_spans"),
            "removed-spans",
        )
    return (
        join_results(documents, spans)
        .withColumn("removed_spans", array_or_empty("removed_spans"))
        .withColumn("kept_bytes", _remove_spans(text_bytes(), F.col("removed_spans")))
    )


def find_first_occurrences(
    strings: list[bytes],
    doc_ids: np.ndarray,
    window: int,
    files: FileSystem,
    temp_dir: str,
) -> tuple[np.ndarray, ...]:
    """Find the smallest document id containing each window, and merge consecutive windows with the same id.

    Returns the string index, start offset, exclusive end offset and smallest id of each merged span.
    Equal windows are adjacent in suffix order, with a common prefix of at least `window` bytes.
    """
    collection = build_collection(strings)
    string_ids = np.arange(len(strings)).repeat(np.diff(collection.ends, prepend=-1))
    positions = [np.zeros(0, dtype=np.uint32)]
    is_run_start = [np.zeros(0, dtype=bool)]
    for block in sort_suffixes(collection, files, temp_dir):
        block = block[
            collection.ends[string_ids[block["position"]]] - block["position"] >= window
        ]
        positions.append(block["position"])
        is_run_start.append(block["common"] < window)
    positions = np.concatenate(positions)
    run_starts = np.flatnonzero(np.concatenate(is_run_start))
    origin_ids = np.minimum.reduceat(doc_ids[string_ids[positions]], run_starts).repeat(
        np.diff(run_starts, append=len(positions))
    )

    order = positions.argsort()
    positions = positions[order]
    origin_ids = origin_ids[order]
    boundaries = find_run_starts(string_ids[positions], origin_ids)
    strings = string_ids[positions[boundaries]]
    starts = positions[boundaries] - collection.starts[strings]
    return (
        strings,
        starts,
        starts + np.diff(boundaries, append=len(positions)) + window - 1,
        origin_ids[boundaries],
    )


def _split_exact_duplicates(
    texts: DataFrame, window: int, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split texts of at least `window` bytes into first occurrences and exact duplicates, with key and `length`."""
    hashed = texts.select(
        KEY, F.unhex(F.md5("text")).alias("md5"), F.length("text").alias("length")
    )
    hashed = settle(hashed.filter(F.col("length") >= window), "texts", temp_dir)
    canonical = hashed.groupBy("md5").agg(F.min(KEY).alias("first"))
    joined = settle(
        join_skewed(hashed, canonical, ["md5"], KEY).drop("md5").distinct(),
        "copies",
        temp_dir,
    )
    return joined.filter(F.col(KEY) == F.col("first")), joined.filter(
        F.col(KEY) != F.col("first")
    )


def _add_fragment_digest(fragments: DataFrame) -> DataFrame:
    return fragments.withColumn("digest", F.xxhash64("fragment"))


def _deduplicate_fragments(
    rows: DataFrame, first_id: Column | str, last_id: Column | str
) -> DataFrame:
    id_bounds = F.min(first_id).alias("first_id"), F.max(last_id).alias("last_id")
    return rows.groupBy("anchor", "fragment").agg(*id_bounds, F.count("*").alias("n"))


def _find_repeats_by_anchor(
    fragments: DataFrame, window: int, anchor_limit: int, temp_dir: str
) -> DataFrame:
    """Run `_find_repeated_spans`, first splitting skewed anchors into one anchor per distinct window."""
    anchor_counts = fragments.groupBy("anchor").agg(F.count("*").alias("n"))
    skewed_anchors = settle(
        anchor_counts.filter(F.col("n") > anchor_limit), "crowded-anchors", temp_dir
    )
    if skewed_anchors.isEmpty():
        return _find_repeated_spans(fragments, window, temp_dir)

    regular_fragments, skewed_fragments = (
        join_skewed(
            fragments,
            skewed_anchors.select("anchor"),
            ["anchor"],
            "fragment",
            how,
            counts=skewed_anchors,
        )
        for how in ("left_anti", "left_semi")
    )
    windows = settle(
        _add_fragment_digest(skewed_fragments)
        .select(F.struct(*_NAME).alias("whole"), "fragment", "first_id", "last_id")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("fragment") - window))
        )
        .withColumn(
            "fragment", F.substring("fragment", F.col("shift") + 1, F.lit(window))
        )
        .withColumn("anchor", F.xxhash64("whole.anchor", "fragment")),
        "windows",
        temp_dir,
    )
    distinct = settle(
        _deduplicate_fragments(windows, "first_id", "last_id"),
        "distinct-windows",
        temp_dir,
    )
    repeats = settle(
        _find_repeated_spans(distinct, window, temp_dir), "window-repeats", temp_dir
    )
    shifted = join_skewed(
        _add_fragment_digest(windows),
        repeats,
        _NAME,
        "whole",
        counts=_add_fragment_digest(distinct),
    )
    shifted = shifted.selectExpr(
        "whole.*", "shift + since AS since", "shift + until AS until", "origin"
    )
    return _find_repeated_spans(regular_fragments, window, temp_dir).unionByName(
        shifted
    )


def _find_repeated_spans(fragments: DataFrame, window: int, temp_dir: str) -> DataFrame:
    """Return the spans of each fragment whose `origin` precedes at least one document containing the fragment."""
    uri = HadoopPath(fragments.sparkSession, temp_dir).qualified()

    def index_collection(collection: pa.Table) -> pa.Table:
        _, inverse, counts = np.unique(
            collection["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        indexed = np.flatnonzero(counts[inverse] > 1)
        singletons = np.flatnonzero(counts[inverse] == 1)
        strings = collection["fragment"]
        first_ids = collection["first_id"].to_numpy()
        with _task_temp_dir(uri) as (fs, path):
            row_indices, *spans = find_first_occurrences(
                strings.take(indexed).to_pylist(), first_ids[indexed], window, fs, path
            )
        # An anchor's only fragment can match nothing but its own duplicates, so it does not need indexing.
        singleton_spans = (
            singletons,
            np.zeros_like(singletons),
            pc.binary_length(strings).to_numpy()[singletons],
            first_ids[singletons],
        )
        row_indices, starts, ends, origin_ids = map(
            np.concatenate, zip((indexed[row_indices], *spans), singleton_spans)
        )
        span_columns = {
            "since": starts.astype(np.int32),
            "until": ends.astype(np.int32),
            "origin": origin_ids,
        }
        span_table = pa.table(
            {name: collection[name].take(row_indices) for name in _NAME} | span_columns
        )
        return span_table.filter(
            origin_ids < collection["last_id"].to_numpy()[row_indices]
        )

    n_collections = max(math.ceil(fragments.count() / FRAGMENTS_PER_COLLECTION), 1)
    collection_id = F.pmod("anchor", F.lit(n_collections)).alias("collection")
    keyed = _add_fragment_digest(fragments).select(
        *_NAME, "fragment", "first_id", "last_id", collection_id
    )
    by_collection = group_round_robin(keyed, "collection", n_collections)
    return by_collection.applyInArrow(
        index_collection, "anchor long, digest long, since int, until int, origin long"
    )


@contextmanager
def _task_temp_dir(parent_uri: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory for one task attempt and delete it on exit."""
    fs, parent = FileSystem.from_uri(parent_uri.replace("s3a://", "s3://", 1))
    path = f"{parent}/collection-{uuid.uuid4().hex}"
    fs.create_dir(path)
    try:
        yield fs, path
    finally:
        fs.delete_dir(path)


def _remove_spans(contents: Column, spans: Column) -> Column:
    """Remove the given byte spans from a binary column.

    The remaining parts are cast to strings, which preserve arbitrary bytes and, unlike binary
    values, can be concatenated in one step.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def concat_remaining(data: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.length(data)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return F.transform(F.array(contents), concat_remaining)[0]
