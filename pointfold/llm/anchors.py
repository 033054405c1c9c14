"""Split texts into short fragments such that identical windows always fall in fragments with the same anchor.

A window's anchor is its minimiser: the minimum hash over its fixed-length substrings. It depends
only on the window's contents, and adjacent windows usually share the same anchor.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointfold.llm.batches import (
    SLICE_BYTES,
    SpanHashes,
    to_list_array,
    mix_hashes,
    find_run_starts,
    iter_text_chunks,
)
from pointfold.llm.documents import KEY
from pointfold.llm.shuffles import group_round_robin, settle

# Maximum windows per fragment. A higher limit gives fewer anchors, but from shorter substrings that match by chance.
MAX_WINDOWS = 26
TEXT_BYTES_PER_BUCKET = 4 << 20
TEXT_BYTES_AT_ONCE = 4 << 20
# Maximum bucket groups (parcels) a batch of tags is split into per shuffle, so each group still holds dozens of tags.
MAX_PARCELS = 1 << 13
_TAG_COLUMNS = ("tags", "digests", "known")


class Fragments(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def split_into_fragments(texts: list[bytes], window_size: int) -> Fragments:
    """Return fragments (text index, span within the text, anchor) that cover each window exactly once."""
    max_windows = min(MAX_WINDOWS, window_size // 2 + 1)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    # Windows that cross a text boundary go into separate fragments, which are dropped at the end.
    forced_splits = np.concatenate([text_offsets, text_offsets - window_size + 1])
    fragment_starts = []
    anchors = [np.zeros(0, dtype=np.uint64)]
    for offset in range(0, len(data) - window_size + 1, SLICE_BYTES):
        minimisers = _compute_minimisers(
            data[offset : offset + SLICE_BYTES + window_size - 1],
            window_size,
            max_windows,
        )
        is_split = np.append(True, minimisers[1:] != minimisers[:-1])
        is_split[
            forced_splits[
                (forced_splits >= offset) & (forced_splits < offset + len(is_split))
            ]
            - offset
        ] = True
        splits = np.append(np.flatnonzero(is_split), len(is_split))
        for run in np.flatnonzero(np.diff(splits) > max_windows):
            is_split[splits[run] : splits[run + 1] : max_windows] = True
        fragment_starts.append(offset + np.flatnonzero(is_split))
        anchors.append(minimisers[fragment_starts[-1] - offset])

    splits = np.concatenate([*fragment_starts, [len(data) - window_size + 1]])
    starts = splits[:-1]
    ends = splits[1:] + window_size - 1
    text_indices = text_offsets.searchsorted(starts, side="right") - 1
    columns = (
        text_indices,
        starts - text_offsets[text_indices],
        ends - text_offsets[text_indices],
        mix_hashes(np.concatenate(anchors)).view(np.int64),
    )
    return Fragments(
        *(column[ends <= text_offsets[text_indices + 1]] for column in columns)
    )


def find_shared_fragments(
    texts_df: DataFrame, originals_df: DataFrame, window_size: int, directory: str
) -> DataFrame:
    """Return the key, `start`, `anchor` and `fragment` bytes of each fragment whose anchor occurs in multiple texts.

    Only these fragments can share a window with another text. `texts_df` has the key and a binary
    `text`. `originals_df` has the key and `length` of one document per distinct text; only those
    documents are split. Anchors are compared within buckets as 32-bit tags packed into arrays, so
    collisions are possible, but a false positive only adds an extra fragment.
    """
    num_buckets = math.ceil(
        (originals_df.agg(F.sum("length")).first()[0] or 1) / TEXT_BYTES_PER_BUCKET
    )
    tags_df = _bucket_tags(
        texts_df.join(originals_df.select(KEY), KEY, "left_semi"),
        window_size,
        num_buckets,
    )
    tags_by_bucket = group_round_robin(tags_df, "bucket", num_buckets)
    shared_tags_df = settle(
        tags_by_bucket.applyInArrow(_find_shared_tags, "digest long, tags array<int>"),
        "tags",
        directory,
    )
    text_tags_df = shared_tags_df.groupBy("digest").agg(
        F.array_distinct(F.flatten(F.collect_list("tags"))).alias("tags")
    )
    document_tags_df = (
        originals_df.select(KEY, f"{KEY}.digest")
        .join(text_tags_df, "digest")
        .drop("digest")
    )
    schema = StructType(
        [
            texts_df.schema[KEY],
            *StructType.fromDDL("start int, anchor long, fragment binary"),
        ]
    )

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            fragments = split_into_fragments(texts, window_size)
            shared_tags = _pack_owner_tags(
                pc.list_parent_indices(chunk["tags"]).to_numpy(),
                chunk["tags"].flatten().to_numpy(),
            )
            is_shared = pc.is_in(
                _pack_owner_tags(fragments.owners, fragments.anchors), shared_tags
            ).to_numpy(zero_copy_only=False)
            text_indices, starts, ends, anchors = (
                column[is_shared] for column in fragments
            )
            spans = zip(text_indices.tolist(), starts.tolist(), ends.tolist())
            fragment_bytes = pa.array(
                [texts[text_index][start:end] for text_index, start, end in spans],
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    chunk[KEY].take(text_indices),
                    starts.astype(np.int32),
                    anchors,
                    fragment_bytes,
                ],
                names=schema.names,
            )

    return texts_df.join(document_tags_df, KEY).mapInArrow(extract_fragments, schema)


def _compute_minimisers(data: np.ndarray, window_size: int, choices: int) -> np.ndarray:
    """Return the minimum of the `choices` substring hashes in each window, doubling the covered range at each step."""
    substring_length = window_size - choices + 1
    min_hashes = SpanHashes(data).between(
        slice(len(data) - substring_length + 1), slice(substring_length, None)
    )
    covered = 1
    while step := min(covered, choices - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _pack_owner_tags(text_indices: np.ndarray, tags: np.ndarray) -> pa.Array:
    return pa.array(text_indices.astype(np.int64) << 32 | tags.astype(np.uint32))


def _flag_shared_values(
    values: np.ndarray, digests: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the sorted `values` that occur with multiple digests, and the start of each run of equal values."""
    starts = find_run_starts(values)
    is_shared = np.minimum.reduceat(digests, starts) != np.maximum.reduceat(
        digests, starts
    )
    return is_shared.repeat(np.diff(starts, append=len(values))), starts


def _bucket_tags(texts_df: DataFrame, window_size: int, num_buckets: int) -> DataFrame:
    """Return rows of a `bucket` with arrays of `tags`, their text `digests`, and flags for tags `known` to be shared.

    A frequent anchor can be identified as shared within a single batch. To avoid skew from frequently
    repeated passages, only one occurrence per batch goes to the anchor's bucket, and the rest are
    partitioned by text digest.

    At terabyte scale there are more buckets than tags per batch, which would leave one tag per row.
    Tags are then shuffled in groups of `width` buckets, and each later shuffle splits those groups further.
    """
    widths = [1]
    while widths[0] * MAX_PARCELS < num_buckets:
        widths.insert(0, widths[0] * MAX_PARCELS)

    def partition_tags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, TEXT_BYTES_AT_ONCE):
            unique_digests, first_indices = np.unique(
                chunk["digest"].to_numpy(), return_index=True
            )
            fragments = split_into_fragments(
                [texts[index] for index in first_indices], window_size
            )
            order = fragments.anchors.argsort()
            anchors = fragments.anchors[order]
            digests = unique_digests[fragments.owners[order]]
            known_shared, starts = _flag_shared_values(anchors, digests)
            partition_keys = np.where(known_shared, digests, anchors)
            partition_keys[starts] = anchors[starts]
            yield _pack_bucket_groups(
                (partition_keys >> 32) % num_buckets,
                [anchors.astype(np.int32), digests, known_shared],
                widths[0],
            )

    bucket_groups_df = texts_df.select(f"{KEY}.digest", "text").mapInArrow(
        partition_tags, _bucket_group_schema(widths[0])
    )
    return reduce(_split_bucket_groups, widths[1:], bucket_groups_df)


def _bucket_group_schema(width: int) -> str:
    """Return the DDL schema of a bucket group. A multi-bucket group stores its first bucket and an offset per tag."""
    offsets_field = ", offsets array<int>" if width > 1 else ""
    return f"bucket long, tags array<int>, digests array<long>, known array<boolean>{offsets_field}"


def _pack_bucket_groups(
    bucket_ids: np.ndarray, columns: list[np.ndarray], width: int
) -> pa.RecordBatch:
    group_ids = bucket_ids // width
    order = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))).argsort(
        kind="stable"
    )
    starts = find_run_starts(group_ids[order])
    named_columns = dict(zip(_TAG_COLUMNS, columns)) | (
        {"offsets": (bucket_ids % width).astype(np.int32)} if width > 1 else {}
    )
    list_columns = {
        name: to_list_array(column[order], starts)
        for name, column in named_columns.items()
    }
    return pa.record_batch({"bucket": group_ids[order[starts]] * width, **list_columns})


def _split_bucket_groups(parcels: DataFrame, width: int) -> DataFrame:
    """Repartition bucket groups by bucket, then split each batch into smaller groups of `width` buckets."""

    def split_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base_buckets = (
                batch["bucket"]
                .to_numpy()
                .repeat(batch["offsets"].value_lengths().to_numpy())
            )
            columns = [
                batch[name].flatten().to_numpy(zero_copy_only=False)
                for name in _TAG_COLUMNS
            ]
            yield _pack_bucket_groups(
                base_buckets + batch["offsets"].flatten().to_numpy(), columns, width
            )

    return (
        parcels.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(split_groups, _bucket_group_schema(width))
    )


def _find_shared_tags(bucket: pa.Table) -> pa.Table:
    tags, digests, known_shared = (
        pc.list_flatten(bucket[name]).to_numpy() for name in _TAG_COLUMNS
    )
    order = tags.argsort()
    is_shared, starts = _flag_shared_values(tags[order], digests[order])
    is_shared |= np.logical_or.reduceat(known_shared[order], starts).repeat(
        np.diff(starts, append=len(tags))
    )
    shared_indices = order[is_shared]
    shared_indices = shared_indices[digests[shared_indices].argsort()]
    starts = find_run_starts(digests[shared_indices])
    return pa.table(
        {
            "digest": digests[shared_indices[starts]],
            "tags": to_list_array(tags[shared_indices], starts),
        }
    )
