"""Near-duplicate document detection using SimHash with pigeonhole blocking."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded
from pointfold.functions.vectors import constant_array
from pointfold.llm.batches import add_text_columns
from pointfold.llm.components import connected_components
from pointfold.llm.documents import KEY, join_results, document_key, temp_column_name
from pointfold.llm.shuffles import join_skewed, settle

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
# Number of blocks that must match in the first join. At distance 2 this gives a 38-bit key, enough for 10^11 texts.
SHARED_BLOCKS = 3


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Add the 64-bit `fingerprint` and `component_id`, the smallest `doc_id` in the connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`.
    Texts without words have fingerprint 0 and are matched like any other. `component_id` is null only
    if every id in the component is null. `bucket_limit` affects performance but not the result.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _find_canonical_documents(fingerprints, max_distance, bucket_limit)
    grouped = join_skewed(fingerprints, groups, ["fingerprint"], KEY, counts=groups)
    return join_results(
        documents,
        grouped.select(KEY, "fingerprint", F.col("first.doc_id").alias("component_id")),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Keep exactly one row with the smallest `doc_id` from each `group_near_duplicates` component."""
    groups = _find_canonical_documents(
        _compute_fingerprints(documents, shingle_words), max_distance, bucket_limit
    )
    key = temp_column_name()
    canonical = groups.filter(F.col("first") == F.col("first_copy")).select(
        F.col("first").alias(key)
    )
    return (
        documents.withColumn(key, document_key())
        .join(canonical, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Words are split on
    ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while batch := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, dtype=np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return (`node`, `other`) edges between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.

    When split into `max_distance + s` blocks, two such fingerprints match in at least s blocks, so
    they share a bucket for some combination of s blocks. Buckets larger than `bucket_limit` are not
    truncated; they are split recursively on their remaining `free` bits in the same way. This
    terminates because the number of free bits bounds the number of distinct members.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_limit must be at least 2 ** max_distance"
        )
    bucket_key = ["free", "blocks"]
    pending, masks, edges = (
        fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("free")),
        [-1],
        [],
    )
    while masks:
        n_shared = 1 if edges else SHARED_BLOCKS
        submasks = constant_array(
            [
                _remaining_bit_masks(mask, max_distance + n_shared, n_shared)
                for mask in masks
            ],
            "array<long>",
        )
        row_masks = F.element_at(
            submasks,
            F.array_position(constant_array(masks, "long"), F.col("free")).cast("int"),
        )
        keyed = pending.withColumn("free", F.explode(row_masks)).withColumn(
            "blocks", F.expr("fingerprint & ~free")
        )
        if edges:
            keyed = keyed.distinct()
        sizes = settle(
            keyed.groupBy(*bucket_key).agg(F.count("*").alias("n")).filter("n > 1"),
            "bucket-sizes",
        )
        members = settle(
            join_skewed(keyed, sizes, bucket_key, "fingerprint", counts=sizes),
            "buckets",
        )
        is_oversized = F.col("n") > bucket_limit
        buckets = (
            members.filter(~is_oversized)
            .groupBy(*bucket_key)
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edges.append(_verify_buckets(buckets, max_distance))
        pending = members.filter(is_oversized).select("fingerprint", "free")
        masks = [
            row.free
            for row in collect_bounded(
                pending.select("free").distinct(), 64, "the block masks"
            )
        ]
    return reduce(DataFrame.union, edges)


def _remaining_bit_masks(mask: int, n_blocks: int, n_shared: int) -> list[int]:
    """Split `mask` into `n_blocks` blocks and return the mask left after removing each combination of `n_shared`."""
    bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -1 << 63]
        if mask & bit
    ]
    return [
        mask - sum(combo)
        for combo in combinations(
            [sum(bits[i::n_blocks]) for i in range(n_blocks)], n_shared
        )
    ]


def _verify_buckets(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Check Hamming distances within each bucket and link each member to the smallest in its component."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _spanning_edges(bucket.values.to_numpy(), max_distance)
                for bucket in batch["members"]
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["node", "other"]
            )

    return buckets.select(F.sort_array("members").alias("members")).mapInArrow(
        verify, "node long, other long"
    )


def _spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    is_close = (
        np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= max_distance
    )
    labels = members
    while not np.array_equal(
        labels, new_labels := np.where(is_close, labels, members[-1]).min(axis=1)
    ):
        labels = new_labels
    return np.stack([members, labels])[:, members != labels]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    fingerprinted = add_text_columns(
        documents.select(document_key().alias(KEY), "text"),
        lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
        pa.schema({"fingerprint": pa.int64()}),
    )
    return settle(fingerprinted.drop("text").distinct(), "fingerprints")


def _find_canonical_documents(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return one row per distinct fingerprint, with the canonical document of its component.

    `n` is the fingerprint's document count, `first_copy` is its smallest document key, and `first`
    is the smallest document key in its component.
    """
    distinct = settle(
        fingerprints.groupBy("fingerprint").agg(
            F.min(KEY).alias("first_copy"), F.count("*").alias("n")
        ),
        "distinct-prints",
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, bucket_limit)
    )
    labeled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = settle(
        labeled.withColumn("leader", F.coalesce("leader", "fingerprint")), "components"
    )
    canonical = labeled.groupBy("leader").agg(F.min("first_copy").alias("first"))
    return settle(
        join_skewed(labeled, canonical, ["leader"], "fingerprint").drop("leader"),
        "groups",
    )
