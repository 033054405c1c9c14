"""Benchmark decontamination: detect benchmark passages in training data with substitution-tolerant spaced seeds."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointfold.llm.batches import (
    HASH_BASE,
    to_list_array,
    hash_words,
    mix_hashes,
    iter_text_chunks,
)
from pointfold.llm.documents import (
    KEY,
    join_results,
    document_key,
    merge_spans,
    array_or_empty,
    text_bytes,
    total_length,
)
from pointfold.llm.shuffles import join_skewed, settle

# The Bloom filter uses several 64-bit cells per seed, capped at 32 MiB. Past the cap, only false positives increase.
CELLS_PER_SEED = 8
MAX_FILTER_CELLS = 1 << 22
# Offsets of the 6-bit fields in a seed's hash that select the three bits to set in its cell.
BIT_FIELDS = (40, 46, 52)
SEEDS_AT_ONCE = 1 << 16
# Masks for short items split positions into residue classes, compare this many classes and ignore the rest.
COMPARED_CLASSES = 3


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is `window` words with at most `substitutions` mismatches.

    A 0 in a mask is a wildcard. The masks must be lossless: for every combination of substituted
    positions, at least one mask must still match somewhere in the window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "110101111", "11110010011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _compared_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {changed}"
                )

    @property
    def shortest(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of its overlap, in words."""
        return self.window - self.shortest

    def allowed(self, width: int) -> int:
        """Return the mismatches allowed in `width` words, at no higher a rate than in a full window."""
        return width * self.substitutions // self.window

    def opening_masks(self, width: int) -> list[str]:
        """Return lossless prefix masks for an item shorter than the window. Many widths share the same masks."""
        max_mismatches = self.allowed(width)
        length = (
            next(
                size
                for size in range(width + 1)
                if self.allowed(size) == max_mismatches
            )
            or width
        )
        num_classes = max_mismatches + COMPARED_CLASSES
        return [
            "".join(
                "0" if position % num_classes in ignored else "1"
                for position in range(length)
            )
            for ignored in combinations(range(num_classes), max_mismatches)
        ]


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    common_texts: int = 20,
    common_share: float = 1e-5,
) -> DataFrame:
    """Flag documents that overlap an item in `benchmark`, which has `item_id` and `text` columns.

    Matching ignores case and punctuation. An item shorter than the window must match in full, at no
    higher a substitution rate: by default, one substitution for items of 7 or more words. An item
    with no words never matches.

    A short item may just be a common phrase. If the number of distinct texts containing it exceeds both
    `common_texts` and `common_share` of the row count, it is only reported in `common_item_ids` and is
    not treated as contamination. Items at least as long as the window count regardless of frequency.

    Corpus and benchmark are joined on seed hash, and each hit is verified against its context. A
    size-capped Bloom filter drops nearly all corpus seeds before the join and has no false negatives,
    so the benchmark can be any size. Items with the same context around a seed are verified once.

    Adds `contaminated`, `overlaps` (`start` and exclusive `end` as word offsets), `overlap_words` and
    the `item_ids` of all overlapping items. Null ids are omitted.
    """
    seeds = seeds or SpacedSeeds()
    benchmark_seeds = settle(
        _explode_seeds(
            benchmark.select("item_id", text_bytes().alias("text")),
            seeds,
            range(1, seeds.window),
            None,
        )
        .groupBy(
            "seed",
            F.col("context").alias("expected"),
            F.least("words", F.lit(seeds.window)).alias("width"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn(
            "items",
            F.xxhash64(
                "item_ids", F.when(F.col("width") < seeds.window, F.col("expected"))
            ),
        ),
        "benchmark-seeds",
    )
    short_widths = [
        row.width
        for row in benchmark_seeds.filter(F.col("width") < seeds.window)
        .select("width")
        .distinct()
        .collect()
    ]
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    texts = documents.select(document_key().alias(KEY), text_bytes().alias("text"))
    candidates = settle(
        _explode_seeds(texts, seeds, short_widths, bloom).drop("words"),
        "candidate-seeds",
    )
    bloom.destroy()

    overlaps = settle(
        join_skewed(
            candidates,
            benchmark_seeds.drop("item_ids"),
            ["seed"],
            F.struct(KEY, "position"),
        )
        .select(
            KEY,
            "items",
            "width",
            F.explode(F.array(_verified_starts(seeds))).alias("starts"),
        )
        .filter("size(starts) > 0")
        .selectExpr(
            KEY,
            "items",
            "width",
            "array_min(starts) AS start",
            "array_max(starts) + width AS end",
        ),
        "overlaps",
    ).withColumn("is_common", F.lit(False))
    if short_widths:
        overlaps = _flag_common_overlaps(
            overlaps, seeds.window, max(common_texts, common_share * documents.count())
        )
    spans = merge_spans(
        overlaps.filter("NOT is_common").select(KEY, "start", "end"), "overlaps"
    )
    return (
        join_results(
            documents,
            settle(
                _resolve_item_ids(overlaps, benchmark_seeds).join(spans, KEY, "left"),
                "contaminated",
            ),
        )
        .withColumns(
            {
                name: array_or_empty(name)
                for name in ("overlaps", "item_ids", "common_item_ids")
            }
        )
        .withColumns(
            {
                "overlap_words": total_length("overlaps"),
                "contaminated": F.size("overlaps") > 0,
            }
        )
    )


def _flag_common_overlaps(
    overlaps: DataFrame, window: int, max_texts: float
) -> DataFrame:
    """Set `is_common` on overlaps with short items that occur in more than `max_texts` distinct texts."""
    is_common = (F.count_distinct(f"{KEY}.digest") > max_texts).alias("is_common")
    common_flags = (
        overlaps.filter(F.col("width") < window).groupBy("items").agg(is_common)
    )
    flagged = join_skewed(
        overlaps.drop("is_common"),
        common_flags,
        ["items"],
        F.struct(KEY, "start"),
        "left",
    )
    return settle(flagged.fillna({"is_common": False}), "marked-overlaps")


def _resolve_item_ids(overlaps: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Resolve the item set hashes used by earlier stages to `item_ids` and `common_item_ids` per document."""

    def collect_ids(condition: Column) -> Column:
        return F.sort_array(
            F.array_distinct(
                F.flatten(F.collect_list(F.when(condition, F.col("item_ids"))))
            )
        )

    matches = settle(overlaps.select(KEY, "items", "is_common").distinct(), "items-met")
    grouped = join_skewed(
        matches, benchmark_seeds.select("items", "item_ids").distinct(), ["items"], KEY
    ).groupBy(KEY)
    return grouped.agg(
        collect_ids(~F.col("is_common")).alias("item_ids"),
        collect_ids(F.col("is_common")).alias("common_item_ids"),
    )


def _compared_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def _verified_starts(seeds: SpacedSeeds) -> Column:
    """Return the overlap start positions around a seed hit. Out-of-bounds words are null and reject the match."""
    width = F.col("width")
    max_mismatches = F.floor(width * seeds.substitutions / seeds.window)

    def is_overlap(start: Column) -> Column:
        def count_mismatch(acc: Column, index: Column) -> Column:
            return acc + (F.col("context")[index] != F.col("expected")[index]).cast(
                "int"
            )

        return (
            F.aggregate(F.sequence(start, start + width - 1), F.lit(0), count_mismatch)
            <= max_mismatches
        )

    starts = F.filter(F.sequence(F.lit(0), F.lit(seeds.reach)), is_overlap)
    return F.transform(starts, lambda start: F.col("position") - seeds.reach + start)


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    size = min(
        1 << (CELLS_PER_SEED * benchmark_seeds.count()).bit_length(), MAX_FILTER_CELLS
    )
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {field}) & 63))" for field in BIT_FIELDS
    )
    nonzero_cells = (
        benchmark_seeds.groupBy(F.expr(f"seed & {size - 1} AS cell"))
        .agg(F.expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(size, dtype=np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    cell_bits = cells.take(hashes & (len(cells) - 1))
    indices = np.flatnonzero(cell_bits)
    for field in BIT_FIELDS:
        indices = indices[
            (cell_bits[indices] >> (hashes[indices] >> field & 63)) & 1 == 1
        ]
    return indices


def _hash_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), dtype=np.uint64)
    for offset in _compared_positions(mask):
        hashes += word_hashes[offset : offset + len(hashes)] * np.uint64(
            pow(HASH_BASE, offset + 1, 1 << 64)
        )
    return mix_hashes(hashes).view(np.int64)


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    short_widths: Sequence[int],
    bloom: Broadcast | None,
) -> DataFrame:
    """Return one row per seed: the first column of `texts`, `seed`, `position`, `words` and hashed `context`.

    `words` is the text's word count. Items whose word count is in `short_widths` use `opening_masks`
    instead of the regular masks. For a benchmark (`bloom` is None) these apply only at the start of
    such an item; for a corpus they apply at every position.
    """
    seed_fields = StructType.fromDDL(
        "seed long, position int, words int, context array<int>"
    )
    schema = StructType([texts.schema[0], *seed_fields])
    context_offsets = np.arange(-seeds.reach, seeds.window)
    widths_by_mask = defaultdict(list)
    for width in (seeds.window, *short_widths):
        for mask in (
            seeds.masks if width == seeds.window else seeds.opening_masks(width)
        ):
            widths_by_mask[mask].append(width)

    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, contents in iter_text_chunks(batches):
            row_ids, (word_hashes,) = hash_words(contents)
            row_starts = np.searchsorted(row_ids, np.arange(len(contents) + 1)).astype(
                np.int32
            )
            for mask, widths in widths_by_mask.items():
                hashes = _hash_seeds(word_hashes, mask)
                hits = (
                    np.arange(len(hashes))
                    if bloom is None
                    else _probe_bloom_filter(bloom.value, hashes)
                )
                hits = hits[row_ids[hits] == row_ids[hits + len(mask) - 1]]
                if bloom is None:
                    item_widths = np.diff(row_starts)[row_ids[hits]].clip(
                        max=seeds.window
                    )
                    hits = hits[
                        np.isin(item_widths, widths)
                        & (
                            (item_widths == seeds.window)
                            | (hits == row_starts[row_ids[hits]])
                        )
                    ]
                for indices in np.split(
                    hits, range(SEEDS_AT_ONCE, len(hits), SEEDS_AT_ONCE)
                ):
                    positions = indices.astype(np.int32) - row_starts[row_ids[indices]]
                    lengths = np.diff(row_starts)[row_ids[indices]]
                    context_positions = positions[:, None] + context_offsets
                    context = pa.array(
                        word_hashes.take(
                            indices[:, None] + context_offsets, mode="clip"
                        )
                        .astype(np.int32)
                        .ravel(),
                        mask=(
                            (context_positions < 0)
                            | (context_positions >= lengths[:, None])
                        ).ravel(),
                    )
                    contexts = to_list_array(
                        context, np.arange(len(indices)) * len(context_offsets)
                    )
                    columns = [
                        chunk.column(0).take(row_ids[indices]),
                        hashes[indices],
                        positions,
                        lengths,
                        contexts,
                    ]
                    yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(extract_seeds, schema)
