"""Sample a corpus to match target source weights, where a document may belong to several sources."""

import json
import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pointfold.bounded import collect_bounded, create_local_df
from pointfold.llm.documents import (
    KEY,
    WORD_PATTERN,
    join_results,
    document_key,
    text_or_empty,
)
from pointfold.llm.shuffles import settle

Source = str | None
SourceCombination = tuple[Source, ...]

# Linear segments per epoch in the piecewise approximation of a pattern's quadratic repetition cost.
COST_STEPS = 16
DOCUMENTS_PER_STRATUM = 2048
# Each pattern counts as this many values against the collect limit, capping a mix at about 250,000 patterns.
VALUES_PER_PATTERN = 64


class MixResult(NamedTuple):
    """The input with sampling columns, and a per-source summary: `source`, `source_size`, `target` and `routed`."""

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]],
    sources: Column | None = None,
    total: float | None = None,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixResult:
    """Sample and repeat whole documents so that each source contributes its weighted share of `total` words.

    `sources` is an array column of each document's sources and defaults to just its `source`. A null
    element is a valid source, while a null or empty array means no sources. `weights` may be a callable
    that takes the sorted sources (null last); sources without a weight are not sampled. `total`
    defaults to the corpus word count.

    Word counts are aggregated by membership pattern (a document's set of sources), and a minimum-cost
    flow allocates each pattern's words to its sources. Documents are then sampled in an order that
    depends only on `seed`. A document is used at most `max_epochs` times across all its sources, so
    `routed` falls below `target` when sources compete for too few documents.

    Adds `size` (word count), `taken_for` (the source each copy counts towards), `copies` and `taken`
    (word count across all copies). Documents with no words are never sampled. Duplicate rows all count
    towards the source sizes and get the same number of copies.
    """
    source_array = F.array(F.col("source")) if sources is None else sources
    pattern = F.to_json(
        F.array_sort(
            F.array_distinct(F.coalesce(source_array.cast("array<string>"), F.array()))
        )
    )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = settle(
        documents.groupBy(
            document_key(pattern).alias(KEY),
            pattern.alias("pattern"),
            word_count.alias("size"),
        )
        .count()
        .select(
            KEY, "pattern", "size", (F.col("size") * F.col("count")).alias("words")
        ),
        "sizes",
    )
    totals_df = sizes_df.groupBy("pattern").agg(
        F.count("*").alias("documents"), F.sum("words").alias("words")
    )
    pattern_rows = sorted(
        collect_bounded(totals_df, VALUES_PER_PATTERN, "the membership patterns")
    )
    pattern_sizes = {tuple(json.loads(row.pattern)): row.words for row in pattern_rows}

    source_sizes = compute_source_sizes(pattern_sizes)
    targets = compute_capped_targets(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        sum(pattern_sizes.values()) if total is None else total,
        max_epochs,
    )
    flows = allocate_words(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    plan = [
        (
            row.pattern,
            row.documents,
            [flows[source][members] / max(row.words, 1) for source in members],
        )
        for row, members in zip(pattern_rows, pattern_sizes)
    ]
    summary = [
        (source, size, targets[source], flows[source].total())
        for source, size in source_sizes.items()
    ]
    sampled_df = join_results(
        documents, _sample_documents(sizes_df, plan, max_epochs, seed), pattern
    )
    return MixResult(
        sampled_df.withColumns(
            {
                "copies": F.size("taken_for"),
                "taken": F.size("taken_for") * F.col("size"),
            }
        ),
        create_local_df(
            documents.sparkSession,
            summary,
            "source string, source_size long, target double, routed long",
        ),
    )


def repeat_documents(sampled_df: DataFrame) -> DataFrame:
    """Explode sampled documents into one row per copy, with a zero-based `copy_no` and its source in `counted_for`."""
    copies = F.posexplode("taken_for").alias("copy_no", "counted_for")
    return sampled_df.drop("copy_no", "counted_for").select("*", copies)


def compute_source_sizes(
    pattern_sizes: Mapping[SourceCombination, int],
) -> dict[Source, int]:
    """Return the word count available to each source, with sources sorted by code point and null last."""
    sizes = Counter()
    for pattern, word_count in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, word_count))
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda name: (name is None, name))
    }


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split `total` by weight, capping each target at `max_epochs` times the source size and redistributing excess."""
    if total < 0 or max_epochs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the total and the weights must not be negative, and max_epochs must be at least 1"
        )
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda name: sizes[name] / weights[name]
    ):
        fraction = weights[source] / max(remaining_weight, weights[source])
        targets[source] = min(total * fraction, float(max_epochs * sizes[source]))
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def allocate_words(
    pattern_sizes: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[Source, Counter[SourceCombination]]:
    """Allocate words from patterns to sources using a min-cost max-flow that penalizes repetition.

    Each pattern has `COST_STEPS` supply edges per epoch, where the n-th costs n per word. All other
    edges have zero cost, so any augmenting path from the cheapest supply edge that has one is a
    shortest path. A path may reassign words from one source to another to free up capacity.
    """
    flows: dict[Source, Counter[SourceCombination]] = defaultdict(Counter)
    remaining_quota, saturated = dict(quotas), set()
    for step in range(max_epochs * COST_STEPS):
        for start, word_count in pattern_sizes.items():
            supply = (
                word_count * (step + 1) // COST_STEPS - word_count * step // COST_STEPS
            )
            while supply and (
                path := _find_augmenting_path(start, flows, remaining_quota, saturated)
            ):
                end = path[-1][1]
                back_edges = [
                    (source, pattern)
                    for (_, source), (pattern, _) in zip(path, path[1:])
                ]
                delta = min(
                    supply,
                    remaining_quota[end],
                    *(flows[source][pattern] for source, pattern in back_edges),
                )
                for pattern, source in path:
                    flows[source][pattern] += delta
                for source, pattern in back_edges:
                    flows[source][pattern] -= delta
                    if not flows[source][pattern]:
                        del flows[source][pattern]
                supply, remaining_quota[end] = (
                    supply - delta,
                    remaining_quota[end] - delta,
                )
    return flows


def _find_augmenting_path(
    start: SourceCombination,
    flows: Mapping[Source, Counter[SourceCombination]],
    remaining_quota: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[SourceCombination, Source]]:
    """Search breadth-first for a path of (pattern, source) edges to a source with remaining quota.

    If there is none, add the visited sources to `saturated` and return an empty list.
    """
    paths = {source: [(start, source)] for source in start if source not in saturated}
    if direct_path := next(
        (path for source, path in paths.items() if remaining_quota[source]), None
    ):
        return direct_path
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        for pattern in flows[source]:
            for neighbor in pattern:
                if neighbor not in paths and neighbor not in saturated:
                    paths[neighbor] = [*paths[source], (pattern, neighbor)]
                    if remaining_quota[neighbor]:
                        return paths[neighbor]
                    queue.append(neighbor)
    saturated.update(paths)
    return []


def _sample_documents(
    sizes_df: DataFrame, plan: list[tuple], max_epochs: int, seed: int
) -> DataFrame:
    """Split each pattern into random strata of bounded size and sample each stratum's share of every flow."""

    def sample_stratum(stratum: pa.Table) -> pa.Table:
        stratum = stratum.sort_by("draw")
        epochs_by_source = dict(
            zip(json.loads(stratum["pattern"][0].as_py()), stratum["epochs"][0].as_py())
        )
        assignments = _fill_quotas(
            stratum["words"].to_pylist(), epochs_by_source, max_epochs
        )
        return stratum.select([KEY, "size"]).append_column(
            "taken_for", pa.array(assignments, pa.list_(pa.string()))
        )

    plan = create_local_df(
        sizes_df.sparkSession,
        plan,
        "pattern string, documents long, epochs array<double>",
    )
    schema = StructType(
        [
            sizes_df.schema[KEY],
            sizes_df.schema["size"],
            StructField("taken_for", ArrayType(StringType())),
        ]
    )
    return (
        sizes_df.join(F.broadcast(plan), "pattern")
        .withColumn("draw", F.xxhash64(F.lit(seed), KEY))
        .withColumn(
            "stratum",
            F.pmod("draw", F.ceil(F.col("documents") / DOCUMENTS_PER_STRATUM)),
        )
        .groupBy("pattern", "stratum")
        .applyInArrow(sample_stratum, schema)
    )


def _fill_quotas(
    word_counts: list[int], epochs_by_source: Mapping[Source, float], max_epochs: int
) -> list[list[Source]]:
    """Greedily fill each source's word quota, epoch by epoch, and return the sources assigned to each document."""
    assignments: list[list[Source]] = [[] for _ in word_counts]
    num_passes = min(math.ceil(math.fsum(epochs_by_source.values())), max_epochs)
    candidates = [
        doc_index for doc_index, size in enumerate(word_counts) if size
    ] * num_passes
    for source, epochs in epochs_by_source.items():
        remaining_quota = round(epochs * sum(word_counts))
        skipped = []
        for doc_index in candidates:
            if word_counts[doc_index] <= remaining_quota:
                remaining_quota -= word_counts[doc_index]
                assignments[doc_index].append(source)
            else:
                skipped.append(doc_index)
        smallest = min(skipped, key=word_counts.__getitem__, default=None)
        if smallest is not None and word_counts[smallest] < 2 * remaining_quota:
            skipped.remove(smallest)
            assignments[smallest].append(source)
        candidates = skipped
    return assignments
