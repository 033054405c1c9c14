import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointfold.llm import mixing, queries
from pointfold.llm.mixing import (
    COST_STEPS,
    compute_capped_targets,
    mix_sources,
    repeat_documents,
    allocate_words,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)

SOURCE_SETS = [
    members for size in range(1, 5) for members in combinations("abcd", size)
]


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(SOURCE_SETS), st.integers(0, 500)),
    st.fixed_dictionaries({source: st.integers(0, 1500) for source in "abcd"}),
)
def test_allocation_is_max_flow_at_every_cost(patterns, quotas):
    """Check that flow over the edges up to each cost equals their min cut, which implies a min-cost max flow."""
    flows = allocate_words(patterns, quotas, max_epochs=3)
    assert all(flows[source].total() <= quota for source, quota in quotas.items())
    assert all(
        words >= 0 and source in members
        for source in flows
        for members, words in flows[source].items()
    )
    for cost in range(1, 3 * COST_STEPS + 2):
        supply = {
            members: size * min(cost, 3 * COST_STEPS) // COST_STEPS
            for members, size in patterns.items()
        }
        total_flow = sum(
            min(supply[members], sum(flows[source][members] for source in members))
            for members in patterns
        )
        assert total_flow == min(
            sum(map(quotas.get, saturated))
            + sum(
                words
                for members, words in supply.items()
                if not {*members} <= {*saturated}
            )
            for saturated in [(), *SOURCE_SETS]
        )


def test_thousands_of_overlapping_patterns_fill_every_quota():
    rng = random.Random(0)
    names = [f"source {i}" for i in range(60)]
    patterns = {
        tuple(sorted(rng.sample(names, 3))): rng.randint(100, 10**6)
        for _ in range(3000)
    }
    quotas = {
        name: sum(patterns.values()) * weight // 160
        for name, weight in queries.cyclic_weights(names).items()
    }
    flows = allocate_words(patterns, quotas, max_epochs=3)
    assert {name: flows[name].total() for name in names} == quotas


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = compute_capped_targets(
        {"a": 10, "b": 100, "c": 890, "d": 5}, {"a": 5, "b": 2, "c": 1}, 1000, 3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "d": 0}


def test_overlapping_sources_meet_quotas_with_minimal_repetition(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_STRATUM", 150)
    rng = random.Random(4)
    tags = ["code", "code,web", "web", "web", "web", None]
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 40)), "aa", tags[doc_id % 6])
        for doc_id in range(1800)
    ]
    mix = mix_sources(
        documents(spark, rows), {"code": 3, "web": 1}, F.split("source", ",")
    )
    copies = repeat_documents(mix.documents).collect()
    for source in mix.sources.collect():
        assert source.routed == round(source.target)
        assert sum(
            row.size for row in copies if row.counted_for == source.source
        ) == pytest.approx(source.target, 0.01)
    assert {row.counted_for for row in copies if row.source == "code,web"} == {"code"}
    assert {(row.source, row.copies) for row in copies} == {
        *((tag, count) for tag in tags[:2] for count in (2, 3)),
        ("web", 1),
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark, fragmented):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(200)]
    )
    baseline, repartitioned, reseeded = (
        collect_by_id(
            mix_sources(df, {"web": 1}, total=1000, seed=seed).documents, "copies"
        )
        for df, seed in ((docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert sum(baseline.values()) == 100


def test_handles_edge_case_rows(spark):
    mix = mix_sources(documents(spark, edge_case_rows()), queries.cyclic_weights)
    rows = mix.documents.collect()
    assert all(
        row.size == len(brute_force.words(row.text))
        and row.copies <= 3 * bool(row.size)
        for row in rows
    )
    assert [source.source for source in mix.sources.collect()] == [
        "news",
        "web",
        "ünï",
        None,
    ]
    assert all(row.taken == 3 * row.size for row in rows if row.source != "web")


def test_job_meets_every_target_within_tolerance(spark, folders):
    source_by_id = {row["doc_id"]: row["source"] for row in read(folders["given"])}
    size_by_id = {
        row["doc_id"]: len(brute_force.words(row["text"]))
        for row in read(folders["given"])
    }
    rows = queries.source_mix(spark, folders["given"]).collect()
    sampled_words = Counter()
    source_sizes = Counter()
    for row in rows:
        sampled_words[source_by_id[row.doc_id]] += row.taken
        source_sizes[source_by_id[row.doc_id]] += size_by_id[row.doc_id]
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    # Binary search for the scale at which the weighted, capped targets sum to the corpus size.
    low, high = 0, source_sizes.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 3 * size)
            for source, size in source_sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < source_sizes.total()
            else (low, scale)
        )
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(size_by_id.items())
    for row in rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 3 * row.size and sampled_words[source] == pytest.approx(
            row.target, rel=0.03
        )
