import random
from collections import defaultdict

import pytest

from pointfold.bounded import create_local_df
from pointfold.llm import queries
from pointfold.llm.components import connected_components
from pointfold.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_document,
    documents,
    edge_case_rows,
    generate_text,
    read,
)


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def expected_groups(rows):
    fingerprints = {
        (doc_id, text): brute_force.simhash(text) for doc_id, text, *_ in rows
    }
    components = brute_force.components(
        fingerprints.values(), within_hamming_distance(2)
    )
    ids_by_component = defaultdict(set)
    for (doc_id, _), fingerprint in fingerprints.items():
        ids_by_component[components[fingerprint]].add(doc_id)
    return {
        key: (
            fingerprint,
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for key, fingerprint in fingerprints.items()
    }


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 256), (2, 8), (3, 64), (0, 1)]
)
def test_linked_components_match_all_pairs_with_oversized_buckets(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for centre in list(fingerprints)[:3]:
        flippable_bits = [63, *rng.sample(range(63), 24)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, n % 6))
            for n in range(250)
        }
    fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = set(map(frozenset, link_fingerprints(df, distance, bucket_limit).collect()))
    actual = brute_force.components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == brute_force.components(
        fingerprints, within_hamming_distance(distance)
    )


def test_connected_components_on_long_chain_and_large_star(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(-1, -leaf) for leaf in range(2, 900)]
        + [(500, 501)] * 2
    )
    nodes_by_component = defaultdict(set)
    for node, component_id in connected_components(
        create_local_df(spark, edges, "node long, other long")
    ).collect():
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {500, 501},
        set(range(201)),
        set(range(-899, 0)),
    ]


def test_deduplication_matches_brute_force_with_edge_cases_and_skew(spark, fragmented):
    base_text = generate_text("base", 300)
    rows = edge_case_rows() + [
        (doc_id, base_text.upper()) for doc_id in range(100, 400)
    ]
    rows += [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 5)}")
        for doc_id in range(400, 460)
    ]
    expected = expected_groups(rows)
    actual = collect_by_document(
        group_near_duplicates(documents(spark, rows)), "fingerprint", "component_id"
    )
    assert {
        key: (fingerprint % 2**64, component_id)
        for key, (fingerprint, component_id) in actual.items()
    } == expected
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in expected.values()
                if component_id == 100
            }
        )
        > 5
    )

    kept_ids = [
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ]
    components = brute_force.components(
        [fingerprint for fingerprint, _ in expected.values()],
        within_hamming_distance(2),
    )
    component_ids = {
        components[fingerprint]: component_id
        for fingerprint, component_id in expected.values()
    }
    assert sorted(kept_ids, key=str) == sorted(component_ids.values(), key=str)


def test_near_duplicate_groups_match_brute_force(spark, folders):
    expected = expected_groups(row.values() for row in read(folders["given"]))
    assert sorted(
        queries.near_duplicate_groups(spark, folders["given"]).collect()
    ) == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for (doc_id, _), (fingerprint, component_id) in expected.items()
    )
