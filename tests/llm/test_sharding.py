import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointfold.llm import queries
from pointfold.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpora import documents, edge_case_rows, read


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the sorted shard sizes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return sorted(
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    )


def differencing_shard_sizes(weights, num_shards):
    assignments = largest_differencing(range(len(weights)), weights, num_shards)
    return sorted(
        sum(
            weight
            for weight, assigned in zip(weights, assignments)
            if assigned == shard
        )
        for shard in range(num_shards)
    )


def test_differencing_beats_greedy_partitioning_on_textbook_example():
    assert differencing_shard_sizes([8, 7, 6, 5, 4], 2) == [14, 16]
    assert differencing_shard_sizes([8, 7, 6, 5, 4], 3) == [8, 11, 11]


def reference_shard_sizes(weights, num_shards):
    partials = [
        (index, [0] * (num_shards - 1) + [weight])
        for index, weight in enumerate(weights)
    ]
    while len(partials) > 1:
        (index, first), (_, second), *rest = sorted(
            partials, key=lambda partial: (partial[1][0] - partial[1][-1], partial[0])
        )
        partials = [(index, sorted(map(sum, zip(first, reversed(second))))), *rest]
    return partials[0][1]


@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60), st.integers(1, 7))
def test_differencing_matches_reference(weights, num_shards):
    assert differencing_shard_sizes(weights, num_shards) == reference_shard_sizes(
        weights, num_shards
    )


def test_shard_manifest_matches_reference_differencing_of_groups(spark, tmp_path):
    rng = random.Random(2)
    copies_by_text = {
        "é" * length: rng.randint(1, 3) for length in rng.sample(range(2000, 9000), 70)
    }
    rows = enumerate(
        text for text, count in copies_by_text.items() for _ in range(count)
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    weights = [
        count * (len(text.encode()) + 1) for text, count in copies_by_text.items()
    ]
    assert get_shard_sizes(
        queries.shard_manifest(spark, str(tmp_path)).collect()
    ) == reference_shard_sizes(weights, 16)


@pytest.mark.parametrize(
    ("copies", "fan_in"), [(0, 16), (40, 16), (300, 64), (1500, 4096)]
)
def test_shards_are_balanced_with_skewed_group_sizes(spark, fragmented, copies, fan_in):
    rng = random.Random(copies)
    texts = [f"{i} " + "x" * rng.randrange(400) for i in range(3000)] + [
        "y" * 200
    ] * copies
    rows = assign_shards(documents(spark, enumerate(texts)), 8, fan_in=fan_in).collect()
    sizes = get_shard_sizes(rows)
    assert len(rows) == len(texts) and len(
        {(row.text, row.shard) for row in rows}
    ) == len(set(texts))
    if 8 * 201 * copies > sum(sizes):
        assert sizes.pop() == 201 * copies
    assert len(sizes) >= 7 and sizes[-1] - sizes[0] <= 20


def test_assignments_are_independent_of_partitioning(spark, sql_settings):
    df = documents(spark, [(i, "x" * (i % 90)) for i in range(500)])
    baseline = sorted(assign_shards(df, 5, fan_in=16).collect())
    sql_settings({"spark.sql.shuffle.partitions": "9"})
    assert sorted(assign_shards(df.repartition(7), 5, fan_in=16).collect()) == baseline


def test_duplicate_rows_are_spread_within_their_shard(spark):
    slots = defaultdict(list)
    for row in assign_shards(
        documents(spark, [(i, str(i)) for i in range(300)] * 2), 2
    ).collect():
        slots[row.doc_id, row.shard].append(row.slot)
    gaps = sorted(abs(first - second) for first, second in slots.values())
    assert len(gaps) == 300 and gaps.count(1) < 10 and gaps[150] > 60


def test_handles_edge_cases_with_custom_group_and_size(spark):
    rows = assign_shards(
        documents(spark, edge_case_rows()), 16, group="source", size=F.length("text")
    ).collect()
    assert (
        len(get_shard_sizes(rows))
        == len({(row.source, row.shard) for row in rows})
        == 4
    )
    assert all(row.size == len(row.text or "") for row in rows)


def test_written_shards_are_in_slot_order(spark, fragmented, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, f"{n:03}") for n in range(300)]), 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_shard_manifest_balances_bytes(spark, folders):
    texts = {row["doc_id"]: row["text"].encode() for row in read(folders["given"])}
    rows = queries.shard_manifest(spark, folders["given"]).collect()
    assert Counter(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(16)) and get_shard_sizes(rows)[
        -1
    ] < 1.001 * get_shard_sizes(rows)[0]
