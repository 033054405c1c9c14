import hashlib
import random
import tempfile
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from pointfold.llm import anchors, queries, suffix_dedup
from pointfold.llm.anchors import MAX_WINDOWS, split_into_fragments
from pointfold.llm.collection_bwt import build_collection, sort_suffixes
from pointfold.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_document,
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0aab\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=150)
@given(STRINGS, st.sampled_from([1, 3, 16, 1000]))
def test_suffix_index_matches_naive_suffix_sort(strings, block_records):
    collection = build_collection(strings)
    with tempfile.TemporaryDirectory() as tmp_dir:
        records = np.concatenate(
            list(sort_suffixes(collection, LocalFileSystem(), tmp_dir, block_records))
        )
    suffixes = sorted(
        (
            string[offset:],
            -len(string),
            start + offset,
            string[offset - 1] if offset else collection.symbols[0],
        )
        for string, start in zip(strings, collection.starts)
        for offset in range(len(string) + 1)
    )
    previous_suffixes = [b"", *(suffix for suffix, *_ in suffixes)]
    assert records.tolist() == [
        (symbol, len(commonprefix([previous, suffix])), position)
        for previous, (suffix, _, position, symbol) in zip(previous_suffixes, suffixes)
    ]


@given(STRINGS, st.integers(1, 12))
def test_fragments_cover_each_window_once_with_consistent_anchors(texts, window):
    covered, anchor_by_window = [], {}
    for doc_index, start, end, anchor in zip(*split_into_fragments(texts, window)):
        assert window <= end - start < window + MAX_WINDOWS
        for offset in range(start, end - window + 1):
            covered.append((doc_index, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[doc_index][offset : offset + window], anchor
                )
                == anchor
            )
    assert covered == [
        (doc_index, offset)
        for doc_index, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_removes_only_repeats_of_at_least_fifty_bytes(spark):
    passage = generate_text(1, 30)
    rows = [
        (1, passage),
        (2, f"<{passage[:49]}>"),
        (3, f"<{passage[3:53]}>"),
        (4, generate_text(4, 30) * 3),
    ]
    spans = collect_by_id(
        remove_repeated_substrings(documents(spark, rows)), "removed_spans"
    )
    assert spans == {1: [], 2: [], 3: [(1, 51)], 4: []}


@pytest.mark.parametrize(
    ("window", "anchor_limit"), [(50, 1 << 15), (50, 2), (13, 1 << 15)]
)
def test_removal_matches_brute_force_with_high_frequency_passage(
    spark, fragmented, monkeypatch, window, anchor_limit
):
    monkeypatch.setattr(anchors, "TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(suffix_dedup, "FRAGMENTS_PER_COLLECTION", 300)
    rng = random.Random(window)
    source_text = generate_text("pool", 300, "bb")
    rows = []
    for doc_id in rng.sample(range(-200, 200), 400):
        start = rng.randrange(len(source_text))
        parts = [
            source_text[start : start + rng.randrange(90)],
            "ab" * rng.randrange(40),
            generate_text(doc_id, 6),
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    rng.sample([*parts, generate_text("hot", 14) * (doc_id % 2)], 4)
                ),
            )
        )
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), window, anchor_limit
    )
    assert collect_by_document(
        deduplicated_df, "removed_spans", "kept_bytes"
    ) == brute_force.find_repeated_byte_spans(rows, window)


def test_removal_matches_brute_force_with_multi_stage_tag_shuffle(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr(anchors, "TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(anchors, "MAX_PARCELS", 4)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {generate_text(f'pair {doc_id % 90}', 12)}",
        )
        for doc_id in range(150)
    ] + [(150, "")]
    deduplicated_df = remove_repeated_substrings(documents(spark, rows))
    assert collect_by_document(
        deduplicated_df, "removed_spans", "kept_bytes"
    ) == brute_force.find_repeated_byte_spans(rows, 50)


def test_duplicate_texts_add_no_tags(spark, fragmented, monkeypatch):
    tag_counts, original_settle = [], anchors.settle

    def settle_spy(*args):
        tags_df = original_settle(*args)
        tag_counts.append(tags_df.selectExpr("sum(size(tags))").first()[0])
        return tags_df

    monkeypatch.setattr(anchors, "settle", settle_spy)
    for copies in (1, 32):
        rows = [
            (0, f"{generate_text(1, 200)} end"),
            *((1 + i, generate_text(1, 200)) for i in range(copies)),
        ]
        remove_repeated_substrings(documents(spark, rows).repartition(8))
    assert tag_counts[0] == tag_counts[1] > 0


def test_edge_cases_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (20, generate_text("long", 160_000)[120_000:280_000]),
        (21, "a " + "ha " * 40),
    ]
    deduplicated_df = remove_repeated_substrings(documents(spark, rows))
    assert collect_by_document(
        deduplicated_df, "removed_spans", "kept_bytes"
    ) == brute_force.find_repeated_byte_spans(rows, 50)


def test_repeated_substrings_job_matches_brute_force(spark, folders):
    expected = brute_force.find_repeated_byte_spans(
        [row.values() for row in read(folders["given"])], 50
    )
    assert sorted(
        queries.repeated_substrings(spark, folders["given"]).collect()
    ) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in expected.items()
    )
