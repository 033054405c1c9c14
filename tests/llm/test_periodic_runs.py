import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointfold.llm import periodic_runs, queries
from pointfold.llm.lyndon import lyndon_array
from pointfold.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_document,
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)

REPEAT_PATTERNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 6)),
    max_size=5,
)
STRINGS = st.lists(
    REPEAT_PATTERNS.map(
        lambda patterns: [x for pattern, n in patterns for x in pattern * n]
    ),
    min_size=1,
    max_size=5,
)


def concat_with_separators(strings):
    """Concatenate the strings with unique separators and return the symbols and start offsets."""
    symbols = np.array(
        [-1, *(x for i, string in enumerate(strings) for x in (*string, -2 - i))]
    )
    return symbols, np.flatnonzero(symbols < 0) + 1


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_summary(words):
    """Return the expected `summarize_periodic_runs` row, excluding the document ID."""
    runs, kept_words = brute_force.find_periodic_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    top_run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if runs else [None] * 4
    return (
        len(runs),
        *top_run_stats,
        sha256("".join("%d,%d,%d\n" % run for run in runs)),
        sha256(" ".join(kept_words)),
    )


@settings(deadline=None, max_examples=200)
@given(STRINGS)
def test_lyndon_array_finds_longest_words_and_groups_equal_words(strings):
    symbols, starts = concat_with_separators(strings)
    lengths, groups = lyndon_array(symbols, symbols < 0)
    for string, start in zip(strings, starts):
        ends = [
            next(j for j in range(i + 1, 999) if string[j:] < string[i:])
            for i in range(len(string))
        ]
        words = [tuple(string[i:end]) for i, end in enumerate(ends)]
        group_ids = groups[start : start + len(string)].tolist()
        assert lengths[start : start + len(string)].tolist() == list(map(len, words))
        assert len(set(words)) == len(set(group_ids)) == len(set(zip(words, group_ids)))


@settings(deadline=None, max_examples=300)
@given(STRINGS, st.integers(1, 8), st.integers(2, 5), st.sampled_from([1, 4, 256]))
def test_find_runs_matches_brute_force_for_any_chunk_size(
    strings, min_length, min_periods, string_words
):
    symbols, starts = concat_with_separators(strings)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "STRING_WORDS", string_words)
        actual = find_runs(symbols, min_length, min_periods)
    assert list(zip(*actual)) == [
        (start + offset, length, period)
        for string, start in zip(strings, starts)
        for offset, length, period in brute_force.find_periodic_runs(
            string, min_length, min_periods
        )[0]
    ]


@pytest.mark.parametrize("min_periods", [2, 3, 4])
def test_nested_and_overlapping_runs_match_brute_force(spark, fragmented, min_periods):
    rng, fibonacci = random.Random(min_periods), ["a"]
    for _ in range(15):
        fibonacci = [
            word for symbol in fibonacci for word in {"a": "ab", "b": "a"}[symbol]
        ]
    texts = [
        fibonacci,
        [str(i.bit_count() % 2) for i in range(2048)],
        (["a"] * 300 + ["b"]) * 5,
    ]
    for _ in range(60):
        words = rng.choices(["a", "A", "é", "b,", "漢\x85"], k=3)
        for _ in range(3):
            words = (words * rng.randint(2, 6))[rng.randrange(3) :] + rng.choices(
                "abc", k=2
            )
        texts.append(words)
    rows = enumerate(
        "".join(rng.choice(" \t\n\r") * 2 + word for word in doc_words)
        for doc_words in texts
    )
    for row in collapse_periodic_runs(
        documents(spark, rows), min_periods=min_periods
    ).collect():
        runs, kept_words = brute_force.find_periodic_runs(
            texts[row.doc_id], 6, min_periods
        )
        assert (row.runs, row.collapsed_text) == (runs, " ".join(kept_words))
        assert row.dropped_words == len(texts[row.doc_id]) - len(kept_words)


def test_run_requires_six_words_and_four_periods_within_one_document(spark):
    texts = [
        "x " * 5,
        "x " * 6,
        "a b " * 3 + "a",
        "b a " * 4,
        "b a b",
        "p q r " * 4 + "p z",
    ]
    df = (
        documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    expected = [[], [(0, 6, 1)], [], [(0, 8, 2)], [], [(0, 13, 3)]]
    assert collect_by_id(collapse_periodic_runs(df), "runs") == dict(
        enumerate(expected)
    )


def test_handles_edge_cases_and_long_period_at_end_of_long_text(spark):
    pattern = " ".join(f"w{i}" for i in range(3000))
    periodic_text = f"{generate_text('head', 100_000)} {' '.join([pattern] * 5)}"
    actual = collect_by_document(
        collapse_periodic_runs(
            documents(spark, [*edge_case_rows(), (11, periodic_text)])
        ),
        "runs",
        "collapsed_text",
    )
    assert actual.pop((11, periodic_text)) == (
        [(100_000, 15_000, 3000)],
        f"{generate_text('head', 100_000)} {pattern}",
    )
    assert actual.pop((2**62, generate_text("long", 160_000))) == (
        [],
        generate_text("long", 160_000),
    )
    for (_, text), (runs, collapsed) in actual.items():
        assert (runs, brute_force.words(collapsed)) == brute_force.find_periodic_runs(
            brute_force.words(text)
        )


def test_summary_reports_first_run_with_most_repeats(spark):
    rows = [(1, "a b " * 4 + "c " * 7 + "d e " * 7), (2, None)]
    summaries = sorted(
        queries.summarize_periodic_runs(documents(spark, rows)).collect()
    )
    assert summaries[0][:6] == (1, 3, 8, 7, 1, 7000)
    assert summaries[1] == (2, 0, None, None, None, None, sha256(""), sha256(""))


def test_summary_matches_brute_force(spark, folders):
    actual = queries.summarize_periodic_runs(
        queries.read_table(spark, folders["given"], "documents")
    ).collect()
    expected = [
        (row["doc_id"], *expected_summary(brute_force.words(row["text"])))
        for row in read(folders["given"])
    ]
    assert sorted(actual) == sorted(expected) and any(row.n_runs for row in actual)
