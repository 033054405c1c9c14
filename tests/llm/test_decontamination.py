import random
import re
from itertools import combinations

import pytest

from pointfold.bounded import create_local_df
from pointfold.llm import decontamination, queries
from pointfold.llm.decontamination import SpacedSeeds, flag_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def replace_words(text, positions):
    return " ".join(
        "swapped" if pos in positions else word for pos, word in enumerate(text.split())
    )


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (doc_id, f"{generate_text(doc_id, 5)} {replace_words(item, positions)} end")
        for doc_id, positions in enumerate(substitutions)
    ]
    flagged = collect_by_id(
        flag_contamination(
            documents(spark, rows), make_benchmark_df(spark, [(1, item)])
        ),
        "contaminated",
    )
    assert flagged == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("filter_cells", [1, 1 << 20])
def test_overlaps_match_brute_force_regardless_of_filter_size(
    spark, fragmented, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(1)
    items = [
        generate_text(f"item {length}", length) for length in (3, 7, 8, 12, 13, 14, 40)
    ]
    rows = []
    for doc_id in range(150):
        item = rng.choice(items + items[-1:] * 3)
        passage = replace_words(item, rng.sample(range(40), rng.randrange(9)))
        passage = " ".join(passage.split()[rng.choice([0, 0, 1, 9]) :])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 4)} {passage.upper().replace(' ', ',\n')} {generate_text(-doc_id, 2)}",
            )
        )
    benchmark_df = make_benchmark_df(
        spark,
        [*enumerate(items), (None, items[2]), (20, None), (21, ""), (22, items[-1])],
    )
    actual = collect_by_id(
        flag_contamination(
            documents(spark, rows), benchmark_df, common_texts=len(rows)
        ),
        "overlaps",
    )
    assert actual == {
        doc_id: brute_force.overlaps(text, items) for doc_id, text in rows
    }
    assert 30 < sum(map(bool, actual.values())) < 140


def test_items_shorter_than_every_mask_are_matched_in_full(spark):
    # The items and their modified copies are synthetic test data.
    items = {
        length: " ".join(f"w{length}x{pos}" for pos in range(length))
        for length in range(1, 8)
    }
    rows, expected = [], {}
    for length, item in items.items():
        texts = [
            item,
            f"{generate_text(length, 20)} {item.upper()}!",
            replace_words(item, [length - 1]),
            item.partition(" ")[2],
        ]
        rows += enumerate(texts, 10 * length)
        expected |= {
            10 * length: ([(0, length)], [length]),
            10 * length + 1: ([(20, 20 + length)], [length]),
        }
    expected[72] = expected[70]
    contaminated_df = flag_contamination(
        documents(spark, rows), make_benchmark_df(spark, list(items.items()))
    ).filter("contaminated")
    assert {
        row.doc_id: (row.overlaps, row.item_ids) for row in contaminated_df.collect()
    } == expected


def test_short_item_tolerates_any_one_substitution_but_not_two(spark):
    items = {length: generate_text(f"item {length}", length) for length in range(7, 13)}
    cases = [
        (length, positions)
        for length in items
        for count in (1, 2)
        for positions in combinations(range(length), count)
    ]
    rows = [
        (doc_id, f"so {replace_words(items[length], positions)} then")
        for doc_id, (length, positions) in enumerate(cases)
    ]
    actual = collect_by_id(
        flag_contamination(
            documents(spark, rows), make_benchmark_df(spark, list(items.items()))
        ),
        "item_ids",
    )
    assert actual == {
        doc_id: [length] * (len(positions) == 1)
        for doc_id, (length, positions) in enumerate(cases)
    }


def test_common_item_is_only_reported_while_frequent_leaks_are_flagged(spark):
    short_item = generate_text("short", 5)
    long_item = generate_text("long", 13)
    rows = [
        (doc_id, f"The {generate_text(doc_id, 9)} {long_item * (doc_id % 2)}")
        for doc_id in range(60)
    ]
    rows += [(doc_id, f"{short_item}, the end") for doc_id in range(60, 100)]
    actual = flag_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, [(1, "The"), (2, short_item), (3, long_item)]),
    ).collect()
    for row in actual:
        expected = [2] if row.doc_id >= 60 else [3] * (row.doc_id % 2)
        assert (row.contaminated, row.item_ids, row.common_item_ids) == (
            bool(expected),
            expected,
            [1],
        )


def test_reports_all_items_sharing_a_template(spark):
    template = generate_text("template", 30)
    items = [
        (item_id, f"{template} {generate_text(item_id, 20)}") for item_id in range(50)
    ] + [(50, generate_text(7, 20))]
    rows = [
        (1, f"{template} unrelated"),
        (2, generate_text(7, 20)),
        (3, generate_text("other", 40)),
    ]
    actual = collect_by_id(
        flag_contamination(documents(spark, rows), make_benchmark_df(spark, items)),
        "item_ids",
    )
    assert actual == {1: list(range(50)), 2: [7, 50], 3: []}


def test_overlap_never_spans_two_documents(spark):
    halves = generate_text("first", 7), generate_text("second", 7)
    docs_df = (
        documents(spark, list(enumerate(halves)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert not any(
        collect_by_id(
            flag_contamination(
                docs_df, make_benchmark_df(spark, [(1, " ".join(halves))])
            ),
            "contaminated",
        ).values()
    )


def test_handles_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    items = [
        (1, generate_text("shared", 60)),
        (2, " ".join(generate_text("long", 160_000).split()[-15:])),
    ]
    actual = (
        flag_contamination(
            documents(spark, edge_case_rows()), make_benchmark_df(spark, items)
        )
        .filter("contaminated")
        .collect()
    )
    expected = [
        (5, [1], 60),
        (5, [1], 60),
        (6, [1], 60),
        (None, [1], 60),
        (2**62, [2], 15),
    ]
    assert sorted(
        (str(row.doc_id), row.item_ids, row.overlap_words) for row in actual
    ) == sorted((str(doc_id), *rest) for doc_id, *rest in expected)


def test_empty_benchmark_flags_nothing(spark):
    assert collect_by_id(
        flag_contamination(
            documents(spark, [(1, generate_text(1, 30))]), make_benchmark_df(spark, [])
        ),
        "item_ids",
    ) == {1: []}


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_job_flags_exactly_the_documents_containing_an_item(spark, folders):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read(folders["given"], "benchmark")))
    expected = {
        row["doc_id"]: any(map(normalize_text(row).__contains__, items))
        for row in read(folders["given"])
    }
    assert (
        collect_by_id(
            queries.benchmark_overlaps(spark, folders["given"]), "contaminated"
        )
        == expected
    )
    assert any(expected.values())
