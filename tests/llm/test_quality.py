import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from pointfold.llm import line_frequency, queries
from pointfold.llm.line_frequency import remove_boilerplate_lines
from pointfold.llm.text_statistics import METRIC_COLUMNS, add_text_statistics
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_document,
    collect_by_id,
    documents,
    edge_case_rows,
    generate_text,
    read,
)


def expected_verdicts(rows, max_documents=5, max_share=0.001, threshold_cap=50):
    def split_lines(text):
        return re.findall(r"[^\n]*\n|[^\n]+", text or "")

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(re.findall(r"[^\W_]+", line.lower())))

    docs_by_host = defaultdict(set)
    docs_by_host_line = defaultdict(set)
    verdicts = {}
    for doc_id, text, _, host in rows:
        for line in filter(None, map(normalize_line, split_lines(text))):
            docs_by_host[host].add((doc_id, text))
            docs_by_host_line[host, line].add((doc_id, text))
    for doc_id, text, _, host in rows:
        threshold = min(
            max(max_documents, max_share * len(docs_by_host[host])), threshold_cap
        )
        kept_text = "".join(
            line
            for line in split_lines(text)
            if len(docs_by_host_line[host, normalize_line(line)]) <= threshold
        )
        verdicts[doc_id, text] = kept_text, len(kept_text) >= max(
            40, len(text or "") / 2
        )
    return verdicts


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "b\t"], k=length))
        for length in range(90)
    ]
    rows = [*edge_case_rows(), *enumerate(random_texts + ["x " * 8, "x " * 9], 100)]
    actual = collect_by_document(
        add_text_statistics(documents(spark, rows)), *METRIC_COLUMNS, "base_failed"
    )
    assert actual == {
        (doc_id, text): brute_force.text_statistics(text) for doc_id, text, *_ in rows
    }


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rows = [
        (i, f"Page {i}: Home | ABOUT\n---\n{generate_text(i, 30)}", "aa", "big")
        for i in range(6)
    ]
    rows += [
        (i, f"page 1 home about\n{generate_text(i, 30)}", "aa", "small")
        for i in range(10, 15)
    ] * 2
    rows += [
        (20, "again and again\n" * 9 + generate_text(20, 30), "aa", "big"),
        (21, "page 7 home, about\n" * 9, "aa", "big"),
    ]
    result_df = remove_boilerplate_lines(documents(spark, rows))
    assert {
        doc_id: lines
        for doc_id, lines in collect_by_id(result_df, "removed_lines").items()
        if lines
    } == {
        **{i: [0] for i in range(6)},
        21: list(range(9)),
    }
    assert [
        doc_id
        for doc_id, is_kept in collect_by_id(result_df, "kept").items()
        if not is_kept
    ] == [21]


def test_default_threshold_is_capped_for_large_hosts(spark):
    # Synthetic host with 60,000 pages, so each template appears on fewer than 0.1% of them.
    unique_text = F.translate(
        F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop"
    )
    text = (
        F.when(F.col("id") < 51, generate_text("frequent", 12))
        .when(F.col("id") < 101, generate_text("rare", 12))
        .otherwise(unique_text)
    )
    pages_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("big").alias("source")
    )
    assert collect_by_id(
        remove_boilerplate_lines(pages_df).filter("NOT kept"), "removed_lines"
    ) == dict.fromkeys(range(51), [0])


def test_verdicts_match_brute_force_with_skewed_hosts_and_lines(spark, fragmented):
    rng = random.Random(3)
    common_lines = [generate_text(f"common {i}", 9) for i in range(12)]
    rows = edge_case_rows()
    for doc_id in range(100, 900):
        lines = [
            *rng.choices(common_lines, [2.0**-rank for rank in range(12)], k=3),
            generate_text(doc_id, doc_id % 50),
        ]
        rows.append(
            (
                doc_id,
                "\n".join(rng.sample(lines, 4)),
                "aa",
                rng.choice(["a", "a", "b", None]),
            )
        )
    actual = collect_by_document(
        remove_boilerplate_lines(documents(spark, rows), max_share=0.1),
        "kept_text",
        "kept",
    )
    assert actual == expected_verdicts(rows, max_share=0.1)


def test_quality_verdicts_match_brute_force_without_python_udfs(
    spark, folders, monkeypatch
):
    captured_dfs = []
    original_settle = line_frequency.settle
    monkeypatch.setattr(
        line_frequency,
        "settle",
        lambda df, name: captured_dfs.append(df) or original_settle(df, name),
    )
    result_df = queries.quality_verdicts(spark, folders["given"])
    assert not [
        df
        for df in [*captured_dfs, result_df]
        if re.search("Python|Arrow|RDD", str(df._jdf.queryExecution()))
    ]

    rows = [tuple(row.values())[:4] for row in read(folders["given"])]
    expected = {
        doc_id: (
            *(stats := brute_force.text_statistics(text)),
            is_kept and not stats[-1],
        )
        for (doc_id, text), (_, is_kept) in expected_verdicts(rows).items()
    }
    assert {row.doc_id: row[1:8] for row in result_df.collect()} == expected
