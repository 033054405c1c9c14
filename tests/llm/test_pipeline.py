from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from pointfold.llm.shuffles import settle
from pointfold.storage import scratch_root
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, read


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = settle(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes or name == "sharding"
        results[name] = docs_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_previous_stage_output(spark, folders):
    data_dir = folders["given"]
    results = run_pipeline_stages(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    non_toxic, deduplicated, decontaminated, mixed, sharded = results.values()

    outcomes = Counter(
        (row["toxic"], row["doc_id"] in ids(non_toxic))
        for row in read(data_dir, "labels")
    )
    assert (
        outcomes[1, True] < 0.1 * outcomes[1, False]
        and outcomes[0, False] < 0.02 * outcomes[0, True]
    )

    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in non_toxic}
    groups = brute_force.components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert ids(deduplicated) == Counter({min(group) for group in groups.values()})

    benchmark_items = [row["text"] for row in read(data_dir, "benchmark")]
    assert (
        ids(decontaminated)
        == ids(
            row
            for row in deduplicated
            if not any(item in row.text for item in benchmark_items)
        )
        != ids(deduplicated)
    )
    # With 20 similarly sized sources, the largest weight corresponds to just under two epochs.
    assert set(mixed) < set(decontaminated) and set(ids(mixed).values()) == {1, 2}
    assert Counter(row[:5] for row in sharded) == Counter(map(tuple, mixed))
    scratch_before = set(Path(scratch_root(spark)).iterdir())
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(sharded)
    assert len(set(Path(scratch_root(spark)).iterdir()) - scratch_before) == 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_rows_and_extra_columns_pass_through_all_stages(
    spark, folders, is_empty
):
    docs_df = documents(spark, [] if is_empty else edge_case_rows()).selectExpr(
        "*", "'own' AS score", "'own' AS copies"
    )
    results = run_pipeline_stages(
        spark, docs_df.selectExpr("*", "'own' AS size"), folders["tiny"]
    )
    sharded = results["sharding"]
    assert all(row.size == "own" for row in results["mixing"])
    assert all(row.size == len(row.text.encode()) + 1 for row in sharded)
    assert [ids(results[name])[5] for name in ("toxicity", "near_duplicates")] == (
        [0, 0] if is_empty else [2, 1]
    )
    assert {(row.score, row.copies) for row in sharded} == (
        set() if is_empty else {("own", "own")}
    )
