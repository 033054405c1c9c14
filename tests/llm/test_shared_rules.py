"""Tests for invariants shared by all document operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pointfold.llm.batches import hash_words
from pointfold.llm.decontamination import flag_contamination
from pointfold.llm.language_id import fit_language_model, identify_languages
from pointfold.llm.line_frequency import remove_boilerplate_lines
from pointfold.llm.mixing import mix_sources
from pointfold.llm.periodic_runs import collapse_periodic_runs
from pointfold.llm.queries import cyclic_weights
from pointfold.llm.sharding import assign_shards
from pointfold.llm.shuffles import join_skewed
from pointfold.llm.simhash import group_near_duplicates
from pointfold.llm.suffix_dedup import remove_repeated_substrings
from pointfold.llm.text_statistics import add_text_statistics
from pointfold.llm.toxicity import fit_toxicity_model, score_toxicity
from pointfold.llm.unit_dedup import remove_repeated_units
from tests.llm.corpora import documents, edge_case_rows
from tests.test_scaling import fail_first_task_attempt, simulate_executor_loss

OPERATORS = {
    "contaminated": lambda df: flag_contamination(
        df, df.selectExpr("1 AS item_id", "text")
    ),
    "n_words": add_text_statistics,
    "kept": remove_boilerplate_lines,
    "taken": lambda df: mix_sources(df, cyclic_weights).documents,
    "lang_pred": lambda df: identify_languages(df, fit_language_model(df, steps=2)),
    "slot": lambda df: assign_shards(df, 3),
    "fingerprint": group_near_duplicates,
    "kept_text": remove_repeated_units,
    "predicted": lambda df: score_toxicity(df, fit_toxicity_model(df)),
    "kept_bytes": remove_repeated_substrings,
    "runs": collapse_periodic_runs,
}
INTERNAL_COLUMN_NAMES = "doc_key n count start end host line item weight pattern draw digest label target pos col a.b".split()


@pytest.mark.parametrize("result", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, result):
    empty_df = OPERATORS[result](documents(spark, []))
    assert empty_df.collect() == []

    rows = [row for row in edge_case_rows() if len(row[1] or "") < 10_000]
    added_columns = empty_df.columns[4:]
    colliding_columns = {
        name: F.create_map(F.lit("own"), F.lit(1))
        for name in [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_columns)]
    }
    actual = OPERATORS[result](documents(spark, rows).withColumns(colliding_columns))
    assert sorted(actual.columns) == sorted([*empty_df.columns, *INTERNAL_COLUMN_NAMES])
    assert set(empty_df.dtypes) <= set(actual.dtypes)
    actual = actual.collect()
    assert Counter(row[:4] for row in actual) == Counter(rows)
    assert all(
        row[result] is not None and row[name] == {"own": 1}
        for row in actual
        for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("result", ["taken", "slot", "kept_bytes"])
def test_output_is_unchanged_by_task_retries_and_executor_loss(spark, result):
    df = documents(
        spark, [row for row in edge_case_rows() if len(row[1] or "") < 10_000]
    )
    result_df = OPERATORS[result](fail_first_task_attempt(df))
    first_run = Counter(map(str, result_df.collect()))
    simulate_executor_loss(spark)
    assert (
        first_run
        == Counter(map(str, result_df.collect()))
        == Counter(map(str, OPERATORS[result](df).collect()))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(
    spark, fragmented, sql_settings, how
):
    sql_settings({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(6000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(0, 6000, 3).selectExpr("id AS key", "-id AS value")
    joined_rows = (
        join_skewed(skewed_df, lookup_df, ["key"], "id", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, skewed_df.join(lookup_df, "key", how).collect())
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 1200


def test_hash_words_ignores_case_and_punctuation_in_any_script():
    doc_indices, (hashes,) = hash_words(
        [text.encode() for text in ("“Éte”—ПРИ漢字x\0", "", "éte при 漢 字 X")]
        + [b"\xff"]
    )
    assert doc_indices.tolist() == [0] * 5 + [2] * 5
    assert hashes[:5].tolist() == hashes[5:].tolist() and len(set(hashes)) == 5
