"""Document keys and helpers for processing narrow rows and joining the results back to the texts at the end."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "doc_key"
# Java regular expressions treat only the six ASCII whitespace characters as whitespace.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def normalise_text(text: Column) -> Column:
    """Lowercase the text, collapse runs of punctuation, symbols and whitespace to single spaces, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\p{M}]+", " "))


def document_key(*extra_columns: Column) -> Column:
    """Return a compact, non-null key that sorts by `doc_id`, nulls last.

    Rows with the same id get different keys if their text or `extra_columns` differ.
    """
    key = F.struct(
        F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty(), *extra_columns)
    )
    # Make the fields nullable to match a written table. Casting the key in a join would lose its partitioning.
    return key.cast("struct<unnamed boolean, doc_id long, digest long>")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number in (0, 1] derived from the seed and the column values."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 1) / float(
        1 << 53
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def join_results(
    documents: DataFrame, results: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Left join `results`, which must have at most one row per `document_key(*extra_columns)`, to `documents`."""
    join_key = temp_column_name()
    results = results.withColumnRenamed(KEY, join_key)
    result_columns = [name for name in results.columns if name != join_key]
    return (
        documents.withColumn(join_key, document_key(*extra_columns))
        .drop(*result_columns)
        .join(results, join_key, "left")
        .drop(join_key)
    )


def filter_with_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows with `operator` and return only the input columns, preserving any that clash with its output."""
    aliases = [
        name if name.lower() in ("doc_id", "text", "source") else temp_column_name()
        for name in documents.columns
    ]
    return operator(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def array_or_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.array())


def merge_spans(spans: DataFrame, output_column: str) -> DataFrame:
    """Merge overlapping or adjacent spans (rows of key, `start`, exclusive `end`) into one sorted array per key."""
    window = Window.partitionBy(KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    run_start = F.max("opening").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn("opening", new_run_start)
        .select(KEY, run_start.alias("start"), "end")
        .groupBy(KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_column)
        )
    )


def total_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
