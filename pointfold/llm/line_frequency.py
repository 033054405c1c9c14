"""Boilerplate line removal based on per-host document frequency, using only native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.documents import (
    KEY,
    join_results,
    document_key,
    normalise_text,
    array_or_empty,
    temp_column_name,
    text_or_empty,
)
from pointfold.llm.shuffles import join_skewed, settle
from pointfold.llm.units import split_lines, remove_lines


def remove_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    max_documents: int = 5,
    max_share: float = 0.001,
    min_chars: int = 40,
    min_kept_share: float = 0.5,
    always_above: int = 50,
) -> DataFrame:
    """Remove each host's boilerplate lines and flag documents with too little text remaining.

    Line matching ignores case, punctuation, whitespace and numeric values. A line is removed from all
    of a host's documents if it occurs in more than `max_documents` distinct documents of that host
    and in more than `max_share` of those with at least one line. A line in more than `always_above`
    documents is removed regardless of host size. Lines with no letters or digits are never removed.
    Null hosts are treated as a single host. Heavily duplicated pages look like boilerplate, so
    deduplicate first if one copy should be retained.

    Adds `removed_lines` (zero-based line numbers), `removed_chars`, `kept_text` and the `kept` flag.
    `kept` is false if fewer than `min_chars` characters or less than `min_kept_share` of the text
    remain, which includes null and empty texts.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    lines = settle(_hash_lines(documents, host), "lines")
    frequent_lines = settle(
        _find_frequent_lines(lines, max_documents, max_share, always_above),
        "frequent-lines",
    )
    removed = (
        join_skewed(lines, frequent_lines, ["host", "line"], KEY, "left_semi")
        .dropDuplicates([KEY, "line_no"])
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )

    # `kept` needs only the text length, so no text is shuffled if the caller drops `text` and `kept_text`.
    length_column = temp_column_name()
    remaining_chars = F.col(length_column) - F.col("removed_chars")
    return (
        join_results(
            documents.withColumn(length_column, F.length(text_or_empty())),
            removed,
            host,
        )
        .withColumns(
            {
                "removed_lines": array_or_empty("removed_lines"),
                "removed_chars": F.zeroifnull("removed_chars"),
            }
        )
        .withColumn("kept_text", remove_lines(text_or_empty(), F.col("removed_lines")))
        .withColumn(
            "kept",
            (remaining_chars >= min_chars)
            & (remaining_chars >= min_kept_share * F.col(length_column)),
        )
        .drop(length_column)
    )


def _hash_lines(documents: DataFrame, host: Column) -> DataFrame:
    def hash_line(line: Column) -> Column:
        normalised = F.regexp_replace(normalise_text(line), "[0-9]+", "0")
        return F.struct(
            F.xxhash64(normalised).alias("line"), F.length(line).alias("chars")
        )

    hashed_lines = F.transform(split_lines(text_or_empty()), hash_line)
    return (
        documents.select(
            document_key(host).alias(KEY),
            F.xxhash64(host).alias("host"),
            hashed_lines.alias("lines"),
        )
        .select(KEY, "host", F.posexplode_outer("lines").alias("line_no", "found"))
        .select(KEY, "host", "line_no", "found.*")
        .filter(F.col("line") != F.xxhash64(F.lit("")))
    )


def _find_frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float, always_above: int
) -> DataFrame:
    """Return the (host, line) pairs that exceed the document frequency thresholds.

    Distinct counts shuffle by document first, so a large host or frequent line does not skew a single task.
    """
    host_counts = lines.groupBy("host").agg(
        F.count_distinct(KEY).alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct(KEY).alias("documents")
    )
    candidates = settle(
        line_counts.filter(F.col("documents") > min(max_documents, always_above)),
        "common-lines",
    )
    return (
        join_skewed(candidates, host_counts, ["host"], "line")
        .filter(
            F.col("documents")
            > F.least(max_share * F.col("host_documents"), F.lit(always_above))
        )
        .select("host", "line")
    )
