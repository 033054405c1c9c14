"""Parse lines of the form `id,x1,...,xd` into points.

A line table has a `file_name`, a `line`, and a `position` of any type that orders a file's lines.
An id is ASCII digits with an optional sign and must fit in 64 bits. A coordinate is an ASCII decimal
with optional sign, fraction and exponent that is finite as a double. Spaces and tabs around a field
are ignored, and quoting is not supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import is_finite
from pointfold.operators.points import InvalidPointError

BLANK = "blank"


def filter_visible_files(lines: DataFrame) -> DataFrame:
    """Drop lines from marker and temporary files, whose names start with an underscore or a dot."""
    return lines.filter("left(file_name, 1) NOT IN ('_', '.')")


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common number of coordinates per line, choosing the smallest on ties."""
    most_common = (
        lines.filter(F.col("line").rlike(r"^[ \t]*+[+-]?[0-9]++[ \t]*+,"))
        .groupBy(F.expr("length(line) - length(replace(line, ',')) AS dimension"))
        .count()
        .orderBy(F.desc("count"), "dimension")
        .first()
    )
    if most_common is None:
        raise ValueError("the input holds no valid point")
    return most_common.dimension


def first_file_dimension(lines: DataFrame) -> int | None:
    """Return the most common dimension (smallest on ties) in the first file with valid points, or None."""
    lengths = (
        parse_lines(lines, None)
        .filter("fault IS NULL")
        .groupBy("file_name", F.size("features").alias("length"))
    )
    most_common = (
        lengths.count().orderBy("file_name", F.desc("count"), "length").first()
    )
    return most_common and most_common.length


def parse_lines(lines: DataFrame, dimension: int | None) -> DataFrame:
    """Add `point_id` and `features` to valid lines and a `fault` error code to invalid ones.

    The code is the first match among blank, field_count, bad_id and bad_number. If `dimension`
    is None, any positive number of coordinates is accepted.
    """
    has_all_fields = (
        "size(_fields) > 1" if dimension is None else f"size(_fields) = {dimension + 1}"
    )
    # Once other characters are excluded, Spark's casts accept exactly the grammar in the module docstring.
    tokenized = lines.withColumn("_fields", F.split("line", ",")).selectExpr(
        "*",
        "try_cast(_fields[0] AS BIGINT) AS _id",
        f"try_cast(slice(_fields, 2, {dimension or 'size(_fields)'}) AS ARRAY<DOUBLE>) AS _numbers",
        r"line RLIKE r'^[-+.,0-9eE \t]*+\z' AS _plain",
    )
    is_valid = F.expr(f"{has_all_fields} AND _plain AND _id IS NOT NULL") & is_finite(
        "_numbers"
    )
    error = rf"""CASE
        WHEN _valid THEN NULL
        WHEN line IS NULL OR line RLIKE r'^[ \t]*+\z' THEN '{BLANK}'
        WHEN NOT {has_all_fields} THEN 'field_count'
        WHEN _id IS NULL OR NOT _fields[0] RLIKE r'^[-+0-9 \t]*+\z' THEN 'bad_id'
        ELSE 'bad_number' END"""
    result_sql = f"struct(IF(_valid, _id, NULL) AS point_id, IF(_valid, _numbers, NULL) AS features, {error} AS fault)"
    # The generator blocks predicate pushdown, which would duplicate the parsing in any filter on these columns.
    return tokenized.withColumn("_valid", is_valid).select(
        *lines.columns, F.expr(f"inline(array({result_sql}))")
    )


def valid_points(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return (file_name, point_id, features) for each valid line. If `strict`, raise on any rejected line."""
    if strict and (rejected := rejected_lines(parsed).first()):
        raise InvalidPointError(
            f"{rejected.file_name} has an invalid line ({rejected.reason}): {rejected.line!r}"
        )
    return parsed.filter("fault IS NULL").select("file_name", "point_id", "features")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines with their rejection `reason`."""
    return (
        parsed.filter(F.col("fault") != BLANK)
        .drop("point_id", "features")
        .withColumnRenamed("fault", "reason")
    )


def deduplicate_lines(parsed: DataFrame, per_file: bool = True) -> DataFrame:
    """Deduplicate by id, or by file and id, keeping the `features` of the last valid line.

    `n_lines` is the id's line count and `position` is that of its first line. Invalid lines are
    counted in the same pass, in rows with their `fault` and a null id.
    """
    keys, sort_key = (
        (["file_name"], F.col("position"))
        if per_file
        else ([], F.struct("file_name", "position"))
    )
    return parsed.groupBy("point_id", *keys, "fault").agg(
        F.max_by("features", sort_key).alias("features"),
        F.count("*").alias("n_lines"),
        F.min(sort_key).alias("position"),
    )


def find_cross_file_duplicates(parsed: DataFrame) -> DataFrame:
    """Find ids that appear in multiple files, flagging those whose last vector differs between files."""
    return (
        deduplicate_lines(parsed.filter("fault IS NULL"))
        .groupBy("point_id")
        .agg(
            F.count("*").alias("n_files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            (F.min("features") != F.max("features")).alias("conflicting"),
        )
        .filter("n_files > 1")
    )
