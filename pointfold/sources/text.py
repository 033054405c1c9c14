"""Read headerless text into a DataFrame of (file_name, position, line).

The path may be a file, a directory or a glob. Each directory entry is one `file_name`. An entry may itself
be a directory of part files, treated as a single file in name order. Large files are split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.operators.lines import filter_visible_files
from pointfold.operators.ranking import number_partitioned_rows
from pointfold.storage import HadoopPath


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all non-hidden files at `path`."""
    return with_positions(
        _with_file_metadata(
            spark.read.text(str(path), recursiveFileLookup=True),
            HadoopPath(spark, path),
        )
    )


def stream_lines(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Pass each micro-batch to `with_positions`.

    Each file or directory of part files must appear atomically, for example by being renamed into place.
    """
    text_df = spark.readStream.options(**options).text(
        str(input_dir), recursiveFileLookup=True
    )
    return _with_file_metadata(text_df, HadoopPath(spark, input_dir))


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` sort key that preserves line order across input splits. Call directly after the scan."""
    position = F.struct(
        "part", "split_start", F.monotonically_increasing_id().alias("serial")
    )
    return lines.select("file_name", position.alias("position"), "line")


def with_line_numbers(lines: DataFrame, per_file: bool = True) -> DataFrame:
    """Replace `position` with a 1-based `line_no`, numbered per file or across all files.

    Positions are not deterministic across scans, so the lines must be materialized to a table first.
    """
    flattened_df = lines.select("*", "position.*").drop("position")
    split_cols = ["part", "split_start"]
    group_cols, split_cols = (
        (["file_name"], split_cols) if per_file else ([], ["file_name", *split_cols])
    )
    numbered_df = number_partitioned_rows(
        flattened_df, split_cols, "serial", group_cols
    )
    return numbered_df.withColumnRenamed("row_no", "line_no").drop(
        "part", "split_start", "serial", "n_rows"
    )


def _with_file_metadata(text_df: DataFrame, root: HadoopPath) -> DataFrame:
    while not root.is_folder():
        root = root.parent()
    encoded_root = root.encoded()
    file_path = F.col("_metadata.file_path")
    relative_path = F.substr(
        file_path, F.instr(file_path, f"{encoded_root}/") + len(encoded_root) + 1
    )
    encoded_name = F.substring_index(relative_path, "/", 1)
    return filter_visible_files(
        text_df.select(
            _decode_file_name(encoded_name).alias("file_name"),
            F.substr(relative_path, F.length(encoded_name) + 2).alias("part"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line"),
        )
    )


def _decode_file_name(name: Column) -> Column:
    # Escape "+" first: it is literal in a path, but `url_decode` expects form data and would decode it as a space.
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
