"""Column expressions for splitting text into lines and removing lines by index."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping trailing newlines so that concatenating the lines restores the text."""

    def append_newlines(lines: Column) -> Column:
        newlines = F.array_repeat(F.lit("\n"), F.size(lines) - 1)
        return F.array_remove(
            F.zip_with(
                lines, newlines, lambda line, newline: F.concat_ws("", line, newline)
            ),
            "",
        )

    # Splitting on a single literal character bypasses the regex engine.
    return F.transform(F.array(F.split(text, "\n")), append_newlines)[0]


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices from the text."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.concat_ws(
            "", F.transform(remaining_indices, lambda index: lines[index])
        )

    return F.when(F.size(line_indices) == 0, text).otherwise(
        F.transform(F.array(split_lines(text)), join_remaining_lines)[0]
    )
