"""Size checks for data that is collected to the driver or broadcast."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of values in a model (128 MiB of doubles).
MAX_MODEL_VALUES = 1 << 24
UNCOUNTED_ROWS = 1 << 12


class ModelTooLargeError(ValueError):
    """Raised when a table is too large for every task to hold in memory."""


def check_model_size(values: int, description: str) -> None:
    """Raise `ModelTooLargeError` if `values` exceeds `MAX_MODEL_VALUES`."""
    if values > MAX_MODEL_VALUES:
        raise ModelTooLargeError(
            f"{description} would take more than {MAX_MODEL_VALUES} values"
        )


def max_model_rows(values_per_row: int) -> int:
    """Return the number of rows of the given width that fit the model size limit (at least 1)."""
    return max(1, MAX_MODEL_VALUES // max(values_per_row, 1))


def collect_bounded(df: DataFrame, values_per_row: int, description: str) -> list[Row]:
    """Collect a DataFrame within the model size limit, counting it first if it exceeds `UNCOUNTED_ROWS`."""
    rows = df.limit(UNCOUNTED_ROWS + 1).collect()
    is_complete = len(rows) <= UNCOUNTED_ROWS
    check_model_size(
        (len(rows) if is_complete else df.count()) * values_per_row, description
    )
    return rows if is_complete else df.collect()


def localize_if_small(df: DataFrame, limit: int) -> DataFrame | None:
    """Return `df` as a local DataFrame if it has at most `limit` rows, otherwise None."""
    head = df.limit(limit + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= limit
        else None
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan so reads don't trigger a job."""
    fields = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
