"""A Parquet table with one row per key and support for upserts."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.sources.journal import Journal


class KeyedTable:
    """A merge-on-read table made up of a base snapshot and upserts pending compaction.

    Each upsert appends one partition. The table is compacted once pending upserts reach
    `rewrite_fraction` of the base size, so the amortized cost per row does not grow with the table.

    The latest upsert for each key wins. If the SQL expression `recency` is given, the row with the highest
    value wins instead, regardless of arrival order. The column names `step` and `attempt` are reserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "point_id",
        rewrite_fraction: float = 0.25,
        recency: str | None = None,
    ) -> None:
        self._journal = Journal(spark, path)
        self._layout = {"key": key, "recency": recency}
        self._rewrite_fraction = rewrite_fraction
        self._superseded: list[str] = []

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    def read(self) -> DataFrame:
        """Return the current row for each key, merging the base snapshot with pending upserts."""
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been written to {self._journal.path}"
            )
        state = self._journal.latest
        base_df = self._journal.read(state["rows"], state["schema"])
        if state["version"] == state["stored_in"]:
            return base_df
        upserts_df = self._journal.table(
            "upserts", f"{state['schema']}, step long", after=state["stored_in"]
        )
        if state["recency"]:
            return _latest_per_key(
                upserts_df.drop("step").unionByName(base_df),
                state["key"],
                state["recency"],
            )
        has_single_upsert = state["version"] == state["stored_in"] + 1
        upserts_df = (
            upserts_df
            if has_single_upsert
            else _latest_per_key(upserts_df, state["key"], "step")
        ).drop("step")
        return upserts_df.unionByName(
            base_df.join(upserts_df, state["key"], "left_anti")
        )

    def create_if_absent(self, df: DataFrame) -> Self:
        """Create the table from `df` if it does not exist. Keys must be unique."""
        if not self.exists:
            self.replace(df)
        return self

    def declare_if_absent(self, template_df: DataFrame) -> Self:
        """Create an empty table with the schema of a batch or streaming DataFrame, unless it already exists."""
        if not self.exists:
            self._commit_version(template_df, [])
        return self

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys in `df` must be unique. The operation is idempotent."""
        if not self.exists or not self._journal.latest["rows"]:
            self.replace(df)
            return
        state = self._journal.latest
        part = self._journal.write("upserts", df)
        pending_bytes = state["waiting_bytes"] + self._journal.size(part)
        self._journal.commit(
            {**state, "appended": [part], "waiting_bytes": pending_bytes}
        )
        if pending_bytes >= self._rewrite_fraction * state["bytes"]:
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the whole table. Readers see either the old version or the new one."""
        previous_state = self._journal.latest
        replaced_parts = previous_state["rows"] if previous_state else []
        if previous_state and previous_state["waiting_bytes"]:
            replaced_parts = replaced_parts + self._journal.appended(
                "upserts", after=previous_state["stored_in"]
            )
        self._commit_version(df, [self._journal.write("rows", df)])
        # Readers may still be using the parts just replaced, so defer deleting them until the next rewrite.
        self._journal.discard(self._superseded)
        self._superseded = replaced_parts

    def _commit_version(self, template_df: DataFrame, parts: list[str]) -> None:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in template_df.dtypes
        )
        metadata = {
            **self._layout,
            "schema": schema,
            "rows": parts,
            "bytes": sum(map(self._journal.size, parts)),
        }
        self._journal.commit(
            {**metadata, "stored_in": self._journal.version + 1, "waiting_bytes": 0}
        )


def publish(df: DataFrame, path: str, key: str = "point_id") -> DataFrame:
    """Write `df` as the current version of the `KeyedTable` at `path` and read it back."""
    table = KeyedTable(df.sparkSession, path, key)
    table.replace(df)
    return table.read()


def _latest_per_key(df: DataFrame, key: str, recency: str) -> DataFrame:
    latest_row = F.max_by(F.struct(*df.columns), F.expr(recency)).alias("newest")
    return df.groupBy(key).agg(latest_row).select("newest.*")
