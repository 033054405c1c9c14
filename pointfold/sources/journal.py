"""Durable commit log that tracks the progress of a multi-step job."""

import json
from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointfold.bounded import collect_bounded, create_local_df
from pointfold.storage import HadoopPath, ManagedFolder, write_table


class Journal:
    """Versioned JSON commit records, plus Parquet tables with one `step=N/attempt=<id>` partition per write.

    A step writes its data directories (parts), then commits a small record that references them. The step
    takes effect only once that record exists, so a job can be interrupted at any point and retry the step
    as a new attempt. Nothing is overwritten. Only one process may write to a journal at a time.

    Pass `version` to read the journal as of that commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._records = HadoopPath(spark, f"{self.path}/commits")
        self._own_parts: dict[str, ManagedFolder] = {}
        self.version = self._last_version() if version is None else version
        self.latest: dict | None = None
        self._appended: list[tuple[int, str]] | None = None if self.version else []
        if self.version:
            self.latest = json.loads(
                (self._records / _file_name(self.version)).read_text()
            )

    def commit(
        self,
        record: dict,
        delivery: int = -1,
        item: str | int = "",
        signature: str = "",
    ) -> None:
        """Commit a step, storing its record with the next `version`, starting at 1.

        `delivery` and `item` identify the processed input, such as a micro-batch and a file within it,
        and `signature` fingerprints its contents. Delivery IDs must be monotonically increasing. Parts
        listed under the record's `appended` key become visible through `table`.
        """
        record = dict(
            record,
            version=self.version + 1,
            delivery=delivery,
            item=str(item),
            signature=signature,
        )
        self._records.publish_text(_file_name(record["version"]), json.dumps(record))
        self.version, self.latest = record["version"], record
        if self._appended is not None:
            self._appended += [
                (self.version, part) for part in record.get("appended", [])
            ]

    def items_done(self, delivery: int) -> dict[str, str]:
        """Return the signature of each committed item in a delivery. A new delivery requires no I/O."""
        if self.latest is None or self.latest["delivery"] < delivery:
            return {}
        if self.latest["delivery"] > delivery:
            raise ValueError(
                f"{self.path} is past delivery {delivery}: continue it with its own stream and checkpoint"
            )
        commits_df = self.history(
            "delivery long, item string, signature string"
        ).filter(f"delivery = {delivery}")
        return {
            row.item: row.signature
            for row in collect_bounded(commits_df, 8, "the items of a delivery")
        }

    def history(self, fields_ddl: str) -> DataFrame:
        """Return `version` and the requested fields for every commit up to and including `latest`."""
        commits_df = self._load(
            "json",
            [self._records.path] if self.latest else [],
            f"version long, {fields_ddl}",
        )
        return commits_df.filter(f"version <= {self.version}")

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a new part of a table and return its relative path for the next commit to reference."""
        step_dir = f"{table}/step={self.version + 1}"
        attempt_dir = ManagedFolder(self.spark, f"{self.path}/{step_dir}", "attempt=id")
        write_table(df, attempt_dir.path, partition_by)
        part = f"{step_dir}/{attempt_dir.name}"
        self._own_parts[part] = attempt_dir
        return part

    def write_split(self, table: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write one part per value of `column` in a single pass. Return their relative paths keyed by value."""
        part = self.write(table, df, partition_by=column)
        partition_dirs = [
            name
            for name in HadoopPath(self.spark, f"{self.path}/{part}").names()
            if name.startswith(f"{column}=")
        ]
        return {
            name.removeprefix(f"{column}="): f"{part}/{name}" for name in partition_dirs
        }

    def read(self, parts: Iterable[str], schema: str) -> DataFrame:
        return self._load("parquet", [f"{self.path}/{part}" for part in parts], schema)

    def appended(self, table: str, after: int = 0) -> list[str]:
        """List the parts appended to a table by commits newer than version `after`."""
        if self._appended is None:
            parts_df = self.history("appended array<string>").selectExpr(
                "version", "explode(appended)"
            )
            self._appended = collect_bounded(
                parts_df, 8, "the names of the appended parts"
            )
        return [
            part
            for version, part in self._appended
            if version > after and part.startswith(f"{table}/")
        ]

    def table(self, name: str, schema: str, after: int = 0) -> DataFrame:
        """Read a table's `appended` parts. `schema` may include partition columns, such as `step long`."""
        paths = [f"{self.path}/{part}" for part in self.appended(name, after)]
        df = self._load("parquet", paths, schema, basePath=f"{self.path}/{name}")
        return df.select(StructType.fromDDL(schema).names)

    def size(self, part: str) -> int:
        """Return the size of a part in bytes."""
        return HadoopPath(self.spark, f"{self.path}/{part}").size()

    def discard(self, parts: Iterable[str]) -> None:
        """Delete superseded parts written by this instance. Parts from earlier runs are kept."""
        for part in parts:
            if part in self._own_parts:
                self._own_parts.pop(part).remove()

    def _last_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not (self._records / _file_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(
        self, file_format: str, paths: list[str], schema: str, **options: str
    ) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.load(paths, format=file_format, schema=schema, **options)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
