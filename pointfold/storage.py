"""Hadoop file system utilities and management of the application's scratch space."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pointfold.session import override_conf

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def parent(self) -> Self:
        return HadoopPath(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, so that other libraries resolve the same location."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def encoded(self) -> str:
        """Return the host and absolute path, percent-encoded as in Spark's `_metadata.file_path`."""
        uri = self._files.makeQualified(self._path).toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a text file to this directory. The file must not already exist."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self / name)

    def rename_to(self, target: Self) -> None:
        """Rename this file or directory. The target must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another process")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedFolder(HadoopPath):
    """A new, uniquely named directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)


class Outputs:
    """The output directory for a job's tables. Defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.folder = str(output_dir) if output_dir else scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, name: str, frame: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table, replacing any previous output, and read it back."""
        with staged_overwrite(frame.sparkSession, self.path(name)) as staging_path:
            write_table(frame, staging_path, partition_by)
        return _read_with_same_schema(frame, self.path(name))


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless the path does not exist or contains only the part files and partitions of a previous output."""
    target = HadoopPath(spark, path)
    if not target.exists():
        return
    names = target.names()
    output_pattern = r"\.?(part-\d{5}|_SUCCESS)" + (
        r"|\w+=" if "_SUCCESS" in names else ""
    )
    if not (
        target.is_folder() and all(re.match(output_pattern, name) for name in names)
    ):
        raise FileExistsError(f"{path} exists and is not an earlier output")


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` when the context exits without an error.

    Any previous output is backed up as `<path>.replaced-<time>` rather than deleted.
    """
    check_replaceable(spark, path)
    target = HadoopPath(spark, path)
    staging_dir = ManagedFolder(spark, target.parent().path, ".draft")
    try:
        yield staging_dir.path
        if target.exists():
            backup = HadoopPath(
                spark,
                f"{target.path.rstrip('/')}.replaced-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}",
            )
            target.rename_to(backup)
            logger.info("The earlier output is kept at %s", backup.path)
        staging_dir.rename_to(target)
    finally:
        staging_dir.remove()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path on shared storage that is cleaned up when the application or `scratch_scope` exits."""
    return f"{_scratch_scope.get() or scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the context."""
    with temporary_path(spark, purpose) as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path on shared storage that is cleaned up when the context exits."""
    temp_dir = ManagedFolder(spark, scratch_root(spark), purpose)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets the machine's temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    cache_key = (sc.applicationId, configured_dir)
    if cache_key not in _scratch_roots:
        shared_dir = configured_dir or sc.getCheckpointDir()
        if not shared_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = ManagedFolder(
            spark, shared_dir or f"file://{tempfile.gettempdir()}", "pointfold"
        )
        root.remove_at_exit()
        _scratch_roots[cache_key] = root.path
    return _scratch_roots[cache_key]


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and store it in a scratch table that survives executor loss."""
    return write_and_read(frame, scratch_path(frame.sparkSession, purpose))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitions and their row order."""
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_by_key(frame: DataFrame, key: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned and sorted by `key`, so joins on that key need not shuffle or sort it."""
    # Disable AQE: an adaptive plan does not expose its output partitioning to the checkpoint.
    with override_conf(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(frame.repartition(key).sortWithinPartitions(key))


def write_table(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet table. Local DataFrames, such as a model's, are coalesced into one file."""
    (frame.coalesce(1) if frame.isLocal() else frame).write.parquet(
        path, partitionBy=partition_by
    )


def write_and_read(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame with `write_table` and read it back."""
    write_table(frame, path, partition_by)
    return _read_with_same_schema(frame, path)


def _read_with_same_schema(frame: DataFrame, path: str) -> DataFrame:
    loaded_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return (
        loaded_df
        if loaded_df.columns == frame.columns
        else loaded_df.select(*frame.columns)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    # Let AQE coalesce shuffle partitions, or a small result would be cached in as many partitions as a large one.
    with override_conf(
        frame.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
