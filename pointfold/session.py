"""SparkSession setup and helpers. The library also works with externally created sessions."""

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Prefer shuffled hash joins to sort-merge joins for points and labels when runtime partition sizes allow.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Call-site capture adds milliseconds to every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Longest directory path that leaves room for the socket file name within the Unix socket path limit.
MAX_SOCKET_DIR_LENGTH = 60


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under `spark-submit`, the submitted configuration replaces the defaults."""
    defaults = (
        {}
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else {**DEFAULTS, **_socket_settings(master)}
    )
    builder = SparkSession.builder.appName("pointfold").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    The actions inherit the caller's job group, so cancelling the group or stopping its stream cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _socket_settings(master: str | None) -> dict[str, str]:
    """Return settings that enable Unix domain sockets in local mode, where supported.

    A local fit runs many short tasks, and over TCP each one stalls on a delayed ACK.
    """
    socket_dir = tempfile.gettempdir()
    if (
        os.name != "posix"
        or len(socket_dir) > MAX_SOCKET_DIR_LENGTH
        or not (master or "local").startswith("local")
    ):
        return {}
    return {
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": socket_dir,
    }
