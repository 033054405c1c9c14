import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pointfold.session import build_session
from pointfold.sources.journal import Journal
from pointfold.sources.tables import stream_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "OFF",
    }
    # Tasks may fail once, so that tests can exercise retries.
    session = build_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the test datasets: two provided and two synthetic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(data_dir / "sf0.001"),
        "given": str(data_dir / "sf0.01"),
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
        ),
        "barren": made_up.write_tables(
            tmp_path_factory.mktemp("barren"), made_up.make_degenerate_tables()
        ),
    }


@pytest.fixture(params=["given", "awkward"])
def tables_dir(request, folders):
    return folders[request.param]


@pytest.fixture
def sql_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def fragmented(sql_settings):
    """Simulate large-scale execution on small data by forcing file splits, small Arrow batches and shuffles."""
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def fail_commit(monkeypatch):
    """Inject a one-time failure into the n-th subsequent commit, after its step has finished all other writes."""
    original_commit = Journal.commit

    def inject_failure(commit_number):
        call_counter = itertools.count(1)

        def failing_commit(*args, **kwargs):
            if next(call_counter) == commit_number:
                raise ConnectionError("made-up failure")
            original_commit(*args, **kwargs)

        monkeypatch.setattr(Journal, "commit", failing_commit)

    return inject_failure


@pytest.fixture
def crash_and_restart(fail_commit):
    """Run a streaming query until its n-th commit fails, then restart it and run it to completion."""

    def run(start_query, at_commit=1):
        fail_commit(at_commit)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows as a new input file of a table, and return a streaming DataFrame over all its files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch(table, rows):
        made_up.write_table(
            input_dir / str(len(list(input_dir.iterdir()))), table, rows
        )
        return stream_table(spark, str(input_dir), table)

    return write_batch
