"""Streaming tests that supply input in two batches and inject one failure between write and commit."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from pointfold.models import DEFAULT_GATE, Gate, Tiers
from pointfold.operators.compaction import Compaction, compact
from pointfold.operators.incremental import Settings
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.queries.incremental import SETTINGS, open_saved_run
from pointfold.sources.keyed_table import KeyedTable
from pointfold.sources.report_csv import REPORT_COLUMNS
from pointfold.sources.tables import SCHEMAS, Tables
from pointfold.sources.text import stream_lines
from pointfold.streaming.incremental import cluster_chunk_stream, cluster_file_stream
from pointfold.streaming.ingest import ingest_stream, read_ingested
from pointfold.streaming.measurements import (
    track_assignments,
    track_cluster_stats,
    track_daily_outliers,
)
from pointfold.streaming.online_kmeans import train_on_stream, published_models
from pointfold.streaming.rounds import start_round_stream
from tests import brute_force, helpers, made_up
from tests.helpers import (
    assert_rows_equal,
    read_chunks,
    read_model,
    read_rows,
    run_on_chunks,
    make_summaries,
)


@pytest.fixture
def tables(spark, folders):
    return Tables(spark, folders["awkward"])


@pytest.fixture
def feed(spark, tables, tmp_path, crash_and_restart):
    """Return a function that streams a table to `start_query` in two batches, crashing and restarting on the second."""

    def stream_table(table_name, start_query):
        input_dir, rows = tmp_path / "inbox", read_rows(tables.folder, table_name)
        rows += [(None, None, 9, None)] * (table_name == "points")
        in_first_batch = [
            (row[2] or 0) < 6 if table_name == "points" else i % 2
            for i, row in enumerate(rows)
        ]
        input_dir.mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        made_up.write_table(
            input_dir / "first",
            table_name,
            [row for row, is_first in zip(rows, in_first_batch) if is_first],
        )
        start_query(stream_df).awaitTermination()
        made_up.write_table(
            input_dir / "second",
            table_name,
            [row for row, is_first in zip(rows, in_first_batch) if not is_first],
        )
        crash_and_restart(
            lambda: start_query(stream_df), at_commit=2 if table_name == "points" else 1
        )

    return stream_table


def get_valid_updates(input_dir):
    """Return one (update_id, point_id, measured_at, features, nearest cluster, distance) tuple per valid update."""
    model = read_model(input_dir, "current")
    updates = {}
    for row in read_rows(input_dir, "point_updates"):
        if row[1] is not None and helpers.is_valid(row[3]):
            squared_distances = brute_force.squared_distances(
                [row[3]], list(model.values())
            )[0]
            updates[row[0]] = (
                *row,
                list(model)[squared_distances.argmin()],
                np.sqrt(squared_distances.min()),
            )
    return list(updates.values())


def test_file_stream_matches_batch_result(spark, tmp_path, crash_and_restart):
    chunks = list(enumerate(made_up.make_drifting_chunks(), 1))
    input_dir = tmp_path / "inbox"

    def start_query():
        return cluster_file_stream(
            stream_lines(spark, input_dir), 2, tmp_path / "state"
        )

    made_up.write_text(input_dir / "data1", chunks[0][1])
    start_query().awaitTermination()
    provisional_df = (
        IncrementalRun.open(spark, tmp_path / "state").labels().drop("outcome")
    )
    made_up.write_text(input_dir / "data2", chunks[2][1])
    made_up.write_text(input_dir / "data10", chunks[1][1])
    crash_and_restart(start_query, at_commit=2)

    run = IncrementalRun.open(spark, tmp_path / "state")
    expected = run_on_chunks(2, chunks)
    assert_rows_equal(provisional_df, run_on_chunks(2, chunks[:1]).labels())
    assert_rows_equal(run.labels().drop("outcome"), expected.labels())
    assert_rows_equal(run.report().select(*REPORT_COLUMNS), expected.report)


def test_file_stream_infers_dimension_once_from_first_file_with_points(spark, tmp_path):
    # The malformed lines are synthetic test data.
    batches = [
        {"a": "id,x\n1,nan\n7\n"},
        {"b": "1,2,3\n2,3,4,5\n3,x\n", "c": "4,1\n5,1\n6,1,1\n"},
        {"d": "7,1\n8,2,2\n"},
    ]
    for files in batches:
        for name, text in files.items():
            made_up.write_text(tmp_path / "inbox" / name, {}, extra=text)
        cluster_file_stream(
            stream_lines(spark, tmp_path / "inbox"), 1, tmp_path / "state"
        ).awaitTermination()
    run = IncrementalRun.open(spark, tmp_path / "state")
    assert run.settings.dimension == 2
    assert_rows_equal(
        run.labels().select("round_id", "point_id"), [(1, 1), (2, 6), (3, 8)]
    )


@pytest.mark.parametrize("job", ["report", "model"])
def test_rounds_are_not_split_by_micro_batches_or_restart(
    spark, tables, tmp_path, crash_and_restart, job
):
    rows = read_rows(tables.folder, "points")
    state_path = f"{tmp_path}/state"
    rows_by_file = [
        [row for row in rows if row[2] == round_no][part::3]
        for round_no in (2, 3, 5, 6, 9)
        for part in range(3)
    ]
    (tmp_path / "inbox").mkdir()
    stream_df = (
        spark.readStream.schema(SCHEMAS["points"])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )

    def start_query():
        if job == "report":
            return cluster_chunk_stream(stream_df, open_saved_run(tables, state_path))
        return train_on_stream(stream_df, tables.model("current"), state_path)

    for i, file_rows in enumerate([*rows_by_file, [(None, None, 9, None)]]):
        made_up.write_table(tmp_path / "inbox" / str(i), "points", file_rows)
        os.utime(tmp_path / "inbox" / str(i), (i, i))
        if i == 7:
            start_query().awaitTermination()
    crash_and_restart(start_query, at_commit=4)
    if job == "report":
        report_df = open_saved_run(tables, state_path).report().select(*REPORT_COLUMNS)
        assert_rows_equal(report_df, helpers.continue_saved_run(tables.folder).report)
    else:
        expected = brute_force.online_kmeans(
            read_model(tables.folder, "current"), read_chunks(tables.folder)
        )
        assert_rows_equal(published_models(spark, state_path), expected)


def test_late_points_are_processed_with_next_round(spark, tmp_path):
    processed_chunks = []

    def record_chunk(chunk):
        processed_chunks.append(
            (chunk.round_no, sorted(row.point_id for row in chunk.points.collect()))
        )

    (tmp_path / "inbox").mkdir()
    stream_df = spark.readStream.schema(SCHEMAS["points"]).parquet(f"{tmp_path}/inbox")
    for i, round_by_id in enumerate([{1: 1, 2: 2}, {3: 1, 4: 2}, {5: 3}]):
        rows = [(id_, 0, round_no, [1.0]) for id_, round_no in round_by_id.items()]
        made_up.write_table(tmp_path / "inbox" / str(i), "points", rows)
        start_round_stream(
            stream_df, 1, f"{tmp_path}/state", record_chunk, None
        ).awaitTermination()
    assert processed_chunks == [(1, [1]), (2, [2, 3, 4])]


def test_chunk_stream_resumes_saved_run(tables, tmp_path, feed):
    state_path = tmp_path / "state"
    feed(
        "points",
        lambda stream_df: cluster_chunk_stream(
            stream_df, open_saved_run(tables, state_path)
        ),
    )
    report_df = open_saved_run(tables, state_path).report().select(*REPORT_COLUMNS)
    assert_rows_equal(report_df, helpers.continue_saved_run(tables.folder).report)


def test_compaction_merges_promotes_and_archives_side_clusters():
    side_clusters = [
        [[0.5], [1.5]],
        [[99], [101]] * 9,
        [[100], [102]],
        [[500], [502]],
        [[520], [522]] * 2,
        [[900], [902]] * 2,
    ]
    tiers = Tiers(make_summaries([[1], [-1]]), make_summaries(*side_clusters))
    limits = Compaction.for_clusters(1, max_side_clusters=2, promote_fraction=0.5)
    compacted, moves, archived = compact(tiers, limits, DEFAULT_GATE)
    assert moves == [(0, "DS", 0), (2, "CS", 1), (1, "DS", 1)]
    assert (compacted.side.ids.tolist(), archived.ids.tolist()) == ([4, 5], [3])
    assert (compacted.main.counts.tolist(), compacted.side.counts.tolist()) == (
        [4, 20],
        [4, 4],
    )


@pytest.mark.parametrize(
    ("max_main", "alpha", "must_archive"), [(7, 2.0, False), (2, 0.7, True)]
)
def test_compacted_stream_state_is_bounded_and_labels_match_summaries(
    spark, tables, tmp_path, feed, max_main, alpha, must_archive
):
    limits = Compaction(max_main_clusters=max_main, max_side_clusters=2, patience=1)
    settings = Settings(
        2, 9, retained_per_cluster=2, retained_fraction=0, gate=Gate(alpha)
    )
    state_path = tmp_path / "state"
    feed(
        "points",
        lambda stream_df: cluster_chunk_stream(
            stream_df, IncrementalRun(spark, state_path, settings, limits)
        ),
    )

    run = IncrementalRun.open(spark, state_path)
    assert run.compaction == limits
    points = {
        id_: vector
        for _, chunk in read_chunks(tables.folder)
        for id_, vector in chunk.items()
    }
    labels = run.labels().collect()
    report = sorted(run.report().collect())
    assert sorted(row.point_id for row in labels) == sorted(points)
    assert all(
        row.nof_cluster_discard <= max_main and row.nof_cluster_compression <= 2
        for row in report
    )
    assert report[-1].points_seen == len(labels) and report[-1].n_retired > 0
    assert {row.round_id for row in run.retained().collect()} <= {report[-1].round_id}
    archived = {
        (row.tier_cluster, row.cluster_id)
        for row in labels
        if row.outcome == "archived"
    }
    other_labels = {row.cluster_id for row in labels if row.outcome != "archived"}
    assert bool(archived) == must_archive
    assert len(archived) == len(
        {label for _, label in archived} - other_labels - {None}
    )
    for cluster in [*run.tiers.to_rows(), *run.archived().collect()]:
        cluster_key = (cluster["tier"], cluster["cluster_id"])
        members = [
            points[row.point_id]
            for row in labels
            if (row.tier, row.tier_cluster) == cluster_key
        ]
        assert (len(members), np.sum(members, axis=0).tolist()) == (
            cluster["n"],
            cluster["sums"],
        )


def test_compaction_relabels_points_imported_from_saved_run(spark, tables, tmp_path):
    run = IncrementalRun(
        spark,
        open_saved_run(tables, tmp_path).path,
        SETTINGS,
        Compaction(24, max_side_clusters=1),
    )
    run.add_table(helpers.make_points_df(spark, {-1: np.ones(9)}, round_no=[1]))
    cluster_keys = {
        (row["tier"], row["cluster_id"])
        for row in [*run.tiers.to_rows(), *run.archived().collect()]
    }
    labels = run.labels().collect()
    assert len(labels) == len(helpers.read_saved_run(tables.folder).places) + 1
    orphaned_ids = {
        row.point_id
        for row in labels
        if (row.tier, row.tier_cluster) not in cluster_keys | {("RS", None)}
    }
    assert orphaned_ids == helpers.read_ids_missing_cluster(tables.folder)


def test_online_kmeans_trains_on_each_chunk_once(spark, tables, tmp_path, feed):
    feed(
        "points",
        lambda stream_df: train_on_stream(
            stream_df, tables.model("current"), f"{tmp_path}/model"
        ),
    )
    expected = brute_force.online_kmeans(
        read_model(tables.folder, "current"), read_chunks(tables.folder)
    )
    assert_rows_equal(published_models(spark, f"{tmp_path}/model"), expected)


def test_latest_update_determines_label(spark, tables, tmp_path, feed):
    feed(
        "point_updates",
        lambda stream_df: track_assignments(
            stream_df, tables.model("current"), f"{tmp_path}/out"
        ),
    )
    sorted_updates = sorted(
        get_valid_updates(tables.folder),
        key=lambda update: (update[2] or datetime.min, update[0]),
    )
    latest_by_id = {
        point_id: (point_id, update_id, *nearest, ts)
        for update_id, point_id, ts, _, *nearest in sorted_updates
    }
    assert_rows_equal(
        KeyedTable(spark, f"{tmp_path}/out").read(), latest_by_id.values()
    )


def test_cluster_stats_count_each_update_once(spark, tables, tmp_path, feed):
    feed(
        "point_updates",
        lambda stream_df: track_cluster_stats(
            stream_df, tables.model("current"), f"{tmp_path}/out"
        ),
    )
    clusters = defaultdict(list)
    for *_, features, cluster_id, _ in get_valid_updates(tables.folder):
        clusters[cluster_id].append(features)
    assert list(
        (tmp_path / "out").glob("checkpoint/state/*/*/*.changelog")
    ), "the state should be in RocksDB"
    expected = [
        (id_, len(members), *brute_force.summarize(members)[1:].tolist())
        for id_, members in clusters.items()
    ]
    assert_rows_equal(KeyedTable(spark, f"{tmp_path}/out").read(), expected)


def test_late_updates_are_aggregated_by_event_date(spark, tables, tmp_path, feed):
    feed(
        "point_updates",
        lambda stream_df: track_daily_outliers(
            stream_df, tables.tiers().main, f"{tmp_path}/out"
        ),
    )
    main_clusters = helpers.read_saved_run(tables.folder).main
    events = [
        (ts.date(), features)
        for _, _, ts, features, *_ in get_valid_updates(tables.folder)
        if ts
    ]
    outlier_counts = Counter(
        day
        for day, features in events
        if brute_force.match(features, main_clusters) is None
    )
    expected = [
        (day, n, outlier_counts[day], outlier_counts[day] / n)
        for day, n in Counter(day for day, _ in events).items()
    ]
    assert_rows_equal(KeyedTable(spark, f"{tmp_path}/out").read(), expected)


def test_sink_table_is_readable_before_first_batch(spark, tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = spark.readStream.schema(SCHEMAS["point_updates"]).parquet(
        f"{tmp_path}/inbox"
    )
    track_assignments(
        stream_df, tables.model("current"), f"{tmp_path}/out"
    ).awaitTermination()
    labels_df = KeyedTable(spark, f"{tmp_path}/out").read()
    assert (
        labels_df.columns
        == ["point_id", "update_id", "cluster_id", "distance", "measured_at"]
        and labels_df.isEmpty()
    )


def test_ingestion_processes_each_line_exactly_once(spark, tmp_path, crash_and_restart):
    input_dir = tmp_path / "inbox"
    output_path = f"{tmp_path}/out"

    def start_query():
        return ingest_stream(stream_lines(spark, input_dir), 1, output_path)

    # The malformed lines are synthetic test data.
    made_up.write_text(input_dir / "a", {1: [2]}, extra="\n1,2\nx,2\n")
    start_query().awaitTermination()
    made_up.write_text(input_dir / "b", {}, extra="3,nan\n4,5\n3\n")
    made_up.write_text(input_dir / ".c", {9: [9]})
    crash_and_restart(start_query)
    assert_rows_equal(
        read_ingested(spark, output_path, "files"), [("a", 2, 1, 1), ("b", 1, 2, 0)]
    )
    assert_rows_equal(
        read_ingested(spark, output_path, "points"),
        [("a", 1, [2.0]), ("a", 1, [2.0]), ("b", 4, [5.0])],
    )
    rejected_rows = [
        ("a", 4, "x,2", "bad_id"),
        ("b", 1, "3,nan", "bad_number"),
        ("b", 3, "3", "field_count"),
    ]
    assert_rows_equal(read_ingested(spark, output_path, "quarantine"), rejected_rows)
