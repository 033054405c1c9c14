"""Single-pass online k-means: each centroid is the running mean of all points ever assigned to it."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.models import Centroids, Summaries
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.statistics import summarize
from pointfold.sources.journal import Journal
from pointfold.streaming.rounds import Chunk, PendingPointBuffer, start_round_stream

_PUBLISHED_SCHEMA = (
    "round_no int, cluster_id long, centroid array<double>, n long, step long"
)


def train_on_stream(
    points: DataFrame, model: Centroids, path: str, every: str | None = None
) -> StreamingQuery:
    """Train a model on a stream of (point_id, round_no, features), one complete round at a time.

    Each chunk is assigned using the centroids from before that chunk and is never reassigned. See
    `start_round_stream` for when a round is complete, and `published_models` for the model after each round.
    """
    handle_chunk = partial(_train_on_chunk, Journal(points.sparkSession, path), model)
    return start_round_stream(points, model.dimension, path, handle_chunk, every)


def finish_training(spark: SparkSession, model: Centroids, path: str) -> None:
    """Train on the points still buffered by a stopped `train_on_stream`, treating their round as complete."""
    PendingPointBuffer(spark, path).flush(
        partial(_train_on_chunk, Journal(spark, path), model)
    )


def published_models(spark: SparkSession, path: str) -> DataFrame:
    """Return (round_no, cluster_id, centroid, cumulative count n) after each round, including its late points."""
    grouped = (
        Journal(spark, path)
        .table("models", _PUBLISHED_SCHEMA)
        .groupBy("round_no", "cluster_id")
    )
    return grouped.agg(
        F.max_by("centroid", "step").alias("centroid"), F.max("n").alias("n")
    )


def _train_on_chunk(journal: Journal, initial: Centroids, chunk: Chunk) -> None:
    if journal.latest and journal.latest["delivery"] >= chunk.number:
        return
    dimension = initial.dimension
    summaries = Summaries(initial.ids, np.zeros((len(initial), 2 * dimension + 1)))
    if journal.latest:
        summaries = Summaries.from_rows(journal.latest["received"], dimension)
    assigned_df = nearest_centroid(chunk.points, _compute_centroids(initial, summaries))
    summaries += Summaries.from_frame(summarize(assigned_df, dimension), dimension)
    model_df = (
        _compute_centroids(initial, summaries)
        .to_frame(journal.spark, n=summaries.counts)
        .coalesce(1)
    )
    part = journal.write(
        "models", model_df.withColumn("round_no", F.lit(chunk.round_no))
    )
    journal.commit(
        {"received": summaries.to_rows(), "appended": [part]},
        chunk.number,
        chunk.round_no,
    )


def _compute_centroids(initial: Centroids, summaries: Summaries) -> Centroids:
    centres = initial.centres.copy()
    has_points = summaries.counts > 0
    centres[has_points] = summaries.take(has_points).means
    return Centroids(initial.ids, centres)
