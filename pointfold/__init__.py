"""Dense vector clustering on Apache Spark. This module exports the most commonly used APIs."""

import sys

from pyspark import cloudpickle

from pointfold.models import Centroids, Gate, Summaries, Tiers
from pointfold.operators.compaction import Compaction
from pointfold.operators.incremental import Settings
from pointfold.operators.kmeans import fit_kmeans
from pointfold.operators.lloyd import StopRule
from pointfold.operators.points import as_points
from pointfold.operators.scoring import nearest_centroid, route
from pointfold.plans.incremental_job import run_incremental_job
from pointfold.plans.incremental_run import IncrementalRun
from pointfold.plans.kmeans_job import run_kmeans_job

__all__ = [
    "Centroids",
    "Compaction",
    "Gate",
    "IncrementalRun",
    "Settings",
    "StopRule",
    "Summaries",
    "Tiers",
    "as_points",
    "fit_kmeans",
    "nearest_centroid",
    "route",
    "run_incremental_job",
    "run_kmeans_job",
]

# Pickle this package by value so executors don't need it installed, only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
