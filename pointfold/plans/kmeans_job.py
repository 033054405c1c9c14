"""K-means job that reads text files and writes the labels as a JSON object."""

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.draws import DEFAULT_SEED
from pointfold.operators.kmeans import fit_kmeans
from pointfold.operators.lines import (
    BLANK,
    infer_dimension,
    deduplicate_lines,
    parse_lines,
)
from pointfold.operators.lloyd import UNTIL_STABLE, Fit, StopRule
from pointfold.operators.points import random_points
from pointfold.operators.scoring import nearest_centroid
from pointfold.operators.seeding import check_cluster_count
from pointfold.sources.label_json import write_label_json
from pointfold.sources.text import read_lines
from pointfold.storage import cached, check_replaceable, temporary_path, write_and_read

logger = logging.getLogger(__name__)

FirstSeed = int | Literal["lowest", "random"]


@dataclass(frozen=True)
class KMeansOutcome:
    """Result of a k-means job: the fit and the number of invalid lines dropped."""

    fit: Fit
    n_rejected: int


def run_kmeans_job(
    spark: SparkSession,
    input_path: str,
    k: int,
    output_path: str,
    *,
    dimension: int | None = None,
    first_seed: FirstSeed = "random",
    seed: int = DEFAULT_SEED,
    rule: StopRule = UNTIL_STABLE,
) -> KMeansOutcome:
    """Cluster a text file or a folder of text files, and write the labels as one JSON object keyed by id.

    Points are deduplicated by id, keeping the last valid line. The dimension is inferred if not provided.
    `first_seed` is a point id, "lowest" for the lowest id, or "random" for a point sampled with `seed`.
    """
    check_cluster_count(k, dimension or 1)
    check_replaceable(spark, output_path)
    lines = read_lines(spark, input_path)
    dimension = dimension or infer_dimension(lines)
    with temporary_path(spark, "points") as staging_path:
        deduplicated = write_and_read(
            deduplicate_lines(parse_lines(lines, dimension), per_file=False).drop(
                "position"
            ),
            staging_path,
        )
        counts = deduplicated.selectExpr(
            "count(point_id)", f"sum(IF(fault != '{BLANK}', n_lines, 0))"
        )
        n_points, n_rejected = counts.first()
        if not n_points:
            raise ValueError(f"{input_path} holds no valid point")
        logger.info("Read %d points and dropped %d invalid lines", n_points, n_rejected)
        points = deduplicated.filter("fault IS NULL").select("point_id", "features")
        fit = fit_kmeans(
            points, k, dimension, rule, _select_first_seed(points, first_seed, seed)
        )
        with cached(
            nearest_centroid(points, fit.model).select("point_id", "cluster_id")
        ) as labels:
            write_label_json(labels, output_path)
    return KMeansOutcome(fit, n_rejected)


def _select_first_seed(
    points: DataFrame, first_seed: FirstSeed, seed: int
) -> Row | None:
    if first_seed == "lowest":
        return None
    if first_seed == "random":
        return random_points(points, 1, seed).first()
    if (point := points.filter(F.col("point_id") == first_seed).first()) is None:
        raise ValueError(f"the first seed, point {first_seed}, is not in the input")
    return point
