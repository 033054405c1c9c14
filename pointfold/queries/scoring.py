"""Jobs that score points against the stored k-means models and cluster summaries."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.operators import outliers, quality, scoring
from pointfold.operators.points import as_points
from pointfold.sources.model_store import load_models
from pointfold.sources.tables import DIMENSION, Tables


def euclidean_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each point to each centroid of the current model."""
    tables = Tables(spark, tables_dir)
    return scoring.euclidean_distances(tables.points(), tables.model("current"))


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each row to the current model's nearest centroid. Rows with invalid vectors get nulls."""
    tables = Tables(spark, tables_dir)
    points = as_points(tables["points"], DIMENSION, on_invalid="null")
    model = tables["centroids"].filter("model_name = 'current'")
    return scoring.nearest_in_table(points, model, DIMENSION).select(
        "point_id", "cluster_id", "distance"
    )


def mahalanobis_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Mahalanobis distance from each point to each main cluster with more than one point."""
    tables = Tables(spark, tables_dir)
    return scoring.mahalanobis_distances(tables.points(), tables.tiers().main)


def mahalanobis_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each point to the nearest main cluster within the acceptance threshold, or -1 if there is none."""
    tables = Tables(spark, tables_dir)
    return scoring.match_summary(tables.points(), tables.tiers().main).select(
        "point_id", "cluster_id", "distance"
    )


def farthest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the next seed for each stored model: the point farthest from its nearest centroid."""
    tables = Tables(spark, tables_dir)
    return quality.farthest_points(
        tables.points(), load_models(tables["centroids"], DIMENSION)
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored models by goodness of fit and number of centroids in use."""
    tables = Tables(spark, tables_dir)
    return quality.compare_models(
        tables.points(), load_models(tables["centroids"], DIMENSION)
    )


def outlier_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each retained point's nearest cluster and check whether it is now within the acceptance threshold."""
    tables = Tables(spark, tables_dir)
    retained = as_points(tables["retained_points"], DIMENSION, on_invalid="null")
    return scoring.check_acceptance(retained, tables.tiers()).drop("features")


def top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 100 outliers, ranked by distance to the nearest cluster."""
    tables = Tables(spark, tables_dir)
    return outliers.top_outliers(tables.points(), tables.tiers(), count=100)


def gate_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the points in each tier at several gate thresholds, for tuning outlier detection."""
    tables = Tables(spark, tables_dir)
    return outliers.sweep_gate_thresholds(
        tables.points(), tables.tiers(), alphas=(1.0, 1.5, 2.0, 3.0, 4.0)
    )


def source_outlier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each source's invalid and outlier counts, outlier rate and most frequent main cluster."""
    tables = Tables(spark, tables_dir)
    points = as_points(tables["points"], DIMENSION, on_invalid="null")
    return outliers.outlier_rates(points, "source_id", tables.tiers().main)
