"""Schemas and helpers for model storage. One table can hold multiple named k-means models."""

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.bounded import collect_bounded
from pointfold.models import Centroids

MODEL_SCHEMA = "model_name string, cluster_id long, centroid array<double>"
SUMMARY_SCHEMA = (
    "tier string, cluster_id long, n long, sums array<double>, sumsqs array<double>"
)


def model_to_dataframe(spark: SparkSession, name: str, model: Centroids) -> DataFrame:
    """Convert a model to a DataFrame of centroids with the given `model_name`."""
    return (
        model.to_frame(spark).select(F.lit(name).alias("model_name"), "*").coalesce(1)
    )


def load_models(models_df: DataFrame, dimension: int) -> dict[str, Centroids]:
    """Load all models in the table, keyed by name."""
    get_model_name = itemgetter("model_name")
    rows = sorted(
        collect_bounded(models_df, dimension, "the stored models"), key=get_model_name
    )
    return {
        name: Centroids.from_rows(list(model_rows), dimension)
        for name, model_rows in groupby(rows, get_model_name)
    }


def load_model(models_df: DataFrame, name: str, dimension: int) -> Centroids:
    """Load a model by name, raising `LookupError` if it does not exist."""
    models = load_models(models_df.filter(F.col("model_name") == name), dimension)
    if name not in models:
        raise LookupError(f"there is no stored model named {name!r}")
    return models[name]
