"""Schemas and readers for the standard input tables, stored as `<name>.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.models import Centroids, Tiers
from pointfold.operators.labels import members
from pointfold.operators.points import as_points
from pointfold.sources.model_store import MODEL_SCHEMA, SUMMARY_SCHEMA, load_model

# Vector dimensions: the default, then those of `embeddings` and `wide_points`.
DIMENSION = 9
EMBEDDING_DIMENSION = 64
WIDE_DIMENSION = 256

# Explicit schemas avoid a schema inference job per read and make type changes fail instead of going unnoticed.
SCHEMAS = {
    "points": "point_id long, source_id long, round_no int, features array<double>",
    "point_lines": "file_name string, line_no long, line string",
    "point_updates": "update_id long, point_id long, measured_at timestamp_ntz, features array<double>",
    "wide_points": "point_id long, features array<float>",
    "embeddings": "vec_id long, embedding array<float>",
    "assignments": "point_id long, cluster_id long",
    "prior_assignments": "point_id long, cluster_id long",
    "point_labels": "point_id long, class_id long",
    "centroids": MODEL_SCHEMA,
    "cluster_summaries": SUMMARY_SCHEMA,
    "placements": "point_id long, round_no int, tier string, cluster_id long",
    "retained_points": "point_id long, features array<double>",
}
# Extra columns in the export of a compacted run. A table without them has no archived or retired rows.
MARKER_COLUMNS = {
    "cluster_summaries": "archived boolean",
    "retained_points": "retired boolean, came_in int",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the standard tables. `tables[name]` returns a raw table; the methods return validated views."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def marked(self, name: str) -> DataFrame:
        """Read a saved state table with its `MARKER_COLUMNS`, defaulting missing values to false or 0."""
        df = self.spark.read.schema(f"{SCHEMAS[name]}, {MARKER_COLUMNS[name]}").parquet(
            f"{self.folder}/{name}.parquet"
        )
        marker_types = dict(
            field_ddl.split() for field_ddl in MARKER_COLUMNS[name].split(",")
        )
        return df.withColumns(
            {
                column: F.coalesce(column, F.lit(0).cast(data_type))
                for column, data_type in marker_types.items()
            }
        )

    def points(self) -> DataFrame:
        """Return the points with a valid feature vector."""
        return as_points(self["points"], DIMENSION)

    def members(self) -> DataFrame:
        """Return the valid points assigned to a cluster in `assignments`."""
        return members(self.points(), self["assignments"])

    def model(self, name: str) -> Centroids:
        return load_model(self["centroids"], name, DIMENSION)

    def tiers(self, with_archived: bool = False) -> Tiers:
        """Load the active clusters, plus the archived ones if `with_archived` is true."""
        summaries = self.marked("cluster_summaries")
        return Tiers.from_frame(
            summaries if with_archived else summaries.filter("NOT archived"), DIMENSION
        )

    def archived(self) -> DataFrame:
        """Return the summaries of archived side clusters, which no longer accept points."""
        return self.marked("cluster_summaries").filter("archived").drop("archived")


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a directory using the schema of a standard table.

    Partitions such as `round_no=3` are included. Other subdirectories require a glob such as `input_dir/*`.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(input_dir)
