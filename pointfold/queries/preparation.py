"""Data preparation jobs: validation, cleaning, upserts, dimensionality reduction and sampling."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.functions.vectors import constant_array
from pointfold.operators.imputation import impute, is_repairable
from pointfold.operators.lines import (
    deduplicate_lines,
    parse_lines,
    rejected_lines,
    find_cross_file_duplicates,
    filter_visible_files,
)
from pointfold.operators.periods import assign_rounds, lateness_report
from pointfold.operators.points import (
    as_points,
    flag_sample,
    profile,
    random_point,
    split_sample,
)
from pointfold.operators.projection import fit_axes, project
from pointfold.operators.statistics import by_dimension
from pointfold.operators.updates import deduplicate_updates, filter_valid_updates
from pointfold.plans.merges import upsert_points
from pointfold.sources.tables import DIMENSION, WIDE_DIMENSION, Tables
from pointfold.storage import Outputs, materialize

SAMPLE_FRACTION = 0.1


def points_quarantine(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every invalid line to a quarantine table with its location and rejection reason."""
    rejected = rejected_lines(_read_parsed_lines(spark, tables_dir)).withColumnRenamed(
        "position", "line_no"
    )
    return Outputs(spark, output_dir).write("quarantine", rejected)


def points_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate valid lines by file and point id, returning the last vector and the line count."""
    valid_lines = _read_parsed_lines(spark, tables_dir).filter("fault IS NULL")
    return deduplicate_lines(valid_lines).select(
        "file_name", "point_id", "features", "n_lines"
    )


def repeated_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find point ids duplicated across files, which an incremental run would count more than once."""
    return find_cross_file_duplicates(_read_parsed_lines(spark, tables_dir))


def points_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the points table: row count, dimension and invalid vector counts by reason."""
    return profile(Tables(spark, tables_dir)["points"])


def points_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into a stored copy of the points, keeping the latest vector per id."""
    tables = Tables(spark, tables_dir)
    updates = filter_valid_updates(tables["point_updates"], DIMENSION)
    return upsert_points(
        Outputs(spark, output_dir).path("points"), tables.points(), updates
    ).drop("measured_at")


def points_impute(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing coordinates from each point's cluster. Write the results and quarantine unrepairable rows."""
    tables = Tables(spark, tables_dir)
    outputs = Outputs(spark, output_dir)
    raw_points = tables["points"]
    imputed = materialize(impute(raw_points, tables.model("current")), "repaired")
    outputs.write("points.parquet", imputed.select(raw_points.columns))
    quarantined_ids = outputs.write(
        "quarantine", raw_points.filter(~is_repairable(DIMENSION))
    ).select("point_id")
    return imputed.drop("source_id", "round_no").unionByName(
        quarantined_ids, allowMissingColumns=True
    )


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the number of late and undated updates and the maximum delay for each weekly round."""
    updates = filter_valid_updates(
        Tables(spark, tables_dir)["point_updates"], DIMENSION
    )
    assigned, _ = assign_rounds(updates.select("update_id", "measured_at"))
    return lateness_report(deduplicate_updates(assigned))


def wide_points_reduce(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project high-dimensional points onto nine principal components. Write the result, plus the axes for reuse."""
    points = as_points(Tables(spark, tables_dir)["wide_points"], WIDE_DIMENSION)
    outputs = Outputs(spark, output_dir)
    model = fit_axes(points, WIDE_DIMENSION, DIMENSION)
    outputs.write("axes", model.to_frame(spark))
    reduced = outputs.write("points", project(points, model))
    with_explained_variance = reduced.withColumn(
        "shares", constant_array(model.variance_shares.tolist(), "double")
    )
    return by_dimension(
        with_explained_variance, value="features", variance_share="shares"
    )


def sample_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each point is in a deterministic 10% random sample."""
    return flag_sample(Tables(spark, tables_dir).points(), SAMPLE_FRACTION).select(
        "point_id", "sampled"
    )


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points in the deterministic 10% sample, with their feature vectors."""
    return split_sample(Tables(spark, tables_dir).points(), SAMPLE_FRACTION)[0].select(
        "point_id", "features"
    )


def sample_complement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points outside the deterministic 10% sample, with their feature vectors."""
    return split_sample(Tables(spark, tables_dir).points(), SAMPLE_FRACTION)[1].select(
        "point_id", "features"
    )


def random_seed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample one point uniformly and reproducibly to seed a fit."""
    return random_point(Tables(spark, tables_dir).points())


def _read_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = Tables(spark, tables_dir)["point_lines"].withColumnRenamed(
        "line_no", "position"
    )
    return parse_lines(filter_visible_files(lines), DIMENSION)
