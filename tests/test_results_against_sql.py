"""Compare every job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from pointfold.cli import get_table_jobs
from pointfold.queries import (
    clusters_sql,
    incremental_sql,
    kmeans_sql,
    labels_sql,
    preparation_sql,
    scoring_sql,
)
from tests.helpers import assert_matches_sql

JOBS = get_table_jobs()
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        clusters_sql,
        incremental_sql,
        kmeans_sql,
        labels_sql,
        preparation_sql,
        scoring_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", ["given", "awkward", "barren"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_job_matches_reference_sql(spark, folders, name, tables):
    assert_matches_sql(
        JOBS[name](spark, folders[tables]), SQL_QUERIES[name], folders[tables]
    )


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize(
    "name",
    ["assignments_json_sink", "cluster_members", "dense_relabel", "farthest_point"],
)
def test_job_matches_reference_sql_with_many_partitions(spark, folders, name):
    assert_matches_sql(
        JOBS[name](spark, folders["given"]), SQL_QUERIES[name], folders["given"]
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_QUERIES.keys()))
def test_jobs_without_reference_sql_handle_no_points(spark, folders, name):
    expected_row_counts = {
        "approx_kmeans_refit": 81,
        "cluster_hierarchy": 1,
        "incremental_resume": 1,
        "kmeans_k_sweep": 6,
        "method_comparison": 2,
        "recluster_retained": 1,
    }
    assert len(
        JOBS[name](spark, folders["barren"]).collect()
    ) == expected_row_counts.get(name, 0)
