"""DuckDB reference queries for the jobs in `labels`."""

from pointfold.queries.shared_sql import CENTRES_CTE, VALID_POINTS_CTE, squared_distance

_PAIRED = """
paired AS (
    SELECT old_cluster_id, cluster_id AS new_cluster_id
    FROM (SELECT point_id, max(cluster_id) AS old_cluster_id FROM prior_assignments GROUP BY point_id)
    FULL JOIN assignments USING (point_id)
    WHERE coalesce(old_cluster_id, cluster_id) IS NOT NULL
)
"""

ASSIGNMENTS_JSON_SINK = """
SELECT point_id, coalesce(cluster_id, -1) AS cluster_id, row_number() OVER (ORDER BY point_id) AS entry_no
FROM assignments
"""

ASSIGNMENTS_SORTED = "SELECT point_id, cluster_id FROM assignments ORDER BY point_id"

MEMBER_LOOKUP = f"""
WITH {VALID_POINTS_CTE}
SELECT point_id, cluster_id, features FROM assignments LEFT JOIN valid USING (point_id) WHERE cluster_id IS NOT NULL
"""

ASSIGNMENT_BACKFILL = f"""
WITH {CENTRES_CTE},
unlabelled AS (SELECT point_id, features FROM valid LEFT JOIN assignments USING (point_id) WHERE cluster_id IS NULL)
SELECT point_id, cluster_id, sqrt({squared_distance("features", "centroid")}) AS distance
FROM unlabelled LEFT JOIN centres ON true
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id) = 1
"""

SPLIT_BY_CLUSTER_SIZE = """
SELECT point_id, cluster_id, if(cluster_id < 0, 1, count(*) OVER (PARTITION BY cluster_id)) AS cluster_size,
       if(cluster_size > 1, 'CS', 'RS') AS tier
FROM assignments WHERE cluster_id IS NOT NULL
"""

DENSE_RELABEL = """
SELECT point_id, CASE
    WHEN cluster_id >= 0 THEN dense_rank() OVER (PARTITION BY cluster_id >= 0 ORDER BY cluster_id) - 1
    WHEN cluster_id < 0 THEN -1 END AS cluster_id
FROM assignments
"""

CLUSTER_MEMBERS = """
WITH paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY cluster_id ORDER BY point_id) - 1) // 1000)::INT AS page_no,
           count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM assignments WHERE cluster_id IS NOT NULL
)
SELECT cluster_id, page_no, cluster_size, list(point_id ORDER BY point_id) AS member_ids FROM paged GROUP BY ALL
"""

REASSIGNMENT_COUNT = f"""
WITH {_PAIRED}
SELECT count(old_cluster_id = new_cluster_id) AS n_common,
       count(*) FILTER (old_cluster_id != new_cluster_id) AS n_moved,
       count(*) FILTER (old_cluster_id IS NULL) AS n_added, count(*) FILTER (new_cluster_id IS NULL) AS n_removed
FROM paired
"""

CLUSTER_MIGRATION = f"""
WITH {_PAIRED}
SELECT old_cluster_id, new_cluster_id, count(*) AS n, n / sum(n) OVER (PARTITION BY old_cluster_id) AS share
FROM paired GROUP BY old_cluster_id, new_cluster_id
"""
