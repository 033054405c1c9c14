"""DuckDB reference queries for the single-pass jobs in `incremental`."""

from pointfold.queries.shared_sql import (
    ROUTED_CTE,
    CLUSTER_MOMENTS_CTE,
    squared_distance,
)

_STANDING = """
standing AS (SELECT * FROM placements QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY round_no DESC) = 1)
"""

_GUEST_TO_HOST = f"sqrt({squared_distance('guest.mean', 'host.mean', 'host.variance')})"

ROUTE_CHUNK = f"WITH {ROUTED_CTE} SELECT point_id, tier, cluster_id FROM routed"

CLUSTER_STATS_UPDATE = f"""
WITH {ROUTED_CTE}
SELECT tier, cluster_id, dim::INT AS dim, any_value(n) + count(point_id) AS n,
       any_value(sums[dim + 1]) + coalesce(sum(features[dim + 1]), 0) AS sum_x,
       any_value(sumsqs[dim + 1]) + coalesce(sum(features[dim + 1] * features[dim + 1]), 0) AS sum_sq
FROM cluster_summaries LEFT JOIN routed USING (tier, cluster_id), range(9) AS dims(dim)
GROUP BY tier, cluster_id, dim
"""

POOL_APPEND = f"""
WITH {ROUTED_CTE}, rejected AS (SELECT point_id, features FROM routed WHERE tier = 'RS')
SELECT *, true AS is_new FROM rejected
UNION ALL SELECT *, false FROM retained_points ANTI JOIN rejected USING (point_id)
"""

FINAL_MERGE = f"""
WITH {CLUSTER_MOMENTS_CTE}, {_STANDING},
hosts AS (
    SELECT guest.tier, guest.cluster_id, host.cluster_id AS host_id
    FROM all_shapes AS guest LEFT JOIN shapes AS host ON host.tier = 'DS' AND {_GUEST_TO_HOST} < 6
    WHERE guest.tier = 'CS'
    QUALIFY row_number() OVER (PARTITION BY guest.cluster_id ORDER BY {_GUEST_TO_HOST}, host_id) = 1
),
fates AS (
    SELECT *, (SELECT max(cluster_id) FROM all_shapes WHERE tier = 'DS')
              + row_number() OVER (PARTITION BY host_id ORDER BY cluster_id) AS promoted_id
    FROM hosts
)
SELECT point_id,
       CASE tier WHEN 'DS' THEN cluster_id WHEN 'RS' THEN -1 ELSE coalesce(host_id, promoted_id) END AS cluster_id,
       CASE WHEN tier = 'DS' THEN 'main' WHEN tier = 'RS' THEN 'outlier'
            WHEN host_id IS NOT NULL THEN 'merged' WHEN promoted_id IS NOT NULL THEN 'promoted' END AS outcome
FROM standing LEFT JOIN fates USING (tier, cluster_id)
"""

FINAL_OUTLIERS = f"WITH {_STANDING} SELECT point_id, -1::BIGINT AS cluster_id FROM standing WHERE tier = 'RS'"

SIDE_CLUSTER_CONSOLIDATION = f"""
WITH RECURSIVE {CLUSTER_MOMENTS_CTE}, {_STANDING},
side AS (SELECT * FROM all_shapes WHERE tier = 'CS'),
accepts AS (
    SELECT host.cluster_id AS a, guest.cluster_id AS b FROM side AS host, side AS guest
    WHERE host.n > 1 AND {_GUEST_TO_HOST} < 6
),
links AS (SELECT a, b FROM accepts UNION ALL SELECT b, a FROM accepts),
reach(origin, node) AS (
    SELECT cluster_id, cluster_id FROM side UNION SELECT origin, b FROM reach JOIN links ON node = a
),
families AS (
    SELECT origin, min(node) AS family_id, sum(n)::BIGINT AS family_n
    FROM reach JOIN side ON node = cluster_id GROUP BY origin
)
SELECT point_id, standing.cluster_id AS old_cluster_id, family_id AS cluster_id, family_n
FROM standing LEFT JOIN families ON standing.cluster_id = origin WHERE tier = 'CS'
"""

SAVED_STATE_AUDIT = f"""
WITH {_STANDING},
placed AS (
    SELECT tier, cluster_id, count(tier) AS n_placed, count(features) AS n_pooled
    FROM standing FULL JOIN retained_points USING (point_id) GROUP BY ALL
),
counts AS (
    SELECT tier, cluster_id, coalesce(n_placed, 0) AS n_placed, coalesce(n_pooled, 0) AS n_pooled, n AS n_summarised
    FROM placed FULL JOIN cluster_summaries USING (tier, cluster_id)
)
SELECT *, CASE WHEN tier IS NULL THEN 'never_placed'
               WHEN tier = 'RS' THEN if(n_pooled < n_placed, 'vectors_missing', NULL)
               WHEN n_summarised IS NULL THEN 'no_summary'
               WHEN n_pooled > 0 THEN 'still_pooled'
               WHEN n_placed != n_summarised THEN 'count_differs' END AS finding
FROM counts
"""

ROUND_REPORT_CSV_SINK = """
WITH as_of AS (
    SELECT round_id, tier, cluster_id
    FROM (SELECT DISTINCT round_no AS round_id FROM placements) JOIN placements ON round_no <= round_id
    QUALIFY row_number() OVER (PARTITION BY round_id, point_id ORDER BY round_no DESC) = 1
)
SELECT round_id, count(DISTINCT cluster_id) FILTER (tier = 'DS') AS nof_cluster_discard,
       count(*) FILTER (tier = 'DS') AS nof_point_discard,
       count(DISTINCT cluster_id) FILTER (tier = 'CS') AS nof_cluster_compression,
       count(*) FILTER (tier = 'CS') AS nof_point_compression, count(*) FILTER (tier = 'RS') AS nof_point_retained
FROM as_of GROUP BY round_id
"""
