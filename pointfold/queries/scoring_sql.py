"""DuckDB reference queries for the jobs in `scoring`."""

from pointfold.queries.shared_sql import (
    MAHALANOBIS,
    ROUTED_CTE,
    SCORED_CTE,
    CLUSTER_MOMENTS_CTE,
    VALID_POINTS_CTE,
    nearest_in_model,
    squared_distance,
)

EUCLIDEAN_DISTANCES = f"""
WITH {VALID_POINTS_CTE}
SELECT point_id, cluster_id, sqrt({squared_distance("features", "centroid")}) AS distance
FROM valid, centroids WHERE model_name = 'current'
"""

NEAREST_CENTROID = f"""
WITH {VALID_POINTS_CTE}
SELECT point_id, cluster_id, distance
FROM points LEFT JOIN ({nearest_in_model("valid", "point_id", "current")}) USING (point_id)
"""

MAHALANOBIS_DISTANCES = f"WITH {SCORED_CTE} SELECT point_id, cluster_id, distance FROM scored WHERE tier = 'DS'"

MAHALANOBIS_ASSIGN = f"""
WITH {ROUTED_CTE}
SELECT point_id, if(tier = 'DS', cluster_id, -1) AS cluster_id, if(tier = 'DS', distance, NULL) AS distance
FROM routed
"""

FARTHEST_POINT = f"""
WITH {VALID_POINTS_CTE}
SELECT model_name, point_id, cluster_id, distance FROM ({nearest_in_model("valid", "point_id")})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost DESC, point_id) = 1
"""

MODEL_COMPARISON = f"""
WITH {VALID_POINTS_CTE}
SELECT model_name, n_centroids, count(DISTINCT cluster_id) AS n_used, coalesce(sum(cost), 0) AS cost,
       avg(distance) AS mean_distance
FROM (SELECT model_name, count(*) AS n_centroids FROM centroids GROUP BY model_name)
LEFT JOIN ({nearest_in_model("valid", "point_id")}) USING (model_name)
GROUP BY model_name, n_centroids
"""

OUTLIER_REVIEW = f"""
WITH {CLUSTER_MOMENTS_CTE}
SELECT point_id, tier, cluster_id, {MAHALANOBIS} AS distance, coalesce(distance < 6, false) AS accepted
FROM retained_points LEFT JOIN shapes ON true
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, tier = 'CS', cluster_id) = 1
"""

TOP_OUTLIERS = f"""
WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY min(distance) DESC, point_id)::INT AS outlier_rank, point_id, min(distance) AS score
FROM scored GROUP BY point_id HAVING score >= 6 QUALIFY outlier_rank <= 100
"""

GATE_SWEEP = f"""
WITH {SCORED_CTE},
closest AS (
    SELECT point_id, coalesce(min(distance) FILTER (tier = 'DS'), 'inf') AS to_main,
           coalesce(min(distance) FILTER (tier = 'CS'), 'inf') AS to_side
    FROM valid LEFT JOIN scored USING (point_id) GROUP BY point_id
)
SELECT alpha, count(*) FILTER (to_main < 3 * alpha) AS n_discard,
       count(*) FILTER (to_main >= 3 * alpha AND to_side < 3 * alpha) AS n_compression,
       count(*) FILTER (to_main >= 3 * alpha AND to_side >= 3 * alpha) AS n_retained
FROM unnest([1, 1.5, 2, 3, 4]::DOUBLE[]) AS alphas(alpha) LEFT JOIN closest ON true GROUP BY alpha
"""

SOURCE_OUTLIER_RATES = f"""
WITH judged AS (SELECT source_id, cluster_id FROM points LEFT JOIN ({MAHALANOBIS_ASSIGN}) USING (point_id)),
votes AS (SELECT *, count(*) OVER (PARTITION BY source_id, cluster_id) AS n FROM judged)
SELECT source_id, count(*) AS n_rows, count(*) FILTER (cluster_id IS NULL) AS n_broken,
       count(*) FILTER (cluster_id = -1) AS n_outliers, n_outliers / nullif(count(cluster_id), 0) AS outlier_rate,
       first(cluster_id ORDER BY n DESC, cluster_id) FILTER (cluster_id >= 0) AS top_cluster_id
FROM votes GROUP BY source_id
"""
