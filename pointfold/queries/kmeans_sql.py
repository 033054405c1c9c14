"""DuckDB reference query for the only non-iterative job in `kmeans`."""

from pointfold.queries.shared_sql import (
    MEAN_VECTOR,
    VALID_POINTS_CTE,
    nearest_in_model,
    squared_distance,
)

KMEANS_STEP = f"""
WITH {VALID_POINTS_CTE},
assigned AS ({nearest_in_model("valid", "point_id", "fine")}),
centres AS (SELECT cluster_id, {MEAN_VECTOR} AS centroid, count(*) AS n FROM assigned GROUP BY cluster_id),
reassigned AS (
    SELECT assigned.cluster_id, centres.cluster_id AS next_id FROM assigned, centres
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {squared_distance("features", "centroid")}, next_id) = 1
),
leaving AS (SELECT cluster_id, count(*) FILTER (next_id != cluster_id) AS n_leaving FROM reassigned GROUP BY ALL)
SELECT cluster_id, dim::INT AS dim, centroid[dim + 1] AS value, n, n_leaving
FROM centres JOIN leaving USING (cluster_id), range(9) AS dims(dim)
"""
