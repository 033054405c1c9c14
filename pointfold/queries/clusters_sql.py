"""DuckDB SQL reference queries for the jobs in `clusters`."""

from pointfold.queries.shared_sql import (
    CENTRES_CTE,
    MAHALANOBIS,
    MEAN_VECTOR,
    MEMBERS_CTE,
    VALID_POINTS_CTE,
    is_valid,
    per_coordinate,
    squared_distance,
)

_COORDINATES = f"""{MEMBERS_CTE},
coordinates AS (SELECT cluster_id, dim::INT AS dim, features[dim + 1] AS x FROM members, range(9) AS dims(dim))
"""

_MEASURED = f"""{CENTRES_CTE},
measured AS (
    SELECT cluster_id, point_id, centroid, sqrt({squared_distance("features", "centroid")}) AS distance
    FROM members JOIN centres USING (cluster_id)
)
"""

_CLASSES = """
classes AS (
    SELECT point_id, min(class_id) AS class_id FROM point_labels GROUP BY point_id HAVING count(DISTINCT class_id) = 1
)
"""

CLUSTER_CENTROIDS = f"""
WITH {_COORDINATES} SELECT cluster_id, dim, count(*) AS n, avg(x) AS value FROM coordinates GROUP BY ALL
"""

CLUSTER_STATS = f"""
WITH {_COORDINATES}
SELECT cluster_id, dim, count(*) AS n, sum(x) AS sum_x, sum(x * x) AS sum_sq FROM coordinates GROUP BY ALL
"""

CLUSTER_MOMENTS = f"""
WITH {_COORDINATES}
SELECT cluster_id, dim, avg(x) AS mu, sqrt(greatest(avg(x * x) - avg(x) * avg(x), 1e-10)) AS sigma
FROM coordinates GROUP BY ALL
"""

CLUSTER_SEPARATION = f"""
WITH {_MEASURED},
extents AS (
    SELECT cluster_id, centroid, count(*) AS n, avg(distance) AS spread, max(distance) AS radius
    FROM measured GROUP BY ALL
)
SELECT own.cluster_id, own.n, own.spread, own.radius, other.cluster_id AS rival_id,
       (own.spread + other.spread) / sqrt({squared_distance("own.centroid", "other.centroid")}) AS rival_overlap
FROM extents AS own LEFT JOIN extents AS other ON own.centroid != other.centroid
QUALIFY row_number() OVER (PARTITION BY own.cluster_id ORDER BY rival_overlap DESC, rival_id) = 1
"""

CLUSTER_REPRESENTATIVES = f"""
WITH {_MEASURED}
SELECT cluster_id, point_id, distance FROM measured
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id) <= 5
"""

CLUSTER_DRIFT = f"""
WITH {MEMBERS_CTE},
means AS (
    SELECT cluster_id, round_no, count(*) AS n, {MEAN_VECTOR} AS mean
    FROM members WHERE round_no IS NOT NULL GROUP BY cluster_id, round_no
),
paired AS (SELECT *, lag(mean) OVER (PARTITION BY cluster_id ORDER BY round_no) AS earlier FROM means)
SELECT cluster_id, round_no, n, n / sum(n) OVER (PARTITION BY round_no) AS share,
       sqrt({squared_distance("mean", "earlier")}) AS shift
FROM paired
"""

LABEL_AGREEMENT = f"""
WITH {_CLASSES},
sized AS (
    SELECT cluster_id, count(*) OVER () AS total, count(*) OVER (PARTITION BY cluster_id, class_id) AS cell,
           count(*) OVER (PARTITION BY cluster_id) AS in_cluster, count(*) OVER (PARTITION BY class_id) AS in_class
    FROM assignments JOIN classes USING (point_id) WHERE cluster_id IS NOT NULL
),
totals AS (
    SELECT count(*) AS n, avg(ln(cell * total / (in_cluster * in_class))) AS information,
           avg(ln(total / in_cluster) + ln(total / in_class)) / 2 AS entropy, sum(cell - 1) / 2 AS agreeing,
           sum(in_cluster - 1) / 2 AS by_cluster, sum(in_class - 1) / 2 AS by_class,
           by_cluster * by_class / (sum(total - 1) / 2) AS chance
    FROM sized
)
SELECT n,
       if(n < 2, NULL, (SELECT sum(top) FROM (SELECT max(cell) AS top FROM sized GROUP BY cluster_id)) / n) AS purity,
       if(n < 2, NULL, coalesce(information / nullif(entropy, 0), 1)) AS nmi,
       if(n < 2, NULL, coalesce((agreeing - chance) / nullif((by_cluster + by_class) / 2 - chance, 0), 1)) AS ari
FROM totals
"""

SUMMARY_CLASSIFIER = f"""
WITH {VALID_POINTS_CTE}, {_CLASSES},
learned AS (
    SELECT class_id, {MEAN_VECTOR} AS mean, {per_coordinate("greatest(var_pop(features[{i}]), 1e-10)")} AS variance
    FROM valid JOIN classes USING (point_id) GROUP BY class_id HAVING count(*) > 1
)
SELECT point_id, class_id, {MAHALANOBIS} AS distance
FROM (SELECT * FROM valid ANTI JOIN classes USING (point_id)) LEFT JOIN learned ON {MAHALANOBIS} < 6
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, class_id) = 1
"""

CLUSTER_CORRECTIONS = f"""
WITH {MEMBERS_CTE},
newest AS (
    SELECT point_id, features FROM point_updates WHERE point_id IS NOT NULL AND {is_valid("features")}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY measured_at DESC NULLS LAST, update_id DESC) = 1
),
shapes AS (
    SELECT cluster_id, {MEAN_VECTOR} AS mean, {per_coordinate("greatest(var_pop(features[{i}]), 1e-10)")} AS variance
    FROM members GROUP BY cluster_id HAVING count(*) > 1
),
moves AS (
    SELECT cluster_id, features, if(point_id IN (SELECT point_id FROM newest), 'leaves', 'stays') AS move FROM members
    UNION ALL
    SELECT cluster_id, features, 'joins' FROM newest, shapes WHERE {MAHALANOBIS} < 6
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {MAHALANOBIS}, cluster_id) = 1
)
SELECT cluster_id, dim::INT AS dim, count(*) FILTER (move = 'leaves') AS n_removed,
       count(*) FILTER (move = 'joins') AS n_added, count(*) FILTER (move != 'leaves') AS n,
       sum(if(move = 'leaves', 0, features[dim + 1])) AS sum_x,
       sum(if(move = 'leaves', 0, features[dim + 1] * features[dim + 1])) AS sum_sq
FROM moves, range(9) AS dims(dim) GROUP BY cluster_id, dim
"""
