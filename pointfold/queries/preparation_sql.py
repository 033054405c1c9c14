"""DuckDB reference queries for the jobs in `preparation`."""

from pointfold.queries.shared_sql import (
    VALID_POINTS_CTE,
    VALID_LINES_CTE,
    is_valid,
    per_coordinate,
)

_SAMPLED = "md5('42:' || point_id) < '1999999a'"

POINTS_QUARANTINE = f"""
WITH {VALID_LINES_CTE} SELECT file_name, line_no, line, fault AS reason FROM judged_lines WHERE fault != 'blank'
"""

POINTS_DEDUPE = f"""
WITH {VALID_LINES_CTE}
SELECT file_name, point_id, arg_max(features, line_no) AS features, count(*) AS n_lines
FROM valid_lines GROUP BY file_name, point_id
"""

REPEATED_ID_AUDIT = f"""
SELECT point_id, count(*) AS n_files, min(file_name) AS first_file, max(file_name) AS last_file,
       count(DISTINCT list_transform(features, lambda x: if(x = 0, 0, x))) > 1 AS conflicting
FROM ({POINTS_DEDUPE}) GROUP BY point_id HAVING count(*) > 1
"""

POINTS_PROFILE = """
WITH commonest AS (
    SELECT len(features) AS dimension FROM points WHERE len(features) > 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
classified AS (
    SELECT point_id, dimension,
           CASE WHEN coalesce(len(features), 0) = 0 THEN 'missing'
                WHEN len(features) != dimension THEN 'wrong_length'
                WHEN len(list_filter(features, lambda x: isfinite(x))) < len(features) THEN 'not_finite'
                ELSE 'valid' END AS class
    FROM points LEFT JOIN commonest ON true
)
SELECT count(*) AS n_rows, max(dimension)::INT AS dimension, count(*) FILTER (class = 'missing') AS n_missing,
       count(*) FILTER (class = 'wrong_length') AS n_wrong_length,
       count(*) FILTER (class = 'not_finite') AS n_not_finite, count(*) FILTER (class = 'valid') AS n_valid,
       min(point_id) FILTER (class = 'valid') AS min_id, max(point_id) FILTER (class = 'valid') AS max_id
FROM classified
"""

POINTS_UPSERT = f"""
WITH {VALID_POINTS_CTE},
newest AS (
    SELECT * FROM point_updates WHERE point_id IS NOT NULL AND {is_valid("features")}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY measured_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT point_id, coalesce(newest.features, valid.features) AS features, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN valid.features IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM valid FULL JOIN newest USING (point_id)
"""

SAMPLE_SPLIT = (
    f"WITH {VALID_POINTS_CTE} SELECT point_id, {_SAMPLED} AS sampled FROM valid"
)

BERNOULLI_SAMPLE = (
    f"WITH {VALID_POINTS_CTE} SELECT point_id, features FROM valid WHERE {_SAMPLED}"
)

SAMPLE_COMPLEMENT = (
    f"WITH {VALID_POINTS_CTE} SELECT point_id, features FROM valid WHERE NOT {_SAMPLED}"
)

POINTS_IMPUTE = f"""
WITH cleaned AS (
    SELECT point_id, list_transform(features, lambda x: if(isfinite(x), x, NULL)) AS known
    FROM points WHERE len(features) = 9
),
placed AS (
    SELECT * FROM cleaned, centroids WHERE model_name = 'current' AND list_count(known) > 0
    QUALIFY row_number() OVER (
        PARTITION BY point_id
        ORDER BY list_sum({per_coordinate("(known[{i}] - centroid[{i}]) * (known[{i}] - centroid[{i}])")}), cluster_id
    ) = 1
),
means AS (
    SELECT cluster_id, {per_coordinate("avg(known[{i}])")} AS mean FROM placed WHERE list_count(known) = 9 GROUP BY ALL
),
repaired AS (
    SELECT point_id, cluster_id, (9 - list_count(known))::INT AS n_filled,
           {per_coordinate("coalesce(known[{i}], mean[{i}], centroid[{i}])")} AS features
    FROM placed LEFT JOIN means USING (cluster_id)
)
SELECT * FROM (SELECT point_id FROM points) LEFT JOIN repaired USING (point_id)
"""

# Annotate each valid update with its weekly round, the round's start date (Monday) and a late-arrival flag.
WEEKLY_ROUNDS = f"""
clocked AS (
    SELECT *, date_trunc('week', measured_at)::DATE AS week,
           max(week) OVER (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM (SELECT DISTINCT * FROM point_updates WHERE point_id IS NOT NULL AND {is_valid("features")})
),
weekly_rounds AS (
    SELECT *, (1 + count(*) FILTER (week > clock) OVER (ORDER BY update_id))::INT AS round_id,
           greatest(week, clock) AS period, week IS NULL OR coalesce(week < clock, false) AS is_late
    FROM clocked
)"""

FEED_LATENESS = f"""
WITH {WEEKLY_ROUNDS}
SELECT round_id, max(period) AS period, count(*) AS n_updates, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (week IS NULL) AS n_undated,
       max(period - measured_at::DATE) FILTER (is_late)::INT AS max_days_late
FROM weekly_rounds GROUP BY round_id
"""
