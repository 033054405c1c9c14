"""DuckDB SQL fragments shared by the other `*_sql` modules.

These queries are intentionally brute force. They validate results on small tables; Spark never runs them.
"""


def is_valid(vector: str) -> str:
    """Build a SQL predicate that checks that the vector has exactly nine elements, all finite."""
    return f"coalesce(len({vector}) = 9 AND len(list_filter({vector}, lambda x: isfinite(x))) = 9, false)"


def squared_distance(left: str, right: str, variances: str | None = None) -> str:
    """Build SQL for the squared Euclidean or diagonal Mahalanobis distance between two 9-dimensional vectors."""
    terms = (
        f"({left}[{i}] - {right}[{i}]) * ({left}[{i}] - {right}[{i}])"
        + (f" / {variances}[{i}]" if variances else "")
        for i in range(1, 10)
    )
    return f"({' + '.join(terms)})"


def per_coordinate(expression: str) -> str:
    """Build a SQL list by substituting each of the nine coordinate indices for `{i}` in the expression."""
    return f"[{', '.join(expression.format(i=i) for i in range(1, 10))}]"


def nearest_in_model(table: str, key: str, model: str | None = None) -> str:
    """Build a query that finds each row's nearest centroid in the given model, or in every model by default.

    Adds the columns `model_name`, `cluster_id`, `cost` and `distance`.
    """
    return f"""
    SELECT t.*, model_name, best.cluster_id AS cluster_id, best.cost AS cost, sqrt(best.cost) AS distance
    FROM {table} AS t JOIN (
        SELECT {key}, model_name,
               min(struct_pack(cost := {squared_distance("features", "centroid")}, cluster_id)) AS best
        FROM {table}, centroids WHERE {f"model_name = '{model}'" if model else "true"} GROUP BY ALL
    ) USING ({key})
    """


MEAN_VECTOR = per_coordinate("avg(features[{i}])")

MAHALANOBIS = f"sqrt({squared_distance('features', 'mean', 'variance')})"

VALID_POINTS_CTE = f"valid AS (SELECT * FROM points WHERE {is_valid('features')})"

MEMBERS_CTE = f"{VALID_POINTS_CTE}, members AS (SELECT * FROM valid JOIN assignments USING (point_id) WHERE cluster_id >= 0)"

CENTRES_CTE = f"{MEMBERS_CTE}, centres AS (SELECT cluster_id, {MEAN_VECTOR} AS centroid FROM members GROUP BY cluster_id)"

CLUSTER_MOMENTS_CTE = f"""
all_shapes AS (
    SELECT *, {per_coordinate("sums[{i}] / n")} AS mean,
           {per_coordinate("greatest(sumsqs[{i}] / n - (sums[{i}] / n) * (sums[{i}] / n), 1e-10)")} AS variance
    FROM cluster_summaries
),
shapes AS (SELECT * FROM all_shapes WHERE n > 1)
"""

SCORED_CTE = f"""{VALID_POINTS_CTE}, {CLUSTER_MOMENTS_CTE},
scored AS (SELECT point_id, tier, cluster_id, {MAHALANOBIS} AS distance FROM valid, shapes)
"""

ROUTED_CTE = f"""{SCORED_CTE},
matches AS (
    SELECT * FROM scored WHERE distance < 6
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY tier = 'CS', distance, cluster_id) = 1
),
routed AS (
    SELECT valid.*, coalesce(tier, 'RS') AS tier, cluster_id, distance FROM valid LEFT JOIN matches USING (point_id)
)
"""

VALID_LINES_CTE = r"""
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(9))) AS fields
    FROM point_lines WHERE file_name[1] NOT IN ('_', '.')
),
judged_lines AS (
    SELECT *, CASE
        WHEN line IS NULL OR trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN len(fields) != 10 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR try_cast(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
        WHEN len(list_filter(fields[2:], lambda field:
            regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)))) != 9 THEN 'bad_number'
    END AS fault
    FROM split_lines
),
valid_lines AS (
    SELECT file_name, line_no, try_cast(fields[1] AS BIGINT) AS point_id, try_cast(fields[2:] AS DOUBLE[]) AS features
    FROM judged_lines WHERE fault IS NULL
)
"""
