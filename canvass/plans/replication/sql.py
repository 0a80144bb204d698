"""DuckDB SQL equivalents of the replica audits and exports, using their default parameters."""

CHANGED_ROWS_EXPORT = """
SELECT *, updated_at::DATE AS change_day FROM core_action
WHERE updated_at >= TIMESTAMP '2020-10-15 12:00:00'
"""

PAGE_ROWS = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS row_no, * FROM core_open
QUALIFY row_no BETWEEN 2001 AND 3000
"""

RECONCILE_COUNTS = """
WITH both_sides AS (
    SELECT created_at, true AS in_source FROM core_user
    UNION ALL SELECT created_at, false FROM user_feed WHERE kind = 'snapshot'
),
dated AS (SELECT *, coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS label FROM both_sides)
SELECT coalesce(label, 'total') AS period, count(*) FILTER (in_source) AS source_rows,
       count(*) FILTER (NOT in_source) AS destination_rows,
       source_rows - destination_rows AS difference
FROM dated GROUP BY ROLLUP (label)
"""

_USER_COLUMNS = """
    email first_name last_name city state longitude latitude subscription_status tag
    created_at updated_at
""".split()
_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(bool_or(s.{name} IS DISTINCT FROM d.{name}), '{name}', NULL)"
    for name in _USER_COLUMNS
)

SYNC_DRIFT_ROWS = f"""
WITH replica AS (SELECT * FROM user_feed WHERE kind = 'snapshot'),
compared AS (
    SELECT coalesce(s.id, d.id) AS id, count(s.id) > 0 AS in_source,
           count(d.id) AS destination_rows, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed
    FROM core_user s FULL JOIN replica d ON d.id = s.id
    WHERE (s.updated_at >= (SELECT max(updated_at) FROM replica)) IS NOT TRUE
    GROUP BY 1
)
SELECT id, CASE WHEN NOT in_source THEN 'deleted' WHEN destination_rows = 0 THEN 'missed'
                WHEN changed <> '' THEN 'stale' WHEN destination_rows > 1 THEN 'repeated'
           END AS problem,
       destination_rows, if(problem = 'stale', changed, NULL) AS changed_columns
FROM compared WHERE problem IS NOT NULL
"""
