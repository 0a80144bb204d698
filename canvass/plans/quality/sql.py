"""DuckDB SQL equivalents of the data quality jobs."""

_DUPLICATE_KEYS_TEMPLATE = """
SELECT '{0}' AS table_name, {1} AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM {0} t WHERE {1} IS NOT NULL AND {2} GROUP BY {1} HAVING count(*) > 1
"""

DUPLICATE_KEYS = "UNION ALL".join(
    [
        _DUPLICATE_KEYS_TEMPLATE.format("core_user", "id", "true"),
        _DUPLICATE_KEYS_TEMPLATE.format("core_open", "id", "true"),
        _DUPLICATE_KEYS_TEMPLATE.format("campaigner_list", "campaigner_id", "true"),
        _DUPLICATE_KEYS_TEMPLATE.format("user_feed", "id", "kind = 'snapshot'"),
    ]
)

_VIOLATION_PREDICATES = {
    "primary_key": "checked IS NULL OR count(*) OVER (PARTITION BY checked) > 1",
    "not_null": "checked IS NULL",
    "max_width": "strlen(checked) > 200",
}

CONSTRAINT_VIOLATIONS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
           count(*) AS row_count, count(*) FILTER (broken) AS violations
    FROM (SELECT {column} AS checked, {_VIOLATION_PREDICATES[rule]} AS broken FROM {table})
    """
    for table, column, rule in [
        ("core_user", "id", "primary_key"),
        ("core_open", "id", "primary_key"),
        ("campaigner_list", "campaigner_id", "primary_key"),
        ("core_action", "user_id", "not_null"),
        ("core_open", "user_id", "not_null"),
        ("core_order", "user_id", "not_null"),
        ("core_transaction", "order_id", "not_null"),
        ("core_user", "email", "max_width"),
        ("core_user", "last_name", "max_width"),
        ("core_user", "tag", "max_width"),
        ("core_mailing", "subject", "max_width"),
    ]
)

ORPHAN_REFERENCES = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(pointer) AS null_rows, count(pointer) FILTER (lost) AS orphan_rows,
           count(DISTINCT pointer) FILTER (lost) AS orphan_values
    FROM (SELECT {column} AS pointer, pointer NOT IN (SELECT id FROM {parent}) AS lost FROM {table})
    """
    for table, column, parent in [
        ("core_subscription", "user_id", "core_user"),
        ("core_open", "user_id", "core_user"),
        ("core_action", "user_id", "core_user"),
        ("core_order", "user_id", "core_user"),
        ("core_open", "mailing_id", "core_mailing"),
        ("core_action", "mailing_id", "core_mailing"),
        ("core_order", "action_id", "core_action"),
        ("core_transaction", "order_id", "core_order"),
        ("core_orderrecurring", "order_id", "core_order"),
    ]
)

# Excludes the roster's surrogate key, whose values are arbitrary.
LIST_ROSTER_MEMBERS = """
SELECT s.id AS subscription_id, list_id, last_name
FROM core_subscription s LEFT JOIN core_user u ON u.id = s.user_id
WHERE list_id IS NOT NULL AND coalesce(strlen(last_name), 0) <= 200
"""
