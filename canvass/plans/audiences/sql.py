"""DuckDB reference queries for the audience jobs with their default parameters."""

ACTIVITY_CTE = """
activity AS (
    SELECT * FROM (
        SELECT user_id, 'action' AS kind, updated_at AS active_at FROM core_action
        WHERE status = 'complete' AND source <> 'import'
        UNION ALL SELECT user_id, 'open', created_at FROM core_open
        UNION ALL SELECT user_id, 'order', created_at FROM core_order
    ) WHERE user_id IS NOT NULL AND active_at IS NOT NULL
)"""

INACTIVE_SINCE_TEMPLATE = f"""
WITH {ACTIVITY_CTE},
silent AS (
    (SELECT id AS user_id FROM {{users}}
     INTERSECT SELECT user_id FROM core_subscription
     INTERSECT SELECT user_id FROM core_action)
    EXCEPT SELECT user_id FROM activity WHERE active_at >= TIMESTAMP '{{cutoff}}'
),
anonymous AS (
    SELECT created_at FROM core_open WHERE user_id IS NULL
    UNION ALL SELECT created_at FROM core_order WHERE user_id IS NULL
)
SELECT user_id FROM silent
WHERE NOT EXISTS (FROM anonymous WHERE created_at >= TIMESTAMP '{{cutoff}}')
"""

INACTIVE_SUBSCRIBERS = INACTIVE_SINCE_TEMPLATE.format(
    users="core_user", cutoff="2020-04-15 00:00:00"
)

INACTIVE_SUBSCRIBERS_INSTANT = INACTIVE_SINCE_TEMPLATE.format(
    users="core_user", cutoff="2020-04-15 12:00:00"
)

RECENT_MAILING_ACTORS = """
SELECT id AS user_id FROM core_user
INTERSECT SELECT user_id FROM core_subscription
INTERSECT SELECT user_id FROM core_action
WHERE updated_at > TIMESTAMP '2020-10-15 12:00:00' AND mailing_id IS NOT NULL
  AND lower(status) = 'complete' AND lower(source) <> 'import'
"""

MAILABLE_AUDIENCE_EXPORT = f"""
WITH {ACTIVITY_CTE}
SELECT lower(trim(email, ' ')) AS email, id AS user_id,
       coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name
FROM core_user u
WHERE lower(subscription_status) = 'subscribed'
  AND regexp_matches(u.email, '^[A-Za-z][^&=+<>,-]*$') AND NOT ends_with(lower(u.email), '.con')
  AND id IN (SELECT user_id FROM core_subscription)
  AND id IN (SELECT user_id FROM activity WHERE active_at >= TIMESTAMP '2020-04-15')
QUALIFY row_number() OVER (PARTITION BY lower(trim(u.email, ' ')) ORDER BY id) = 1
"""

SUBSCRIBER_LAST_ACTIVITY = f"""
WITH {ACTIVITY_CTE}
SELECT u.id AS user_id,
       max(active_at) FILTER (kind = 'action') AS last_action_at,
       max(active_at) FILTER (kind = 'open') AS last_open_at,
       max(active_at) FILTER (kind = 'order') AS last_order_at,
       max(active_at) + INTERVAL 9 MONTH AS lapses_at,
       CASE WHEN lapses_at IS NULL THEN 'never_active'
            WHEN lapses_at < TIMESTAMP '2021-01-15 12:00:00' THEN 'inactive'
            WHEN lapses_at < TIMESTAMP '2021-03-15 12:00:00' THEN 'at_risk'
            ELSE 'active' END AS segment
FROM core_user u LEFT JOIN activity a ON a.user_id = u.id
WHERE u.id IN (SELECT user_id FROM core_subscription)
GROUP BY u.id
"""

INACTIVE_SUBSCRIBERS_BY_MONTH = f"""
WITH {ACTIVITY_CTE},
month_ends AS (
    SELECT last_day(make_date(2020, month_no, 1)) AS as_of_day,
           (as_of_day - INTERVAL 9 MONTH)::DATE AS cutoff
    FROM range(1, 13) AS calendar(month_no)
),
standing AS (
    SELECT as_of_day, NOT EXISTS (
        FROM activity a WHERE a.user_id = u.id AND active_at BETWEEN cutoff AND as_of_day
    ) AS silent
    FROM month_ends, core_user u
    WHERE EXISTS (FROM core_subscription s WHERE s.user_id = u.id AND s.created_at <= as_of_day)
      AND EXISTS (FROM core_action a WHERE a.user_id = u.id AND a.created_at <= as_of_day)
)
SELECT as_of_day, cutoff, count(silent) AS subscribers, count(*) FILTER (silent) AS inactive
FROM month_ends LEFT JOIN standing USING (as_of_day)
GROUP BY ALL
"""

REACTIVATED_USERS = f"""
WITH {ACTIVITY_CTE}
SELECT user_id, active_at AS returned_at,
       lag(active_at) OVER (PARTITION BY user_id ORDER BY active_at) AS last_active_at,
       min(kind) AS returned_by
FROM activity
GROUP BY user_id, active_at
QUALIFY returned_at > last_active_at + INTERVAL 9 MONTH
"""

LIST_GROWTH_MONTHLY = """
WITH first_joins AS (
    SELECT list_id, date_trunc('month', created_at)::DATE AS month_start FROM core_subscription
    WHERE list_id IS NOT NULL AND created_at IS NOT NULL AND user_id IN (SELECT id FROM core_user)
    QUALIFY row_number() OVER (PARTITION BY list_id, user_id ORDER BY created_at) = 1
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY list_id, month_start) AS new_members,
       count(*) OVER (PARTITION BY list_id ORDER BY month_start) AS members
FROM first_joins
"""
