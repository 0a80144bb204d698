"""DuckDB reference queries for the observed (non-predicted) columns of the model jobs."""

READER_OUTCOMES = """
SELECT user_id, count(DISTINCT id) FILTER (created_at < '2020-04-15') AS prior_opens,
       (max(created_at) < '2020-04-15')::INT AS went_quiet
FROM core_open WHERE user_id NOT NULL AND created_at >= '2019-10-18' AND created_at < '2021-01-15'
GROUP BY user_id HAVING prior_opens > 0
"""

APPEAL_OUTCOMES = """
SELECT u.id AS user_id, count(*) FILTER (o.created_at < '2020-11-01') AS prior_orders,
       sign(count(*) FILTER (o.created_at >= '2020-11-01' AND year(o.created_at) = 2020))::INT
           AS donated
FROM core_user u LEFT JOIN core_order o ON o.user_id = u.id AND status = 'completed'
WHERE u.created_at < '2020-11-01' GROUP BY u.id
"""

LAST_AND_NEXT_GIFTS = """
SELECT user_id, last(total ORDER BY created_at, id) FILTER (created_at < '2020-08-01') AS last_gift,
       first(total ORDER BY created_at, id) FILTER (created_at >= '2020-08-01') AS next_gift
FROM core_order WHERE status = 'completed' AND total > 0 AND user_id NOT NULL
GROUP BY user_id HAVING last_gift NOT NULL
"""

ENGAGEMENT_COUNTS = """
SELECT id AS user_id, (SELECT count(DISTINCT id) FROM core_open WHERE user_id = u.id) AS opens,
       (SELECT count(*) FROM core_action WHERE user_id = u.id AND status = 'complete') AS actions,
       (SELECT count(*) FROM core_order WHERE user_id = u.id AND status = 'completed') AS orders
FROM core_user u
"""

LATER_OPEN_RATES = """
SELECT mailing_id, count(DISTINCT o.id) / expected_send_count AS open_rate
FROM core_mailing m JOIN core_open o ON mailing_id = m.id
WHERE subject NOT NULL AND expected_send_count > 0 AND m.created_at >= '2020-09-01'
GROUP BY mailing_id, expected_send_count
"""
