"""DuckDB reference queries for the exact (non-approximate) mailing jobs, with default parameters."""

from canvass.plans.fundraising.sql import PAYMENTS_CTE

EMAILS_SENT_TOTAL = """
SELECT sum(expected_send_count)::BIGINT AS emails_sent FROM core_mailing
WHERE created_at BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-12-31'
"""

OVERALL_OPEN_RATE = """
WITH sizes AS (
    SELECT DISTINCT expected_send_count AS size FROM core_mailing
    WHERE id IN (SELECT mailing_id FROM core_open)
)
SELECT count(DISTINCT id) / (SELECT nullif(sum(size), 0) FROM sizes) AS open_rate
FROM core_open WHERE mailing_id IN (SELECT id FROM core_mailing)
"""

MAILING_PERFORMANCE = f"""
WITH {PAYMENTS_CTE},
results AS (
    SELECT m.id AS mailing_id, expected_send_count AS sent,
           if(expected_send_count < 44000, 'test deployment', 'actual deployment')
               AS mail_deployment_type,
           (SELECT count(DISTINCT id) FROM core_open WHERE mailing_id = m.id) AS opens,
           (SELECT count(DISTINCT user_id) FROM core_open WHERE mailing_id = m.id) AS openers,
           count(DISTINCT a.id) FILTER (status = 'complete' AND source <> 'import') AS actions,
           count(transaction_id) AS payments,
           coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
    FROM core_mailing m
    LEFT JOIN core_action a ON a.mailing_id = m.id
    LEFT JOIN payments p ON p.action_id = a.id
    GROUP BY m.id, expected_send_count
)
SELECT * EXCLUDE (sent), opens / nullif(sent, 0) AS open_rate,
       revenue::DOUBLE / nullif(sent, 0) AS dollars_per_email
FROM results
"""

TEAM_RESULTS = f"""
WITH teams AS (
    SELECT DISTINCT campaigner_id AS mailing_id, nullif(lower(trim(team, ' ')), '') AS team
    FROM campaigner_list
)
SELECT team, mail_deployment_type, count(*) AS mailings,
       coalesce(sum(expected_send_count), 0)::BIGINT AS emails_sent,
       sum(r.opens)::BIGINT AS opens, sum(revenue)::DECIMAL(22,2) AS revenue,
       sum(r.opens) / nullif(emails_sent, 0) AS open_rate
FROM teams JOIN ({MAILING_PERFORMANCE}) r USING (mailing_id) JOIN core_mailing ON id = mailing_id
GROUP BY team, mail_deployment_type
"""

SUBJECT_TEST_WINNERS = """
WITH tests AS (
    SELECT m.id AS mailing_id, m.created_at::DATE AS test_day, subject,
           count(DISTINCT user_id) AS openers, openers / expected_send_count AS opener_rate
    FROM core_mailing m LEFT JOIN core_open o ON o.mailing_id = m.id
    WHERE expected_send_count BETWEEN 1 AND 43999 AND m.created_at IS NOT NULL
    GROUP BY m.id, test_day, subject, expected_send_count
)
SELECT *, row_number() OVER (PARTITION BY test_day ORDER BY opener_rate DESC, mailing_id) = 1
          AS winner
FROM tests QUALIFY count(*) OVER (PARTITION BY test_day) > 1
"""

LAST_OPEN_ATTRIBUTION = """
SELECT d.id AS order_id, total, o.id AS open_id, mailing_id,
       (epoch_us(d.created_at) - epoch_us(o.created_at)) // 1000000 AS seconds_before
FROM core_order d
LEFT JOIN core_open o ON o.user_id = d.user_id AND mailing_id IS NOT NULL
    AND o.created_at BETWEEN d.created_at - INTERVAL 7 DAY AND d.created_at
WHERE status = 'completed'
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY o.created_at DESC, o.id DESC) = 1
"""

MACHINE_OPEN_BURSTS = """
WITH bursts AS (
    SELECT user_id, created_at, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(created_at)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS burst
    FROM (SELECT DISTINCT * FROM core_open) WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, count(*) AS opens, max(burst) AS peak_opens,
       first(created_at ORDER BY burst DESC, created_at) AS peak_start
FROM bursts GROUP BY user_id HAVING peak_opens >= 8
"""

HUMAN_OPEN_RATES = f"""
WITH counted AS (
    SELECT m.id AS mailing_id, nullif(expected_send_count, 0) AS sent,
           count(DISTINCT o.id) AS opens,
           count(DISTINCT o.id) FILTER (peak_opens IS NOT NULL) AS machine_opens
    FROM core_mailing m
    LEFT JOIN core_open o ON o.mailing_id = m.id
    LEFT JOIN ({MACHINE_OPEN_BURSTS}) USING (user_id)
    GROUP BY m.id, sent
)
SELECT * EXCLUDE (sent), opens / sent AS open_rate,
       (opens - machine_opens) / sent AS human_open_rate
FROM counted
"""
