"""The fundraising jobs with their default parameters, restated as plain DuckDB SQL."""

PAYMENTS_CTE = """
payments AS (
    SELECT t.id AS transaction_id, t.order_id, o.user_id, o.action_id, t.amount,
           t.created_at AS paid_at, date_trunc('month', t.created_at)::DATE AS month_start,
           date_trunc('week', o.created_at)::TIMESTAMP AS fundraiser_week
    FROM core_transaction t JOIN core_order o ON o.id = t.order_id AND o.status = 'completed'
    WHERE t.status = 'completed' AND t.success = 1 AND t.type IN ('sale', 'credit') AND t.amount > 0
)"""

_DONOR_PAYMENTS_CTE = f"""
{PAYMENTS_CTE},
donor_payments AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id) AS cohort_month
    FROM payments WHERE user_id IS NOT NULL AND paid_at IS NOT NULL
)"""

_PAYMENTS_WITH_LOCATION_CTE = f"""
{PAYMENTS_CTE},
placed AS (
    SELECT p.*, nullif(upper(trim(state, ' ')), '') AS state,
           nullif(lower(trim(city, ' ')), '') AS city
    FROM payments p JOIN core_user u ON u.id = p.user_id
)"""

# Builds the whole multiplying join, which the job only counts.
DONOR_SUMMARY_TABLE = f"""
WITH {PAYMENTS_CTE},
credited AS (
    SELECT p.fundraiser_week, p.user_id, m.id AS mailing_id, c.first_name, c.last_name, c.team,
           p.amount, r.status, r.account,
           count(*) AS joined_rows, sum(p.amount) AS paid, sum(r.amount) AS pledged,
           count(DISTINCT o.id) AS opens
    FROM payments p
    LEFT JOIN core_orderrecurring r ON r.order_id = p.order_id
    LEFT JOIN core_action a ON a.user_id = p.user_id
    LEFT JOIN core_mailing m ON m.id = a.mailing_id
    LEFT JOIN campaigner_list c ON c.campaigner_id = m.id
    LEFT JOIN core_open o ON o.mailing_id = m.id AND o.created_at > TIMESTAMP '2020-12-16 12:00:00'
    WHERE year(p.fundraiser_week) = 2020
    GROUP BY ALL
),
ordered AS (
    SELECT *, coalesce(status = 'active' AND account = 'primary', false) AS recurs,
           lag(joined_rows) OVER (
               ORDER BY fundraiser_week, user_id, amount, status NULLS FIRST, account NULLS FIRST,
                        mailing_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
                        team NULLS FIRST
           ) AS previous
    FROM credited WHERE user_id IN (SELECT id FROM core_user)
)
SELECT fundraiser_week, user_id, email AS email_address, city AS donor_city, state AS donor_state,
       longitude, latitude, 1 AS email_open, 1 AS email_produce_donation,
       if(u.created_at >= TIMESTAMP '2020-12-16 12:00:00', 1, 0) AS first_time_donor,
       recurs::INT AS recurring_donor,
       if(recurs, round(pledged), 0)::DECIMAL(22,2) AS recurring_donor_amount,
       if(expected_send_count < 44000, 'test deployment', 'actual deployment')
           AS mail_deployment_type,
       mailing_id, subject AS subject_line,
       s.first_name AS campaigner_first_name, s.last_name AS campaigner_last_name, team,
       paid::DECIMAL(22,2) AS fundraiser_sum, joined_rows AS number_of_donators,
       expected_send_count AS emails_sent,
       amount AS average_donation, amount AS highest_donation, amount AS minimumn_donation,
       100 * (joined_rows - previous) // previous AS donator_growth,
       opens / nullif(expected_send_count, 0) AS open_rate
FROM ordered s JOIN core_user u ON u.id = user_id LEFT JOIN core_mailing m ON m.id = mailing_id
"""

DOLLARS_PER_EMAIL = f"""
SELECT fundraiser_week, user_id, mailing_id, fundraiser_sum,
       fundraiser_sum::DOUBLE / (
           SELECT nullif(sum(expected_send_count), 0) FROM core_mailing
           WHERE created_at BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-12-31'
       ) AS dollar_per_email
FROM ({DONOR_SUMMARY_TABLE})
"""

PAYMENT_LEDGER = f"""
WITH {PAYMENTS_CTE}
SELECT transaction_id, order_id, p.user_id, paid_at, amount, mailing_id,
       EXISTS (
           FROM core_orderrecurring r
           WHERE r.order_id = p.order_id AND r.status = 'active' AND r.account = 'primary'
       ) AS recurring
FROM payments p LEFT JOIN core_action a ON a.id = p.action_id
"""

ORDER_PAYMENT_MISMATCHES = """
SELECT o.id AS order_id, total,
       coalesce(sum(amount) FILTER (type IN ('sale', 'credit') AND amount > 0), 0)::DECIMAL(22,2)
           AS paid,
       coalesce(sum(abs(amount)) FILTER (type = 'refund'), 0)::DECIMAL(22,2) AS refunded,
       (paid - refunded - total)::DECIMAL(22,2) AS difference
FROM core_order o
LEFT JOIN core_transaction t ON t.order_id = o.id AND t.status = 'completed' AND t.success = 1
WHERE o.status = 'completed' AND NOT EXISTS (FROM core_orderrecurring r WHERE r.order_id = o.id)
GROUP BY o.id, total
HAVING difference IS DISTINCT FROM 0
"""

PAYMENT_FAILURES_MONTHLY = """
WITH marked AS (
    SELECT *, type IN ('sale', 'credit') AND amount > 0 AS tried,
           status = 'failed' OR status = 'completed' AND coalesce(success, 0) <> 1 AS failed,
           type = 'refund' AND status = 'completed' AND success = 1 AS returned,
           EXISTS (FROM core_orderrecurring r WHERE r.order_id = t.order_id) AS recurring
    FROM core_transaction t WHERE created_at IS NOT NULL
)
SELECT date_trunc('month', created_at)::DATE AS month_start, recurring,
       count(*) FILTER (tried) AS attempts,
       count(*) FILTER (tried AND failed) AS declined,
       sum(if(tried AND failed, amount, 0))::DECIMAL(22,2) AS declined_amount,
       coalesce(sum(abs(amount)) FILTER (returned), 0)::DECIMAL(22,2) AS refunded,
       declined / nullif(attempts, 0) AS decline_rate
FROM marked GROUP BY month_start, recurring
"""

WEEKLY_FUNDRAISING = f"""
WITH {PAYMENTS_CTE},
totals AS (
    SELECT fundraiser_week, count(*) AS payments, sum(amount)::DECIMAL(22,2) AS revenue,
           avg(amount)::DOUBLE AS average_donation, max(amount) AS highest_donation,
           min(amount) AS lowest_donation, count(DISTINCT user_id) AS donors
    FROM payments WHERE year(fundraiser_week) = 2020 GROUP BY fundraiser_week
)
SELECT *, 100 * (donors - lag(donors) OVER by_week) // nullif(lag(donors) OVER by_week, 0)
          AS donor_growth
FROM totals WINDOW by_week AS (ORDER BY fundraiser_week)
"""

FIRST_TIME_DONORS_MONTHLY = f"""
WITH {_DONOR_PAYMENTS_CTE}
SELECT month_start,
       count(DISTINCT user_id) FILTER (month_start = cohort_month) AS new_donors,
       count(DISTINCT user_id) FILTER (month_start > cohort_month) AS returning_donors,
       sum(if(month_start = cohort_month, amount, 0))::DECIMAL(22,2) AS new_revenue,
       sum(if(month_start > cohort_month, amount, 0))::DECIMAL(22,2) AS returning_revenue
FROM donor_payments GROUP BY month_start
"""

DONOR_COHORT_RETENTION = f"""
WITH {_DONOR_PAYMENTS_CTE},
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
           count(DISTINCT user_id) AS donors, sum(amount)::DECIMAL(22,2) AS revenue
    FROM donor_payments GROUP BY ALL
)
SELECT *, donors / first_value(donors) OVER (PARTITION BY cohort_month ORDER BY months_since)
          AS retention
FROM cells
"""

RECURRING_REVENUE_MONTHLY = f"""
WITH {PAYMENTS_CTE},
accounts AS (
    SELECT order_id, account FROM core_orderrecurring
    QUALIFY id = max(id) OVER (PARTITION BY order_id)
),
paid AS (
    SELECT *, list(month_start) OVER (PARTITION BY order_id) AS paid_months
    FROM payments JOIN accounts USING (order_id) WHERE paid_at IS NOT NULL
)
SELECT month_start, account, sum(amount)::DECIMAL(22,2) AS revenue,
       count(DISTINCT order_id) AS paying_orders,
       count(DISTINCT order_id) FILTER ((month_start - INTERVAL 1 MONTH)::DATE NOT IN paid_months)
           AS started,
       count(DISTINCT order_id) FILTER ((month_start + INTERVAL 1 MONTH)::DATE NOT IN paid_months)
           AS not_renewed
FROM paid GROUP BY month_start, account
"""

RECURRING_MISSED_PAYMENTS = f"""
WITH {PAYMENTS_CTE}
SELECT r.id AS profile_id, r.order_id, o.user_id, account, r.amount, max(paid_at) AS last_paid_at
FROM core_orderrecurring r
LEFT JOIN core_order o ON o.id = r.order_id
LEFT JOIN payments p ON p.order_id = r.order_id
WHERE r.status = 'active' AND r.created_at < TIMESTAMP '2020-12-01 12:00:00'
GROUP BY ALL
HAVING count(*) FILTER (paid_at >= TIMESTAMP '2020-12-01 12:00:00') = 0
"""

DONOR_RFM_SCORES = f"""
WITH {_DONOR_PAYMENTS_CTE},
donors AS (
    SELECT user_id, max(paid_at) AS last_paid_at, count(*) AS payments,
           sum(amount)::DECIMAL(22,2) AS revenue
    FROM donor_payments GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM donors
"""

LAPSED_DONORS = f"""
WITH {_DONOR_PAYMENTS_CTE}
SELECT user_id, (sum(amount) FILTER (year(paid_at) = 2019))::DECIMAL(22,2) AS revenue_2019,
       max(paid_at) AS last_paid_at,
       (SELECT max(created_at) FROM core_open o WHERE o.user_id = p.user_id) AS last_open_at
FROM donor_payments p GROUP BY user_id HAVING year(last_paid_at) = 2019
"""

DONATIONS_BY_PLACE = f"""
WITH {_PAYMENTS_WITH_LOCATION_CTE},
levels AS (
    SELECT 'city' AS level, state, city, user_id, amount FROM placed
    UNION ALL SELECT 'state', state, NULL, user_id, amount FROM placed
    UNION ALL SELECT 'all', NULL, NULL, user_id, amount FROM placed
)
SELECT level, state, city, count(*) AS payments, count(DISTINCT user_id) AS donors,
       sum(amount)::DECIMAL(22,2) AS revenue
FROM levels GROUP BY ALL
"""

TOP_DONORS_BY_STATE = f"""
WITH {_PAYMENTS_WITH_LOCATION_CTE}
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY sum(amount) DESC, user_id))::INT AS place,
       user_id, sum(amount)::DECIMAL(22,2) AS revenue, count(*) AS payments
FROM placed WHERE year(paid_at) = 2020 GROUP BY state, user_id
QUALIFY place <= 10
"""

DONOR_MAP_CELLS = f"""
WITH {PAYMENTS_CTE}
SELECT floor(2 * longitude)::INT AS cell_x, floor(2 * latitude)::INT AS cell_y,
       count(DISTINCT u.id) AS supporters, count(DISTINCT p.user_id) AS donors,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue
FROM core_user u LEFT JOIN payments p ON p.user_id = u.id
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
GROUP BY ALL
"""
