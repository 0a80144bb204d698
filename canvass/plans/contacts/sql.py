"""DuckDB SQL equivalents of the contact jobs with their default parameters."""

from canvass.plans.fundraising.sql import PAYMENTS_CTE

_FLAGS_CTE = """
flags AS (
    SELECT id AS user_id, updated_at,
           coalesce(lower(subscription_status) IN ('never', 'bounced'), true) AS bad_status,
           coalesce(created_at < TIMESTAMP '2005-01-01'
                    OR created_at > TIMESTAMP '2021-01-15 12:00:00', true) AS bad_created,
           coalesce(NOT regexp_matches(email, '^[a-zA-Z]'), true) AS bad_email_start,
           coalesce(ends_with(lower(email), '.con'), false) AS bad_email_ending,
           coalesce(regexp_matches(email, '[&=+<>,-]'), false) AS bad_email_character,
           first_name IS NULL OR last_name IS NULL AS missing_name,
           NOT missing_name AND lower(first_name) = lower(last_name) AS same_names,
           NOT missing_name AND (strlen(first_name) >= 10 OR last_name = '')
                            AND (strlen(last_name) >= 10 OR first_name = '') AS bad_name_length,
           bad_status OR bad_created OR bad_email_start OR bad_email_ending OR bad_email_character
               OR missing_name OR same_names OR bad_name_length AS rejected
    FROM core_user
)"""

_STATES_CTE = """
states AS (
    SELECT * FROM user_feed WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY seq DESC) = 1
)"""

_FIRST_ACTIONS_CTE = """
first_actions AS (
    SELECT * FROM core_action WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) = 1
)"""

VALID_USER_COUNT = (
    f"WITH {_FLAGS_CTE} SELECT count(*) AS user_count FROM flags WHERE NOT rejected"
)

VALID_USER_COUNT_PARTIAL = f"""
{VALID_USER_COUNT}
AND updated_at BETWEEN TIMESTAMP '2021-01-01' AND TIMESTAMP '2021-01-15 12:00:00'
"""

CONTACT_RULE_FAILURES = f"""
WITH {_FLAGS_CTE} SELECT * EXCLUDE (updated_at, rejected) FROM flags WHERE rejected
"""

DUPLICATE_CONTACTS = """
SELECT id AS user_id, lower(trim(email, ' ')) AS email_key,
       count(*) OVER (PARTITION BY email_key) AS accounts,
       first_value(id) OVER (PARTITION BY email_key ORDER BY created_at NULLS LAST, id) AS keeper_id
FROM core_user WHERE contains(email, '@')
QUALIFY accounts > 1
"""

SUPPORTER_IDENTITY_CLUSTERS = """
WITH RECURSIVE versions AS (
    SELECT id, email FROM core_user UNION SELECT id, email FROM user_feed
),
held AS (
    SELECT DISTINCT id, lower(trim(email, ' ')) AS address FROM versions WHERE contains(email, '@')
),
personal AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (SELECT a.id, b.id AS other FROM personal a JOIN personal b USING (address)),
reached(user_id, other) AS (
    SELECT id, id FROM versions
    UNION SELECT user_id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT user_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS accounts
FROM reached GROUP BY user_id
"""

USER_HISTORY_TABLE = f"""
WITH {_STATES_CTE},
starts AS (
    SELECT *, [email, city, state, subscription_status] AS tracked FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, (row_number() OVER timeline)::INT AS version_no, email, city, state, subscription_status,
       updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY id ORDER BY updated_at)
"""

SUBSCRIPTION_CHANGES_DAILY = f"""
WITH {_STATES_CTE},
moves AS (
    SELECT id, updated_at,
           coalesce(nullif(lower(trim(subscription_status, ' ')), ''), 'unknown') AS to_status,
           lag(to_status) OVER (PARTITION BY id ORDER BY updated_at) AS from_status
    FROM states
)
SELECT updated_at::DATE AS change_day, from_status, to_status,
       count(*) AS changes, count(DISTINCT id) AS users
FROM moves WHERE from_status <> to_status GROUP BY ALL
"""

SIGNUP_SOURCE_VALUE = f"""
WITH {PAYMENTS_CTE}, {_FIRST_ACTIONS_CTE}
SELECT nullif(lower(trim(a.source, ' ')), '') AS signup_source,
       count(DISTINCT u.id) AS supporters, count(DISTINCT p.user_id) AS donors,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS revenue,
       revenue::DOUBLE / supporters AS revenue_per_supporter
FROM core_user u
LEFT JOIN first_actions a ON a.user_id = u.id
LEFT JOIN payments p ON p.user_id = u.id
GROUP BY 1
"""

REFERRAL_CHAINS = f"""
WITH RECURSIVE {_FIRST_ACTIONS_CTE},
recruited AS (
    SELECT u.id AS user_id, r.id AS recruiter_id
    FROM core_user u
    LEFT JOIN first_actions a ON a.user_id = u.id
    LEFT JOIN core_user r ON r.id = nullif(a.referring_user_id, u.id)
),
trees(user_id, root_id, depth) AS (
    SELECT user_id, user_id, 0 FROM recruited WHERE recruiter_id IS NULL
    UNION ALL
    SELECT r.user_id, root_id, depth + 1 FROM trees t JOIN recruited r ON r.recruiter_id = t.user_id
)
SELECT user_id, recruiter_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_size
FROM recruited LEFT JOIN trees USING (user_id)
"""
