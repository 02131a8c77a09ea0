"""Expected-result SQL (DuckDB dialect) for the access-audit jobs.

A body is valid when it is JSON whose top level is an object with at least one member;
a member counts only when its value is a JSON string.
"""

PARSED_CTE = """
dedup AS (
    SELECT attempt_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM requests GROUP BY attempt_id
),
parsed AS (
    SELECT attempt_id, received_at, valid,
        CASE WHEN valid AND json_type(jbody, '$.username') = 'VARCHAR'
             THEN json_extract_string(jbody, '$.username') END AS user_name,
        CASE WHEN valid AND json_type(jbody, '$.password') = 'VARCHAR'
             THEN json_extract_string(jbody, '$.password') END AS credential
    FROM (
        SELECT *, COALESCE(json_type(jbody) = 'OBJECT' AND len(json_keys(jbody)) > 0, false)
                  AS valid
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM dedup)
    )
),
attempts AS (
    SELECT attempt_id, received_at, user_name, credential,
        CASE WHEN NOT valid THEN 'INVALID_BODY'
             WHEN user_name IS NULL OR user_name = '' OR credential IS NULL OR credential = ''
             THEN 'MISSING_INPUT' END AS status
    FROM parsed
)"""

AUDIT_CTE = f"""{PARSED_CTE},
audit AS (
    SELECT a.attempt_id, a.received_at, a.user_name,
        CASE
        WHEN a.status IS NOT NULL THEN a.status
        WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_name = a.user_name
                     AND u.credential = a.credential AND u.group_code IN (1001, 1005, 1010))
            THEN 'OK'
        WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_name = a.user_name) THEN 'UNKNOWN_USER'
        WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_name = a.user_name
                         AND u.credential = a.credential) THEN 'BAD_CREDENTIAL'
        WHEN COALESCE((SELECT min(u.group_code) FROM users u WHERE u.user_name = a.user_name)
                      NOT IN (1001, 1005, 1010), true) THEN 'GROUP_DENIED'
        ELSE 'UNDETERMINED'
        END AS outcome,
        CASE WHEN a.status IS NULL THEN
            (SELECT min(u.group_code) FROM users u WHERE u.user_name = a.user_name
             AND u.credential = a.credential AND u.group_code IN (1001, 1005, 1010))
        END AS group_code
    FROM attempts a
)"""

_REFUSED = "('UNKNOWN_USER', 'BAD_CREDENTIAL', 'GROUP_DENIED', 'UNDETERMINED')"

PARSE_LOGIN_REQUESTS_SQL = f"""
WITH {PARSED_CTE} SELECT attempt_id, received_at, user_name, status FROM attempts
"""

ACCESS_AUDIT_SQL = f"WITH {AUDIT_CTE} SELECT * FROM audit"

AUTHORIZED_ATTEMPTS_SQL = f"""
WITH {AUDIT_CTE} SELECT attempt_id, user_name, group_code FROM audit WHERE outcome = 'OK'
"""

GROUP_MEMBERSHIP_CHECK_SQL = f"""
WITH {PARSED_CTE}
SELECT a.attempt_id,
       (a.status IS NULL AND EXISTS (SELECT 1 FROM users u WHERE u.user_name = a.user_name
            AND u.credential = a.credential AND u.group_code = 1011)) AS in_group
FROM attempts a
"""

LOOKUP_ACCOUNT_DEFAULT_SQL = """
SELECT user_name, group_code FROM users
WHERE user_name = 'frontdesk.shared' AND group_code IN (1001, 1005, 1010)
"""

FIRST_ACCOUNT_PER_NAME_SQL = """
SELECT user_name, min(group_code) AS group_code, count(*) AS accounts
FROM users GROUP BY user_name
"""

DUPLICATE_ACCOUNTS_SQL = """
SELECT user_name, count(*) AS accounts,
       list_sort(COALESCE(list(DISTINCT group_code) FILTER (WHERE group_code IS NOT NULL),
                          []::INTEGER[])) AS group_codes,
       COALESCE(bool_or(group_code IN (1001, 1005, 1010)), false) AS any_allowed
FROM users GROUP BY user_name HAVING count(*) >= 2
"""

AUDIT_OUTCOME_COUNTS_SQL = f"""
WITH {AUDIT_CTE} SELECT outcome, count(*) AS attempts FROM audit GROUP BY outcome
"""

REFUSED_ATTEMPTS_BY_HOUR_SQL = f"""
WITH {AUDIT_CTE}
SELECT user_name, date_trunc('hour', received_at) AS window_start, count(*) AS refusals
FROM audit WHERE outcome IN {_REFUSED} AND user_name IS NOT NULL
GROUP BY user_name, date_trunc('hour', received_at) HAVING count(*) >= 5
"""

TOP_REFUSED_USERS_SQL = f"""
WITH {AUDIT_CTE},
counts AS (
    SELECT user_name, count(*) AS refusals FROM audit
    WHERE outcome IN {_REFUSED} AND user_name IS NOT NULL GROUP BY user_name
)
SELECT CAST(row_number() OVER (ORDER BY refusals DESC, user_name) AS INTEGER) AS position,
       user_name, refusals
FROM counts ORDER BY refusals DESC, user_name LIMIT 20
"""

OUTCOME_COUNTS_BY_HOUR_SQL = f"""
WITH {AUDIT_CTE}
SELECT date_trunc('hour', received_at) AS window_start, outcome,
       count(DISTINCT attempt_id) AS attempts
FROM audit GROUP BY date_trunc('hour', received_at), outcome
"""

ACCEPTED_AFTER_REFUSALS_DEFAULT_SQL = f"""
WITH {AUDIT_CTE},
counted AS (
    SELECT *, count(*) FILTER (WHERE outcome = 'OK') OVER (
               PARTITION BY user_name ORDER BY received_at, attempt_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM audit WHERE user_name IS NOT NULL AND (outcome = 'OK' OR outcome IN {_REFUSED})
)
SELECT max(attempt_id) FILTER (WHERE outcome = 'OK') AS attempt_id, user_name,
       max(received_at) FILTER (WHERE outcome = 'OK') AS received_at,
       count(*) FILTER (WHERE outcome <> 'OK') AS refusals,
       min(received_at) FILTER (WHERE outcome <> 'OK') AS first_refused_at
FROM counted GROUP BY user_name, run
HAVING count(*) FILTER (WHERE outcome = 'OK') = 1 AND count(*) FILTER (WHERE outcome <> 'OK') >= 3
"""

ACCOUNT_REVIEW_DEFAULT_SQL = f"""
WITH {AUDIT_CTE}
SELECT n.user_name, n.accounts, n.allowed,
       count(a.attempt_id) FILTER (WHERE a.outcome = 'OK') AS accepted,
       count(a.attempt_id) FILTER (WHERE a.outcome IN {_REFUSED}) AS refused,
       max(a.received_at) FILTER (WHERE a.outcome = 'OK') AS last_accepted_at,
       n.allowed AND COALESCE(max(a.received_at) FILTER (WHERE a.outcome = 'OK')
                              < (SELECT max(received_at) FROM requests) - INTERVAL 2160 HOUR,
                              true) AS dormant,
       n.shares_credential
FROM (
    SELECT u.user_name, count(*) AS accounts,
           COALESCE(bool_or(u.group_code IN (1001, 1005, 1010)), false) AS allowed,
           bool_or(u.credential IS NOT NULL AND u.credential <> '' AND EXISTS (
               SELECT 1 FROM users o WHERE o.credential = u.credential AND o.user_name <> u.user_name
           )) AS shares_credential
    FROM users u GROUP BY u.user_name
) n LEFT JOIN audit a ON a.user_name = n.user_name
GROUP BY n.user_name, n.accounts, n.allowed, n.shares_credential
"""
