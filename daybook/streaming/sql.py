"""Reference DuckDB SQL that computes each streaming job's final result from the full tables.

The streaming hours report and dimension load produce the same results as their batch versions and reuse their SQL.
"""

from daybook.plans.payments.sql import CONVERTED_PAYMENTS_CTE, REVENUE_TOTALS
from daybook.plans.rates.sql import ANSWERED_RATES_CTE
from daybook.plans.sessions.sql import CLOSED_SESSIONS_CTE, RECEIPTS_CTE

STREAM_CLOSED_SESSIONS = f"""
WITH {CLOSED_SESSIONS_CTE}
SELECT open_id, close_id, id_user, open_time, close_time FROM closed_sessions
"""

STREAM_HOURLY_ACTIVITY = """
SELECT date_trunc('hour', date_action) AS hour_start, count(*) FILTER (action = 'open') AS n_opens,
       count(*) FILTER (action = 'close') AS n_closes, count(*) - n_opens - n_closes AS n_other,
       count(DISTINCT id_user) AS n_users
FROM (SELECT DISTINCT id_user, action, date_action FROM users_sessions) GROUP BY hour_start
"""

STREAM_UNCLOSED_SESSION_ALERTS = """
WITH opens AS (
    SELECT id AS open_id, id_user, date_action AS open_time, date_action + INTERVAL 12 HOUR AS deadline
    FROM users_sessions WHERE action = 'open'
)
SELECT * FROM opens
WHERE deadline < (SELECT max(date_action) FROM users_sessions) AND NOT EXISTS (
    SELECT 1 FROM users_sessions e
    WHERE e.id_user = opens.id_user AND action = 'close' AND date_action BETWEEN open_time AND deadline
)
"""

STREAM_SESSION_FEED_INGEST = f"""
WITH {RECEIPTS_CTE}
SELECT receipt_id,
       CASE WHEN NOT valid THEN 'rejected' WHEN received_at > event_time + INTERVAL 24 HOUR THEN 'late'
            ELSE 'accepted' END AS route,
       id_user, action, if(valid, event_time, NULL) AS event_time
FROM receipts
"""

STREAM_DAILY_USD_REVENUE = f"""
WITH {CONVERTED_PAYMENTS_CTE}
SELECT paid_date, coalesce(currency_code, '(unknown)') AS currency_code, {REVENUE_TOTALS} FROM converted GROUP BY ALL
"""

STREAM_RATES_LAKE_LOAD = f"""
WITH {ANSWERED_RATES_CTE}
SELECT * FROM answered
"""
