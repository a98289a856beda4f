"""DuckDB reference queries for the model outputs that do not depend on training."""

from daybook.plans.sessions.sql import CLOSED_SESSIONS_CTE

CHURN_OUTCOMES = """
SELECT id_user, (DATE '2025-10-21' - max(day) FILTER (day < '2025-10-21'))::INT AS days_idle,
       NOT bool_or(day BETWEEN '2025-10-21' AND '2025-10-30') AS churned
FROM (SELECT id_user, date_action::DATE AS day FROM users_sessions WHERE action = 'open')
GROUP BY id_user HAVING min(day) < '2025-10-21'
"""

RECENT_SESSION_LENGTHS = f"""
WITH {CLOSED_SESSIONS_CTE}
SELECT id AS open_id, e.id_user, duration_us / 6e7 AS actual_minutes
FROM users_sessions e LEFT JOIN closed_sessions s ON s.open_id = e.id
WHERE action = 'open' AND date_action >= '2025-10-21'
"""

USAGE_FEATURES = f"""
WITH {CLOSED_SESSIONS_CTE}
SELECT id_user, ln(1 + count(*)) AS log_sessions, ln(1 + avg(duration_us) / 6e7) AS log_minutes,
       avg((hour(open_time) >= 18)::INT) AS evening_share, avg((isodow(open_time) >= 6)::INT) AS weekend_share
FROM closed_sessions GROUP BY id_user
"""
