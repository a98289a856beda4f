"""DuckDB reference queries for the session results, written for clarity rather than scale."""

_LINKED = """
    SELECT *, lead(id) OVER w AS next_id, lead(action) OVER w AS next_action,
           lead(date_action) OVER w AS next_time, lag(action) OVER w AS previous_action
    FROM {events} WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
"""

CLOSED_SESSIONS_CTE = f"""
closed_sessions AS (
    SELECT id AS open_id, next_id AS close_id, id_user, date_action AS open_time, next_time AS close_time,
           date_action::DATE AS session_date, epoch_us(next_time) - epoch_us(date_action) AS duration_us
    FROM ({_LINKED.format(events="users_sessions")})
    WHERE action = 'open' AND next_action = 'close'
)"""

_RECENT_SESSIONS_CTE = f"""
recent AS (SELECT * FROM users_sessions WHERE date_action::DATE BETWEEN '2025-10-21' AND '2025-10-30'),
sessions AS (
    SELECT id_user, date_action AS open_time, date_action::DATE AS session_date,
           coalesce(next_action = 'close', false) AS closed,
           CASE WHEN closed THEN next_time ELSE TIMESTAMP '2025-10-30 12:00:00' END AS close_time,
           epoch_us(close_time) - epoch_us(open_time) AS duration_us
    FROM ({_LINKED.format(events="recent")}) WHERE action = 'open'
)"""

RECEIPTS_CTE = r"""
receipts AS (
    SELECT *,
           CASE WHEN date_action NOT LIKE '0000%' AND regexp_full_match(
                    date_action, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                THEN try_cast(date_action AS TIMESTAMP) END AS event_time,
           id_user IS NOT NULL AND event_time IS NOT NULL AND coalesce(action IN ('open', 'close'), true) AS valid
    FROM (SELECT DISTINCT * FROM session_feed)
)"""

_USAGE_CTE = f"""{CLOSED_SESSIONS_CTE},
usage AS (SELECT id_user, session_date, sum(duration_us) AS total_us FROM closed_sessions GROUP BY ALL)"""

_ACTIVE_DAYS_CTE = """
active AS (
    SELECT id_user, date_action::DATE AS day, count(*) AS n_opens
    FROM users_sessions WHERE action = 'open' GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(date_action)::DATE, max(date_action)::DATE, INTERVAL 1 DAY))::DATE
           AS activity_date
    FROM users_sessions
)"""

DAILY_SESSION_HOURS = f"""
WITH {_RECENT_SESSIONS_CTE}
SELECT id_user, session_date, sum(duration_us) / 3.6e9 AS total_hours FROM sessions GROUP BY ALL ORDER BY 1, 2
"""

DAILY_SESSION_HOURS_WHOLE_SECONDS = f"""
WITH {_RECENT_SESSIONS_CTE}
SELECT id_user, session_date, sum(date_sub('second', open_time, close_time)) / 3.6e3 AS total_hours
FROM sessions GROUP BY ALL ORDER BY 1, 2
"""

DAILY_CLOSED_SESSION_HOURS = f"""
WITH {_RECENT_SESSIONS_CTE}
SELECT id_user, session_date, count(*) FILTER (closed) AS closed_sessions,
       count(*) FILTER (NOT closed) AS skipped_sessions,
       coalesce(sum(duration_us) FILTER (closed), 0) / 3.6e9 AS total_hours
FROM sessions GROUP BY ALL
"""

DAILY_ONLINE_HOURS = f"""
WITH {_RECENT_SESSIONS_CTE},
spans AS (
    SELECT id_user, open_time, least(close_time, TIMESTAMP '2025-10-30 12:00:00') AS end_time
    FROM sessions WHERE open_time < end_time
),
changes AS (
    SELECT id_user, moment, sum(change) AS change
    FROM (SELECT id_user, unnest([open_time, end_time]) AS moment, unnest([1, -1]) AS change FROM spans)
    GROUP BY ALL
),
online AS (
    SELECT id_user, moment, lead(moment) OVER w AS next_moment
    FROM changes WINDOW w AS (PARTITION BY id_user ORDER BY moment) QUALIFY sum(change) OVER w > 0
)
SELECT id_user, day::DATE AS online_date,
       sum(epoch_us(least(next_moment, day + INTERVAL 1 DAY)) - epoch_us(greatest(moment, day))) / 3.6e9
           AS online_hours
FROM online JOIN generate_series(TIMESTAMP '2025-10-21', TIMESTAMP '2025-10-30', INTERVAL 1 DAY) days(day)
    ON moment < day + INTERVAL 1 DAY AND day < next_moment
GROUP BY ALL
"""

DAILY_SESSION_HOURS_BACKFILL = """
WITH linked AS (
    SELECT run, id_user, action, date_action, lead(action) OVER w AS next_action,
           lead(date_action) OVER w AS next_time
    FROM users_sessions
    JOIN generate_series(TIMESTAMP '2025-10-17 12:00:00', TIMESTAMP '2025-10-30 12:00:00', INTERVAL 1 DAY) runs(run)
        ON date_action::DATE BETWEEN run::DATE - 9 AND run::DATE
    WINDOW w AS (PARTITION BY run, id_user ORDER BY date_action, id)
)
SELECT run::DATE AS run_date, id_user, date_action::DATE AS session_date,
       sum(epoch_us(if(next_action = 'close', next_time, run)) - epoch_us(date_action)) / 3.6e9 AS total_hours
FROM linked WHERE action = 'open' GROUP BY ALL
"""

DAILY_SESSION_HOURS_LATE_REFRESH = f"""
WITH {RECEIPTS_CTE},
both_logs AS (
    SELECT unnest(['old', 'new']) AS report, 0 AS source, id, id_user, action, date_action FROM users_sessions
    UNION ALL
    SELECT 'new', 1, receipt_id, id_user, action, event_time FROM receipts WHERE valid
),
sessions AS (
    SELECT report, id_user, date_action::DATE AS session_date,
           epoch_us(if(lead(action) OVER w = 'close', lead(date_action) OVER w, TIMESTAMP '2025-10-30 12:00:00'))
               - epoch_us(date_action) AS duration_us
    FROM both_logs WHERE date_action::DATE BETWEEN '2025-10-21' AND '2025-10-30'
    WINDOW w AS (PARTITION BY report, id_user ORDER BY date_action, source, id) QUALIFY action = 'open'
)
SELECT id_user, session_date, sum(duration_us) FILTER (report = 'old') / 3.6e9 AS old_hours,
       sum(duration_us) FILTER (report = 'new') / 3.6e9 AS new_hours
FROM sessions GROUP BY ALL
HAVING sum(duration_us) FILTER (report = 'old') IS DISTINCT FROM sum(duration_us) FILTER (report = 'new')
"""

SESSION_INTERVALS = f"""
SELECT id AS open_id, id_user, date_action AS open_time, next_action, next_time,
       coalesce(next_action = 'close', false) AS closed, if(closed, next_time, TIMESTAMP '2025-11-01') AS close_time
FROM ({_LINKED.format(events="users_sessions")}) WHERE action = 'open'
"""

SESSION_FEED_VIOLATIONS = f"""
WITH {RECEIPTS_CTE}
SELECT receipt_id, 'user_null' AS rule FROM receipts WHERE id_user IS NULL
UNION ALL SELECT receipt_id, 'time_null' FROM receipts WHERE date_action IS NULL
UNION ALL SELECT receipt_id, 'time_invalid' FROM receipts WHERE date_action IS NOT NULL AND event_time IS NULL
UNION ALL SELECT receipt_id, 'action_not_allowed' FROM receipts WHERE action NOT IN ('open', 'close')
UNION ALL SELECT receipt_id, 'action_too_long' FROM receipts WHERE length(action) > 10
"""

SESSION_LOG_LOAD = f"""
WITH {RECEIPTS_CTE}
SELECT id, id_user, action, date_action FROM users_sessions
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users_sessions) + row_number() OVER (ORDER BY receipt_id),
       id_user, action, event_time
FROM receipts WHERE valid
"""

SESSION_EVENT_DEDUP = """
SELECT min(id) AS id, id_user, action, date_action, count(*) AS copies FROM users_sessions GROUP BY ALL
"""

SESSION_LOG_TIME_SHIFT = """
WITH moved AS (
    SELECT id, id_user, action,
           make_timestamp(epoch_us(date_action) + epoch_us(TIMESTAMP '2026-04-10 11:00:00')
               - epoch_us(max(date_action) OVER ())) AS date_action
    FROM users_sessions
)
SELECT *, date_action::DATE AS event_date FROM moved
"""

SESSION_SEQUENCE_FAULTS = f"""
WITH events AS (
    SELECT *, date_action < max(date_action) OVER (PARTITION BY id_user ORDER BY id) AS is_late
    FROM ({_LINKED.format(events="users_sessions")})
)
SELECT id_user, count(*) AS n_events,
       count(*) FILTER (action = 'open' AND next_action = 'close') AS closed,
       count(*) FILTER (action = 'open' AND next_action = 'open') AS reopened,
       count(*) FILTER (action = 'open' AND next_id IS NOT NULL AND coalesce(next_action, '') NOT IN ('open', 'close'))
           AS interrupted,
       count(*) FILTER (action = 'open' AND next_id IS NULL) AS still_open,
       count(*) FILTER (action = 'close' AND previous_action IS DISTINCT FROM 'open') AS stray_closes,
       count(*) FILTER (is_late) AS late_rows
FROM events GROUP BY ALL
"""

IDLE_GAP_VISITS = """
WITH marked AS (
    SELECT *, coalesce(date_action > lag(date_action) OVER w + INTERVAL 30 MINUTE, true) AS starts_visit
    FROM users_sessions WINDOW w AS (PARTITION BY id_user ORDER BY date_action, id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY id_user ORDER BY date_action, id) AS visit_no
    FROM marked
)
SELECT id_user, visit_no, min(date_action) AS started_at, max(date_action) AS ended_at,
       count(*) AS n_events, count(*) FILTER (action = 'open') AS n_opens
FROM numbered GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {_ACTIVE_DAYS_CTE},
first_days AS (SELECT min(day) AS day FROM active GROUP BY id_user)
SELECT activity_date,
       (SELECT count(*) FROM active WHERE day = activity_date) AS users_1d,
       (SELECT count(DISTINCT id_user) FROM active WHERE day BETWEEN activity_date - 9 AND activity_date) AS users_10d,
       (SELECT count(*) FROM first_days WHERE day = activity_date) AS new_users
FROM calendar
"""

# Exact counts that the daily sketches approximate.
ACTIVE_USERS_BY_RANGE = f"""
WITH {_ACTIVE_DAYS_CTE}
SELECT activity_date, coalesce(sum(n_opens) FILTER (day = activity_date), 0)::BIGINT AS n_opens,
       count(DISTINCT id_user) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT id_user) FILTER (day >= activity_date - 9) AS users_10d,
       count(DISTINCT id_user) AS users_30d
FROM calendar LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date GROUP BY activity_date
"""

USER_ACTIVITY_STREAKS = f"""
WITH {_ACTIVE_DAYS_CTE},
runs AS (
    SELECT id_user, min(day) AS first_date, max(day) AS last_date, count(*)::INT AS n_days,
           sum(n_opens)::BIGINT AS n_opens
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY id_user ORDER BY day))::INT AS run FROM active)
    GROUP BY id_user, run
)
SELECT *, (first_date - lag(last_date) OVER (PARTITION BY id_user ORDER BY first_date) - 1)::INT AS days_away
FROM runs
"""

WEEKLY_RETENTION_COHORTS = """
WITH user_weeks AS (
    SELECT DISTINCT id_user, date_trunc('week', date_action)::DATE AS week FROM users_sessions WHERE action = 'open'
),
members AS (SELECT *, min(week) OVER (PARTITION BY id_user) AS cohort_week FROM user_weeks),
grid AS (
    SELECT cohort_week, count(DISTINCT id_user) AS cohort_users,
           unnest(generate_series(0, ((SELECT max(week) FROM user_weeks) - cohort_week) // 7))::INT AS week_no
    FROM members GROUP BY cohort_week
)
SELECT grid.cohort_week, week_no, cohort_users, count(id_user) AS active_users,
       count(id_user) / cohort_users AS retention
FROM grid LEFT JOIN members ON members.cohort_week = grid.cohort_week AND week = grid.cohort_week + 7 * week_no
GROUP BY 1, 2, 3
"""

TOP_USERS_BY_DAY = f"""
WITH {_USAGE_CTE}
SELECT session_date, (row_number() OVER (PARTITION BY session_date ORDER BY total_us DESC, id_user))::INT AS place,
       id_user, total_us / 3.6e9 AS total_hours,
       total_us / nullif(sum(total_us) OVER (PARTITION BY session_date), 0) AS day_share
FROM usage QUALIFY place <= 10
"""

UNUSUAL_USAGE_DAYS = f"""
WITH {_USAGE_CTE}
SELECT today.id_user, today.session_date, today.total_us / 3.6e9 AS total_hours,
       sum(past.total_us) / 3.6e9 / count(*) AS baseline_hours, count(*)::INT AS baseline_days
FROM usage today JOIN usage past
    ON past.id_user = today.id_user AND past.session_date BETWEEN today.session_date - 10 AND today.session_date - 1
GROUP BY today.id_user, today.session_date, today.total_us
HAVING count(*) >= 3 AND today.total_us * count(*) > 3 * sum(past.total_us)
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH {CLOSED_SESSIONS_CTE},
changes AS (
    SELECT unnest([open_time, close_time]) AS moment, unnest([1, -1]) AS change FROM closed_sessions
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', min(open_time)), max(close_time), INTERVAL 1 HOUR)), 0
    FROM closed_sessions
),
levels AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS running FROM changes GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, running AS peak_sessions, moment AS peak_at
FROM levels WHERE running > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY running DESC, moment) = 1
"""

USAGE_BY_WEEKDAY_HOUR = f"""
WITH {CLOSED_SESSIONS_CTE},
hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', open_time), close_time, INTERVAL 1 HOUR)) AS slot
    FROM closed_sessions
),
pieces AS (
    SELECT id_user, isodow(slot) AS weekday, hour(slot) AS hour_of_day, slot <= open_time AS is_first,
           epoch_us(least(close_time, slot + INTERVAL 1 HOUR)) - epoch_us(greatest(open_time, slot)) AS used_us
    FROM hours
),
week AS (SELECT n // 24 + 1 AS weekday, n % 24 AS hour_of_day FROM range(168) numbers(n))
SELECT weekday::INT AS weekday, hour_of_day::INT AS hour_of_day, coalesce(sum(used_us), 0) / 3.6e9 AS total_hours,
       count(*) FILTER (is_first) AS n_started, count(DISTINCT id_user) FILTER (used_us > 0) AS n_users
FROM week LEFT JOIN pieces USING (weekday, hour_of_day) GROUP BY ALL
"""

SESSION_LENGTH_PERCENTILES = f"""
WITH {CLOSED_SESSIONS_CTE},
days AS (
    SELECT session_date, count(*) AS n, list(duration_us / 1e6 ORDER BY duration_us) AS seconds,
           sum(duration_us) / 1e6 AS total_seconds
    FROM closed_sessions GROUP BY ALL
)
SELECT session_date, n AS n_sessions, seconds[(50 * n + 99) // 100] AS p50_seconds,
       seconds[(90 * n + 99) // 100] AS p90_seconds, seconds[(99 * n + 99) // 100] AS p99_seconds,
       total_seconds / n AS mean_seconds, seconds[n] AS max_seconds
FROM days
"""

HEAVY_USERS = """
SELECT id_user, count(*) AS est_events, (SELECT count(*) FROM users_sessions) AS total_events
FROM users_sessions GROUP BY id_user HAVING count(*) * 1000 >= (SELECT count(*) FROM users_sessions)
"""
