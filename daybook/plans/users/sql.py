"""DuckDB reference queries for the user dimension jobs. Randomly generated surrogate keys are excluded."""

from daybook.plans.sessions.sql import CLOSED_SESSIONS_CTE

OPEN_END = "TIMESTAMP '9999-12-31 23:59:59'"

_TEXT_FORMAT = "'%Y-%m-%d %H:%M:%S.%f'"
_AS_TEXT = f"strftime(_valid_from, {_TEXT_FORMAT}) AS _valid_from, strftime(_valid_to, {_TEXT_FORMAT}) AS _valid_to"
_VERSION_ORDER = "PARTITION BY user_bk ORDER BY _valid_from, user_sk"

LAST_STARTED_FIRST = "ORDER BY _valid_from DESC NULLS LAST, user_sk DESC"

CURRENT_VERSIONS_CTE = f"""
current_versions AS (
    SELECT * FROM dim_user WHERE _valid_to = {OPEN_END}
    QUALIFY row_number() OVER (PARTITION BY user_bk {LAST_STARTED_FIRST}) = 1
)"""

_PLACED_SESSIONS_CTE = f"""{CLOSED_SESSIONS_CTE},
placed AS (
    SELECT s.*, a.user_bk, d.user_sk, coalesce(d.country, '(unknown)') AS country, coalesce(d.city, '(unknown)') AS city
    FROM closed_sessions s LEFT JOIN user_accounts a USING (id_user)
    LEFT JOIN dim_user d ON d.user_bk = a.user_bk AND _valid_from <= open_time AND open_time < _valid_to
    QUALIFY row_number() OVER (PARTITION BY open_id {LAST_STARTED_FIRST}) = 1
)"""

_MERGE = f"""
WITH updated AS (
    SELECT d.user_bk,
           if(s.user_bk IS NOT NULL AND NOT (d.country {{differs}} s.country OR d.city {{differs}} s.city)
              AND d.name {{differs}} s.name, s.name, d.name) AS name,
           d.country, d.city, d._valid_from,
           if(s.user_bk IS NOT NULL AND (d.country {{differs}} s.country OR d.city {{differs}} s.city),
              TIMESTAMP '2025-11-01', d._valid_to) AS _valid_to,
           d.user_sk AS old_sk
    FROM dim_user d LEFT JOIN stg_user s ON s.user_bk = if(d._valid_to = {OPEN_END}, d.user_bk, NULL)
),
merged AS (
    SELECT * FROM updated
    UNION ALL
    SELECT user_bk, name, country, city, TIMESTAMP '{{inserted_at}}', {OPEN_END}, NULL
    FROM stg_user ANTI JOIN (SELECT user_bk FROM updated WHERE _valid_to = {OPEN_END}) USING (user_bk)
)
SELECT * REPLACE ({_AS_TEXT}) FROM merged
"""

USER_DIMENSION_LOAD = _MERGE.format(differs="<>", inserted_at="2025-11-01 00:00:00")
USER_DIMENSION_LOAD_NULL_SAFE = _MERGE.format(
    differs="IS DISTINCT FROM", inserted_at="2025-11-01 00:00:00"
)
USER_DIMENSION_LOAD_RESUMED = _MERGE.format(
    differs="<>", inserted_at="2025-11-01 06:00:00"
)

USER_DIMENSION_BATCH_REPLAY = f"""
WITH RECURSIVE staged AS (
    SELECT *, dense_rank() OVER (ORDER BY load_ts) AS step FROM user_feed WHERE user_bk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_bk, load_ts ORDER BY change_id DESC) = 1
),
states AS (
    SELECT * FROM (
        SELECT 0::BIGINT AS step, true AS is_version, user_bk, name, country, city, _valid_from, _valid_to,
               user_sk AS old_sk
        FROM dim_user
        UNION ALL BY NAME
        SELECT 0::BIGINT AS step, false AS is_version
    )
    UNION ALL (
        WITH updated AS (
            SELECT d.step + 1 AS step, is_version, d.user_bk,
                   if(d.country = s.country AND d.city = s.city AND d.name <> s.name, s.name, d.name) AS name,
                   d.country, d.city, d._valid_from,
                   if(d.country <> s.country OR d.city <> s.city, s.load_ts, d._valid_to) AS _valid_to, old_sk
            FROM states d LEFT JOIN staged s
                ON s.step = d.step + 1 AND s.user_bk = if(d._valid_to = {OPEN_END}, d.user_bk, NULL)
            WHERE d.step < (SELECT max(step) FROM staged)
        )
        SELECT * FROM updated
        UNION ALL
        SELECT step, true, user_bk, name, country, city, load_ts, {OPEN_END}, NULL
        FROM staged ANTI JOIN (SELECT user_bk FROM updated WHERE _valid_to = {OPEN_END}) USING (user_bk)
        WHERE step = (SELECT max(step) FROM updated)
    )
)
SELECT * EXCLUDE (step, is_version) REPLACE ({_AS_TEXT})
FROM states WHERE is_version AND step = (SELECT max(step) FROM states)
"""

USER_DIMENSION_INITIAL_LOAD = """
SELECT user_bk, name, country, city, '1000-01-01 00:00:00.000000' AS _valid_from,
       '9999-12-31 23:59:59.000000' AS _valid_to
FROM stg_user
"""

USER_DIMENSION_INFERRED_MEMBERS = """
SELECT user_bk, '1000-01-01 00:00:00.000000' AS _valid_from, '9999-12-31 23:59:59.000000' AS _valid_to,
       count(DISTINCT id_user) AS n_accounts, count(*) AS n_events, min(date_action) AS first_seen
FROM users_sessions JOIN user_accounts USING (id_user) ANTI JOIN dim_user USING (user_bk)
WHERE user_bk IS NOT NULL GROUP BY user_bk
"""

STAGING_LATEST_PER_KEY = """
WITH counts AS (
    SELECT user_bk, count(DISTINCT change_id) AS n_records, count(DISTINCT [name, country, city]) AS n_variants
    FROM user_feed GROUP BY ALL
)
SELECT user_bk, name, country, city, change_id, n_records, n_variants FROM user_feed JOIN counts USING (user_bk)
QUALIFY row_number() OVER (PARTITION BY user_bk ORDER BY coalesce(changed_at, load_ts) DESC, change_id DESC) = 1
"""

USER_CHANGE_PREVIEW = f"""
WITH effects AS (
    SELECT s.user_bk, count(d.user_sk) AS n_versions, count(*) FILTER (is_current) AS n_current,
           count(*) FILTER (is_current AND (d.country <> s.country OR d.city <> s.city)) AS n_expired,
           count(*) FILTER (is_current AND d.country = s.country AND d.city = s.city AND d.name <> s.name) AS n_renamed,
           count(*) FILTER (is_current AND (d.name IS DISTINCT FROM s.name OR d.country IS DISTINCT FROM s.country
                                            OR d.city IS DISTINCT FROM s.city)) AS n_unequal
    FROM stg_user s LEFT JOIN (SELECT *, _valid_to = {OPEN_END} AS is_current FROM dim_user) d USING (user_bk)
    GROUP BY ALL
)
SELECT user_bk,
       CASE WHEN n_versions = 0 THEN 'new' WHEN n_current = 0 THEN 'returning' WHEN n_expired > 0 THEN 'moved'
            WHEN n_renamed > 0 THEN 'renamed' WHEN n_unequal > 0 THEN 'blocked_by_null' ELSE 'unchanged' END AS outcome,
       n_current, n_expired, n_renamed, n_expired = n_current AS inserts
FROM effects
"""

USER_DIMENSION_RENAME_HISTORY = f"""
SELECT user_sk, d.user_bk, coalesce(s.name, d.name) AS name, d.country, d.city, {_AS_TEXT},
       s.name IS NOT NULL AND s.name IS DISTINCT FROM d.name AS renamed
FROM dim_user d LEFT JOIN stg_user s USING (user_bk)
"""

USER_DIMENSION_ROLLBACK = f"""
WITH kept AS (
    SELECT *, coalesce(_valid_to > TIMESTAMP '2025-10-15' AND _valid_to <> {OPEN_END}, false) AS reopened
    FROM dim_user WHERE _valid_from IS NULL OR _valid_from <= TIMESTAMP '2025-10-15'
)
SELECT * REPLACE ({_AS_TEXT}) FROM (SELECT * REPLACE (if(reopened, {OPEN_END}, _valid_to) AS _valid_to) FROM kept)
"""

USER_DIMENSION_REPAIR_TIMELINE = f"""
WITH kept AS (
    SELECT * FROM dim_user WHERE user_bk IS NOT NULL AND _valid_from IS NOT NULL
    QUALIFY user_sk = max(user_sk) OVER (PARTITION BY user_bk, _valid_from)
),
ended AS (
    SELECT * EXCLUDE (_valid_to), kept._valid_to AS old_end,
           coalesce(lead(_valid_from) OVER ({_VERSION_ORDER}),
                    if(kept._valid_to > _valid_from, kept._valid_to, {OPEN_END})) AS _valid_to
    FROM kept
)
SELECT user_sk, user_bk, name, country, city, {_AS_TEXT}, ended._valid_to IS DISTINCT FROM old_end AS repaired
FROM ended
"""

_CHAINS_CTE = f"""
marked AS (
    SELECT *, coalesce(country IS NOT DISTINCT FROM lag(country) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w
                       AND epoch_us(_valid_from) - epoch_us(lag(_valid_to) OVER w) BETWEEN 0 AND 1e6, false) AS joins
    FROM dim_user WHERE user_bk IS NOT NULL AND _valid_from < _valid_to WINDOW w AS ({_VERSION_ORDER})
),
chains AS (SELECT *, count(*) FILTER (NOT joins) OVER ({_VERSION_ORDER}) AS chain, _valid_from AS start FROM marked)
"""

USER_DIMENSION_COMPACT_HISTORY = f"""
WITH {_CHAINS_CTE},
compacted AS (
    SELECT first(user_sk ORDER BY start) AS user_sk, user_bk, last(name ORDER BY start) AS name, country, city,
           min(start) AS _valid_from, last(_valid_to ORDER BY start) AS _valid_to, count(*) AS n_merged
    FROM chains GROUP BY user_bk, chain, country, city
    UNION ALL BY NAME
    SELECT *, 1 AS n_merged FROM dim_user ANTI JOIN marked USING (user_sk)
)
SELECT * REPLACE ({_AS_TEXT}) FROM compacted
"""

USER_DIMENSION_BACKDATED_CHANGES = f"""
WITH points AS (
    SELECT * FROM (
        SELECT user_bk, _valid_from AS moment, user_sk, name, country, city FROM dim_user
        UNION ALL BY NAME
        SELECT user_bk, coalesce(changed_at, load_ts) AS moment, change_id, name, country, city FROM user_feed
    )
    WHERE user_bk IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_bk, moment ORDER BY change_id DESC NULLS LAST, user_sk DESC) = 1
),
marked AS (
    SELECT *, country IS DISTINCT FROM lag(country) OVER w OR city IS DISTINCT FROM lag(city) OVER w AS moved
    FROM points WINDOW w AS (PARTITION BY user_bk ORDER BY moment)
),
versions AS (
    SELECT user_bk, last(name ORDER BY moment) AS name, country, city, min(moment) AS _valid_from,
           lead(min(moment), 1, {OPEN_END}) OVER (PARTITION BY user_bk ORDER BY version) AS _valid_to
    FROM (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY user_bk ORDER BY moment) AS version FROM marked)
    GROUP BY user_bk, version, country, city
)
SELECT * REPLACE ({_AS_TEXT}) FROM versions
"""

USER_DIMENSION_AS_OF = f"""
WITH {CURRENT_VERSIONS_CTE},
past AS (
    SELECT * FROM dim_user
    WHERE user_bk IS NOT NULL AND _valid_from <= TIMESTAMP '2025-10-01' AND TIMESTAMP '2025-10-01' < _valid_to
    QUALIFY row_number() OVER (PARTITION BY user_bk {LAST_STARTED_FIRST}) = 1
)
SELECT user_bk, p.user_sk, p.name, p.country, p.city,
       c.user_sk AS current_sk, c.country AS current_country, c.city AS current_city
FROM past p LEFT JOIN current_versions c USING (user_bk)
"""

USER_DIMENSION_CHANGE_LOG = f"""
WITH attributes AS (
    SELECT user_sk, user_bk, _valid_from, unnest(['name', 'country', 'city']) AS attribute,
           unnest([name, country, city]) AS new_value
    FROM dim_user WHERE user_bk IS NOT NULL AND _valid_from IS NOT NULL
)
SELECT user_sk, attribute, user_bk, strftime(_valid_from, {_TEXT_FORMAT}) AS changed_at,
       lag(new_value) OVER w AS old_value, new_value
FROM attributes WINDOW w AS (PARTITION BY user_bk, attribute ORDER BY _valid_from, user_sk)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""

USER_DIMENSION_INTEGRITY_AUDIT = f"""
WITH sound AS (
    SELECT *, max(_valid_to) OVER ({_VERSION_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM dim_user WHERE user_bk IS NOT NULL AND _valid_from < _valid_to
)
SELECT user_sk, 'null_key' AS fault, user_bk FROM dim_user WHERE user_bk IS NULL
UNION ALL SELECT user_sk, 'null_bound', user_bk FROM dim_user WHERE _valid_from IS NULL OR _valid_to IS NULL
UNION ALL SELECT user_sk, 'empty_period', user_bk FROM dim_user WHERE _valid_from >= _valid_to
UNION ALL SELECT user_sk, 'overlap', user_bk FROM sound WHERE _valid_from < covered
UNION ALL SELECT user_sk, 'gap', user_bk FROM sound WHERE _valid_from > covered + INTERVAL 1 SECOND
UNION ALL SELECT user_sk, 'several_current', user_bk FROM dim_user
          WHERE user_bk IS NOT NULL AND _valid_to = {OPEN_END} QUALIFY count(*) OVER (PARTITION BY user_bk) > 1
"""

COUNTRY_MIGRATION_FLOWS = f"""
WITH moves AS (
    SELECT user_bk, strftime(_valid_from, '%Y-%m') AS move_month,
           lag(country) OVER ({_VERSION_ORDER}) AS from_country, country AS to_country
    FROM dim_user WHERE user_bk IS NOT NULL AND _valid_from IS NOT NULL AND country IS NOT NULL
    QUALIFY from_country <> to_country
),
flows AS (
    SELECT move_month, from_country, to_country, count(*) AS n_moves, count(DISTINCT user_bk) AS n_users
    FROM moves GROUP BY ALL
)
SELECT f.*, f.n_moves - coalesce(back.n_moves, 0) AS net_moves
FROM flows f LEFT JOIN flows back
    ON back.move_month = f.move_month AND back.from_country = f.to_country AND back.to_country = f.from_country
"""

DAILY_USERS_BY_COUNTRY = f"""
WITH residents AS (
    SELECT day::DATE AS snapshot_date, coalesce(country, '(unknown)') AS country
    FROM dim_user JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-10-30', INTERVAL 1 DAY) days(day)
        ON _valid_from <= day AND day < _valid_to
    WHERE user_bk IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_bk, day {LAST_STARTED_FIRST}) = 1
)
SELECT snapshot_date, country, count(*) AS n_users FROM residents GROUP BY ALL
"""

# DuckDB lowercases one character at a time, so two Unicode special casing rules are applied explicitly:
# a dotted capital I keeps its dot, and a word-final sigma maps to its final form.
_FOLDED = r"lower(replace(regexp_replace(trim(part, ' '), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"

USER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE signed AS (
    SELECT DISTINCT user_bk, [{_FOLDED} FOR part IN [name, country, city] IF trim(part, ' ') <> ''] AS signature
    FROM dim_user WHERE user_bk IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_bk AS a, b.user_bk AS b FROM signed a JOIN signed b USING (signature)
    WHERE len(signature) = 3
),
reach AS (
    SELECT user_bk, user_bk AS other FROM signed
    UNION
    SELECT user_bk, b FROM reach JOIN links ON a = other
)
SELECT user_bk, min(other) AS cluster_bk, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

SESSION_FACT_LOAD = f"""
WITH {_PLACED_SESSIONS_CTE}
SELECT open_id, id_user, session_date, duration_us, user_bk, user_sk FROM placed
"""

SESSION_FACT_REKEY = f"""
WITH {_PLACED_SESSIONS_CTE}, {_CHAINS_CTE},
heads AS (SELECT user_sk, first(user_sk) OVER (PARTITION BY user_bk, chain ORDER BY start) AS kept_sk FROM chains)
SELECT open_id, id_user, session_date, duration_us, user_bk, kept_sk AS user_sk,
       kept_sk IS DISTINCT FROM placed.user_sk AS rekeyed
FROM placed LEFT JOIN heads USING (user_sk)
"""

_PLACE_TOTALS = """
    count(*) AS n_sessions, count(DISTINCT id_user) AS n_users, coalesce(sum(duration_us), 0) / 3.6e9 AS total_hours
"""

SESSION_HOURS_BY_PLACE = f"""
WITH {_PLACED_SESSIONS_CTE}
SELECT 'city' AS grain, country, city, {_PLACE_TOTALS} FROM placed GROUP BY country, city
UNION ALL SELECT 'country', country, '(all)', {_PLACE_TOTALS} FROM placed GROUP BY country
UNION ALL SELECT 'all', '(all)', '(all)', {_PLACE_TOTALS} FROM placed
"""
