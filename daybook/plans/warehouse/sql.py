"""DuckDB reference queries for the warehouse-wide jobs."""

from daybook.plans.rates.sql import RATES_DAILY_LOAD
from daybook.plans.sessions.sql import DAILY_SESSION_HOURS
from daybook.plans.users.sql import USER_DIMENSION_LOAD
from daybook.plans.warehouse.keys import FOREIGN_KEYS

NIGHTLY_WAREHOUSE_RUN = f"""
SELECT 'daily_session_hours' AS job, count(*) AS n_rows FROM ({DAILY_SESSION_HOURS})
UNION ALL SELECT 'user_dimension_load', count(*) FROM ({USER_DIMENSION_LOAD})
UNION ALL SELECT 'rates_daily_load', count(*) FROM ({RATES_DAILY_LOAD})
"""

PRIMARY_KEY_VIOLATIONS = """
WITH keyed(table_name, load_ts, key_value, whole_row) AS (
    SELECT 'user_feed', load_ts, user_bk, to_json(t) FROM user_feed t
    UNION ALL SELECT 'users_sessions', NULL, id::VARCHAR, to_json(t) FROM users_sessions t
    UNION ALL SELECT 'dim_user', NULL, user_sk, to_json(t) FROM dim_user t
    UNION ALL SELECT 'stg_user', NULL, user_bk, to_json(t) FROM stg_user t
    UNION ALL SELECT 'session_feed', NULL, receipt_id::VARCHAR, to_json(t) FROM session_feed t
    UNION ALL SELECT 'payments', NULL, payment_id::VARCHAR, to_json(t) FROM payments t
)
SELECT table_name, load_ts, key_value, count(*) AS n_rows, count(DISTINCT whole_row) AS n_variants
FROM keyed GROUP BY ALL HAVING count(*) > 1 OR key_value IS NULL
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS missing_from,
           {column}::VARCHAR AS key_value, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}
    """ for child, column, parent in FOREIGN_KEYS)

DEPARTED_USER_ERASURE = """
SELECT user_bk, strftime(max(_valid_to), '%Y-%m-%d %H:%M:%S.%f') AS departed_at, count(*) AS n_versions,
       (SELECT count(*) FROM user_accounts a WHERE a.user_bk = d.user_bk) AS n_accounts,
       (SELECT count(*) FROM user_accounts a JOIN users_sessions USING (id_user) WHERE a.user_bk = d.user_bk)
           AS n_events,
       (SELECT count(DISTINCT payment_id) FROM user_accounts a JOIN payments USING (id_user)
        WHERE a.user_bk = d.user_bk) AS n_payments
FROM dim_user d WHERE user_bk IS NOT NULL
GROUP BY user_bk HAVING count(*) = count(*) FILTER (_valid_to < '2025-10-30')
"""

OBJECT_STORE_PUBLISH = """
SELECT 'rate_lake' AS table_name, 1 AS version, count(*) AS n_rows FROM rate_lake
UNION ALL SELECT 'dim_user', 1, count(*) FROM dim_user
"""
