"""Reference DuckDB SQL for the payment queries, written for clarity rather than scale."""

from daybook.plans.rates.sql import ANSWERED_RATES_CTE
from daybook.plans.sessions.sql import CLOSED_SESSIONS_CTE
from daybook.plans.users.sql import CURRENT_VERSIONS_CTE, LAST_STARTED_FIRST

_LATEST = """(
    SELECT arg_max(l.{column}, l.logical_date) FROM rate_lake l
    WHERE l.base_currency = {base} AND l.currency_code = {code} AND l.logical_date <= p.paid_date
      AND isfinite(l.rate) AND l.rate > 0
)"""

_PAYMENTS = "(SELECT DISTINCT *, paid_at::DATE AS paid_date FROM payments) p"

CONVERTED_PAYMENTS_CTE = f"""
converted AS (
    SELECT *, amount::DOUBLE / rate AS usd_amount FROM (
        SELECT *,
               if(currency_code = 'USD', 1, {_LATEST.format(column="rate", base="'USD'", code="p.currency_code")})
                   AS rate,
               if(currency_code = 'USD', NULL,
                  {_LATEST.format(column="logical_date", base="'USD'", code="p.currency_code")}) AS rate_day
        FROM {_PAYMENTS}
    )
)"""

REVENUE_TOTALS = """
    count(*) AS n_payments, count(*) - count(usd_amount) AS n_unconverted, coalesce(sum(usd_amount), 0) AS usd_revenue
"""

PAYMENTS_TO_USD = f"""
WITH {CONVERTED_PAYMENTS_CTE}
SELECT payment_id, currency_code, amount, rate, rate_day, usd_amount FROM converted
"""

PAYMENTS_TO_LEDGER_CURRENCY = f"""
WITH priced AS (
    SELECT *, if(currency_code = ledger_currency, 1::DOUBLE, NULL) AS same,
           1 / {_LATEST.format(column="rate", base="p.ledger_currency", code="p.currency_code")} AS direct,
           {_LATEST.format(column="rate", base="p.currency_code", code="p.ledger_currency")} AS inverse,
           {_LATEST.format(column="rate", base="'USD'", code="p.ledger_currency")}
               / {_LATEST.format(column="rate", base="'USD'", code="p.currency_code")} AS via_usd
    FROM {_PAYMENTS}
)
SELECT payment_id, ledger_currency,
       CASE WHEN same IS NOT NULL THEN 'same' WHEN direct IS NOT NULL THEN 'direct'
            WHEN inverse IS NOT NULL THEN 'inverse' WHEN via_usd IS NOT NULL THEN 'via_usd' ELSE 'none' END AS route,
       coalesce(same, direct, inverse, via_usd) AS factor, amount::DOUBLE * factor AS ledger_amount
FROM priced
"""

PAYMENTS_IN_SESSIONS = f"""
WITH {CLOSED_SESSIONS_CTE}
SELECT payment_id, p.id_user, open_id, (epoch_us(paid_at) - epoch_us(open_time)) / 1e6 AS seconds_in,
       duration_us / 1e6 AS session_seconds
FROM {_PAYMENTS} LEFT JOIN closed_sessions s
    ON s.id_user = p.id_user AND open_time <= paid_at AND paid_at < close_time
"""

REVENUE_BY_COUNTRY_MONTH = f"""
WITH {CONVERTED_PAYMENTS_CTE},
placed AS (
    SELECT date_trunc('month', paid_at)::DATE AS month_start, coalesce(country, '(unknown)') AS country, usd_amount
    FROM converted LEFT JOIN user_accounts a USING (id_user)
    LEFT JOIN dim_user d ON d.user_bk = a.user_bk AND _valid_from <= paid_at AND paid_at < _valid_to
    QUALIFY row_number() OVER (PARTITION BY payment_id {LAST_STARTED_FIRST}) = 1
)
SELECT month_start, country, {REVENUE_TOTALS} FROM placed GROUP BY ALL
"""

REVENUE_RESTATEMENTS = f"""
WITH {CONVERTED_PAYMENTS_CTE}, {ANSWERED_RATES_CTE},
reloaded AS (
    SELECT * FROM answered
    UNION ALL BY NAME
    SELECT * FROM rate_lake ANTI JOIN answered USING (base_currency, logical_date)
),
compared AS (
    SELECT *, (SELECT arg_max(r.rate, r.logical_date) FROM reloaded r
               WHERE r.base_currency = 'USD' AND r.currency_code = p.currency_code AND r.logical_date <= p.paid_date
                 AND isfinite(r.rate) AND r.rate > 0) AS new_rate
    FROM converted p WHERE currency_code <> 'USD' AND amount IS NOT NULL
)
SELECT paid_date, currency_code, count(*) AS n_payments, rate AS old_rate, new_rate,
       sum(amount)::DOUBLE / rate AS old_usd, sum(amount)::DOUBLE / new_rate AS new_usd
FROM compared WHERE rate IS DISTINCT FROM new_rate GROUP BY paid_date, currency_code, rate, new_rate
"""

USER_VALUE_SUMMARY = f"""
WITH {CONVERTED_PAYMENTS_CTE}, {CLOSED_SESSIONS_CTE}, {CURRENT_VERSIONS_CTE}
SELECT id_user, country,
       (SELECT count(*) FROM closed_sessions s WHERE s.id_user = a.id_user) AS n_sessions,
       (SELECT coalesce(sum(duration_us), 0) / 3.6e9 FROM closed_sessions s WHERE s.id_user = a.id_user) AS total_hours,
       (SELECT count(*) FROM converted c WHERE c.id_user = a.id_user) AS n_payments,
       (SELECT coalesce(sum(usd_amount), 0) FROM converted c WHERE c.id_user = a.id_user) AS usd_paid
FROM user_accounts a LEFT JOIN current_versions USING (user_bk)
"""

_USD_RATE = (
    "if({code} = 'USD', 1, "
    + _LATEST.format(column="rate", base="'USD'", code="{code}")
    + ")"
)

CURRENCY_BALANCE_REVALUATION = f"""
WITH {CONVERTED_PAYMENTS_CTE},
booked AS (SELECT * FROM converted WHERE usd_amount IS NOT NULL),
days AS (
    SELECT currency_code, unnest(generate_series(min(paid_date), DATE '2025-10-31', INTERVAL 1 DAY))::DATE AS paid_date
    FROM booked GROUP BY currency_code
),
rated AS (SELECT *, {_USD_RATE.format(code="p.currency_code")} AS rate FROM days p),
balances AS (
    SELECT r.currency_code, r.paid_date AS balance_date, sum(amount) AS balance, sum(usd_amount) AS booked_usd, r.rate
    FROM rated r JOIN booked b ON b.currency_code = r.currency_code AND b.paid_date <= r.paid_date GROUP BY ALL
)
SELECT *, balance::DOUBLE / rate AS value_usd,
       coalesce((lag(balance) OVER w)::DOUBLE * (1 / rate - 1 / lag(rate) OVER w), 0) AS gain_usd
FROM balances WINDOW w AS (PARTITION BY currency_code ORDER BY balance_date)
"""

_FETCHED_RATE = _USD_RATE.replace("rate_lake", "filled_lake")

RATES_FETCH_TO_LEDGER_RUN = f"""
WITH {ANSWERED_RATES_CTE},
tries AS (
    SELECT *, row_number() OVER (PARTITION BY logical_date ORDER BY fetched_at, response_id) AS try_no
    FROM judged ANTI JOIN rate_lake USING (base_currency, logical_date)
    WHERE base_currency = 'USD' AND logical_date BETWEEN '2025-07-01' AND '2025-10-30'
),
accepted AS (
    SELECT * FROM tries WHERE try_no <= 6 AND http_status < 400 AND document IS NOT NULL
    QUALIFY try_no = min(try_no) OVER (PARTITION BY logical_date)
),
filled_lake AS (
    SELECT base_currency, logical_date, currency_code, rate FROM rate_lake
    UNION ALL
    SELECT base_currency, logical_date, currency_code, rate FROM accepted JOIN entries USING (response_id)
    WHERE reason IS NULL QUALIFY position = max(position) OVER (PARTITION BY response_id, currency_code)
)
SELECT payment_id, currency_code, ledger_currency, from_rate, to_rate,
       if(currency_code = ledger_currency, amount::DOUBLE, amount::DOUBLE * to_rate / from_rate) AS ledger_amount
FROM (
    SELECT *, {_FETCHED_RATE.format(code="p.currency_code")} AS from_rate,
           {_FETCHED_RATE.format(code="p.ledger_currency")} AS to_rate
    FROM {_PAYMENTS}
)
"""
