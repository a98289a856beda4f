"""DuckDB reference SQL for the rate queries, written for clarity rather than scale."""

_JUDGED_CTE = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM rate_responses
),
entries AS (
    SELECT response_id, entry.key AS currency_code, entry.id AS position, entry.type AS kind,
           try_cast(entry.value AS DOUBLE) AS rate
    FROM documents, json_each(document, '$.rates') entry WHERE json_type(document, '$.rates') = 'OBJECT'
),
judged AS (
    SELECT *,
           CASE WHEN json_type(document, '$.date') IS NULL THEN logical_date
                WHEN regexp_full_match(document ->> '$.date', '\d{4}-\d\d-\d\d')
                     AND (document ->> '$.date') NOT LIKE '0000%' THEN try_cast(document ->> '$.date' AS DATE)
           END AS rate_date,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'bad_json'
                WHEN response_id NOT IN (SELECT response_id FROM entries) THEN 'no_rates'
                WHEN response_id IN (
                    SELECT response_id FROM entries WHERE kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                ) THEN 'bad_rate'
                WHEN rate_date IS NULL AND json_type(document, '$.date') <> 'NULL' THEN 'bad_date'
           END AS reason
    FROM documents
)"""

ANSWERED_RATES_CTE = f"""{_JUDGED_CTE},
best AS (
    SELECT * FROM judged QUALIFY row_number() OVER (
        PARTITION BY base_currency, logical_date ORDER BY reason IS NULL DESC, fetched_at DESC, response_id DESC
    ) = 1
),
answered AS (
    SELECT base_currency, logical_date, currency_code, rate, rate_date FROM best JOIN entries USING (response_id)
    WHERE reason IS NULL QUALIFY position = max(position) OVER (PARTITION BY response_id, currency_code)
)"""

_DUE_CTE = """
due AS (
    SELECT base_currency, unnest(generate_series(start_date, DATE '2025-10-30', INTERVAL 1 DAY))::DATE AS logical_date
    FROM rate_bases
)"""

_QUOTES_CTE = """
quotes AS (
    SELECT base_currency, currency_code, rate_date, rate, lag(rate_date) OVER w AS prev_date,
           rate / lag(rate) OVER w AS ratio, rate IS DISTINCT FROM lag(rate) OVER w AS is_change
    FROM rate_lake WHERE rate_date = logical_date AND isfinite(rate) AND rate > 0
    WINDOW w AS (PARTITION BY base_currency, currency_code ORDER BY rate_date)
)"""

_LATEST_CTE = """
latest AS (
    SELECT base_currency, logical_date, currency_code, rate FROM rate_lake
    QUALIFY logical_date = max(logical_date) OVER (PARTITION BY base_currency)
        AND isfinite(rate) AND rate > 0 AND currency_code <> base_currency
)"""

_BY_PAIR = "PARTITION BY base_currency, currency_code ORDER BY rate_date"

RATES_BACKFILL_LOAD = f"""
WITH {ANSWERED_RATES_CTE}, {_DUE_CTE}
SELECT * FROM answered SEMI JOIN due USING (base_currency, logical_date)
"""

RATES_DAILY_LOAD = f"{RATES_BACKFILL_LOAD} WHERE logical_date = DATE '2025-10-26'"

RATES_CATCHUP_LOAD = (
    f"{RATES_BACKFILL_LOAD} ANTI JOIN rate_lake USING (base_currency, logical_date)"
)

RATES_RERUN_OVERWRITE = f"""
WITH {ANSWERED_RATES_CTE},
rerun AS (SELECT * FROM answered WHERE logical_date BETWEEN '2025-09-01' AND '2025-10-30')
SELECT * FROM rerun
UNION ALL BY NAME
SELECT * FROM rate_lake ANTI JOIN rerun USING (base_currency, logical_date)
"""

RATES_FETCH_OUTCOMES = f"""
WITH {_JUDGED_CTE},
tries AS (
    SELECT *, coalesce(http_status < 400 AND document IS NOT NULL, false) AS ok,
           row_number() OVER (PARTITION BY run_id, base_currency, logical_date ORDER BY attempt, response_id) AS try_no
    FROM documents QUALIFY try_no <= 6
)
SELECT run_id, base_currency, logical_date, try_no::INT AS tries, ok, response_id, http_status,
       if(ok, body, NULL) AS body
FROM tries WINDOW run AS (PARTITION BY run_id, base_currency, logical_date)
QUALIFY try_no = coalesce(min(try_no) FILTER (ok) OVER run, max(try_no) OVER run)
"""

RATES_PENDING_REQUESTS = f"""
WITH {_DUE_CTE}
SELECT *, 'https://rates.invalid/' || logical_date || '?base=' || base_currency AS endpoint,
       'base_currency=' || base_currency || '/date=' || logical_date AS partition_path
FROM due ANTI JOIN rate_lake USING (base_currency, logical_date)
"""

RATES_PAYLOAD_REJECTS = f"""
WITH {_JUDGED_CTE}
SELECT response_id, base_currency, logical_date, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY base_currency, logical_date) AS recovered
FROM judged QUALIFY reason IS NOT NULL
"""

RATES_BACKFILL_PREVIEW = f"""
WITH {ANSWERED_RATES_CTE}, {_DUE_CTE}
SELECT base_currency, logical_date, response_id, if(response_id IS NULL, 'no_response', reason) AS reason,
       count(currency_code)::INT AS n_rows
FROM due LEFT JOIN best USING (base_currency, logical_date) LEFT JOIN answered USING (base_currency, logical_date)
GROUP BY ALL
"""

RATES_SERVICE_HEALTH = f"""
WITH {_JUDGED_CTE}
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_calls, count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (http_status IS NULL) AS n_timeouts, count(*) FILTER (http_status >= 400) AS n_http_errors,
       count(reason) FILTER (http_status < 400) AS n_bad_bodies, avg((reason IS NULL)::INT) AS good_share
FROM judged GROUP BY ALL
"""

RATES_PARTITION_AUDIT = """
SELECT base_currency, logical_date, count(*) AS n_rows, count(*) FILTER (rate IS NULL) AS null_rates,
       count(*) FILTER (rate <= 0 OR NOT isfinite(rate)) AS bad_rates,
       (logical_date - max(rate_date))::INT AS age_days,
       count(*) - lag(count(*)) OVER (PARTITION BY base_currency ORDER BY logical_date) AS row_change
FROM rate_lake GROUP BY base_currency, logical_date
"""

RATES_REVISIONS = f"""
WITH {ANSWERED_RATES_CTE},
stored AS (SELECT *, true AS present FROM rate_lake SEMI JOIN answered USING (base_currency, logical_date)),
fresh AS (SELECT *, true AS present FROM answered SEMI JOIN rate_lake USING (base_currency, logical_date))
SELECT base_currency, logical_date, currency_code,
       CASE WHEN stored.present IS NULL THEN 'added' WHEN fresh.present IS NULL THEN 'removed'
            WHEN stored.rate IS DISTINCT FROM fresh.rate THEN 'changed' END AS revision,
       stored.rate AS old_rate, fresh.rate AS new_rate
FROM stored FULL JOIN fresh USING (base_currency, logical_date, currency_code) WHERE revision IS NOT NULL
"""

RATES_SPIKE_CHECK = f"""
WITH {_QUOTES_CTE},
compared AS (
    SELECT *, list_sort(list(rate) OVER ({_BY_PAIR} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW))
           AS near
    FROM quotes
)
SELECT base_currency, currency_code, rate_date, rate,
       (near[(len(near) + 1) // 2] + near[len(near) // 2 + 1]) / 2 AS median_rate, rate / median_rate AS factor
FROM compared WHERE len(near) >= 3 AND (rate > 2 * median_rate OR rate < median_rate / 2)
"""

RATES_TRIANGLE_CHECK = f"""
WITH {_QUOTES_CTE},
checked AS (
    SELECT q.base_currency, q.rate_date, greatest(q.rate, a.rate * b.rate) / least(q.rate, a.rate * b.rate) AS factor
    FROM quotes q
    JOIN quotes a ON a.rate_date = q.rate_date AND a.base_currency = q.base_currency AND a.currency_code = 'USD'
    JOIN quotes b ON b.rate_date = q.rate_date AND b.base_currency = 'USD' AND b.currency_code = q.currency_code
    WHERE q.base_currency <> 'USD' AND q.currency_code <> 'USD'
)
SELECT base_currency, rate_date, count(*) AS n_checked, count(*) FILTER (factor > 1.01) AS n_off,
       max(factor) AS worst_factor
FROM checked GROUP BY ALL
"""

RATES_CURRENCY_COVERAGE = f"""
WITH {_QUOTES_CTE}
SELECT currency_code, currency_name, count(DISTINCT base_currency) AS n_bases, count(rate) AS n_quotes,
       count(*) FILTER (base_currency = 'USD') AS usd_days,
       min(rate_date) FILTER (base_currency = 'USD') AS first_date,
       max(rate_date) FILTER (base_currency = 'USD') AS last_date,
       (max(rate_date - prev_date) FILTER (base_currency = 'USD'))::INT AS longest_gap_days
FROM currencies LEFT JOIN quotes USING (currency_code) GROUP BY ALL
"""

RATES_LAKE_COMPACTION = """
SELECT base_currency, date_trunc('month', logical_date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT logical_date) AS n_days, count(DISTINCT currency_code) AS n_codes,
       count(*) FILTER (rate IS NULL) AS null_rates, count(*) FILTER (rate_date IS NULL) AS null_dates,
       coalesce(sum(abs(rate)) FILTER (isfinite(rate)), 0) AS rate_sum
FROM rate_lake GROUP BY ALL
"""

RATES_CARRY_FORWARD = f"""
WITH {_DUE_CTE},
published AS (SELECT * EXCLUDE (logical_date) FROM rate_lake WHERE rate_date = logical_date),
served AS (
    SELECT base_currency, logical_date, max(rate_date) AS rate_date
    FROM due JOIN (SELECT DISTINCT base_currency, rate_date FROM published) USING (base_currency)
    WHERE rate_date <= logical_date GROUP BY ALL
)
SELECT base_currency, logical_date, currency_code, rate, rate_date, (logical_date - rate_date)::INT AS age_days
FROM served JOIN published USING (base_currency, rate_date)
"""

RATES_DAILY_MOVES = f"""
WITH {_QUOTES_CTE}
SELECT base_currency, currency_code, rate_date, rate, prev_date, ratio, avg(rate) OVER w AS mean_10,
       stddev_samp(ln(ratio)) OVER w AS volatility_10
FROM quotes WINDOW w AS ({_BY_PAIR} ROWS 9 PRECEDING)
"""

RATES_MONTHLY_SUMMARY = f"""
WITH {_QUOTES_CTE}
SELECT base_currency, currency_code, date_trunc('month', rate_date)::DATE AS month_start, count(*) AS n_quotes,
       arg_min(rate, rate_date) AS open_rate, arg_max(rate, rate_date) AS close_rate, max(rate_date) AS close_date,
       min(rate) AS low_rate, max(rate) AS high_rate, avg(rate) AS mean_rate
FROM quotes GROUP BY ALL
"""

RATES_VALIDITY_INTERVALS = f"""
WITH {_QUOTES_CTE}
SELECT base_currency, currency_code, min(rate_date) AS valid_from,
       lead(min(rate_date)) OVER (PARTITION BY base_currency, currency_code ORDER BY period) AS valid_to,
       rate, count(*) AS n_quotes
FROM (SELECT *, count(*) FILTER (is_change) OVER ({_BY_PAIR}) AS period FROM quotes)
GROUP BY base_currency, currency_code, period, rate
"""

RATES_TREND_FORECAST = f"""
WITH {_QUOTES_CTE}
SELECT base_currency, currency_code, count(*) AS n_quotes, exp(regr_slope(ln(rate), day(rate_date))) AS daily_factor,
       exp(regr_intercept(ln(rate), day(rate_date)) + 31 * regr_slope(ln(rate), day(rate_date))) AS forecast_rate
FROM quotes WHERE rate_date BETWEEN '2025-10-01' AND '2025-10-30' GROUP BY ALL HAVING count(*) >= 5
"""

RATES_CROSS_PAIRS = f"""
WITH {_LATEST_CTE},
members AS (SELECT * FROM latest UNION SELECT base_currency, logical_date, base_currency, 1 FROM latest)
SELECT base_currency, a.currency_code AS from_currency, b.currency_code AS to_currency, logical_date,
       b.rate / a.rate AS cross_rate
FROM members a JOIN members b USING (base_currency, logical_date) WHERE a.currency_code <> b.currency_code
"""

RATES_CONVERSION_ROUTES = f"""
WITH RECURSIVE {_LATEST_CTE},
links AS (
    SELECT base_currency AS origin, currency_code AS destination, rate FROM latest
    UNION ALL
    SELECT currency_code, base_currency, 1 / rate FROM latest l ANTI JOIN latest back
        ON back.base_currency = l.currency_code AND back.currency_code = l.base_currency
),
routes(currency_code, hops, via_currency, units_per_usd) USING KEY (currency_code) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT destination, min(hops) + 1, min(origin), arg_min(units_per_usd * rate, origin)
    FROM routes JOIN links ON origin = currency_code
    WHERE destination NOT IN (SELECT currency_code FROM recurring.routes) GROUP BY destination
)
SELECT currency_code, hops, via_currency, units_per_usd
FROM (SELECT DISTINCT destination AS currency_code FROM links) FULL JOIN routes USING (currency_code)
"""

RATES_RETURN_CORRELATION = f"""
WITH {_QUOTES_CTE},
moves AS (SELECT *, ln(ratio) AS size FROM quotes WHERE ratio BETWEEN 0.5 AND 2)
SELECT base_currency, a.currency_code AS code_a, b.currency_code AS code_b, count(*) AS n_moves,
       if(min(a.size) < max(a.size) AND min(b.size) < max(b.size), corr(a.size, b.size), NULL) AS correlation
FROM moves a JOIN moves b USING (base_currency, rate_date, prev_date)
WHERE a.currency_code < b.currency_code GROUP BY ALL HAVING count(*) >= 20
"""
