"""Edge-case tests for the session, rate, history and key reports, using synthetic rows and hand-computed results."""

from datetime import date
from math import log, sqrt

import pytest

from daybook.operators.scd import MAX_VALID_TO
from daybook.plans.rates import checks, correlation, cross_rates, series
from daybook.plans.sessions import activity, capacity, lengths
from daybook.plans.users import history
from daybook.plans.warehouse import keys
from daybook.sources.tables import SCHEMAS
from tests.build import parse_ts, make_df, collect_sorted


def day(day_num):
    return date(2025, 10, day_num)


def time(text):
    return parse_ts(f"2025-10-{text}")


def make_session_log_df(spark, *events):
    """Build a session log from "<user_id> <action> <day of October> [time]" strings."""
    parsed_events = (event.split(" ", 2) for event in events)
    rows = [
        (event_id, int(user_id), action, time(ts))
        for event_id, (user_id, action, ts) in enumerate(parsed_events)
    ]
    return make_df(spark, "users_sessions", rows)


def make_sessions_df(spark, *intervals):
    """Build a session log with a separate user for each (start, end) interval."""
    event_pairs = (
        [f"{user_id} open {start}", f"{user_id} close {end}"]
        for user_id, (start, end) in enumerate(intervals)
    )
    return make_session_log_df(
        spark, *(event for pair in event_pairs for event in pair)
    )


def make_rate_rows(currency, *rates, base="USD"):
    return [
        (base, day(day_num), currency, rate, day(day_num))
        for day_num, rate in enumerate(rates, 1)
    ]


def make_dim_user_df(spark, *versions):
    rows = [
        (str(n), key, None, country, None, start, end)
        for n, (key, country, start, end) in enumerate(versions)
    ]
    return make_df(spark, "dim_user", rows)


def test_adjacent_and_zero_length_sessions_do_not_overlap(spark):
    intervals = [
        ("01 08:10", "01 08:30"),
        ("01 08:30", "01 11:00"),
        ("01 08:20", "01 08:20"),
        ("01 10:15", "01 10:20"),
    ]
    assert collect_sorted(
        capacity.compute_hourly_peak_concurrency(make_sessions_df(spark, *intervals))
    ) == [
        (time("01 08:00"), 1, time("01 08:10")),
        (time("01 09:00"), 1, time("01 09:00")),
        (time("01 10:00"), 2, time("01 10:15")),
    ]


def test_percentiles_use_nearest_rank_method(spark):
    events = make_sessions_df(
        spark, *(("01 23:59:59", f"02 00:00:{end:02d}") for end in range(11))
    )
    assert collect_sorted(lengths.compute_daily_percentiles(events)) == [
        (day(1), 11, 6, 10, 11, 6, 11)
    ]


def test_inactivity_gap_of_exactly_thirty_minutes_does_not_split_visit(spark):
    events = make_session_log_df(
        spark, "1 open 01 08:00", "1 close 01 08:30", "1 close 01 09:00:01"
    )
    assert collect_sorted(activity.sessionize_visits(events)) == [
        (1, 1, time("01 08:00"), time("01 08:30"), 2, 1),
        (1, 2, time("01 09:00:01"), time("01 09:00:01"), 1, 0),
    ]


def test_only_open_events_count_as_user_activity(spark):
    events = make_session_log_df(
        spark,
        "1 open 01",
        "1 open 01",
        "1 open 02",
        "1 close 03",
        "1 open 05",
        "2 open 02",
        "3 close 12",
    )
    counts_by_day = {
        row[0].day: row[1:]
        for row in collect_sorted(activity.count_rolling_active_users(events))
    }
    assert [counts_by_day[day_num] for day_num in (1, 2, 3, 11, 12)] == [
        (1, 1, 1),
        (2, 2, 1),
        (0, 2, 0),
        (0, 2, 0),
        (0, 1, 0),
    ]
    assert collect_sorted(activity.find_activity_streaks(events)) == [
        (1, day(1), day(2), 2, 3, None),
        (1, day(5), day(5), 1, 1, 2),
        (2, day(2), day(2), 1, 1, None),
    ]


def test_forward_fill_uses_entire_latest_publication(spark):
    published_rows = [
        ("USD", day(n), currency, rate, day(n))
        for n, currency, rate in [(2, "A", 1), (2, "B", 2), (4, "A", None)]
    ]
    lake = make_df(
        spark, "rate_lake", [*published_rows, ("USD", day(3), "A", 9, day(2))]
    )
    filled_rates = series.forward_fill_rates(
        make_df(spark, "rate_bases", [("USD", day(1))]), lake, day(5)
    )
    assert collect_sorted(
        filled_rates, "logical_date", "currency_code", "rate", "age_days"
    ) == [
        (day(2), "A", 1, 0),
        (day(2), "B", 2, 0),
        (day(3), "A", 1, 1),
        (day(3), "B", 2, 1),
        (day(4), "A", None, 0),
        (day(5), "A", None, 1),
    ]


def test_time_series_reports_skip_invalid_rates(spark):
    lake = make_df(spark, "rate_lake", make_rate_rows("A", 2, 0, 2, 8, 2))
    assert collect_sorted(
        series.build_validity_intervals(lake),
        "valid_from",
        "valid_to",
        "rate",
        "n_quotes",
    ) == [
        (day(1), day(4), 2, 2),
        (day(4), day(5), 8, 1),
        (day(5), None, 2, 1),
    ]
    assert collect_sorted(series.summarize_by_month(lake)) == [
        ("USD", "A", day(1), 4, 2, 2, day(5), 2, 8, 3.5)
    ]
    assert collect_sorted(
        series.compute_rolling_stats(lake, length=2),
        "prev_date",
        "ratio",
        "mean_2",
        "volatility_2",
    ) == [
        (None, None, 2, None),
        (day(1), 1, 2, None),
        (day(3), 4, 5, pytest.approx(log(4) / sqrt(2))),
        (day(4), 0.25, 5, pytest.approx(log(16) / sqrt(2))),
    ]


def test_spike_must_exceed_twice_the_median_of_at_least_three_neighbors(spark):
    rows = (
        make_rate_rows("A", 1, 1, 2, 1)
        + make_rate_rows("B", 1, 50, 1)
        + make_rate_rows("C", 3, 3, 10, 5, 5)
    )
    assert collect_sorted(checks.detect_spikes(make_df(spark, "rate_lake", rows))) == [
        ("USD", "C", day(3), 10, 4, 2.5)
    ]


def test_triangular_consistency_requires_both_legs_on_same_date(spark):
    rows = (
        make_rate_rows("USD", 2, 2, base="B")
        + make_rate_rows("A", 6, 3, 6, base="B")
        + make_rate_rows("A", 3, 3, 3)
    )
    result = checks.check_triangular_consistency(make_df(spark, "rate_lake", rows))
    assert collect_sorted(result) == [("B", day(1), 1, 0, 1), ("B", day(2), 1, 1, 2)]


def test_cross_rates_use_only_latest_date_and_fix_base_rate_at_one(spark):
    lake = make_df(
        spark,
        "rate_lake",
        make_rate_rows("A", 9, 4)
        + make_rate_rows("B", 5, 0)
        + make_rate_rows("USD", 7, 7),
    )
    assert collect_sorted(cross_rates.cross_table(lake)) == [
        ("USD", "A", "USD", day(2), 0.25),
        ("USD", "USD", "A", day(2), 4),
    ]


def test_inverse_rates_have_negatively_correlated_returns(spark):
    rates = (
        make_rate_rows("A", 1, 1.01, 1, 1.02)
        + make_rate_rows("B", 1, 1 / 1.01, 1, 1 / 1.02)
        + make_rate_rows("C", 1, 1)
    )
    lake = make_df(spark, "rate_lake", rates)
    assert collect_sorted(correlation.move_correlations(lake, min_moves=3)) == [
        ("USD", "A", "B", 3, pytest.approx(-1))
    ]


def test_scd_integrity_check_tolerates_one_second_gap(spark):
    versions = make_dim_user_df(
        spark,
        ("k", "X", time("01"), time("01 23:59:59")),
        ("k", "X", time("02"), time("03")),
        ("k", "X", time("03 00:00:02"), MAX_VALID_TO),
        ("k", "X", time("04"), MAX_VALID_TO),
        (None, "X", time("04"), time("04")),
        ("k", "X", time("09"), None),
    )
    assert collect_sorted(
        history.find_integrity_violations(versions), "user_sk", "fault"
    ) == [
        ("2", "gap"),
        ("2", "several_current"),
        ("3", "overlap"),
        ("3", "several_current"),
        ("4", "empty_period"),
        ("4", "null_key"),
        ("5", "null_bound"),
    ]


def test_later_version_overrides_earlier_only_within_its_validity_interval(spark):
    versions = make_dim_user_df(
        spark,
        ("k", "X", time("01 00:00:01"), MAX_VALID_TO),
        ("k", None, time("03"), time("04")),
    )
    counts = history.count_users_by_country(versions, day(1), day(4))
    assert collect_sorted(counts) == [
        (day(2), "X", 1),
        (day(3), "(unknown)", 1),
        (day(4), "X", 1),
    ]
    assert collect_sorted(
        history.compare_as_of_with_current(versions, time("03")),
        "user_sk",
        "current_sk",
    ) == [("1", "0")]
    assert collect_sorted(
        history.build_change_log(versions), "attribute", "old_value", "new_value"
    ) == [("country", "X", None)]


def test_migration_flows_skip_null_countries_and_net_out_reverse_flows(spark):
    countries = enumerate(["X", None, "Y", "X", "Y"], 1)
    versions = make_dim_user_df(
        spark,
        *(("k", country, time(f"0{day_num}"), None) for day_num, country in countries),
    )
    flows = history.compute_migration_flows(versions)
    assert collect_sorted(flows) == [
        ("2025-10", "X", "Y", 2, 1, 1),
        ("2025-10", "Y", "X", 1, 1, -1),
    ]


def test_key_audits_distinguish_duplicates_from_conflicts_and_allow_null_foreign_keys(
    spark,
):
    rows_by_table = {
        "stg_user": [("copy", "a", None, None)] * 2
        + [("clash", name, None, None) for name in ("a", None)],
        "user_feed": [
            (1, time("01"), None, "k", *"aXp"),
            (2, time("02"), None, "k", *"aXp"),
        ],
        "dim_user": [(None, "k", None, None, None, None, None)],
        "user_accounts": [
            (1, "k", None),
            (2, None, None),
            (3, "K", None),
            (4, "K", None),
        ],
    }
    tables = {
        name: make_df(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS
    }
    assert collect_sorted(
        keys.key_violations(
            {name: tables[name] for name in ("stg_user", "user_feed", "dim_user")}
        )
    ) == [
        ("dim_user", None, None, 1, 1),
        ("stg_user", None, "clash", 2, 2),
        ("stg_user", None, "copy", 2, 1),
    ]
    assert collect_sorted(keys.find_foreign_key_violations(tables)) == [
        ("user_accounts", "user_bk", "dim_user", "K", 2)
    ]


def test_retention_cohorts_start_on_monday_and_include_zero_retention_weeks(spark):
    open_events = [
        "1 open 05 23:59",
        "1 open 06 00:00",
        "1 open 07 09:00",
        "2 open 01 09:00",
        "3 open 20 00:00",
    ]
    cohorts = activity.compute_retention_cohorts(
        make_session_log_df(spark, *open_events, "2 close 14 09:00", "4 close 28 09:00")
    )
    first_cohort_week = date(2025, 9, 29)
    assert collect_sorted(cohorts) == [
        (first_cohort_week, 0, 2, 2, 1.0),
        (first_cohort_week, 1, 2, 1, 0.5),
        (first_cohort_week, 2, 2, 0, 0.0),
        (first_cohort_week, 3, 2, 0, 0.0),
        (day(20), 0, 1, 1, 1.0),
    ]


def test_top_users_break_ties_by_id_and_compute_daily_share_over_all_users(spark):
    intervals = [
        ("01 08:00", "01 09:00"),
        ("01 23:00", "02 01:00"),
        ("01 10:00", "01 11:00"),
        ("02 12:00", "02 12:00"),
    ]
    assert collect_sorted(
        activity.rank_top_users(make_sessions_df(spark, *intervals), places=2)
    ) == [
        (day(1), 1, 1, 2.0, 0.5),
        (day(1), 2, 0, 1.0, 0.25),
        (day(2), 1, 3, 0.0, None),
    ]


def test_usage_anomaly_must_exceed_triple_the_mean_with_three_active_days_in_prior_ten(
    spark,
):
    daily_hours_by_user = {
        1: {1: 2, 5: 0, 10: 1, 11: 4},
        2: {1: 1, 5: 1, 10: 1, 11: 3},
        3: {1: 1, 5: 1, 10: 1, 12: 9},
    }
    events = [
        f"{user_id} {action} {day_num:02} {hour:02}:00"
        for user_id, daily_hours in daily_hours_by_user.items()
        for day_num, hours in daily_hours.items()
        for action, hour in (("open", 0), ("close", hours))
    ]
    assert collect_sorted(
        activity.detect_usage_anomalies(make_session_log_df(spark, *events))
    ) == [(1, day(11), 4.0, 1.0, 3)]


def test_hour_of_week_usage_handles_week_boundary_and_sessions_longer_than_a_week(
    spark,
):
    intervals = [
        ("05 23:30", "06 01:00"),
        ("06 01:00", "06 01:00"),
        ("07 10:45", "14 11:30"),
    ]
    usage_by_hour = {
        row[:2]: row[2:]
        for row in collect_sorted(
            capacity.compute_usage_by_hour_of_week(make_sessions_df(spark, *intervals))
        )
    }
    baseline_usage = {
        (weekday, hour): (1.0, 0, 1) for weekday in range(1, 8) for hour in range(24)
    }
    assert usage_by_hour == baseline_usage | {
        (7, 23): (1.5, 1, 2),
        (1, 0): (2.0, 0, 2),
        (1, 1): (1.0, 1, 1),
        (2, 10): (1.25, 1, 1),
        (2, 11): (1.5, 0, 1),
    }


def test_trend_forecast_uses_calendar_days_and_requires_five_quotes_in_range(spark):
    doubling_rates = make_rate_rows("UP", 1.0, 2.0, None, 8.0, 16.0, 32.0, 1.0)
    lake = make_df(
        spark,
        "rate_lake",
        doubling_rates
        + make_rate_rows("FLAT", *[3.0] * 5)
        + make_rate_rows("FEW", 1.0, 1.0, 0.0, 1.0, 1.0),
    )
    assert collect_sorted(series.forecast_trend(lake, day(1), day(6))) == [
        ("USD", "FLAT", 5, pytest.approx(1.0), pytest.approx(3.0)),
        ("USD", "UP", 5, pytest.approx(2.0), pytest.approx(64.0)),
    ]


def test_partition_audit_separates_null_from_invalid_rates_and_compares_with_previous_partition(
    spark,
):
    rates = {
        "A": 1.0,
        "B": None,
        "C": 0.0,
        "D": -1.0,
        "E": float("inf"),
        "F": float("nan"),
    }
    rows = [("USD", day(1), currency, rate, day(1)) for currency, rate in rates.items()]
    rows += [
        ("USD", day(9), "A", 1.0, day(6)),
        ("USD", day(9), "B", 1.0, day(7)),
        ("EUR", day(9), "A", 1.0, None),
    ]
    assert collect_sorted(
        checks.audit_partitions(make_df(spark, "rate_lake", rows))
    ) == [
        ("EUR", day(9), 1, 0, 0, None, None),
        ("USD", day(1), 6, 1, 4, 0, None),
        ("USD", day(9), 2, 0, 0, 2, -4),
    ]


def test_rate_revisions_compare_stored_partitions_with_latest_valid_response(spark):
    stored_rates = {
        "SAME": 1.0,
        "NULL": None,
        "FILLED": None,
        "GONE": None,
        "MOVED": 2.0,
    }
    lake_rows = [
        ("USD", day(day_num), currency, rate, day(1))
        for day_num in (1, 2)
        for currency, rate in stored_rates.items()
    ]
    responses = [
        (1, 200, '{"rates": {"EARLY": 1}}'),
        (
            1,
            200,
            '{"rates": {"SAME": 7, "SAME": 1, "NULL": null, "FILLED": 5, "MOVED": 3, "NEW": null}}',
        ),
        (1, 200, '{"rates": {"CUT": 1}'),
        (2, 500, '{"rates": {"FAILED": 1}}'),
        (3, 200, '{"rates": {"UNSTORED": 1}}'),
    ]
    response_rows = [
        (n, "USD", day(day_num), 1, 1, time("04"), *response)
        for n, (day_num, *response) in enumerate(responses)
    ]
    assert collect_sorted(
        checks.find_rate_revisions(
            make_df(spark, "rate_lake", lake_rows),
            make_df(spark, "rate_responses", response_rows),
        )
    ) == [
        ("USD", day(1), "FILLED", "changed", None, 5.0),
        ("USD", day(1), "GONE", "removed", None, None),
        ("USD", day(1), "MOVED", "changed", 2.0, 3.0),
        ("USD", day(1), "NEW", "added", None, None),
    ]


def test_coverage_lists_unquoted_currencies_and_measures_gaps_against_usd_only(spark):
    rows = (
        make_rate_rows("A", 1.0, 1.0, None, 0.0, 1.0)
        + make_rate_rows("A", 1.0, base="EUR")
        + make_rate_rows("B", 1.0)
        + make_rate_rows("c", 1.0)
    )
    lake = make_df(spark, "rate_lake", [*rows, ("USD", day(6), "A", 1.0, day(5))])
    currencies = make_df(
        spark, "currencies", [("A", "first"), ("B", "second"), ("C", None)]
    )
    assert collect_sorted(checks.compute_currency_coverage(currencies, lake)) == [
        ("A", "first", 2, 4, 3, day(1), day(5), 3),
        ("B", "second", 1, 1, 1, day(1), day(1), None),
        ("C", None, 0, 0, 0, None, None, None),
    ]
