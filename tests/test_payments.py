"""Tests for currency conversion and payment reports with hand-computed results. Non-USD currencies are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from daybook.errors import SettingsError
from daybook.operators.scd import MIN_VALID_FROM, MAX_VALID_TO
from daybook.plans.payments import conversion, ledger, reports
from daybook.sources.rate_service import RetryPolicy, replay_or_time_out
from daybook.sources.stored import SnapshotTable
from tests.build import parse_ts, make_df, collect_sorted


def make_october_date(day):
    return date(2025, 10, day)


def make_rate_lake_df(spark, *rates):
    return make_df(
        spark,
        "rate_lake",
        [
            (base, make_october_date(day), currency, rate, None)
            for base, currency, day, rate in rates
        ],
    )


def make_payments_df(spark, *payments):
    """Build payments for user 7 from (October timestamp, amount, currency, ledger currency), duplicating each row."""
    rows = [
        (
            payment_id,
            7,
            parse_ts(f"2025-10-{time}"),
            amount and Decimal(amount),
            *currencies,
        )
        for payment_id, (time, amount, *currencies) in enumerate(payments)
    ]
    return make_df(spark, "payments", rows * 2)


def make_responses_df(spark, *responses):
    rows = [
        (n, "USD", make_october_date(day), n, 1, parse_ts("2025-10-09"), *response)
        for n, (day, *response) in enumerate(responses)
    ]
    return make_df(spark, "rate_responses", rows)


@pytest.fixture(scope="module")
def lake(spark):
    invalid_rates = [
        ("USD", "A", day, rate)
        for day, rate in {3: 0.0, 4: float("nan"), 5: None}.items()
    ]
    return make_rate_lake_df(
        spark,
        ("USD", "A", 2, 2.0),
        *invalid_rates,
        ("USD", "A", 6, 4.0),
        ("USD", "USD", 1, 9.0),
    )


def test_uses_latest_valid_rate_as_of_payment_date(spark, lake):
    payments = make_payments_df(
        spark,
        ("01 23:59", 8, "A", None),
        ("02 00:00", 8, "A", None),
        ("05 23:59", -8, "A", None),
        ("31 12:00", None, "A", None),
        ("06 12:00", 8, "a", None),
        ("06 12:00", 8, "USD", None),
    )
    assert collect_sorted(
        conversion.to_usd(payments, lake),
        "payment_id",
        "rate",
        "rate_day",
        "usd_amount",
    ) == [
        (0, None, None, None),
        (1, 2, make_october_date(2), 4),
        (2, 2, make_october_date(2), -4),
        (3, 4, make_october_date(6), None),
        (4, None, None, None),
        (5, 1, None, 8),
    ]


def test_route_priority_takes_precedence_over_rate_recency(spark):
    usd_rates = [
        ("USD", "L", 2, 10.0),
        *(("USD", currency, 5, 2.0) for currency in "ABC"),
    ]
    lake = make_rate_lake_df(
        spark, ("L", "A", 1, 4.0), ("A", "L", 5, 9.0), ("B", "L", 1, 3.0), *usd_rates
    )
    payments = make_payments_df(
        spark,
        *(("05 12:00", 8, currency, "L") for currency in "LABCD"),
        ("05 12:00", 8, None, None),
    )
    assert collect_sorted(
        conversion.to_ledger_currency(payments, lake),
        "payment_id",
        "route",
        "ledger_amount",
    ) == [
        (0, "same", 8),
        (1, "direct", 2),
        (2, "inverse", 24),
        (3, "via_usd", 40),
        (4, "none", None),
        (5, "none", None),
    ]


def test_session_attribution_is_start_inclusive_and_end_exclusive(spark):
    session_log = [("open", "10:00"), ("close", "11:00"), ("open", "12:00")]
    rows = [
        (event_id, 7, action, parse_ts(f"2025-10-01 {time}"))
        for event_id, (action, time) in enumerate(session_log)
    ]
    events = make_df(spark, "users_sessions", rows)
    payments = make_payments_df(
        spark,
        *((f"01 {time}", 1, "A", "A") for time in ("10:00", "10:30", "11:00", "12:30")),
    )
    assert collect_sorted(
        reports.attribute_to_sessions(payments, events).drop("id_user")
    ) == [
        (0, 0, 0, 3600),
        (1, 0, 1800, 3600),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_revenue_uses_point_in_time_country_and_profile_uses_current_country(
    spark, lake
):
    moved_at = parse_ts("2025-10-06")
    versions = [
        ("1", "k", None, "X", None, MIN_VALID_FROM, parse_ts("2025-10-05")),
        ("2", "k", None, "Y", None, moved_at, MAX_VALID_TO),
    ]
    versions = make_df(spark, "dim_user", versions)
    accounts = make_df(spark, "user_accounts", [(7, "k", None), (8, None, None)])
    payments = make_payments_df(
        spark, *((f"0{day} 00:00", 8, "A", None) for day in (1, 2, 5, 6))
    )
    assert collect_sorted(
        reports.revenue_by_country(payments, lake, accounts, versions).drop(
            "month_start"
        )
    ) == [
        ("(unknown)", 1, 0, 4),
        ("X", 2, 1, 4),
        ("Y", 1, 0, 2),
    ]
    events = make_df(
        spark,
        "users_sessions",
        [(1, 7, "open", moved_at), (2, 7, "close", parse_ts("2025-10-06 01:30"))],
    )
    profiles = reports.summarize_account_value(
        accounts, versions, events, payments, lake
    )
    assert collect_sorted(profiles) == [(7, "Y", 1, 1.5, 4, 10), (8, None, 0, 0, 0, 0)]


def test_rate_revision_restates_revenue_for_affected_dates(spark, lake):
    payments = make_payments_df(
        spark, *((f"0{day} 12:00", 8, "A", None) for day in (4, 4, 6))
    )
    restatements = reports.find_revenue_restatements(
        payments, lake, make_responses_df(spark, (2, 200, '{"rates":{"A":8}}'))
    )
    assert collect_sorted(restatements) == [(make_october_date(4), "A", 2, 2, 8, 8, 2)]


def test_fx_gains_sum_to_revalued_balance_minus_book_value(spark, lake):
    amounts = [
        (1, 99, "A"),
        (3, None, "A"),
        (4, 8, "A"),
        (6, -4, "A"),
        (8, 99, "A"),
        (7, 5, "USD"),
    ]
    payments = make_payments_df(
        spark,
        *(
            (f"0{day} 12:00", amount, currency, None)
            for day, amount, currency in amounts
        ),
    )
    assert collect_sorted(
        ledger.revalued_balances(payments, lake, make_october_date(7))
    ) == [
        ("A", make_october_date(4), 8, 4, 2, 4, 0),
        ("A", make_october_date(5), 8, 4, 2, 4, 0),
        ("A", make_october_date(6), 4, 3, 4, 1, -2),
        ("A", make_october_date(7), 4, 3, 4, 1, 0),
        ("USD", make_october_date(7), 5, 5, 1, 5, 0),
    ]


def test_failed_date_stays_pending_without_blocking_ledger_run(spark, folder):
    policy = RetryPolicy(delay_seconds=0)
    settings = ledger.LedgerSettings(
        "USD",
        f"{folder}/lake",
        f"{folder}/ledger",
        make_october_date(3),
        make_october_date(1),
        policy,
    )
    payments = make_payments_df(
        spark,
        ("03 12:00", 8, "A", "USD"),
        ("03 12:00", 8, "B", "B"),
        ("03 12:00", 8, "B", "A"),
    )

    def run_and_collect(*responses):
        outcomes = ledger.run_ledger(
            payments, settings, replay_or_time_out, make_responses_df(spark, *responses)
        )
        converted = SnapshotTable(spark, settings.output).read()
        return collect_sorted(outcomes, "logical_date", "reason"), collect_sorted(
            converted, "payment_id", "ledger_amount"
        )

    rate_2_body = '{"rates":{"A":2}}'
    rate_4_body = '{"rates":{"A":4}}'
    assert run_and_collect(
        (1, 503, rate_4_body),
        (1, 200, rate_2_body),
        (2, 200, "{}"),
        (2, 200, rate_4_body),
        *[(3, 500, "")] * 6,
        (3, 200, rate_4_body),
    ) == (
        [
            (make_october_date(1), None),
            (make_october_date(2), "no_rates"),
            (make_october_date(3), "http_error"),
        ],
        [(0, 4), (1, 8), (2, None)],
    )
    assert run_and_collect((2, 200, rate_4_body)) == (
        [(make_october_date(2), None), (make_october_date(3), "timeout")],
        [(0, 2), (1, 8), (2, None)],
    )


def test_missing_setting_fails_fast():
    with pytest.raises(SettingsError, match="base"):
        ledger.LedgerSettings("", "lake", "ledger")
