"""Business rules of the daily session hours report, checked against hand-calculated cases."""

from datetime import date, datetime, timedelta, timezone

import pytest

from daybook.errors import SettingsError
from daybook.functions.clock import resolve_run_time
from daybook.plans.sessions import feed, hours
from daybook.sources.tables import read_tables
from tests.build import parse_ts, make_df, collect_sorted

NOW = parse_ts("2024-01-30 12:00")

# Each case is one user's events as "action day-of-January time", and the hours expected per day.
CASES = {
    "first of the ten dates": (["open 21 00:00", "close 21 01:00"], {21: 1.0}),
    "close later than now": (["open 30 11:00", "close 30 14:00"], {30: 3.0}),
    "open before the ten dates": (["open 20 23:00", "close 21 01:00"], {}),
    "close after the ten dates": (["open 30 11:00", "close 31 01:00"], {30: 1.0}),
    "two opens in a row": (
        ["open 30 08:00", "open 30 09:00", "close 30 10:00"],
        {30: 5.0},
    ),
    "null action in between": (
        ["open 30 08:00", "null 30 09:00", "close 30 10:00"],
        {30: 4.0},
    ),
    "unclosed for more than a day": (["open 29 06:30"], {29: 29.5}),
    "unclosed and later than now": (["open 30 14:00"], {30: -2.0}),
    "stray closes": (
        ["close 30 07:00", "open 30 08:00", "close 30 09:00", "close 30 10:00"],
        {30: 1.0},
    ),
    "across midnight": (["open 29 23:00", "close 30 02:00"], {29: 3.0}),
    "tie with the open first": (["open 30 08:00", "close 30 08:00"], {30: 0.0}),
    "tie with the close first": (["close 30 08:00", "open 30 08:00"], {30: 4.0}),
}


def make_session_log_df(spark, *events_by_user):
    events = [
        (user, *event.split())
        for user, user_events in enumerate(events_by_user)
        for event in user_events
    ]
    rows = [
        (
            event_id,
            user,
            None if action == "null" else action,
            parse_ts(f"2024-01-{day} {time}"),
        )
        for event_id, (user, action, day, time) in enumerate(events)
    ]
    return make_df(spark, "users_sessions", rows[::-1])


@pytest.fixture(scope="module")
def events(spark):
    return make_session_log_df(
        spark, *(user_events for user_events, _ in CASES.values())
    )


@pytest.fixture(scope="module")
def report(events):
    return hours.daily_hours(events, NOW).collect()


@pytest.mark.parametrize(("user", "case"), list(enumerate(CASES)))
def test_daily_hours_match_expected(report, user, case):
    assert {
        row.session_date.day: row.total_hours for row in report if row.id_user == user
    } == CASES[case][1]


def test_daily_hours_for_multiple_users_and_dates(spark):
    # User ID, open time, close time if any, and the hours expected on the open date.
    sessions = [
        (1, "21 20:00", "21 21:30", 1.5),
        (1, "23 22:00", "24 00:15", 2.25),
        (1, "28 20:00", "28 22:15", 2.25),
        (2, "28 01:00", "28 03:00", 2.0),
        (2, "29 22:00", "30 00:30", 2.5),
        (3, "30 09:00", None, 3.0),
        (4, "30 10:00", None, 2.0),
        (5, "29 06:30", None, 29.5),
        (6, "25 21:15", "25 23:45", 2.5),
        (6, "29 02:00", "29 03:30", 1.5),
        (7, "30 11:00", None, 1.0),
    ]
    events_by_user = [[] for _ in range(8)]
    for user, open_time, close_time, _ in sessions:
        events_by_user[user] += (
            [f"open {open_time}", f"close {close_time}"]
            if close_time
            else [f"open {open_time}"]
        )
    expected = [
        (user, parse_ts(f"2024-01-{open_time}").date(), total_hours)
        for user, open_time, _, total_hours in sessions
    ]
    for whole_seconds in (False, True):
        assert (
            hours.daily_hours(
                make_session_log_df(spark, *events_by_user),
                NOW,
                whole_seconds=whole_seconds,
            ).collect()
            == expected
        )


def test_report_is_sorted(report):
    assert report == sorted(report)


def test_whole_seconds_truncates_toward_zero(spark):
    events = make_session_log_df(
        spark, ["open 30 08:00:00.9", "close 30 08:00:02.1"], ["open 30 12:00:01.7"]
    )
    seconds = {
        truncate: [
            row.total_hours * 3600
            for row in hours.daily_hours(events, NOW, whole_seconds=truncate).collect()
        ]
        for truncate in (False, True)
    }
    assert seconds == {False: pytest.approx([1.2, -1.7]), True: pytest.approx([1, -1])}


def test_default_run_time_is_resolved_once(spark):
    report = hours.daily_hours(
        make_df(
            spark,
            "users_sessions",
            [(1, 1, "open", resolve_run_time() - timedelta(hours=2))],
        )
    )
    first_row = report.first()
    assert first_row.total_hours == pytest.approx(2, abs=0.1)
    assert report.select("*").first() == first_row


def test_timezone_aware_run_time_is_converted_to_utc(events, report):
    same_instant = datetime(2024, 1, 31, 1, tzinfo=timezone(timedelta(hours=13)))
    assert hours.daily_hours(events, same_instant).collect() == report


def test_days_sets_lookback_window_and_must_be_positive(events):
    assert {
        row.session_date.day for row in hours.daily_hours(events, NOW, days=2).collect()
    } == {29, 30}
    with pytest.raises(SettingsError):
        hours.daily_hours(events, NOW, days=0)


def test_microsecond_totals_beyond_int64_do_not_overflow(spark):
    open_time = parse_ts("1700-01-01")
    events = make_df(
        spark,
        "users_sessions",
        [(event_id, 1, "open", open_time) for event_id in range(1000)],
    )
    total_hours = hours.daily_hours(events, NOW, days=120_000).first().total_hours
    assert total_hours * 3.6e9 > 2**63
    assert total_hours == pytest.approx(1000 * ((NOW - open_time) / timedelta(hours=1)))


def test_backfill_rerun_overwrites_only_requested_date(spark, events, folder):
    start_date = date(2024, 1, 29)
    end_date = date(2024, 1, 30)
    before = collect_sorted(
        hours.backfill_reports(events, start_date, end_date, folder)
    )
    after = collect_sorted(
        hours.backfill_reports(
            make_session_log_df(spark, ["open 30 11:00"]), end_date, end_date, folder
        )
    )
    assert after == [row for row in before if row[0] == start_date] + [
        (end_date, 0, end_date, 1.0)
    ]


def test_backfill_rerun_with_empty_result_removes_partition(spark, events, folder):
    start_date = date(2024, 1, 29)
    end_date = date(2024, 1, 30)
    before = hours.backfill_reports(events, start_date, end_date, folder)
    start_date_files = {path for path in before.inputFiles() if str(start_date) in path}
    after = hours.backfill_reports(
        make_session_log_df(spark, ["close 30 11:00"]), end_date, end_date, folder
    )
    assert set(after.inputFiles()) == start_date_files != set()


def test_incremental_refresh_matches_full_recomputation(spark, odd_data, folder):
    now = parse_ts("2025-10-30 12:00")
    events, receipts = read_tables(spark, odd_data, "users_sessions", "session_feed")
    late_events = feed.get_valid_events(receipts).filter("id_user in (7, 60)")
    stored_report = hours.StoredHoursReport(spark, folder, now)
    stored_report.build(events)

    assert {
        row.id_user
        for row in stored_report.take_late_events(events, late_events).collect()
    } == {7, 60}
    all_events = events.union(
        late_events.withColumn("receipt_id", late_events.receipt_id + 1_000_000)
    )
    assert collect_sorted(stored_report.read()) == collect_sorted(
        hours.daily_hours(all_events, now)
    )
    assert stored_report.take_late_events(events, late_events).isEmpty()


def test_stored_report_run_time_is_persisted_and_immutable(spark, folder):
    hours.StoredHoursReport(spark, folder, NOW)
    assert hours.StoredHoursReport(spark, folder).now == NOW
    with pytest.raises(SettingsError):
        hours.StoredHoursReport(spark, folder, NOW + timedelta(hours=1))
