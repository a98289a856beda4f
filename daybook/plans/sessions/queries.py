"""Entry points for session jobs and reports over a data directory. Jobs that write output use scratch storage."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.defaults import LAST_DAY, LOAD_TIME, REPORT_TIME
from daybook.plans.sessions import (
    activity,
    capacity,
    feed,
    hours,
    lengths,
    log,
    pairing,
    sketches,
)
from daybook.sources.scratch import scratch_folder, scratch_namespace, scratch_table
from daybook.sources.tables import read_table

FIRST_BACKFILL_RUN = date(2025, 10, 17)
REHEARSAL_TIME = datetime(2026, 4, 10, 12)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users_sessions")


def daily_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session hours per user and day over the last ten days."""
    return hours.daily_hours(_read_events(spark, data_dir), REPORT_TIME)


def daily_session_hours_whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours report with each session duration truncated to whole seconds."""
    return hours.daily_hours(
        _read_events(spark, data_dir), REPORT_TIME, whole_seconds=True
    )


def daily_closed_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours report for closed sessions only, counting unclosed sessions as skipped."""
    return hours.compute_closed_hours(_read_events(spark, data_dir), REPORT_TIME)


def daily_online_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours online per user and calendar day, with overlapping sessions merged."""
    return hours.compute_online_hours(_read_events(spark, data_dir), REPORT_TIME)


def daily_session_hours_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the hours reports for two weeks of run dates."""
    output_path = scratch_folder(spark, "hours-by-run")
    return hours.backfill_reports(
        _read_events(spark, data_dir), FIRST_BACKFILL_RUN, LAST_DAY, output_path
    )


def daily_session_hours_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving events to a stored hours report and return the restated user-days."""
    events = _read_events(spark, data_dir)
    report = hours.StoredHoursReport(spark, scratch_folder(spark, "hours"), REPORT_TIME)
    report.build(events)
    return report.take_late_events(
        events, feed.get_valid_events(read_table(spark, data_dir, "session_feed"))
    )


def session_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session interval per open event in the full log."""
    return pairing.impute_close_times(
        pairing.pair_events(_read_events(spark, data_dir)), LOAD_TIME
    )


def session_feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log constraints violated by incoming events."""
    return feed.get_rule_violations(read_table(spark, data_dir, "session_feed"))


def session_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the log table with existing events, load the incoming feed, and return the table."""
    table = f"{scratch_namespace(spark)}.users_sessions"
    folder = scratch_folder(spark, "event-log")
    return log.load_feed(
        read_table(spark, data_dir, "session_feed"),
        table,
        folder,
        _read_events(spark, data_dir),
    )


def session_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the log."""
    return scratch_table(spark, "clean-log").publish(
        log.deduplicate_events(_read_events(spark, data_dir))
    )


def session_log_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the log, time-shifted to end one hour before a test run."""
    return scratch_table(spark, "shifted-log").publish(
        log.shift_event_times(_read_events(spark, data_dir), REHEARSAL_TIME)
    )


def session_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies in each user's sequence of open and close events."""
    return log.audit_event_sequences(_read_events(spark, data_dir))


def idle_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits separated by more than 30 minutes of inactivity."""
    return activity.sessionize_visits(_read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, rolling ten-day and first-time active users."""
    return activity.count_rolling_active_users(_read_events(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days."""
    return activity.find_activity_streaks(_read_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for cohorts defined by first active week."""
    return activity.compute_retention_cohorts(_read_events(spark, data_dir))


def top_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by session time for each day."""
    return activity.rank_top_users(_read_events(spark, data_dir))


def unusual_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a user's session time far exceeded their baseline."""
    return activity.detect_usage_anomalies(_read_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions in each hour."""
    return capacity.compute_hourly_peak_concurrency(_read_events(spark, data_dir))


def usage_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session time by weekday and hour of day."""
    return capacity.compute_usage_by_hour_of_week(_read_events(spark, data_dir))


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily percentiles of session length."""
    return lengths.compute_daily_percentiles(_read_events(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated weekly percentiles of session length."""
    return lengths.estimate_weekly_quantiles(_read_events(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, ten-day and thirty-day active users from stored daily sketches."""
    daily_sketches = scratch_table(spark, "user-sketches").publish(
        sketches.build_daily_user_sketches(_read_events(spark, data_dir))
    )
    return sketches.estimate_rolling_users(daily_sketches)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 0.1% of all events, such as shared accounts and bots."""
    return sketches.find_heavy_hitters(_read_events(spark, data_dir))
