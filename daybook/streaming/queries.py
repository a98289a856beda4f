"""Streaming queries over a data directory. Each replays a source table through a job and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import epoch_micros
from daybook.plans.defaults import REPORT_TIME
from daybook.plans.users.history import format_load_result
from daybook.sources.scratch import scratch_folder
from daybook.sources.tables import read_table
from daybook.streaming.feed import FeedIngest
from daybook.streaming.payments import DailyRevenue
from daybook.streaming.rates import LakeLoad
from daybook.streaming.runner import replay_table
from daybook.streaming.sessions import (
    ClosedSessions,
    DailyHours,
    HourlyActivity,
    UnclosedSessionAlerts,
)
from daybook.streaming.users import DimensionLoad


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed sessions, pairing open and close events as they arrive."""
    job = ClosedSessions(spark, scratch_folder(spark, "closed-sessions"))
    return replay_table(job, read_table(spark, data_dir, job.source), F.col("id"))


def stream_daily_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-day session hours report, updated incrementally as events arrive."""
    job = DailyHours(spark, scratch_folder(spark, "daily-hours"), REPORT_TIME)
    return replay_table(job, read_table(spark, data_dir, job.source), F.col("id"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of open events, close events and distinct users."""
    job = HourlyActivity(spark, scratch_folder(spark, "hourly-activity"))
    return replay_table(job, read_table(spark, data_dir, job.source), F.col("id"))


def stream_unclosed_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open events that were not followed by a close within twelve hours."""
    job = UnclosedSessionAlerts(spark, scratch_folder(spark, "alerts"))
    return replay_table(job, read_table(spark, data_dir, job.source), F.col("id"))


def stream_session_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed events, routed as accepted, late or rejected."""
    job = FeedIngest(spark, scratch_folder(spark, "feed-ingest"))
    return replay_table(
        job, read_table(spark, data_dir, job.source), epoch_micros(F.col("received_at"))
    )


def stream_daily_usd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per currency in USD."""
    job = DailyRevenue(
        spark,
        scratch_folder(spark, "daily-revenue"),
        read_table(spark, data_dir, "rate_lake"),
    )
    return replay_table(
        job, read_table(spark, data_dir, job.source), F.col("payment_id")
    )


def stream_user_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after merging all feed batches."""
    initial_dimension = read_table(spark, data_dir, "dim_user")
    job = DimensionLoad(
        spark, scratch_folder(spark, "dimension-load"), initial_dimension
    )
    return format_load_result(
        replay_table(
            job, read_table(spark, data_dir, job.source), epoch_micros(F.col("load_ts"))
        )
    )


def stream_rates_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recorded API responses into a new rate lake and return its contents."""
    job = LakeLoad(spark, scratch_folder(spark, "lake-load"))
    return replay_table(
        job, read_table(spark, data_dir, job.source), F.col("response_id")
    )
