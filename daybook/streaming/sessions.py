"""Streaming jobs over the event log."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.functions import clock
from daybook.functions.values import floor_div
from daybook.operators.joins import lookup_join
from daybook.plans.sessions.hours import (
    REPORT_DAYS,
    StoredHoursReport,
    filter_recent_events,
)
from daybook.plans.sessions.log import LOG_COLUMNS
from daybook.plans.sessions.pairing import CLOSE, is_close, is_open, filter_opens
from daybook.sources.change_log import SIGN_COLUMN
from daybook.sources.scratch import materialize
from daybook.sources.stored import (
    DatePartitionedTable,
    SnapshotTable,
    collect_distinct_dates,
)
from daybook.sources.tables import SCHEMAS, create_empty_df
from daybook.streaming.links import open_link_log, compute_link_changes
from daybook.streaming.runner import StreamJob
from daybook.streaming.state import append_new_rows, is_batch_committed, restate

_EVENT_SCHEMA = SCHEMAS["users_sessions"]


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("date_action"))


class ClosedSessions(StreamJob):
    """Pairs open and close events as they arrive, and corrects a pair when a late event falls between them."""

    source = "users_sessions"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.links = open_link_log(spark, f"{folder}/links")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if (
            not is_batch_committed(self.links.table, batch_id)
            and (changes := compute_link_changes(self.links, batch)) is not None
        ):
            self.links.change(changes, {"batch_id": batch_id})

    def result(self) -> DataFrame:
        sessions = (
            self.links.read()
            .filter("is_session")
            .select("id", "next_id", "id_user", "date_action", "next_time")
        )
        return sessions.toDF(
            "open_id", "close_id", "id_user", "open_time", "close_time"
        )


class DailyHours(StreamJob):
    """Maintains the hours report as of a fixed time, applying the sessions that each batch adds and retracts.

    The as-of time is ``now``, defaulting to the job's first start time. Links are committed after the report,
    so retrying an interrupted batch computes the same changes.
    """

    source = "users_sessions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        days: int = REPORT_DAYS,
    ) -> None:
        super().__init__(spark, folder)
        self.links = open_link_log(spark, f"{folder}/links")
        self.report = StoredHoursReport(spark, f"{folder}/report", now, days)
        if self.report.table.dates and not is_batch_committed(self.report.table, 0):
            raise SettingsError(
                f"{folder} holds a report without the links behind it; start in a new folder"
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        recent_events = filter_recent_events(batch, self.report.now, self.report.days)
        progress = {"batch_id": batch_id}
        if (
            is_batch_committed(self.links.table, batch_id)
            or (changes := compute_link_changes(self.links, recent_events)) is None
        ):
            return
        changes = materialize(changes, "changed-links")
        if not is_batch_committed(self.report.table, batch_id):
            start = F.col("date_action")
            end = F.when(F.col("is_session"), F.col("next_time")).otherwise(
                clock.timestamp_ntz_literal(self.report.now)
            )
            signed_duration = F.col(SIGN_COLUMN) * clock.micros_between(start, end)
            durations = filter_opens(changes).select(
                "id_user", F.to_date(start), signed_duration
            )
            self.report.adjust(
                durations.toDF("id_user", "session_date", "total_us"), progress
            )
        self.links.change(changes, progress)

    def result(self) -> DataFrame:
        return self.report.read()


class HourlyActivity(StreamJob):
    """Deduplicates events and counts opens, closes and distinct users per hour of event time."""

    source = "users_sessions"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        events_schema = (
            "id_user bigint, action string, date_action timestamp_ntz, event_date date"
        )
        counts_schema = "hour_start timestamp_ntz, n_opens bigint, n_closes bigint, n_other bigint, n_users bigint"
        self.events = DatePartitionedTable(
            spark, f"{folder}/events", events_schema, "event_date"
        )
        self.counts = SnapshotTable(
            spark, f"{folder}/counts", create_empty_df(spark, counts_schema)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["id_user", "action", "date_action"]
        hour = clock.hour_start(F.col("date_action"))
        # One scan of the batch yields both its hours and its dates. Their count is bounded by the time range.
        hour_starts = collect_distinct_dates(batch, hour)
        dates = sorted({start.date() for start in hour_starts})
        hour_starts_us = [
            (start - datetime(1970, 1, 1)) // timedelta(microseconds=1)
            for start in hour_starts
        ]

        def is_affected_hour(hour_start: Column) -> Column:
            return clock.epoch_micros(hour_start).isin(hour_starts_us)

        events = _with_event_date(batch.select(*dedup_keys).distinct())
        append_new_rows(
            self.events, events, dedup_keys, near=is_affected_hour(hour), dates=dates
        )
        by_hour = (
            self.events.read(dates)
            .filter(is_affected_hour(hour))
            .groupBy(hour.alias("hour_start"))
        )
        counts = by_hour.agg(
            F.count_if(is_open()).alias("n_opens"),
            F.count_if(is_close()).alias("n_closes"),
            F.count_if(~is_open() & ~is_close()).alias("n_other"),
            F.count_distinct("id_user").alias("n_users"),
        )
        restate(self.counts, is_affected_hour(F.col("hour_start")), counts)

    def result(self) -> DataFrame:
        return self.counts.read()


class UnclosedSessionAlerts(StreamJob):
    """Raises an alert for each open event not followed by a close from the same user within ``timeout``.

    Deadlines are checked against the latest event time across all users, and a late close retracts its alerts.
    The state holds only unmatched opens, plus each user's first and last close in every tumbling window of
    length ``timeout``. This is sufficient because any open with a match also matches the last close of its own
    window or the first close of the next.
    """

    source = "users_sessions"

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=12)
    ) -> None:
        super().__init__(spark, folder)
        self.patience = timeout
        schema = f"{_EVENT_SCHEMA}, event_date date, is_alert boolean"
        self.state = DatePartitionedTable(
            spark, f"{folder}/watch", schema, "event_date", split_by=["is_alert"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        latest_per_date = batch.groupBy(F.to_date("date_action")).agg(
            F.max("date_action").alias("time")
        )
        event_times = [row.time for row in latest_per_date.collect()]
        if not event_times or is_batch_committed(self.state, batch_id):
            return
        # Include the previous latest event time, since opens with a pending deadline are stored near it.
        if "latest" in self.state.progress:
            event_times.append(datetime.fromisoformat(self.state.progress["latest"]))
        timeout_days = math.ceil(self.patience / timedelta(days=1))
        affected_dates = [
            day
            for day in self.state.dates
            if any(abs((day - ts.date()).days) <= timeout_days for ts in event_times)
        ]

        new_state = self._still_relevant(
            self.state.read(affected_dates).select(*LOG_COLUMNS).unionByName(batch)
        )
        is_overdue = is_open() & (
            F.col("date_action")
            < clock.timestamp_ntz_literal(max(event_times) - self.patience)
        )
        progress = {"batch_id": batch_id, "latest": max(event_times).isoformat()}
        self.state.replace(
            affected_dates,
            _with_event_date(new_state).withColumn("is_alert", is_overdue),
            progress,
        )

    def result(self) -> DataFrame:
        deadline = F.col("date_action") + F.lit(self.patience)
        alerts = (
            self.state.read()
            .filter("is_alert")
            .select("id", "id_user", "date_action", deadline)
        )
        return alerts.toDF("open_id", "id_user", "open_time", "deadline")

    def _still_relevant(self, events: DataFrame) -> DataFrame:
        event_time = F.col("date_action")
        period = F.col("period")
        events = events.withColumn(
            "period",
            floor_div(
                clock.epoch_micros(event_time), self.patience // timedelta.resolution
            ),
        )
        closes = (
            events.filter(is_close())
            .groupBy("id_user", "period")
            .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        )
        candidate_closes = closes.select(
            "id_user",
            F.stack(F.lit(2), period, "last", period - 1, "first").alias(
                "period", "at"
            ),
        )
        is_within_timeout = F.col("at").between(
            event_time, event_time + F.lit(self.patience)
        )
        unmatched_opens = lookup_join(
            filter_opens(events),
            candidate_closes,
            ["id_user", "period"],
            "left_anti",
            also=is_within_timeout,
        )
        boundary_closes = closes.select(
            "id_user",
            F.lit(CLOSE).alias("action"),
            F.explode(F.array_distinct(F.array("first", "last"))).alias("date_action"),
        )
        return unmatched_opens.select(*LOG_COLUMNS).unionByName(
            boundary_closes, allowMissingColumns=True
        )
