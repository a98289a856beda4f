"""The hours report and its variants: session time per user and day over a lookback window."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import SettingsError, require_settings
from daybook.functions import clock
from daybook.functions.values import coalesce_zero
from daybook.operators.calendar import explode_date_range
from daybook.operators.joins import lookup_join
from daybook.plans.sessions import pairing
from daybook.sources.change_log import SIGN_COLUMN, ChangeLog, difference
from daybook.sources.partitions import replace_partitions
from daybook.sources.scratch import materialize
from daybook.sources.stored import collect_distinct_dates

REPORT_DAYS = 10
NOON = timedelta(hours=12)
USER_DAY_KEYS = ["id_user", "session_date"]


def filter_recent_events(events: DataFrame, now: datetime, days: int) -> DataFrame:
    """Filter events to the last ``days`` calendar dates, including today's events later than ``now``."""
    if days < 1:
        raise SettingsError(f"days must be at least 1, got {days}")
    return pairing.filter_date_range(
        events, now.date() - timedelta(days - 1), now.date()
    )


def compute_daily_totals(
    events: DataFrame, now: datetime, days: int, whole_seconds: bool = False
) -> DataFrame:
    """Compute the exact totals used by :func:`daily_hours`, in microseconds."""
    sessions = pairing.impute_close_times(
        pairing.pair_events(filter_recent_events(events, now, days)), now
    )
    open_time = F.col("open_time")
    close_time = F.col("close_time")
    if whole_seconds:
        duration = (
            clock.whole_seconds_between(open_time, close_time) * clock.MICROS_PER_SECOND
        )
    else:
        duration = clock.micros_between(open_time, close_time)
    by_user_day = sessions.groupBy(
        "id_user", F.to_date(open_time).alias("session_date")
    )
    return by_user_day.agg(clock.sum_micros(duration).alias("total_us"))


def _convert_to_hours(totals: DataFrame) -> DataFrame:
    return totals.select(
        *USER_DAY_KEYS, clock.to_hours(F.col("total_us")).alias("total_hours")
    )


def daily_hours(
    events: DataFrame,
    now: datetime | None = None,
    days: int = REPORT_DAYS,
    whole_seconds: bool = False,
) -> DataFrame:
    """Return session hours per user and day over the last ``days`` dates, sorted by user and date.

    Events are filtered by date before pairing, and each session is attributed entirely to its open date.
    Unclosed sessions end at ``now`` (default: the current time), so a total can exceed 24 hours or be
    negative. With ``whole_seconds``, each duration is truncated to whole seconds before aggregation.
    """
    return _convert_to_hours(
        compute_daily_totals(events, clock.resolve_run_time(now), days, whole_seconds)
    ).orderBy(*USER_DAY_KEYS)


def compute_closed_hours(
    events: DataFrame, now: datetime | None = None, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute the hours report from closed sessions only, counting unclosed sessions as skipped."""
    sessions = pairing.pair_events(
        filter_recent_events(events, clock.resolve_run_time(now), days)
    )
    duration = F.when(
        F.col("closed"), clock.micros_between(F.col("open_time"), F.col("next_time"))
    )
    return sessions.groupBy(
        "id_user", F.to_date("open_time").alias("session_date")
    ).agg(
        F.count_if("closed").alias("closed_sessions"),
        F.count_if(~F.col("closed")).alias("skipped_sessions"),
        clock.to_hours(clock.sum_micros(coalesce_zero(duration))).alias("total_hours"),
    )


def compute_online_hours(
    events: DataFrame, now: datetime | None = None, days: int = REPORT_DAYS
) -> DataFrame:
    """Compute hours online up to ``now``, merging overlapping sessions and splitting them at midnight."""
    now = clock.resolve_run_time(now)
    cutoff = clock.timestamp_ntz_literal(now)
    session_end = F.least(
        F.when(pairing.is_close("next_action"), F.col("next_time")), cutoff
    )
    # Trim each session's overlap with earlier sessions to avoid double counting.
    disjoint_intervals = (
        pairing.order_user_events(filter_recent_events(events, now, days))
        .with_next(next_action="action", next_time="date_action")
        .with_columns(end=F.when(pairing.is_open(), session_end))
        .with_max_before("covered_until", F.col("end"))
        .to_frame()
        .select(
            "id_user", F.greatest("date_action", "covered_until").alias("start"), "end"
        )
        .filter(F.col("start") < F.col("end"))
    )
    day = F.col("online_date")
    duration_in_day = clock.micros_between(
        F.greatest("start", clock.day_start(day)),
        F.least("end", clock.day_start(F.date_add(day, 1))),
    )
    return (
        explode_date_range(
            disjoint_intervals, "online_date", F.to_date("start"), F.to_date("end")
        )
        .filter(clock.day_start(day) < F.col("end"))
        .groupBy("id_user", "online_date")
        .agg(clock.to_hours(F.sum(duration_in_day)).alias("online_hours"))
    )


def build_historical_reports(
    events: DataFrame,
    first_run: date,
    last_run: date,
    days: int = REPORT_DAYS,
    run_time: timedelta = NOON,
) -> DataFrame:
    """Build the hours report for each run date from ``first_run`` to ``last_run``, pairing events only once.

    A close event is visible to a run only if it is dated on or before the run date. Each user-day is
    therefore aggregated once per possible age (days from session date to run date), and only these
    aggregates are exploded into run dates.
    """
    if first_run > last_run or days < 1:
        raise SettingsError(
            f"no reports of {days} days can be made from {first_run} to {last_run}"
        )
    open_time = F.col("open_time")
    close_time = F.when(F.col("closed"), F.col("next_time"))
    same_day_run = clock.day_start(F.to_date(open_time)) + F.lit(run_time)
    sessions = pairing.pair_events(
        pairing.filter_date_range(events, first_run - timedelta(days - 1), last_run)
    ).select(
        "id_user",
        F.to_date(open_time).alias("session_date"),
        F.datediff(F.to_date(close_time), F.to_date(open_time)).alias("age_at_close"),
        clock.micros_between(open_time, close_time).alias("until_close"),
        clock.micros_between(open_time, same_day_run).alias("until_same_day_run"),
    )

    def sum_durations_at_age(age: int) -> Column:
        until_run = F.col("until_same_day_run") + age * clock.MICROS_PER_DAY
        duration = F.when(F.col("age_at_close") <= age, F.col("until_close")).otherwise(
            until_run
        )
        # Doubles avoid overflow and sum whole microseconds exactly up to a total of 285 years.
        return F.sum(duration.cast("double"))

    return (
        sessions.groupBy(*USER_DAY_KEYS)
        .agg(F.array(*map(sum_durations_at_age, range(days))).alias("totals"))
        .select(*USER_DAY_KEYS, F.posexplode("totals").alias("age", "total_us"))
        .withColumn("run_date", F.date_add("session_date", "age"))
        .filter(F.col("run_date").between(first_run, last_run))
        .select(
            "run_date",
            *USER_DAY_KEYS,
            clock.to_hours(F.col("total_us")).alias("total_hours"),
        )
    )


def backfill_reports(
    events: DataFrame,
    first_run: date,
    last_run: date,
    output_path: str,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Write the result of :func:`build_historical_reports` partitioned by run date, and return all stored reports.

    Only partitions from ``first_run`` to ``last_run`` are overwritten, including those whose report is now empty.
    """
    require_settings(first_run=first_run, last_run=last_run, output=output_path)
    reports = build_historical_reports(events, first_run, last_run, days=days).hint(
        "rebalance", "run_date"
    )
    replace_partitions(
        reports,
        output_path,
        ["run_date"],
        also_clear=lambda day: str(first_run) <= day <= str(last_run),
    )
    return (
        events.sparkSession.read.schema(reports.schema)
        .parquet(output_path)
        .select(*reports.columns)
    )


class StoredHoursReport:
    """An hours report persisted in ``folder`` that supports incremental updates per user.

    A report has a fixed as-of time and lookback window. ``now`` defaults to the stored report's as-of
    time, or to the current time for a new report.
    """

    # Store exact totals so that change detection catches even the smallest restatement.
    _SCHEMA = "id_user bigint, session_date date, total_us decimal(38,0)"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        now: datetime | None = None,
        days: int = REPORT_DAYS,
    ) -> None:
        self._totals = ChangeLog(spark, folder, self._SCHEMA, "session_date")
        self.table = self._totals.table
        if not self.table.version:
            self.table.note(
                {"now": clock.resolve_run_time(now).isoformat(), "days": days}
            )
        self.now, self.days = (
            datetime.fromisoformat(self.table.progress["now"]),
            self.table.progress["days"],
        )
        if (clock.resolve_run_time(now or self.now), days) != (self.now, self.days):
            raise SettingsError(
                f"{folder} holds the report of {self.days} days up to {self.now}"
            )

    def read(self) -> DataFrame:
        """Return the current report."""
        return _convert_to_hours(self._totals.read())

    def build(self, events: DataFrame) -> None:
        """Run a full refresh of the report."""
        self._totals.reset(compute_daily_totals(events, self.now, self.days))

    def restate(self, events: DataFrame, users: DataFrame) -> DataFrame:
        """Recompute daily totals for ``users`` from ``events``, then upsert and return the changed rows.

        Only these users' events are paired, and only the changes are written. The operation is idempotent.
        """
        users = users.select("id_user").distinct()

        def filter_to_users(df: DataFrame) -> DataFrame:
            return lookup_join(df, users, ["id_user"], "left_semi")

        changes = difference(
            self._totals.read(narrow=filter_to_users),
            compute_daily_totals(filter_to_users(events), self.now, self.days),
        )
        changes = materialize(changes, "restated-days")
        self._totals.change(changes)
        old_hours, new_hours = (
            clock.to_hours(F.max(F.when(F.col(SIGN_COLUMN) == sign, F.col("total_us"))))
            for sign in (-1, 1)
        )
        return changes.groupBy(*USER_DAY_KEYS).agg(
            old_hours.alias("old_hours"), new_hours.alias("new_hours")
        )

    def adjust(self, deltas: DataFrame, progress: dict) -> None:
        """Add the signed ``total_us`` values in ``deltas`` to the totals, writing only the affected user-days."""
        affected_keys = deltas.select(*USER_DAY_KEYS).distinct()
        dates = collect_distinct_dates(deltas, "session_date")
        old_totals = self._totals.read(
            dates, lambda df: lookup_join(df, affected_keys, USER_DAY_KEYS, "left_semi")
        )
        new_totals = (
            old_totals.unionByName(deltas)
            .groupBy(*USER_DAY_KEYS)
            .agg(clock.sum_micros(F.col("total_us")).alias("total_us"))
        )
        self._totals.change(difference(old_totals, new_totals), progress)

    def take_late_events(self, events: DataFrame, late_events: DataFrame) -> DataFrame:
        """Restate a report built from ``events`` to include ``late_events``, which are not in the log.

        Late events have a ``receipt_id`` instead of an id. On timestamp ties, they sort after logged events.
        """

        def with_tiebreaker(
            df: DataFrame, source_order: int, id_column: str
        ) -> DataFrame:
            tiebreaker = F.struct(
                F.lit(source_order).alias("source"), F.col(id_column).alias("number")
            )
            return df.select(tiebreaker.alias("id"), "id_user", "action", "date_action")

        late_events = materialize(
            filter_recent_events(late_events, self.now, self.days), "late-events"
        )
        return self.restate(
            with_tiebreaker(events, 0, "id").unionByName(
                with_tiebreaker(late_events, 1, "receipt_id")
            ),
            late_events,
        )
