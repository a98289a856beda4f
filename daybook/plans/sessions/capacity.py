"""Peak concurrency and hourly usage reports based on closed sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE
from daybook.functions.values import floor_div, coalesce_zero
from daybook.plans.sessions.pairing import get_closed_sessions

HOURS_PER_WEEK = 7 * 24

# The Unix epoch (1970-01-01) fell on a Thursday.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def _get_session_spans(events: DataFrame) -> DataFrame:
    """Return closed sessions with their start and end times in epoch microseconds and whole epoch hours."""
    bounds = {
        "start": clock.epoch_micros(F.col("open_time")),
        "end": clock.epoch_micros(F.col("close_time")),
    }
    return (
        get_closed_sessions(events)
        .withColumns(bounds)
        .withColumn("first_hour", floor_div(F.col("start"), MICROS_PER_HOUR))
        .withColumn("last_hour", floor_div(F.col("end"), MICROS_PER_HOUR))
    )


def _roll_up_intervals(intervals: DataFrame, period_micros: int) -> DataFrame:
    """Roll up consecutive time intervals into one row per period.

    Each interval holds the time of its first change (``at``), its net ``change`` in concurrent sessions,
    its peak concurrency relative to its start (``rise``), and when that peak first occurs (``rise_at``).
    """
    period = floor_div(F.col("at"), period_micros)
    preceding_window = (
        Window.partitionBy("period")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("period", period)
        .withColumn(
            "rise",
            coalesce_zero(F.sum("change").over(preceding_window)) + F.col("rise"),
        )
        .groupBy("period")
        .agg(
            F.min("at").alias("at"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.max_by("rise_at", F.struct("rise", -F.col("rise_at"))).alias("rise_at"),
        )
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent sessions in each clock hour and when it first occurs.

    Sessions are split at hour boundaries, so each hour's running count starts at zero and is independent.
    The count is rolled up from timestamps to minutes first, so no task has to sort a full hour of events.
    """
    segment_start = F.greatest("start", F.col("hour") * MICROS_PER_HOUR)
    session_end = F.when(F.col("hour") == F.col("last_hour"), F.col("end"))
    deltas = (
        _get_session_spans(events)
        .withColumn("hour", F.explode(F.sequence("first_hour", "last_hour")))
        .select(
            F.stack(F.lit(2), segment_start, F.lit(1), session_end, F.lit(-1)).alias(
                "at", "change"
            )
        )
        .dropna()
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumns({"rise": F.col("change"), "rise_at": F.col("at")})
    )
    hourly_peaks = _roll_up_intervals(
        _roll_up_intervals(deltas, MICROS_PER_MINUTE), MICROS_PER_HOUR
    )
    return hourly_peaks.filter(F.col("rise") > 0).select(
        clock.from_epoch_micros(F.col("period") * MICROS_PER_HOUR).alias("hour_start"),
        F.col("rise").alias("peak_sessions"),
        clock.from_epoch_micros(F.col("rise_at")).alias("peak_at"),
    )


def compute_usage_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Compute session time, session starts and user counts for each of the 168 hours of the week.

    Each session explodes to one row per hour of the week it overlaps, however many weeks it spans.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    first_week_hours = F.sequence(
        first_hour, F.least(last_hour, first_hour + HOURS_PER_WEEK - 1)
    )
    session_hours = _get_session_spans(events).withColumn(
        "hour", F.explode(first_week_hours)
    )
    n_weeks = floor_div(last_hour - hour, HOURS_PER_WEEK) + 1
    last_slot_end = (hour + (n_weeks - 1) * HOURS_PER_WEEK + 1) * MICROS_PER_HOUR
    unused_micros = F.greatest(start - hour * MICROS_PER_HOUR, F.lit(0)) + F.greatest(
        last_slot_end - end, F.lit(0)
    )
    slot_usage = (
        session_hours.groupBy(
            F.pmod(hour + _EPOCH_HOUR_OF_WEEK, F.lit(HOURS_PER_WEEK)).alias("slot"),
            "id_user",
        )
        .agg(
            F.sum(n_weeks * MICROS_PER_HOUR - unused_micros).alias("used_us"),
            F.count_if(hour == first_hour).alias("n_started"),
        )
        .groupBy("slot")
        .agg(
            clock.to_hours(clock.sum_micros(F.col("used_us"))).alias("total_hours"),
            F.sum("n_started").alias("n_started"),
            F.count_if(F.col("used_us") > 0).alias("n_users"),
        )
    )
    all_slots = events.sparkSession.range(HOURS_PER_WEEK).select(
        F.col("id").alias("slot"),
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    return all_slots.join(slot_usage, "slot", "left").drop("slot").fillna(0)
