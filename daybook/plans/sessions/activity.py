"""User activity, engagement and retention reports.

Each report first aggregates the log to one row per user and period. This limits skew: later per-user
operations process at most one row per period, however active the user is.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.values import floor_div, is_true, coalesce_zero
from daybook.operators.calendar import explode_date_range, build_date_spine
from daybook.plans.sessions.pairing import get_closed_sessions, is_open, filter_opens
from daybook.sources.scratch import materialize


def get_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and ``day`` with at least one open event, with the count in ``n_opens``."""
    by_user_day = filter_opens(events).groupBy(
        "id_user", F.to_date("date_action").alias("day")
    )
    return by_user_day.agg(F.count("*").alias("n_opens"))


def compute_daily_usage(events: DataFrame) -> DataFrame:
    """Sum closed session durations in microseconds by user and session start date."""
    by_user_day = get_closed_sessions(events).groupBy("id_user", "session_date")
    return by_user_day.agg(F.sum("duration_us").alias("total_us"))


def sessionize_visits(
    events: DataFrame, idle_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity longer than ``idle_gap``.

    Events are pre-aggregated into ``idle_gap``-sized time buckets, since no longer gap can occur within one.
    """
    bucket_id = floor_div(
        clock.epoch_micros(F.col("date_action")), idle_gap // timedelta.resolution
    )
    buckets = events.groupBy("id_user", bucket_id.alias("period")).agg(
        F.min("date_action").alias("started_at"),
        F.max("date_action").alias("ended_at"),
        F.count("*").alias("n_events"),
        F.count_if(is_open()).alias("n_opens"),
    )
    user_window = Window.partitionBy("id_user").orderBy("started_at")
    is_same_visit = is_true(
        F.col("started_at") <= F.lag("ended_at").over(user_window) + F.lit(idle_gap)
    )
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn("starts_visit", ~is_same_visit)
        .withColumn("visit_no", F.count_if("starts_visit").over(cumulative_window))
        .groupBy("id_user", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_opens").alias("n_opens"),
        )
    )


def count_rolling_active_users(events: DataFrame, days: int = 10) -> DataFrame:
    """Count daily active users, active users over the last ``days`` days, and new users for each date in the log.

    Each active day starts an interval that ends before the user's next active day, capped at ``days`` days.
    A user's intervals never overlap, so sums can replace distinct counts over sliding windows.
    """
    day = F.col("day")
    user_window = Window.partitionBy("id_user").orderBy("day")
    interval_end = F.least(
        F.date_add(day, days - 1), F.date_sub(F.lead(day).over(user_window), 1)
    )
    intervals = (
        get_active_days(events)
        .select(
            "day",
            interval_end.alias("until"),
            F.lag(day).over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "until")
        .agg(F.count("*").alias("n_users"), F.count_if("is_first").alias("n_new"))
    )
    is_same_day = F.col("activity_date") == day
    counts = (
        explode_date_range(intervals, "activity_date", day, F.col("until"))
        .groupBy("activity_date")
        .agg(
            F.sum(F.when(is_same_day, F.col("n_users"))).alias("users_1d"),
            F.sum("n_users").alias(f"users_{days}d"),
            F.sum(F.when(is_same_day, F.col("n_new"))).alias("new_users"),
        )
    )
    date_spine = build_date_spine(events, F.to_date("date_action"), "activity_date")
    return date_spine.join(counts, "activity_date", "left").fillna(0)


def find_activity_streaks(events: DataFrame) -> DataFrame:
    """Find each user's streaks of consecutive active days and the number of inactive days before each."""
    user_window = Window.partitionBy("id_user").orderBy("day")
    # Gaps and islands: the date minus the row number is constant within a streak.
    labelled_days = get_active_days(events).withColumns(
        {
            "run": F.date_sub("day", F.row_number().over(user_window)),
            "days_away": F.datediff("day", F.lag("day").over(user_window)) - 1,
        }
    )
    streaks = labelled_days.groupBy("id_user", "run").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("n_opens").alias("n_opens"),
        F.min_by("days_away", "day").alias("days_away"),
    )
    return streaks.drop("run")


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts based on each user's first open event. Weeks start on Monday."""
    user_weeks = filter_opens(events).select(
        "id_user", F.trunc(F.to_date("date_action"), "week").alias("week")
    )
    weekly_counts = (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("id_user")))
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = weekly_counts.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("users_in")
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    users_by_week = F.col("users_in")
    return (
        cohorts.withColumn("last_week", user_weeks.agg(F.max("week")).scalar())
        .select("*", F.posexplode(weeks).alias("week_no", "week"))
        .select(
            "cohort_week",
            "week_no",
            users_by_week[F.col("cohort_week")].alias("cohort_users"),
            coalesce_zero(users_by_week[F.col("week")]).alias("active_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rank_top_users(events: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top users by closed session time, with their share of the daily total.

    Spark applies the ``place`` limit in each task before the shuffle, so no task processes a full day of rows.
    """
    usage = materialize(compute_daily_usage(events), "usage-days")
    rank_window = Window.partitionBy("session_date").orderBy(
        F.desc("total_us"), "id_user"
    )
    top_users = usage.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    daily_totals = usage.groupBy("session_date").agg(
        clock.sum_micros(F.col("total_us")).alias("day_us")
    )
    return top_users.join(daily_totals, "session_date", "left").select(
        "session_date",
        "place",
        "id_user",
        clock.to_hours(F.col("total_us")).alias("total_hours"),
        F.try_divide(F.col("total_us"), F.col("day_us").cast("double")).alias(
            "day_share"
        ),
    )


def detect_usage_anomalies(
    events: DataFrame,
    lookback_days: int = 10,
    min_baseline_days: int = 3,
    factor: int = 3,
) -> DataFrame:
    """Return days when a user's usage exceeds ``factor`` times their mean over recent days with usage."""
    lookback_window = (
        Window.partitionBy("id_user")
        .orderBy(F.unix_date("session_date"))
        .rangeBetween(-lookback_days, -1)
    )
    total = F.col("total_us")
    baseline = F.col("baseline_us")
    n_days = F.col("baseline_days")
    return (
        compute_daily_usage(events)
        .withColumns(
            {
                "baseline_us": F.sum(total).over(lookback_window),
                "baseline_days": F.count("*").over(lookback_window),
            }
        )
        .filter((n_days >= min_baseline_days) & (total * n_days > baseline * factor))
        .select(
            "id_user",
            "session_date",
            clock.to_hours(total).alias("total_hours"),
            (clock.to_hours(baseline) / n_days).alias("baseline_hours"),
            n_days.cast("int").alias("baseline_days"),
        )
    )
