"""Duration statistics for closed sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.values import floor_div
from daybook.operators.joins import lookup_join
from daybook.plans.sessions.pairing import get_closed_sessions
from daybook.sources.scratch import materialize

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY, or 0.05 percentile points.
SKETCH_ACCURACY = 2_000


def compute_daily_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Exact nearest-rank percentiles, mean and maximum of each day's session lengths, in seconds.

    No day is ever sorted. Counts per whole second tell which second holds each wanted rank, and only
    that second, which has at most a million different lengths, is then counted by the microsecond.
    """
    durations = materialize(
        get_closed_sessions(events).select("session_date", "duration_us"),
        "session-lengths",
    )
    durations = durations.withColumn(
        "second", floor_div(F.col("duration_us"), clock.MICROS_PER_SECOND)
    )
    count = F.col("count")
    cumulative_count = F.col("reached")

    day_window = Window.partitionBy("session_date")
    histogram = (
        durations.groupBy("session_date", "second")
        .count()
        .withColumns(
            {
                "reached": F.sum(count).over(day_window.orderBy("second")),
                "n_sessions": F.sum(count).over(day_window),
            }
        )
    )
    rank = floor_div(F.col("n_sessions") * F.col("percent") + 99, 100)
    target_buckets = (
        histogram.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_second", rank - (cumulative_count - count))
        .filter(F.col("rank_in_second").between(1, count))
        .select("session_date", "second", "percent", "rank_in_second")
    )

    bucket_window = Window.partitionBy("session_date", "percent").orderBy("duration_us")
    daily_percentiles = (
        lookup_join(
            durations,
            materialize(target_buckets, "wanted-seconds"),
            ["session_date", "second"],
            "inner",
        )
        .groupBy("session_date", "percent", "rank_in_second", "duration_us")
        .count()
        .withColumn("reached", F.sum(count).over(bucket_window))
        .filter(cumulative_count >= F.col("rank_in_second"))
        .groupBy("session_date")
        .agg(
            *(
                clock.to_seconds(
                    F.min(F.when(F.col("percent") == p, F.col("duration_us")))
                ).alias(f"p{p}_seconds")
                for p in percentiles
            )
        )
    )
    daily_stats = durations.groupBy("session_date").agg(
        F.count("*").alias("n_sessions"),
        (clock.to_seconds(clock.sum_micros(F.col("duration_us"))) / F.count("*")).alias(
            "mean_seconds"
        ),
        clock.to_seconds(F.max("duration_us")).alias("max_seconds"),
    )
    return daily_stats.join(daily_percentiles, "session_date").select(
        "session_date",
        "n_sessions",
        *daily_percentiles.columns[1:],
        "mean_seconds",
        "max_seconds",
    )


def estimate_weekly_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimated percentiles of each week's session lengths, from mergeable sketches of bounded size."""
    seconds = clock.to_seconds(F.col("duration_us"))
    weekly_stats = (
        get_closed_sessions(events)
        .groupBy(F.trunc("session_date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_sessions"),
            F.percentile_approx(
                seconds, [p / 100 for p in percentiles], SKETCH_ACCURACY
            ).alias("estimates"),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return weekly_stats.select(
        "*", F.explode(percentile_map).alias("pct", "seconds")
    ).select("week_start", "pct", "n_sessions", "seconds")
