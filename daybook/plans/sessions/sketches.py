"""User metrics computed from sketches whose size is independent of user cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.functions.values import coalesce_zero
from daybook.operators.calendar import build_date_spine
from daybook.plans.sessions.pairing import is_open

# 2^15 registers: about 16 KB a day and a standard error of about 0.6%.
SKETCH_LOG2_REGISTERS = 15

NUM_HASH_BUCKETS = 2**16


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """For each date with events, count the open events and build a HyperLogLog sketch of their users."""
    return events.groupBy(F.to_date("date_action").alias("day")).agg(
        F.count_if(is_open()).alias("n_opens"),
        F.hll_sketch_agg(
            F.when(is_open(), F.col("id_user")), SKETCH_LOG2_REGISTERS
        ).alias("users"),
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 10, 30)
) -> DataFrame:
    """Estimate active users for each date and rolling window, using only the daily sketches."""
    age = F.col("age")
    estimates = (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("n_opens"))).alias("n_opens"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("users")), True)
                ).alias(f"users_{days}d")
                for days in window_days
            ),
        )
    )
    date_spine = build_date_spine(sketches, F.col("day"), "activity_date")
    return date_spine.join(estimates, "activity_date", "left").select(
        "activity_date",
        *(coalesce_zero(name).alias(name) for name in estimates.columns[1:]),
    )


def find_heavy_hitters(events: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find users who account for at least ``1 / one_in`` of all events, without aggregating every user.

    Users are hashed into a fixed number of buckets. A heavy hitter's bucket always meets the threshold,
    and at most ``one_in`` buckets can. A second pass counts only the users in those buckets, so there
    are no false negatives and the reported counts are exact.
    """
    if not 1 <= one_in <= NUM_HASH_BUCKETS:
        raise SettingsError(
            f"one_in must be between 1 and {NUM_HASH_BUCKETS}, got {one_in}"
        )
    total_events = events.count()
    meets_threshold = F.col("count") * one_in >= total_events
    bucketed_events = events.select(
        "id_user",
        F.pmod(F.xxhash64("id_user"), F.lit(NUM_HASH_BUCKETS)).alias("counter"),
    )
    candidate_buckets = (
        bucketed_events.groupBy("counter").count().filter(meets_threshold)
    )
    return (
        bucketed_events.join(F.broadcast(candidate_buckets), "counter", "left_semi")
        .groupBy("id_user")
        .count()
        .filter(meets_threshold)
        .select(
            "id_user",
            F.col("count").alias("est_events"),
            F.lit(total_events).cast("long").alias("total_events"),
        )
    )
