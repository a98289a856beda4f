"""Session length estimation for open events with no matching close event.

Lengths are modelled as ``ln(1 + minutes)``, varying around a per-user mean on that scale. Each estimate
is the user's historical mean (``level``), shrunk toward the global mean if they have few sessions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.values import coalesce_zero
from daybook.operators.joins import lookup_join
from daybook.plans.sessions.pairing import get_closed_sessions, pair_events
from daybook.sources.stored import SnapshotTable

# Weight of the global mean in each user's estimate, as a pseudo-count of sessions.
PRIOR_SESSIONS = 0.5


def train(events: DataFrame, cutoff: date, model: SnapshotTable) -> None:
    """Save each user's mean log session length and closed session count, using events before ``cutoff``."""
    past_sessions = get_closed_sessions(
        events.filter(F.to_date("date_action") < cutoff)
    )
    mean_log_minutes = F.avg(F.log1p(clock.to_minutes(F.col("duration_us"))))
    model.publish(
        past_sessions.groupBy("id_user").agg(
            mean_log_minutes.alias("level"), F.count("*").alias("n_sessions")
        )
    )


def estimate(events: DataFrame, cutoff: date, model: SnapshotTable) -> DataFrame:
    """Return the estimated length of each session opened on or after ``cutoff``, and its actual length if closed."""
    user_means = model.read()
    # Weight all users equally so that a shared account does not dominate the estimate for new users.
    global_mean = user_means.agg(coalesce_zero(F.avg("level"))).scalar()
    weight = F.col("n_sessions") / (F.col("n_sessions") + PRIOR_SESSIONS)
    smoothed_mean = F.coalesce(
        weight * F.col("level") + (1 - weight) * global_mean, global_mean
    )
    actual_us = F.when(
        F.col("closed"), clock.micros_between(F.col("open_time"), F.col("next_time"))
    )
    open_events = pair_events(events.filter(F.to_date("date_action") >= cutoff))
    return lookup_join(open_events, user_means, ["id_user"]).select(
        "open_id",
        "id_user",
        clock.to_minutes(actual_us).alias("actual_minutes"),
        F.expm1(smoothed_mean).alias("est_minutes"),
    )
