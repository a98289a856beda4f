"""Model queries over a data directory. Each trains a model, saves it to scratch storage and runs inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.models import churn, segments, session_length
from daybook.sources.scratch import materialize, scratch_table
from daybook.sources.tables import read_table

# Models are trained on events before this date and applied from this date onward.
CUTOFF = date(2025, 10, 21)


def user_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of being inactive for ten days."""
    events = read_table(spark, data_dir, "users_sessions")
    model = scratch_table(spark, "churn-model")
    churn.train(events, CUTOFF, model)
    return churn.score(events, CUTOFF, model)


def session_length_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated session length for every open event on or after the cutoff."""
    events = read_table(spark, data_dir, "users_sessions")
    model = scratch_table(spark, "length-model")
    session_length.train(events, CUTOFF, model)
    return session_length.estimate(events, CUTOFF, model)


def user_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by platform usage."""
    features = materialize(
        segments.usage_features(read_table(spark, data_dir, "users_sessions")),
        "usage-features",
    )
    model = scratch_table(spark, "segment-model")
    segments.train(features, model)
    return segments.assign_segments(features, model)
