"""User churn prediction using logistic regression on recency and frequency features."""

from datetime import date, timedelta

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.plans.sessions.activity import get_active_days
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import create_single_row_df

HORIZON_DAYS = 10

# Lookback windows, in days, over which each user's active days are counted.
_LOOKBACKS = (3, 7, 14, 25)
_COUNTS = ["days_idle", *(f"active_{days}d" for days in _LOOKBACKS)]


def activity_profile(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return prior activity features and the subsequent ``churned`` label for each user seen before ``cutoff``."""
    age_days = F.datediff(F.lit(cutoff), "day")
    return (
        get_active_days(
            events.filter(F.to_date("date_action") < cutoff + timedelta(horizon_days))
        )
        .groupBy("id_user")
        .agg(
            F.min(F.when(age_days > 0, age_days)).alias("days_idle"),
            *(
                F.count_if(age_days.between(1, days)).alias(f"active_{days}d")
                for days in _LOOKBACKS
            ),
            (F.min(age_days) > 0).alias("churned"),
        )
        .dropna(subset="days_idle")
    )


def train(
    events: DataFrame,
    cutoff: date,
    model: SnapshotTable,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Fit a model on the last full horizon before ``cutoff`` and save it. No later event is read."""
    spark = events.sparkSession
    profiles = activity_profile(events, cutoff - timedelta(horizon_days), horizon_days)
    # The features are low-cardinality counts, so millions of users aggregate into few weighted examples.
    examples = profiles.groupBy(*_COUNTS, "churned").count()
    # One pseudo-observation per class keeps the fit defined when the data has only one class or is empty.
    pseudo_observation = create_single_row_df(
        spark, count=1, **dict.fromkeys(_COUNTS, 1)
    )
    prior = pseudo_observation.withColumn("churned", F.explode(F.lit([False, True])))
    training_df = materialize(examples.unionByName(prior), "churn-examples").select(
        array_to_vector(F.array(*_feature_columns().values())).alias("features"),
        F.col("churned").cast("double").alias("label"),
        "count",
    )
    fitted = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-2, tol=1e-4
    ).fit(training_df)
    # Round the weights because their last digits depend on task completion order.
    weights = (
        np.append(fitted.intercept, fitted.coefficients.toArray()).round(6).tolist()
    )
    model.publish(
        create_single_row_df(
            spark, **dict(zip(["intercept", *_feature_columns()], weights))
        )
    )


def score(
    events: DataFrame,
    cutoff: date,
    model: SnapshotTable,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each user's churn probability as of ``cutoff`` from the saved model, with the actual outcome."""
    weights = model.read().first()
    log_odds = sum(
        (feature * weights[name] for name, feature in _feature_columns().items()),
        F.lit(weights["intercept"]),
    )
    profiles = activity_profile(events, cutoff, horizon_days)
    return profiles.select(
        "id_user", "days_idle", "churned", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


def _feature_columns() -> dict[str, Column]:
    return {f"log_{name}": F.log1p(name) for name in _COUNTS}
