"""User segmentation using k-means clustering on usage features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.plans.sessions.pairing import get_closed_sessions
from daybook.session import run_concurrently
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import create_single_row_df

FEATURES = ["log_sessions", "log_minutes", "evening_share", "weekend_share"]

EVENING_HOUR = 18
_SATURDAY = 5

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def usage_features(events: DataFrame) -> DataFrame:
    """Compute session frequency, duration and timing features for each user with closed sessions."""
    mean_minutes = F.avg(clock.to_minutes(F.col("duration_us")))
    return (
        get_closed_sessions(events)
        .groupBy("id_user")
        .agg(
            F.log1p(F.count("*")).alias("log_sessions"),
            F.log1p(mean_minutes).alias("log_minutes"),
            F.avg((F.hour("open_time") >= EVENING_HOUR).cast("int")).alias(
                "evening_share"
            ),
            F.avg((F.weekday("session_date") >= _SATURDAY).cast("int")).alias(
                "weekend_share"
            ),
        )
    )


def train(features: DataFrame, model: SnapshotTable, n_segments: int = 4) -> None:
    """Fit k-means and save one row per segment with its centroid (``centre``) and feature ``scaling`` factors.

    Each feature is divided by its standard deviation, and constant features are scaled to zero.
    ``features`` is scanned many times, so pass a materialized table.
    """
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    )
    n_users, *stddevs = features.agg(F.count("*"), *stddev_exprs).first()
    scaling = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    centroids = [[0.0] * len(FEATURES)]
    if n_users:
        training_df = features.select(
            array_to_vector(F.array(*_scale_features(scaling))).alias("features")
        )
        # The row solver also handles having fewer distinct points than clusters.
        estimators = [
            KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
            for seed in _SEEDS
        ]
        futures = run_concurrently(
            features.sparkSession,
            lambda estimator: estimator.fit(training_df),
            estimators,
        )
        best_model = min(
            (future.result() for future in futures),
            key=lambda fitted: fitted.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    params_df = create_single_row_df(
        features.sparkSession, centres=centroids, scaling=scaling
    )
    model.publish(
        params_df.select(F.posexplode("centres").alias("segment", "centre"), "scaling")
    )


def assign_segments(features: DataFrame, model: SnapshotTable) -> DataFrame:
    """Assign each row to the ``segment`` with the nearest saved centroid."""
    candidates = [
        F.struct(
            sum(
                (value - coord) ** 2
                for value, coord in zip(_scale_features(row.scaling), row.centre)
            ).alias("distance"),
            F.lit(row.segment).alias("segment"),
        )
        for row in model.read().collect()
    ]
    return features.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _scale_features(scaling: list[float]) -> list[Column]:
    return [F.col(name) * factor for name, factor in zip(FEATURES, scaling)]
