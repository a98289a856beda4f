"""Tests for model quality against simple baselines and for data leakage from the holdout period."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.plans.models import churn, queries, segments, session_length
from daybook.plans.models.queries import CUTOFF
from daybook.plans.models.sql import (
    CHURN_OUTCOMES,
    RECENT_SESSION_LENGTHS,
    USAGE_FEATURES,
)
from daybook.sources.scratch import scratch_table
from daybook.sources.tables import read_table
from tests import odd_tables
from tests.build import parse_ts, collect_sorted
from tests.compare import assert_matches_sql, assert_same_table


def compute_roc_auc(scores, labels):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def compute_squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_best_clustering_cost(points, restarts=20):
    costs = []
    for seed in range(restarts):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(50):
            distances = compute_squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_churn_scores_meet_auc_and_brier_thresholds(spark, medium_data):
    users = queries.user_churn_scores(spark, medium_data).toPandas()
    assert (
        compute_roc_auc(users.score, users.churned)
        >= compute_roc_auc(users.days_idle, users.churned) - 0.02
    )
    assert ((users.score - users.churned) ** 2).mean() < 0.6 * users.churned.var()


def test_session_length_estimates_beat_median_baseline(spark, medium_data):
    sessions = (
        queries.session_length_estimates(spark, medium_data)
        .toPandas()
        .dropna(subset="actual_minutes")
    )
    actual = np.log1p(sessions.actual_minutes)
    estimated = np.log1p(sessions.est_minutes)
    assert (actual - estimated).abs().mean() <= 0.85 * (
        actual - actual.median()
    ).abs().mean()


def test_segments_form_four_clusters_close_to_kmeans_baseline(spark, medium_data):
    users = queries.user_usage_segments(spark, medium_data).toPandas()
    points = (users[segments.FEATURES] / users[segments.FEATURES].std()).to_numpy()
    labels = users.segment.to_numpy()
    distances = compute_squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.1 * compute_best_clustering_cost(points)


@pytest.mark.parametrize("train", [churn.train, session_length.train])
def test_training_ignores_holdout_events(spark, small_data, train):
    events_df = read_table(spark, small_data, "users_sessions")
    with_holdout = scratch_table(spark, "model")
    without_holdout = scratch_table(spark, "model")
    train(events_df, CUTOFF, with_holdout)
    train(events_df.where(F.to_date("date_action") < CUTOFF), CUTOFF, without_holdout)
    assert_same_table(with_holdout.read().toArrow(), without_holdout.read().toArrow())


def test_churn_scoring_ignores_holdout_events(spark, small_data):
    events_df = read_table(spark, small_data, "users_sessions")
    model = scratch_table(spark, "model")
    churn.train(events_df, CUTOFF, model)
    event_dfs = (events_df, events_df.where(F.to_date("date_action") < CUTOFF))
    with_holdout, without_holdout = (
        collect_sorted(churn.score(df, CUTOFF, model), "id_user", "score")
        for df in event_dfs
    )
    assert with_holdout == without_holdout


@pytest.fixture(params=["odd", "one user"])
def awkward_data(request, odd_data, tmp_path):
    events = [
        (1, 1, "open", parse_ts("2025-10-20")),
        (2, 1, "open", parse_ts("2025-10-22")),
        (3, 1, "close", parse_ts("2025-10-23")),
    ]
    return (
        odd_data
        if request.param == "odd"
        else odd_tables.write_tables(tmp_path, {"users_sessions": events})
    )


@pytest.mark.parametrize(
    ("query", "sql", "learned", "highest"),
    [
        (queries.user_churn_scores, CHURN_OUTCOMES, "score", 1),
        (queries.session_length_estimates, RECENT_SESSION_LENGTHS, "est_minutes", 1e6),
        (queries.user_usage_segments, USAGE_FEATURES, "segment", 3),
    ],
    ids=["churn", "session length", "segments"],
)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    spark, awkward_data, query, sql, learned, highest
):
    result_df = query(spark, awkward_data)
    assert_matches_sql(result_df.drop(learned), sql, awkward_data)
    assert all(
        0 <= prediction <= highest
        for (prediction,) in collect_sorted(result_df, learned)
    )
