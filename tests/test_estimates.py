"""Tests that sketch-based estimates stay within their error bounds."""

import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from daybook.plans.sessions import queries, sketches, sql
from tests.build import collect_sorted
from tests.compare import run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_user_estimates_are_within_five_percent(spark, data):
    exact_by_date = {
        row["activity_date"]: row
        for row in run_sql(sql.ACTIVE_USERS_BY_RANGE, data).to_pylist()
    }
    estimates = queries.approx_rolling_active_users(spark, data).collect()
    assert sorted(row.activity_date for row in estimates) == sorted(exact_by_date)
    for row in estimates:
        assert row.n_opens == exact_by_date[row.activity_date]["n_opens"]
        for column in ("users_1d", "users_10d", "users_30d"):
            exact_count = exact_by_date[row.activity_date][column]
            assert abs(row[column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_sketch_stays_small_and_accurate_for_a_million_users(spark):
    event_time = F.lit("2025-10-30").cast("timestamp_ntz")
    events_df = (
        spark.range(1_000_000)
        .select("id", F.lit("open"), event_time)
        .toDF("id_user", "action", "date_action")
    )
    sketches_df = sketches.build_daily_user_sketches(events_df)
    assert len(sketches_df.first().users) < 40_000
    assert sketches.estimate_rolling_users(
        sketches_df
    ).first().users_30d == pytest.approx(1_000_000, rel=0.03)


def test_session_length_quantiles_are_within_half_a_percentile(spark, data):
    weekly_lengths_sql = f"""
        WITH {sql.CLOSED_SESSIONS_CTE}
        SELECT date_trunc('week', session_date)::DATE AS week, duration_us / 1e6 AS seconds
        FROM closed_sessions ORDER BY seconds
    """
    lengths_by_week = defaultdict(list)
    for row in run_sql(weekly_lengths_sql, data).to_pylist():
        lengths_by_week[row["week"]].append(row["seconds"])

    estimates = collect_sorted(queries.approx_session_length_quantiles(spark, data))
    assert [row[:2] for row in estimates] == list(
        product(sorted(lengths_by_week), (10, 25, 50, 75, 90, 99))
    )
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for week, pct, n, seconds in estimates:
        assert n == len(lengths_by_week[week])
        min_rank = math.floor(n * (pct - 0.5) / 100)
        max_rank = math.ceil(n * (pct + 0.5) / 100) + 1
        assert (
            lengths_by_week[week][max(min_rank, 1) - 1]
            <= seconds
            <= lengths_by_week[week][min(max_rank, n) - 1]
        )


def test_finds_heavy_hitters_when_users_outnumber_counters(spark):
    user_id = (
        F.when(F.col("id") < 200, -1).when(F.col("id") < 399, -2).otherwise(F.col("id"))
    )
    events_df = spark.range(200_000).select(user_id.alias("id_user"))
    assert collect_sorted(sketches.find_heavy_hitters(events_df)) == [
        (-1, 200, 200_000)
    ]
