"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from daybook.operators.ordered import SLICE_ROWS_SETTING
from daybook.operators.point_in_time import SHORT_HISTORY_SETTING
from daybook.plans.payments import sql as payments
from daybook.plans.rates import sql as rates
from daybook.plans.sessions import sql as sessions
from daybook.plans.users import sql as users
from daybook.plans.warehouse import sql as warehouse
from daybook.queries import all_queries
from daybook.streaming import sql as streams
from tests.build import changed_settings, get_physical_plan
from tests.compare import assert_same_table, run_sql

QUERIES = all_queries()

SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (sessions, users, rates, payments, warehouse, streams)
    if hasattr(module, name.upper())
} | {
    "approx_heavy_users": sessions.HEAVY_USERS,
    "stream_daily_session_hours": sessions.DAILY_SESSION_HOURS,
    "stream_user_dimension_load": users.USER_DIMENSION_BATCH_REPLAY,
}

# These queries are checked against error bounds in test_estimates.py and test_models.py.
APPROXIMATE_QUERIES = {
    "approx_rolling_active_users",
    "approx_session_length_quantiles",
    "session_length_estimates",
    "user_churn_scores",
    "user_usage_segments",
}

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")

# The edge-case dataset also exercises the code paths for skewed keys with millions of rows. It runs in a time zone
# where some of its timestamps fall in the DST gap on 2025-10-05.
SETTINGS = {
    "small_data": {},
    "odd_data": {
        SLICE_ROWS_SETTING: 64,
        SHORT_HISTORY_SETTING: 4,
        "spark.sql.session.timeZone": "Australia/Sydney",
    },
    "empty_data": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Run the selected queries on one dataset concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["runs"] == request.param]

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return get_physical_plan(result), result.toArrow()

    with changed_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return SimpleNamespace(kind=request.param, data_dir=data_dir, outcomes=futures)


def drop_surrogate_keys(table):
    rows = table.to_pylist()
    assert len({row["user_sk"] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row["user_sk"] == row["old_sk"]
            if row.get("old_sk")
            else UUID_PATTERN.fullmatch(row["user_sk"])
        )
    return table.drop_columns("user_sk")


def test_every_query_has_reference_sql_or_is_approximate():
    assert set(SQL) | APPROXIMATE_QUERIES == set(QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    plan, actual = runs.outcomes[name].result()
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
    if runs.kind == "odd_data":
        assert actual.num_rows > 0
    if name in APPROXIMATE_QUERIES:
        assert (actual.num_rows == 0) == (runs.kind == "empty_data")
        return
    expected = run_sql(SQL[name], runs.data_dir)
    if "user_sk" in actual.column_names and "user_sk" not in expected.column_names:
        actual = drop_surrogate_keys(actual)
    assert_same_table(actual, expected)
