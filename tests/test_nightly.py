"""Tests for the nightly run's settings validation, failure isolation and recovery."""

from dataclasses import replace

import pytest

from daybook.errors import SettingsError
from daybook.plans.defaults import LOAD_TIME, RATE_DAY, REPORT_TIME
from daybook.plans.rates.sql import RATES_DAILY_LOAD
from daybook.plans.sessions.sql import DAILY_SESSION_HOURS
from daybook.plans.warehouse import nightly
from daybook.plans.warehouse.nightly import NightlySettings, run_nightly
from daybook.plans.warehouse.sql import NIGHTLY_WAREHOUSE_RUN
from daybook.sources import files
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import Response
from daybook.sources.stored import SnapshotTable
from tests.build import collect_sorted, inject_failure
from tests.compare import assert_matches_sql
from tests.odd_tables import write_tables


@pytest.fixture
def settings(small_data, folder):
    return NightlySettings(small_data, folder, REPORT_TIME, LOAD_TIME, RATE_DAY)


@pytest.mark.parametrize(
    "change", [{"output": ""}, {"load_time": None}, {"rate_day": "tomorrow"}]
)
def test_invalid_settings_are_rejected(settings, change):
    with pytest.raises(SettingsError, match=next(iter(change))):
        replace(settings, **change)


def test_restart_reruns_only_failed_job(spark, settings, folder, monkeypatch):
    inject_failure(monkeypatch, nightly, "daily_hours")
    with pytest.raises(ExceptionGroup, match="daily_session_hours"):
        run_nightly(spark, settings)
    assert files.list_names(spark, settings.run_log) == [
        "rates_daily_load.json",
        "user_dimension_load.json",
    ]

    assert_matches_sql(
        run_nightly(spark, settings), NIGHTLY_WAREHOUSE_RUN, settings.data_dir
    )
    assert SnapshotTable(spark, f"{folder}/dim_user").version == 1
    report = SnapshotTable(spark, f"{folder}/daily_session_hours")
    lake = RateLake(spark, f"{folder}/rates")
    assert_matches_sql(report.read(), DAILY_SESSION_HOURS, settings.data_dir)
    assert_matches_sql(lake.read(), RATES_DAILY_LOAD, settings.data_dir)


def test_nightly_run_fetches_rates_from_service(spark, settings, tmp_path):
    def fake_fetch(request, attempt, timeout_seconds):
        """Return a single synthetic rate."""
        return Response(200, '{"rates":{"A":2}}')

    data_dir = write_tables(tmp_path, {"rate_bases": [("USD", RATE_DAY)]})
    run_nightly(spark, replace(settings, data_dir=data_dir), fake_fetch)
    assert collect_sorted(RateLake(spark, f"{settings.output}/rates").read()) == [
        ("USD", RATE_DAY, "A", 2, RATE_DAY)
    ]
