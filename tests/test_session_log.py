"""Tests for loading the session feed into the log table. All receipts, including invalid ones, are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from daybook.plans.sessions.log import load_feed
from daybook.sources.stored import SnapshotTable
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure

RECEIVED_AT = parse_ts("2024-02-01")
EXISTING_EVENT = (40, 1, "open", parse_ts("2024-01-01 10:00"))
RECEIPTS = [
    (9, RECEIVED_AT, 2, None, "2024-01-31"),
    (5, RECEIVED_AT, 1, "close", "2024-01-31 08:00:00.5"),
    (5, RECEIVED_AT, 1, "close", "2024-01-31 08:00:00.5"),
    (7, RECEIVED_AT, None, "disconnected", "2024-01-32"),
]
EXPECTED_EVENTS = [
    EXISTING_EVENT,
    (41, 1, "close", parse_ts("2024-01-31 08:00:00.5")),
    (42, 2, None, parse_ts("2024-01-31")),
]


@pytest.fixture
def load(spark, folder):
    history = make_df(spark, "users_sessions", [EXISTING_EVENT])
    return lambda receipts: collect_sorted(
        load_feed(
            make_df(spark, "session_feed", receipts), "logs.events", folder, history
        )
    )


def test_assigns_ids_to_valid_receipts_and_quarantines_invalid_ones(
    spark, load, folder
):
    assert load(RECEIPTS) == EXPECTED_EVENTS
    assert collect_sorted(SnapshotTable(spark, f"{folder}/quarantine").read()) == [
        (
            *RECEIPTS[3],
            ["user_null", "time_invalid", "action_not_allowed", "action_too_long"],
        )
    ]


def test_incremental_loads_append_only_new_receipts(spark, load, folder):
    load(RECEIPTS)
    assert load(RECEIPTS) == EXPECTED_EVENTS
    assert load([RECEIPTS[0], (3, RECEIVED_AT, 2, None, "2024-01-31")]) == [
        *EXPECTED_EVENTS,
        (43, 2, None, parse_ts("2024-01-31")),
    ]
    assert SnapshotTable(spark, f"{folder}/quarantine").read().count() == 1


def test_failed_load_can_be_retried(load, monkeypatch):
    inject_failure(monkeypatch, DataFrameWriter, "insertInto")
    with pytest.raises(Stop):
        load(RECEIPTS)
    assert load(RECEIPTS) == EXPECTED_EVENTS
