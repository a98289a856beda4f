"""Tests for erasing departed users' data. All users are synthetic."""

import pytest

from daybook.errors import DataQualityError, SettingsError
from daybook.plans.warehouse.erasure import UserTables, erase_departed_users
from daybook.sources import files
from daybook.sources.stored import SnapshotTable
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure

BEFORE = parse_ts("2025-10-29 23:59:59")
CUTOFF = parse_ts("2025-10-30")
ENDS = [("gone", BEFORE), ("gone", parse_ts("2020-01-01"))]
ENDS += [("just", CUTOFF), ("open", BEFORE), ("open", None), (None, BEFORE)]
ROWS = {
    "payments": [
        (payment_id, user_id, BEFORE, None, None, None)
        for payment_id, user_id in [(1, 1), (1, 1), (2, 2), (3, 3)]
    ],
    "users_sessions": [
        (event_id, user_id, None, CUTOFF)
        for event_id, user_id in enumerate([1, 1, 2, 3, 4, 9])
    ],
    "user_accounts": [
        (1, "gone", None),
        (2, "gone", None),
        (3, "just", None),
        (4, None, None),
    ],
    "dim_user": [
        (str(index), key, None, None, None, None, valid_to)
        for index, (key, valid_to) in enumerate(ENDS)
    ],
}


@pytest.fixture
def reopen(spark, folder):
    def make_erasure_args(record_name="record"):
        tables = (
            SnapshotTable(spark, f"{folder}/{name}", make_df(spark, name, rows))
            for name, rows in ROWS.items()
        )
        return (
            UserTables(*tables),
            CUTOFF,
            SnapshotTable(spark, f"{folder}/{record_name}"),
        )

    return make_erasure_args


def test_erasure_resumes_after_failure_and_is_idempotent(reopen, monkeypatch):
    inject_failure(monkeypatch, files, "create_text", call=5)
    with pytest.raises(Stop):
        erase_departed_users(*reopen())
    assert collect_sorted(erase_departed_users(*reopen())) == [
        ("gone", "2025-10-29 23:59:59.000000", 2, 2, 3, 2)
    ]

    tables, _, erasure_log = reopen()
    assert collect_sorted(tables.payments.read(), "payment_id", "id_user") == [
        (1, None),
        (1, None),
        (2, None),
        (3, 3),
    ]
    assert collect_sorted(tables.users_sessions.read()) == ROWS["users_sessions"][3:]
    assert collect_sorted(tables.user_accounts.read()) == ROWS["user_accounts"][2:]
    assert collect_sorted(tables.dim_user.read()) == ROWS["dim_user"][2:]
    assert erase_departed_users(*reopen("second-record")).isEmpty()
    with pytest.raises(SettingsError):
        erase_departed_users(tables, BEFORE, erasure_log)


def test_erasure_fails_when_older_snapshot_retains_rows(reopen):
    events_table = reopen()[0].users_sessions
    events_table.publish(events_table.read())
    with pytest.raises(DataQualityError, match=events_table.location):
        erase_departed_users(*reopen())
