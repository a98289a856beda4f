"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook.errors import SettingsError
from daybook.plans.defaults import REPORT_TIME
from daybook.plans.rates.sql import RATES_PAYLOAD_REJECTS
from daybook.plans.sessions.sql import DAILY_SESSION_HOURS
from daybook.sources import files
from daybook.sources.tables import read_table
from daybook.streaming import sql
from daybook.streaming.feed import FeedIngest
from daybook.streaming.payments import DailyRevenue
from daybook.streaming.rates import LakeLoad
from daybook.streaming.runner import process_available
from daybook.streaming.sessions import (
    ClosedSessions,
    DailyHours,
    HourlyActivity,
    UnclosedSessionAlerts,
)
from daybook.streaming.users import DimensionLoad
from tests.build import (
    Stop,
    make_arrow_table,
    parse_ts,
    make_df,
    collect_sorted,
    inject_failure,
)
from tests.compare import assert_matches_sql
from tests.odd_tables import write_tables

# Job class, reference SQL for its final result, and the number of tables committed per batch.
JOBS = [
    (ClosedSessions, sql.STREAM_CLOSED_SESSIONS, 1),
    (DailyHours, DAILY_SESSION_HOURS, 2),
    (HourlyActivity, sql.STREAM_HOURLY_ACTIVITY, 2),
    (UnclosedSessionAlerts, sql.STREAM_UNCLOSED_SESSION_ALERTS, 1),
    (FeedIngest, sql.STREAM_SESSION_FEED_INGEST, 1),
    (DailyRevenue, sql.STREAM_DAILY_USD_REVENUE, 2),
    (LakeLoad, sql.STREAM_RATES_LAKE_LOAD, 1),
]


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def deliver(inbox):
    def write_and_process(job, *rows):
        pq.write_table(
            make_arrow_table(job.source, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        process_available(job, str(inbox))
        return job.result()

    return write_and_process


@pytest.mark.parametrize(
    ("kind", "expected", "n_commits"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_results_match_sql_with_out_of_order_input_and_restarts(
    spark, odd_data, folder, inbox, monkeypatch, kind, expected, n_commits
):
    job_args = {
        DailyHours: [REPORT_TIME],
        DailyRevenue: [read_table(spark, odd_data, "rate_lake")],
    }.get(kind, [])
    table = pq.read_table(f"{odd_data}/{kind.source}.parquet")
    shuffled_indices = random.Random(7).sample(range(table.num_rows), table.num_rows)
    for part in range(3):
        pq.write_table(table.take(shuffled_indices[part::3]), inbox / f"{part}.parquet")

    class StopAfterCommitJob(kind):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise Stop("before the stream could note the batch")

    # Fail the second batch twice: first just before its last commit, then just after it.
    inject_failure(monkeypatch, files, "create_text", call=2 * n_commits)
    for failing_job_cls in (kind, StopAfterCommitJob):
        with pytest.raises(StreamingQueryException, match="Stop"):
            process_available(
                failing_job_cls(spark, folder, *job_args), str(inbox), max_files=1
            )
    job = kind(spark, folder, *job_args)
    process_available(job, str(inbox), max_files=1)
    # A file with no rows triggers an empty micro-batch.
    pq.write_table(table.slice(0, 0), inbox / "empty.parquet")
    process_available(job, str(inbox))
    assert_matches_sql(job.result(), expected, odd_data)
    if kind is LakeLoad:
        rejects_sql = f"SELECT response_id, reason FROM ({RATES_PAYLOAD_REJECTS})"
        assert_matches_sql(
            job.quarantine.read().select("response_id", "reason"), rejects_sql, odd_data
        )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (ClosedSessions, sql.STREAM_CLOSED_SESSIONS),
        (UnclosedSessionAlerts, sql.STREAM_UNCLOSED_SESSION_ALERTS),
    ],
    ids=["sessions", "alerts"],
)
def test_results_match_sql_after_each_batch_updating_subset_of_partitions(
    spark, tmp_path, kind, expected
):
    rng = random.Random(2)
    start = parse_ts("2025-10-01")
    events = [
        (
            event_id,
            rng.randint(1, 3),
            rng.choice(["open", "close"] * 2 + [None]),
            start + timedelta(hours=6 * slot),
        )
        for event_id, slot in enumerate(rng.choices(range(120), k=120))
    ]
    events.sort(
        key=lambda event: event[3] + timedelta(days=rng.choice([0] * 12 + [1, 3, 10]))
    )
    job = kind(spark, str(tmp_path / "job"))
    for batch_id, end in enumerate(range(20, 121, 20)):
        job.apply(make_df(spark, job.source, events[end - 20 : end]), batch_id)
        assert_matches_sql(
            job.result(), expected, write_tables(tmp_path, {job.source: events[:end]})
        )


def test_late_event_retracts_session_without_rewriting_older_partitions(
    spark, folder, deliver
):
    job = ClosedSessions(spark, folder)
    old_session = [
        (1, 2, "open", parse_ts("2025-01-01 08:00")),
        (2, 2, "close", parse_ts("2025-01-01 09:00")),
    ]
    deliver(job, *old_session, (3, 1, "open", parse_ts("2025-01-01 10:00")))
    old_files = job.links.read(job.links.table.dates[:1]).inputFiles()

    assert collect_sorted(
        deliver(job, (4, 1, "close", parse_ts("2025-03-01"))), "open_id", "close_id"
    ) == [(1, 2), (3, 4)]
    assert collect_sorted(
        deliver(job, (5, 1, None, parse_ts("2025-02-01"))), "open_id", "close_id"
    ) == [(1, 2)]
    assert job.links.read(job.links.table.dates[:1]).inputFiles() == old_files


@pytest.mark.parametrize(("kind", "n_written"), [(ClosedSessions, 3), (DailyHours, 5)])
def test_late_event_writes_only_changed_rows(spark, tmp_path, kind, n_written):
    job = kind(spark, str(tmp_path), *([REPORT_TIME] if kind is DailyHours else []))
    times = [parse_ts("2025-10-22") + timedelta(hours=12 * slot) for slot in range(16)]
    events = [
        (user, ["open", "close"][slot % 2], time)
        for user in range(5)
        for slot, time in enumerate(times)
    ]
    job.apply(
        make_df(
            spark,
            job.source,
            [(event_id, *event) for event_id, event in enumerate(events)],
        ),
        0,
    )
    initial_files = set(tmp_path.rglob("*.parquet"))
    job.apply(
        make_df(spark, job.source, [(1000, 3, None, parse_ts("2025-10-22 06:00"))]), 1
    )
    written_user_ids = [
        pq.ParquetFile(path).read()["id_user"]
        for path in set(tmp_path.rglob("*.parquet")) - initial_files
    ]
    assert [user for users in written_user_ids for user in users.to_pylist()] == [
        3
    ] * n_written


def test_alert_is_triggered_by_other_users_events_and_retracted_by_late_close(
    spark, folder, deliver
):
    job = UnclosedSessionAlerts(spark, folder)
    assert deliver(
        job,
        (1, 1, "open", parse_ts("2025-01-01 20:00")),
        (2, 2, None, parse_ts("2025-01-02 08:00")),
    ).isEmpty()
    assert collect_sorted(
        deliver(job, (3, 2, None, parse_ts("2025-02-01"))), "open_id", "deadline"
    ) == [(1, parse_ts("2025-01-02 08:00"))]
    assert deliver(job, (4, 1, "close", parse_ts("2025-01-02 08:00"))).isEmpty()


def test_receipts_are_partitioned_by_route(spark, folder, deliver):
    job = FeedIngest(spark, folder)
    received_at = parse_ts("2025-01-03")
    deliver(
        job,
        *(
            (n, received_at, 1, "open", time)
            for n, time in enumerate(["2025-01-02", "2025-01-01", "soon"])
        ),
    )
    partition_dirs = {path.split("/")[-2] for path in job.receipts.read().inputFiles()}
    assert partition_dirs == {"route=accepted", "route=late", "route=rejected"}
    rejected_df = job.receipts.read().filter("route = 'rejected'")
    assert collect_sorted(rejected_df, "date_action", "broken_rules") == [
        ("soon", ["time_invalid"])
    ]


def test_dimension_load_is_idempotent_on_redelivery(spark, folder, inbox, deliver):
    job = DimensionLoad(spark, folder, make_df(spark, "dim_user", []))
    first_update, second_update = (
        (n, parse_ts(f"2025-01-0{n}"), None, "k", "a", country, "p")
        for n, country in ((1, "X"), (2, "Y"))
    )
    loaded_rows = collect_sorted(deliver(job, first_update, second_update))
    assert len(loaded_rows) == 2
    assert collect_sorted(deliver(job, first_update)) == loaded_rows
    with pytest.raises(SettingsError):
        process_available(job, str(inbox), max_files=1)
