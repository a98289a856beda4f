"""Tests that streaming jobs minimize scans of each micro-batch and handle skewed or malformed input."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from daybook.operators.ordered import SLICE_ROWS_SETTING
from daybook.streaming import links
from daybook.streaming.sessions import ClosedSessions, HourlyActivity
from tests.build import parse_ts, make_df, collect_sorted

START = parse_ts("2025-10-01")


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a factory for file-backed event DataFrames that mimic streaming micro-batches."""

    def make_parquet_batch(events):
        path = str(tmp_path_factory.mktemp("batch") / "events")
        make_df(spark, "users_sessions", events).write.parquet(path)
        return spark.read.parquet(path)

    return make_parquet_batch


def count_rows_read(spark, action):
    """Run ``action`` and return the number of rows its tasks read from files."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def make_round_robin_events(event_ids, n_users):
    """Generate one event per second, with each user in turn opening and closing a session."""
    return [
        (n, n // 2 % n_users, ["open", "close"][n % 2], START + timedelta(seconds=n))
        for n in event_ids
    ]


def test_pairing_scans_each_batch_twice(spark, folder, stored):
    job = ClosedSessions(spark, folder)
    first_batch = stored(make_round_robin_events(range(1001), 5))
    second_batch = stored(make_round_robin_events(range(1001, 2000), 5))
    assert 1000 < count_rows_read(spark, lambda: job.apply(first_batch, 0)) < 2100
    n_stored_links = job.links.read().count()
    assert (
        1000
        < count_rows_read(spark, lambda: job.apply(second_batch, 1)) - n_stored_links
        < 2100
    )
    assert collect_sorted(job.result(), "open_id", "close_id") == [
        (n, n + 1) for n in range(0, 2000, 2)
    ]


def test_skewed_user_is_split_across_partitions_for_new_and_stored_events(
    spark, folder, configure, monkeypatch
):
    configure(
        {
            SLICE_ROWS_SETTING: 400,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    original_difference = links.difference
    max_partition_sizes = []

    def difference_spy(old_df, new_df):
        partition_counts_df = new_df.groupBy(F.spark_partition_id()).agg(
            F.count("next_id").alias("n_links")
        )
        max_partition_sizes.append(
            max(row.n_links for row in partition_counts_df.collect())
        )
        return original_difference(old_df, new_df)

    monkeypatch.setattr(links, "difference", difference_spy)
    job = ClosedSessions(spark, folder)
    job.apply(make_df(spark, job.source, make_round_robin_events(range(6000), 1)), 0)
    job.apply(make_df(spark, job.source, [(6000, 0, None, START)]), 1)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 2000
    assert collect_sorted(job.result(), "open_id", "close_id") == [
        (n, n + 1) for n in range(2, 6000, 2)
    ]


@pytest.mark.parametrize(
    "slice_rows", [1, 1_000_000], ids=["every event cuts", "none cuts"]
)
def test_pairing_handles_nulls_duplicates_and_empty_batches(
    spark, folder, configure, slice_rows
):
    configure({SLICE_ROWS_SETTING: slice_rows})
    t1, t2, t3, t4 = (START + timedelta(hours=n) for n in range(1, 5))
    # These malformed events are synthetic test data.
    batches = [
        [
            (1, 1, "open", t1),
            (1, 1, "open", t1),
            (2, None, "open", t1),
            (3, None, "close", t2),
        ],
        [],
        [
            (4, 1, "close", t2),
            (4, 1, "close", t2),
            (5, 2, "open", None),
            (6, 2, "close", t2),
        ],
        [
            (None, 1, "open", t3),
            (4, 1, "close", t4),
            (7, 2, "open", t3),
            (8, 2, None, t4),
        ],
    ]
    job = ClosedSessions(spark, folder)
    for batch_id, events in enumerate(batches):
        job.apply(make_df(spark, job.source, events), batch_id)
    assert collect_sorted(job.result()) == [
        (None, 4, 1, t3, t4),
        (1, 4, 1, t1, t2),
        (2, 3, None, t1, t2),
        (5, 6, 2, None, t2),
    ]


def test_hourly_counts_scan_batch_twice_and_stored_events_once(spark, folder, stored):
    job = HourlyActivity(spark, folder)
    batch = stored(make_round_robin_events(range(1000), 5))
    assert 1000 < count_rows_read(spark, lambda: job.apply(batch, 0)) <= 3000
    assert collect_sorted(job.result()) == [(START, 500, 500, 0, 5)]


def test_hourly_counts_handle_nulls_duplicates_extreme_timestamps_and_empty_batches(
    spark, folder, configure
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    # These malformed events are synthetic test data. The third timestamp falls in Berlin's DST gap.
    times = [
        "0001-01-01 00:10",
        "1969-12-31 23:59:59.999999",
        "2025-03-30 02:30",
        "9999-12-31 23:59:59",
    ]
    boundary_events = [(1, 1, "open", parse_ts(time)) for time in times]
    null_events = [(2, None, "close", START), (3, 1, None, START)]
    job = HourlyActivity(spark, folder)
    for batch_id, events in enumerate(
        [
            boundary_events + null_events + null_events,
            [],
            [*null_events, (4, 2, None, START)],
            boundary_events,
        ]
    ):
        job.apply(make_df(spark, job.source, events), batch_id)
    boundary_counts = [(parse_ts(f"{time[:13]}:00"), 1, 0, 0, 1) for time in times]
    assert collect_sorted(job.result()) == sorted(
        [*boundary_counts, (START, 0, 1, 2, 2)]
    )


def test_hourly_counts_commit_nothing_when_batch_has_null_timestamp(spark, folder):
    job = HourlyActivity(spark, folder)
    with pytest.raises(TypeError):
        job.apply(
            make_df(spark, job.source, [(1, 1, "open", START), (2, 1, "close", None)]),
            0,
        )
    assert (job.events.version, job.counts.version) == (0, 0)
