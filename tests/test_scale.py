"""Physical plan properties that only matter on large or skewed data."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.operators import point_in_time
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import SLICE_ROWS_SETTING
from daybook.operators.quality import find_orphan_keys
from daybook.plans.rates import queries as rates
from daybook.plans.sessions import queries as sessions
from daybook.plans.sessions.pairing import pair_events
from daybook.plans.users.loads import USER_DIMENSION
from daybook.sources.rate_lake import RateLake
from tests.build import parse_ts, make_df, get_physical_plan, collect_sorted


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})


def test_ten_day_filter_is_pushed_down_to_scan(spark, small_data):
    plan = get_physical_plan(sessions.daily_session_hours(spark, small_data))
    assert (
        "GreaterThanOrEqual(date_action,2025-10-21T00:00), LessThan(date_action,2025-10-31T00:00)"
        in plan
    )
    assert plan.count("Window") == 1 and "Python" not in plan


def test_unused_columns_are_pruned(spark, small_data):
    assert "struct<base_currency:string,logical_date:date>" in get_physical_plan(
        rates.rates_pending_requests(spark, small_data)
    )


def test_rate_lake_read_prunes_partitions(spark, folder):
    lake = RateLake(spark, folder)
    day = date(2025, 7, 1)
    lake.replace_days(make_df(spark, "rate_lake", [("USD", day, "A", 1.0, day)]))
    plan = get_physical_plan(
        lake.read().filter(
            (F.col("base_currency") == "USD") & (F.col("logical_date") == day)
        )
    )
    partition_filters = plan.partition("PartitionFilters")[2].partition(
        "PushedFilters"
    )[0]
    assert "= USD" in partition_filters and "= 2025-07-01" in partition_filters


def test_rank_limit_is_applied_before_shuffle(spark, small_data):
    assert "10, Partial" in get_physical_plan(
        sessions.top_users_by_day(spark, small_data)
    )


@pytest.mark.parametrize(
    "query",
    [rates.rates_daily_moves, rates.rates_spike_check, rates.rates_monthly_summary],
)
def test_rate_series_queries_shuffle_once(spark, small_data, query):
    assert get_physical_plan(query(spark, small_data)).count("Exchange") == 1


def test_skewed_user_with_identical_timestamps_is_split_across_partitions(
    spark, configure
):
    configure(
        {
            SLICE_ROWS_SETTING: 2000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    events = spark.range(60_000).select(
        "id",
        F.when(F.col("id") < 40_000, 0).otherwise(F.col("id")).alias("id_user"),
        F.lit("open").alias("action"),
        F.lit("2025-10-30").cast("timestamp_ntz").alias("date_action"),
    )
    partition_counts_df = (
        pair_events(events).groupBy(F.spark_partition_id(), "next_time").count()
    )
    row_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(row_counts) == 60_000
    assert max(row_counts) < 12_000


def test_window_plan_is_lazy_and_independent_of_input_size(spark):
    def get_plan_operators(n_rows):
        fail_on_read = F.when(
            F.col("id") >= 0, F.raise_error("read too early")
        ).otherwise(F.col("id"))
        event_time = F.timestamp_seconds("id").cast("timestamp_ntz")
        events = (
            spark.range(n_rows)
            .filter(fail_on_read > 0)
            .select("id", F.col("id") % 7, F.lit("open"), event_time)
        )
        return re.findall(
            r"[+:]- (\w+)",
            get_physical_plan(
                pair_events(events.toDF("id", "id_user", "action", "date_action"))
            ),
        )

    assert get_plan_operators(500_000) == get_plan_operators(10**12)


def test_point_in_time_join_with_long_history_is_lazy_and_scans_facts_once(spark):
    times = [parse_ts("2025-01-01") + timedelta(days=n) for n in range(102)]
    versions = make_df(
        spark,
        "dim_user",
        [(str(n), "long", None, None, None, *times[n : n + 2]) for n in range(101)],
    )
    facts = spark.range(10).select(
        F.raise_error("read too early").cast("string").alias("user_bk"),
        F.localtimestamp().alias("time"),
    )
    assert (
        get_physical_plan(
            point_in_time.attach_version(
                facts, "time", versions, USER_DIMENSION, ["user_sk"]
            )
        ).count("Range")
        == 1
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 20 > 0, 0).otherwise(F.col("id"))
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    totals = joined.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_find_orphan_keys_shuffles_once_without_sort_or_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    child_df = make_df(spark, "key string", [("kept",), ("lost",), ("lost",), (None,)])
    parent_df = make_df(
        spark, "key string", [("kept",), ("kept",), ("unused",), (None,)]
    )
    orphans_df = find_orphan_keys(child_df, parent_df, "key")
    plan = get_physical_plan(orphans_df)
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Join" not in plan
    assert collect_sorted(orphans_df) == [("lost", 2)]
