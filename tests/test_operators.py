"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.operators import ordered
from daybook.operators.components import connected_components
from daybook.operators.ordered import SLICE_ROWS_SETTING, OrderedRows
from daybook.operators.point_in_time import SHORT_HISTORY_SETTING, attach_version
from daybook.plans.rates import sql as rate_sql
from daybook.plans.rates.correlation import move_correlations
from daybook.plans.rates.cross_rates import cross_table
from daybook.plans.users.loads import USER_DIMENSION
from daybook.sources.tables import read_table
from tests.build import parse_ts, make_df, collect_sorted
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"), [(1, 1023), (100, 1023), (1, 3), (10_000, 1023)]
)
def test_sliced_windows_match_native_windows(
    spark, configure, monkeypatch, keys, slice_rows, max_cuts
):
    configure({SLICE_ROWS_SETTING: slice_rows})
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = random.Random(3)
    df = make_df(
        spark,
        "key string, time int, id int, value int",
        [
            (
                rng.choice(["hot"] * 5 + ["a", "b", None]),
                rng.choice([None, 1, 2, 3]),
                n,
                rng.choice([None, -n, n]),
            )
            for n in range(300)
        ],
    )
    sliced = (
        OrderedRows.of(df, keys, ["time", "id"])
        .with_next(following="value")
        .with_previous(preceding="value")
        .with_max_before("highest", F.col("value"))
        .with_row_number("number")
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = df.select(
        "*",
        F.lead("value").over(window),
        F.lag("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.row_number().over(window),
    )
    assert collect_sorted(sliced.to_frame()) == collect_sorted(expected)


@pytest.mark.parametrize("short_history", [0, 30, 1000])
def test_point_in_time_join_attaches_version_valid_at_event_time(
    spark, configure, short_history
):
    configure({SHORT_HISTORY_SETTING: short_history, SLICE_ROWS_SETTING: 100})
    rng = random.Random(5)
    timestamps = [parse_ts("2025-01-01") + timedelta(hours=n) for n in range(150)]
    periods = [("nested", timestamps[n], timestamps[-n - 1]) for n in range(1, 70, 2)]
    keys = ["tangled"] * 6 + ["short", None]
    periods += [
        (rng.choice(keys), rng.choice(timestamps), rng.choice(timestamps))
        for _ in range(150)
    ]
    versions = [
        (f"v{n}", key, None, None, None, start, end)
        for n, (key, start, end) in enumerate(periods)
    ]
    facts = [
        (key, ts)
        for key in ("nested", "tangled", "short", "unknown", None)
        for ts in timestamps
    ]
    facts = [(fact_id, *fact) for fact_id, fact in enumerate(facts)]

    def get_expected_sk(key, ts):
        matches = [
            (start, sk)
            for sk, bk, *_, start, end in versions
            if key and bk == key and start <= ts < end
        ]
        return max(matches)[1] if matches else None

    facts_df = make_df(spark, "id int, user_bk string, time timestamp_ntz", facts)
    joined_df = attach_version(
        facts_df,
        "time",
        make_df(spark, "dim_user", versions),
        USER_DIMENSION,
        ["user_sk"],
    )
    assert collect_sorted(joined_df) == [
        (fact_id, key, ts, get_expected_sk(key, ts)) for fact_id, key, ts in facts
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, "a int, b int", chain + star + cycle))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001, 2002],
    ]


@pytest.mark.parametrize(
    ("matrix", "sql"),
    [
        (cross_table, rate_sql.RATES_CROSS_PAIRS),
        (move_correlations, rate_sql.RATES_RETURN_CORRELATION),
    ],
    ids=["cross rates", "correlations"],
)
def test_matrix_blocks_cover_each_pair_exactly_once(spark, odd_data, matrix, sql):
    assert_matches_sql(
        matrix(read_table(spark, odd_data, "rate_lake"), block_size=2), sql, odd_data
    )
