"""Tests for SCD merge rules and dimension load guarantees. All people and places are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from daybook.errors import DataQualityError
from daybook.operators import scd
from daybook.operators.reduce import latest_per_key
from daybook.operators.scd import MIN_VALID_FROM, MAX_VALID_TO
from daybook.plans.users import facts, history, loads, repairs
from daybook.sources import files
from daybook.sources.scratch import scratch_table
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_table, read_tables
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure

EARLIER = parse_ts("2023-05-05")
LOAD = parse_ts("2024-02-01")
LATER = parse_ts("2024-02-02")

# Each case maps a business key to (stored versions, staged values, expected versions).
# Values are encoded as three characters (name, country, city), with "-" for null. An expected version
# is (values, valid_to); "new" marks a current version that starts at the load time.
CASES = {
    "unchanged": ([("aXp", MAX_VALID_TO)], "aXp", [("aXp", MAX_VALID_TO)]),
    "new key": ([], "aXp", [("aXp", "new")]),
    "not staged": ([("aXp", MAX_VALID_TO)], None, [("aXp", MAX_VALID_TO)]),
    "renamed": (
        [("aXq", EARLIER), ("aXp", MAX_VALID_TO)],
        "bXp",
        [("aXq", EARLIER), ("bXp", MAX_VALID_TO)],
    ),
    "moved": ([("aXp", MAX_VALID_TO)], "aXq", [("aXp", LOAD), ("aXq", "new")]),
    "moved and renamed": (
        [("aXp", MAX_VALID_TO)],
        "bYq",
        [("aXp", LOAD), ("bYq", "new")],
    ),
    "null end is not current": (
        [("aXp", None)],
        "aXp",
        [("aXp", None), ("aXp", "new")],
    ),
    "only past versions": (
        [("aXp", EARLIER)],
        "aXp",
        [("aXp", EARLIER), ("aXp", "new")],
    ),
    "city filled in": ([("aX-", MAX_VALID_TO)], "aXq", [("aX-", MAX_VALID_TO)]),
    "null city blocks a rename": (
        [("aX-", MAX_VALID_TO)],
        "bX-",
        [("aX-", MAX_VALID_TO)],
    ),
    "name filled in": ([("-Xp", MAX_VALID_TO)], "bXp", [("-Xp", MAX_VALID_TO)]),
    "moved to a null city": (
        [("aXp", MAX_VALID_TO)],
        "aY-",
        [("aXp", LOAD), ("aY-", "new")],
    ),
    "two current versions": (
        [("aXp", MAX_VALID_TO), ("aXq", MAX_VALID_TO)],
        "aXq",
        [("aXp", LOAD), ("aXq", MAX_VALID_TO)],
    ),
}


def values(encoded):
    return tuple(None if char == "-" else char for char in encoded)


def collect_without_surrogate_keys(versions):
    return collect_sorted(versions, *loads.USER_DIMENSION.columns[1:])


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        (f"{key} {index}", key, *values(encoded), MIN_VALID_FROM, valid_to)
        for key, (stored, _, _) in CASES.items()
        for index, (encoded, valid_to) in enumerate(stored)
    ]
    return make_df(spark, "dim_user", rows)


@pytest.fixture(scope="module")
def staging(spark):
    return make_df(
        spark,
        "stg_user",
        [(key, *values(staged)) for key, (_, staged, _) in CASES.items() if staged],
    )


@pytest.fixture(scope="module")
def merged(versions, staging):
    return collect_without_surrogate_keys(
        scd.merge_batch(versions, staging, loads.USER_DIMENSION, LOAD)
    )


@pytest.fixture
def dimension(spark, folder, versions):
    return SnapshotTable(spark, folder, versions)


@pytest.fixture
def odd_dimension(spark, odd_data):
    return scratch_table(spark, "dimension", read_table(spark, odd_data, "dim_user"))


@pytest.mark.parametrize("case", CASES)
def test_merge_batch_produces_expected_versions(merged, case):
    expected = [
        (
            case,
            *values(encoded),
            *(
                (LOAD, MAX_VALID_TO)
                if valid_to == "new"
                else (MIN_VALID_FROM, valid_to)
            ),
        )
        for encoded, valid_to in CASES[case][2]
    ]
    assert sorted((row for row in merged if row[0] == case), key=repr) == sorted(
        expected, key=repr
    )


def test_merge_batch_supports_custom_dimension_spec(spark):
    spec = scd.DimensionSpec(
        "sk", ("shop", "item"), overwritten=("label", "colour"), versioned=("price",)
    )
    schema = "shop int, item int, label string, colour string, price int"
    initial_df = scd.new_versions(
        make_df(spark, schema, [(1, 1, "a", "red", 5), (1, 2, "b", "red", 6)]),
        spec,
        EARLIER,
    )
    batch_df = make_df(
        spark,
        schema,
        [(1, 1, "a", "blue", 5), (1, 2, "b", "red", 7), (2, 1, "c", "red", 8)],
    )
    assert collect_sorted(
        scd.merge_batch(initial_df, batch_df, spec, LOAD).drop("sk")
    ) == [
        (1, 1, "a", "blue", 5, EARLIER, MAX_VALID_TO),
        (1, 2, "b", "red", 6, EARLIER, LOAD),
        (1, 2, "b", "red", 7, LOAD, MAX_VALID_TO),
        (2, 1, "c", "red", 8, LOAD, MAX_VALID_TO),
    ]


def test_load_is_idempotent_and_preserves_surrogate_keys(spark, dimension, staging):
    first_load = collect_sorted(loads.load_batch(dimension, staging, LOAD))
    assert (
        collect_sorted(
            loads.load_batch(SnapshotTable(spark, dimension.root), staging, LATER)
        )
        == first_load
    )


def test_incremental_load_does_not_read_or_rewrite_expired_versions(
    spark, dimension, staging
):
    history_files = {
        path
        for path in loads.load_batch(dimension, staging, LOAD).inputFiles()
        if "part=settled" in path
    }
    assert dimension.read_unsettled().filter(~scd.is_current()).isEmpty()
    updated_df = loads.load_batch(
        dimension, make_df(spark, "stg_user", [("moved", "a", "Z", "r")]), LATER
    )
    assert set() < history_files < set(updated_df.inputFiles())
    written_df = spark.read.parquet(*set(updated_df.inputFiles()) - history_files)
    assert collect_sorted(
        written_df.filter(~scd.is_current()), "user_bk", scd.VALID_TO
    ) == [("moved", LATER)]
    assert collect_sorted(
        history.format_load_result(updated_df).filter("user_bk = 'moved'"), "old_sk"
    ) == [(None,), (None,), ("moved 0",)]


def test_failed_load_leaves_dimension_unchanged(spark, dimension, staging, monkeypatch):
    before = collect_sorted(loads.load_batch(dimension, staging, LOAD))
    inject_failure(monkeypatch, files, "create_text")
    with pytest.raises(Stop):
        loads.load_batch(
            dimension, make_df(spark, "stg_user", [("moved", "a", "Z", "r")]), LATER
        )
    assert collect_sorted(SnapshotTable(spark, dimension.root).read()) == before


def test_null_safe_load_treats_null_as_a_value(spark, folder):
    cases = {
        "filled": ("aX-", "aXq"),
        "cleared": ("aXp", "aX-"),
        "renamed": ("aX-", "bX-"),
        "unnamed": ("aXp", "-Xp"),
    }
    rows = [
        (key, key, *values(old), MIN_VALID_FROM, MAX_VALID_TO)
        for key, (old, _) in cases.items()
    ]
    stored_df = make_df(spark, "dim_user", rows)
    staged_df = make_df(
        spark, "stg_user", [(key, *values(new)) for key, (_, new) in cases.items()]
    )
    updated_df = loads.load_batch(
        SnapshotTable(spark, folder, stored_df),
        staged_df,
        LOAD,
        replace(loads.USER_DIMENSION, null_safe=True),
    )
    assert set(collect_without_surrogate_keys(updated_df)) == {
        ("filled", "a", "X", None, MIN_VALID_FROM, LOAD),
        ("filled", "a", "X", "q", LOAD, MAX_VALID_TO),
        ("cleared", "a", "X", "p", MIN_VALID_FROM, LOAD),
        ("cleared", "a", "X", None, LOAD, MAX_VALID_TO),
        ("renamed", "b", "X", None, MIN_VALID_FROM, MAX_VALID_TO),
        ("unnamed", None, "X", "p", MIN_VALID_FROM, MAX_VALID_TO),
    }


def test_default_load_time_produces_contiguous_versions(dimension, staging):
    moved_df = loads.load_batch(dimension, staging).filter("user_bk = 'moved'")
    (_, old_valid_to), (new_valid_from, _) = collect_sorted(
        moved_df, scd.VALID_FROM, scd.VALID_TO
    )
    assert LATER < old_valid_to == new_valid_from < MAX_VALID_TO


@pytest.mark.parametrize("load", [loads.load_batch, loads.load_in_steps])
@pytest.mark.parametrize("keys", [["k", "k"], [None]])
def test_duplicate_or_null_staging_keys_fail_before_write(
    spark, dimension, tmp_path, load, keys
):
    with pytest.raises(DataQualityError):
        load(
            dimension,
            make_df(spark, "stg_user", [(key, "a", "X", "p") for key in keys]),
            LOAD,
        )
    assert not list(tmp_path.iterdir())


def test_interrupted_load_in_steps_completes_on_rerun(
    spark, dimension, staging, monkeypatch
):
    inject_failure(monkeypatch, SnapshotTable, "advance", call=2)
    with pytest.raises(Stop):
        loads.load_in_steps(dimension, staging, LOAD)
    reopened_table = SnapshotTable(spark, dimension.root)
    resumed_df = loads.load_in_steps(reopened_table, staging, LATER)
    validity_intervals = collect_sorted(
        resumed_df.filter("user_bk = 'moved'"), scd.VALID_FROM, scd.VALID_TO
    )
    assert validity_intervals == [(MIN_VALID_FROM, LOAD), (LATER, MAX_VALID_TO)]
    assert collect_sorted(
        loads.load_in_steps(reopened_table, staging)
    ) == collect_sorted(resumed_df)


def test_create_tables_twice_leaves_one_version_per_key(spark, staging, folder):
    for _ in range(2):
        loads.create_tables(staging, "people", folder)
    assert collect_sorted(spark.table("people.stg_user")) == collect_sorted(staging)
    assert collect_without_surrogate_keys(spark.table("people.dim_user")) == [
        (*row, MIN_VALID_FROM, MAX_VALID_TO) for row in collect_sorted(staging)
    ]


@pytest.mark.parametrize("null_safe", [False, True])
def test_single_pass_merge_matches_sequential_loads(
    spark, odd_data, odd_dimension, null_safe
):
    spec = replace(loads.USER_DIMENSION, null_safe=null_safe)
    feed_df = read_table(spark, odd_data, "user_feed").dropna(subset="user_bk")
    batches_df = latest_per_key(feed_df, ["user_bk", "load_ts"], ["change_id"])
    single_pass_rows = collect_without_surrogate_keys(
        scd.merge_batches(odd_dimension.read(), batches_df, spec, "load_ts")
    )
    for (load_time,) in collect_sorted(batches_df.select("load_ts").distinct()):
        loads.load_batch(
            odd_dimension,
            batches_df.filter(F.col("load_ts") == str(load_time)),
            load_time,
            spec,
        )
    assert single_pass_rows == collect_without_surrogate_keys(odd_dimension.read())


def test_resumed_replay_applies_each_batch_exactly_once(
    spark, odd_data, odd_dimension, monkeypatch
):
    feed_df = read_table(spark, odd_data, "user_feed")
    quarantine = scratch_table(spark, "quarantine")
    baseline_table = scratch_table(spark, "twin", odd_dimension.read())
    expected_df = loads.replay_feed(
        baseline_table, feed_df, scratch_table(spark, "twin-quarantine")
    )

    inject_failure(monkeypatch, odd_dimension, "advance", call=2)
    with pytest.raises(Stop):
        loads.replay_feed(odd_dimension, feed_df, quarantine, batches_per_pass=2)
    reopened_table = SnapshotTable(spark, odd_dimension.root)
    assert loads.get_last_batch_time(reopened_table) == parse_ts("2025-11-03 02:00")

    resumed_df = loads.replay_feed(
        reopened_table, feed_df, quarantine, batches_per_pass=2
    )
    assert collect_without_surrogate_keys(resumed_df) == collect_without_surrogate_keys(
        expected_df
    )
    assert (
        collect_sorted(quarantine.read())
        == collect_sorted(feed_df.filter("user_bk is null").distinct())
        != []
    )


def test_replay_reapplies_rolled_back_batches(spark, dimension):
    records = [
        (1, LOAD, None, "moved", "a", "Y", "q"),
        (2, LATER, None, "moved", "a", "Z", "r"),
    ]
    feed_df = make_df(spark, "user_feed", records)
    quarantine = scratch_table(spark, "quarantine")
    expected = collect_without_surrogate_keys(
        loads.replay_feed(dimension, feed_df, quarantine)
    )
    assert repairs.roll_back(dimension, LOAD).filter("reopened").first().country == "Y"
    assert (
        collect_without_surrogate_keys(
            loads.replay_feed(dimension, feed_df, quarantine)
        )
        == expected
    )


def test_stage_feed_quarantines_null_keys_and_returns_loadable_batch(
    spark, odd_data, odd_dimension
):
    feed_df = read_table(spark, odd_data, "user_feed")
    quarantine = scratch_table(spark, "quarantine")
    batch_df = loads.stage_feed(feed_df, scratch_table(spark, "staging"), quarantine)
    assert (
        collect_sorted(quarantine.read())
        == collect_sorted(feed_df.filter("user_bk is null").distinct())
        != []
    )
    current_df = loads.load_batch(
        odd_dimension, batch_df, parse_ts("2025-12-01")
    ).filter(scd.is_current())
    assert set(collect_sorted(batch_df, "user_bk")) <= set(
        collect_sorted(current_df, "user_bk")
    )


def test_inferred_members_are_added_once(spark, odd_data, odd_dimension):
    inputs = read_tables(spark, odd_data, "users_sessions", "user_accounts")
    original_df = odd_dimension.read()
    inferred_member = (
        loads.add_inferred_members(odd_dimension, *inputs)
        .filter("user_bk = 'stranger'")
        .first()
    )
    stored = collect_sorted(loads.read_stored_versions(odd_dimension))
    assert {
        *collect_sorted(original_df),
        (
            inferred_member.user_sk,
            "stranger",
            None,
            None,
            None,
            MIN_VALID_FROM,
            MAX_VALID_TO,
        ),
    } <= set(stored)
    assert loads.add_inferred_members(odd_dimension, *inputs).isEmpty()
    assert collect_sorted(loads.read_stored_versions(odd_dimension)) == stored


def test_timeline_repair_fixes_violations_without_losing_rows(spark, odd_dimension):
    original_df = odd_dimension.read()
    quarantine = scratch_table(spark, "quarantine")
    repaired_df = repairs.repair_timeline(odd_dimension, quarantine)
    assert history.find_integrity_violations(repaired_df).isEmpty()
    assert (
        repairs.repair_timeline(odd_dimension, quarantine).filter("repaired").isEmpty()
    )
    assert sorted(
        collect_sorted(repaired_df, "user_sk")
        + collect_sorted(quarantine.read(), "user_sk")
    ) == collect_sorted(original_df, "user_sk")


def test_key_map_resolves_transitively_across_compactions(spark, folder):
    def make_version(user_sk, valid_from, valid_to):
        return user_sk, "k", "a", "X", "p", valid_from, valid_to

    key_map = scratch_table(spark, "key-map")
    initial_df = make_df(
        spark,
        "dim_user",
        [make_version("b", EARLIER, LOAD), make_version("c", LOAD, MAX_VALID_TO)],
    )
    dimension = SnapshotTable(spark, folder, initial_df)
    compacted_df = repairs.compact_history(dimension, key_map).drop("n_merged")
    assert collect_sorted(key_map.read()) == [("c", "b")]

    dimension.publish(
        compacted_df.union(
            make_df(spark, "dim_user", [make_version("a", MIN_VALID_FROM, EARLIER)])
        )
    )
    assert collect_sorted(repairs.compact_history(dimension, key_map)) == [
        (*make_version("a", MIN_VALID_FROM, MAX_VALID_TO), 2)
    ]
    assert collect_sorted(key_map.read()) == [("b", "a"), ("c", "a")]


def test_rebuild_history_produces_valid_dimension(spark, odd_data, odd_dimension):
    quarantine = scratch_table(spark, "quarantine")
    rebuilt_df = repairs.rebuild_history(
        odd_dimension, read_table(spark, odd_data, "user_feed"), quarantine
    )
    # One version starts at MAX_VALID_TO, so its empty validity interval cannot be repaired.
    assert collect_sorted(history.find_integrity_violations(rebuilt_df)) == [
        ("x2", "empty_period", "near")
    ]
    assert (
        rebuilt_df.select("user_sk").dropna().distinct().count() == rebuilt_df.count()
    )
    assert collect_sorted(quarantine.read().select("reason").distinct()) == [
        ("null_key",),
        ("null_start",),
    ]


def test_partial_fact_reload_adds_no_duplicates_and_preserves_older_files(
    spark, odd_data, folder
):
    inputs = read_tables(spark, odd_data, "users_sessions", "user_accounts", "dim_user")
    loaded_df = facts.load_session_facts(*inputs, folder)
    expected = collect_sorted(loaded_df)
    oldest_file = min(loaded_df.inputFiles())
    reloaded_df = facts.load_session_facts(
        *inputs, folder, first_day=parse_ts("2025-10-20").date()
    )
    assert collect_sorted(reloaded_df) == expected
    assert oldest_file in reloaded_df.inputFiles()


def test_fact_reload_clears_partition_with_no_remaining_sessions(spark, folder):
    lookup_dfs = make_df(spark, "user_accounts", []), make_df(spark, "dim_user", [])
    events = [
        (1, 7, "open", parse_ts("2025-10-01 10:00")),
        (2, 7, "close", parse_ts("2025-10-02 11:00")),
    ]
    facts.load_session_facts(
        make_df(spark, "users_sessions", events), *lookup_dfs, folder
    )
    events.append((3, 7, "open", parse_ts("2025-10-02 09:00")))
    reloaded_df = facts.load_session_facts(
        make_df(spark, "users_sessions", events), *lookup_dfs, folder
    )
    assert collect_sorted(reloaded_df, "open_id", "duration_us") == [
        (3, 2 * 3600 * 10**6)
    ]
