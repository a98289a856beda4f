"""End-to-end CLI tests, from argument parsing to persisted output."""

import shutil
from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybook import commands
from daybook.cli import main
from daybook.functions.clock import resolve_run_time
from daybook.operators.scd import MIN_VALID_FROM, MAX_VALID_TO
from daybook.plans.rates.sql import RATES_BACKFILL_LOAD, RATES_PENDING_REQUESTS
from daybook.plans.sessions.sql import DAILY_SESSION_HOURS_WHOLE_SECONDS
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import Response
from daybook.sources.stored import Release, SnapshotTable
from daybook.sources.tables import SCHEMAS, read_table
from daybook.streaming.payments import DailyRevenue
from daybook.streaming.sql import STREAM_DAILY_USD_REVENUE
from tests.build import parse_ts, make_df, collect_sorted
from tests.compare import assert_matches_sql
from tests.odd_tables import write_tables


def run(command_line):
    return main(command_line.split())


def test_missing_required_option_fails_fast(capsys):
    with pytest.raises(SystemExit):
        run("rates-load --data somewhere --day 2025-10-26")
    assert "--lake" in capsys.readouterr().err


def test_query(spark, small_data, folder):
    assert (
        run(
            f"query --name rates_pending_requests --data {small_data} --output {folder}/pending"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{folder}/pending"), RATES_PENDING_REQUESTS, small_data
    )


def test_hours_report(spark, small_data, folder):
    assert (
        run(
            f"hours-report --data {small_data} --output {folder} --now 2025-10-30T12:00 --whole-seconds"
        )
        == 0
    )
    assert_matches_sql(
        SnapshotTable(spark, folder).read(),
        DAILY_SESSION_HOURS_WHOLE_SECONDS,
        small_data,
    )


def test_catalog_table_reflects_load_and_rollback(spark, small_data, folder):
    before = collect_sorted(read_table(spark, small_data, "dim_user"), "user_sk")
    target_args = f"--dimension {folder} --table published.dim_user"
    assert (
        run(f"dimension-load --data {small_data} {target_args} --load-time 2025-12-02")
        == 0
    )
    assert spark.table("published.dim_user").count() > len(before)
    assert run(f"dimension-rollback {target_args} --restore-time 2025-12-01") == 0
    assert collect_sorted(spark.table("published.dim_user"), "user_sk") == before


def test_dimension_lifecycle_from_init_to_fact_load(spark, small_data, folder, capsys):
    dimension_args = f"--dimension {folder}/dim_user"
    assert (
        run(f"dimension-init --data {small_data} --output {folder} --namespace crm")
        == 0
    )
    assert (
        run(
            f"dimension-replay --data {small_data} {dimension_args} --quarantine {folder}/keyless"
        )
        == 0
    )
    assert (
        run(f"dimension-repair {dimension_args} --quarantine {folder}/unplaceable") == 0
    )
    assert (
        run(
            f"dimension-compact {dimension_args} --key-map {folder}/keys --table crm.dim_user"
        )
        == 0
    )
    assert (
        run(f"facts-load --data {small_data} {dimension_args} --output {folder}/facts")
        == 0
    )
    fact_keys = set(
        collect_sorted(spark.read.parquet(f"{folder}/facts").dropna(), "user_sk")
    )
    assert (
        set() < fact_keys <= set(collect_sorted(spark.table("crm.dim_user"), "user_sk"))
    )

    assert run(f"superseded --output {folder}/dim_user") == 0
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_second_refresh_restates_no_dates(spark, small_data, folder, capsys):
    for expect_restatement in (True, False):
        assert (
            run(
                f"hours-refresh --data {small_data} --output {folder} --now 2025-10-30T12:00"
            )
            == 0
        )
        assert ("2025-10-" in capsys.readouterr().out) == expect_restatement


def test_partial_backfill_failure_loads_successful_requests_and_exits_nonzero(
    spark, odd_data, folder, capsys
):
    assert (
        run(f"rates-backfill --data {odd_data} --lake {folder} --last-day 2025-10-30")
        == 1
    )
    assert "some requests failed" in capsys.readouterr().err
    assert_matches_sql(RateLake(spark, folder).read(), RATES_BACKFILL_LOAD, odd_data)


def test_fetch_requests_only_missing_partitions(spark, tmp_path, folder, monkeypatch):
    def fake_fetch(request, attempt, timeout_seconds):
        """Fail every first attempt, then return Friday's rates for any requested date."""
        return (
            Response(200, '{"date":"2025-07-04","rates":{"A":2}}')
            if attempt > 1
            else Response(503, "")
        )

    monkeypatch.setattr(commands, "HttpFetcher", lambda service_url: fake_fetch)
    friday = date(2025, 7, 4)
    write_tables(tmp_path, {"rate_bases": [("USD", friday)]})
    location_args = f"--data {folder} --lake {folder}/lake --landing {folder}/landing --service-url https://rates.invalid"
    for last_day in ("2025-07-05", "2025-07-06"):
        assert run(f"rates-fetch {location_args} --last-day {last_day} --delay 0") == 0

    expected = [("USD", date(2025, 7, day), "A", 2.0, friday) for day in (4, 5, 6)]
    assert collect_sorted(RateLake(spark, f"{folder}/lake").read()) == expected
    assert spark.read.parquet(f"{folder}/landing").count() == 6


def test_fetch_and_convert_payments_with_default_end_date(
    spark, tmp_path, folder, monkeypatch
):
    def fake_fetch(request, attempt, timeout_seconds):
        """Return the same synthetic rates for every date."""
        return Response(200, '{"rates":{"A":2,"B":8}}')

    monkeypatch.setattr(commands, "HttpFetcher", lambda service_url: fake_fetch)
    now = resolve_run_time()
    write_tables(tmp_path, {"payments": [(1, 7, now, Decimal(10), "A", "B")]})
    source_args = f"--lake {folder}/lake --service-url https://rates.invalid --start-date {now.date() - timedelta(1)}"
    assert run(f"rates-fetch {source_args} --bases USD") == 0
    assert (now.date(),) in collect_sorted(
        RateLake(spark, f"{folder}/lake").read(), "logical_date"
    )
    assert (
        run(
            f"payments-convert --data {folder} --lake {folder}/lake --output {folder}/routed"
        )
        == 0
    )
    assert (
        run(
            f"ledger-run --data {folder} {source_args} --base USD --output {folder}/ledger"
        )
        == 0
    )
    for output in ("routed", "ledger"):
        assert collect_sorted(
            SnapshotTable(spark, f"{folder}/{output}").read(), "ledger_amount"
        ) == [(40,)]


def test_facts_are_rekeyed_after_dimension_compaction(spark, tmp_path, folder):
    boundary = parse_ts("2025-10-02")
    event_times = [
        parse_ts(f"2025-10-0{day} {hour}:00") for day in (1, 2) for hour in (10, 11)
    ]
    tables = {
        "dim_user": [
            ("old", "k", "a", "X", "p", MIN_VALID_FROM, boundary),
            ("new", "k", "a", "X", "p", boundary, MAX_VALID_TO),
        ],
        "user_accounts": [(7, "k", None)],
        "users_sessions": [
            (n, 7, ["open", "close"][n % 2], ts) for n, ts in enumerate(event_times)
        ],
    }
    write_tables(tmp_path, tables)
    assert run(f"facts-load --data {folder} --output {folder}/facts") == 0
    first_partition_files = set(
        tmp_path.glob("facts/session_date=2025-10-01/*.parquet")
    )
    assert run(f"dimension-load --data {folder} --dimension {folder}/users") == 0
    assert (
        run(f"dimension-compact --dimension {folder}/users --key-map {folder}/keys")
        == 0
    )
    assert run(f"facts-rekey --output {folder}/facts --key-map {folder}/keys") == 0
    assert collect_sorted(
        spark.read.parquet(f"{folder}/facts"), "open_id", "user_sk"
    ) == [(0, "old"), (2, "old")]
    assert (
        set(tmp_path.glob("facts/session_date=2025-10-01/*.parquet"))
        == first_partition_files
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_timezone_aware_catalog_timestamps_are_read_as_utc(
    spark, folder, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    prefix = f"default.{zone.replace('/', '_')}"
    # Daylight saving time ends in Berlin between the open and close events.
    events = [
        (1, 7, "open", parse_ts("2025-10-26 00:30Z")),
        (2, 7, "close", parse_ts("2025-10-26 01:30Z")),
    ]
    make_df(
        spark, "id int, id_user int, action string, date_action timestamp", events
    ).write.saveAsTable(f"{prefix}_log")
    version = (
        "sk",
        "k",
        "a",
        "X",
        "p",
        parse_ts("1000-01-01 00:00Z"),
        parse_ts("9999-12-31 23:59:59Z"),
    )
    make_df(
        spark, SCHEMAS["dim_user"].replace("_ntz", ""), [version]
    ).write.saveAsTable(f"{prefix}_users")
    make_df(spark, "stg_user", [("k", "b", "X", "p")]).write.saveAsTable(
        f"{prefix}_staging"
    )

    commands.hours_report(
        spark,
        f"{folder}/hours",
        events_table=f"{prefix}_log",
        now=parse_ts("2025-10-30"),
    )
    assert collect_sorted(SnapshotTable(spark, f"{folder}/hours").read()) == [
        (7, date(2025, 10, 26), 1.0)
    ]
    sources = {
        "versions_table": f"{prefix}_users",
        "staging_table": f"{prefix}_staging",
    }
    commands.dimension_load(spark, f"{folder}/users", **sources)
    updated_df = SnapshotTable(spark, f"{folder}/users").read()
    assert collect_sorted(updated_df) == [
        ("sk", "k", "b", "X", "p", MIN_VALID_FROM, MAX_VALID_TO, True)
    ]
    for _ in range(2):
        commands.catalog_import(
            spark, f"{prefix}_log", f"{prefix}_users", f"{folder}/copies"
        )
    imported_tables = Release(spark, f"{folder}/copies").read()
    assert collect_sorted(imported_tables["users_sessions"], "date_action") == [
        (parse_ts("2025-10-26 00:30"),),
        (parse_ts("2025-10-26 01:30"),),
    ]


def test_read_table_accepts_catalog_namespace(spark):
    make_df(spark, "currencies", [("USD", "dollar")]).write.saveAsTable(
        "default.currencies"
    )
    assert collect_sorted(read_table(spark, "catalog:default", "currencies")) == [
        ("USD", "dollar")
    ]


def test_stream(spark, small_data, tmp_path_factory, folder):
    inbox = tmp_path_factory.mktemp("inbox")
    shutil.copyfile(f"{small_data}/payments.parquet", inbox / "first.parquet")
    assert run(f"stream --job daily-revenue --inbox {inbox} --output {folder}") == 1
    assert (
        run(
            f"stream --job daily-revenue --inbox {inbox} --output {folder} --data {small_data}"
        )
        == 0
    )
    job = DailyRevenue(spark, folder, read_table(spark, small_data, "rate_lake"))
    assert_matches_sql(job.result(), STREAM_DAILY_USD_REVENUE, small_data)
