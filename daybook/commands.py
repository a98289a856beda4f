"""Job entry points for schedulers. Jobs take paths and dates and write their results to storage.

Each function in ``COMMANDS`` is exposed as a CLI subcommand, with its parameters as options.
"""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.functions.clock import resolve_run_time
from daybook.operators.quality import require_no_violations
from daybook.plans.defaults import SCHEDULE_START
from daybook.plans.payments import conversion, ledger
from daybook.plans.rates import loads as rate_loads
from daybook.plans.rates import maintenance, requests
from daybook.plans.sessions import feed, hours, log
from daybook.plans.users import facts, repairs
from daybook.plans.users import loads as user_loads
from daybook.plans.warehouse import erasure, transfer
from daybook.plans.warehouse.nightly import NightlySettings, run_nightly
from daybook.queries import all_queries
from daybook.sources.catalog import recreate_table
from daybook.sources.partitions import list_replaced_folders
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import HttpFetcher, RetryPolicy
from daybook.sources.stored import CommittedTable, Release, SnapshotTable
from daybook.sources.tables import SCHEMAS, read_catalog_table, read_table, read_tables
from daybook.streaming import runner
from daybook.streaming.feed import FeedIngest
from daybook.streaming.payments import DailyRevenue
from daybook.streaming.rates import LakeLoad
from daybook.streaming.sessions import (
    ClosedSessions,
    DailyHours,
    HourlyActivity,
    UnclosedSessionAlerts,
)
from daybook.streaming.users import DimensionLoad

STREAMS = {
    "feed-ingest": FeedIngest,
    "closed-sessions": ClosedSessions,
    "daily-hours": DailyHours,
    "hourly-activity": HourlyActivity,
    "unclosed-alerts": UnclosedSessionAlerts,
    "dimension-load": DimensionLoad,
    "lake-load": LakeLoad,
    "daily-revenue": DailyRevenue,
}


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and show the first rows, or write the full result to a new directory."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def hours_report(
    spark: SparkSession,
    output: str,
    data: str | None = None,
    events_table: str | None = None,
    now: datetime | None = None,
    days: int = hours.REPORT_DAYS,
    whole_seconds: bool = False,
) -> None:
    """Publish session hours per user and day for the most recent days."""
    report = hours.daily_hours(
        _read_input(spark, data, "users_sessions", events_table),
        now,
        days,
        whole_seconds,
    )
    SnapshotTable(spark, output).publish(report)


def hours_backfill(
    spark: SparkSession,
    data: str,
    output: str,
    first_day: date,
    last_day: date,
    days: int = hours.REPORT_DAYS,
) -> None:
    """Backfill the hours reports for a range of run dates."""
    hours.backfill_reports(
        read_table(spark, data, "users_sessions"), first_day, last_day, output, days
    )


def hours_refresh(
    spark: SparkSession,
    data: str,
    output: str,
    now: datetime,
    days: int = hours.REPORT_DAYS,
) -> None:
    """Build the stored hours report if empty, restate it for late-arriving events and show the changes."""
    events, feed_events = read_tables(spark, data, "users_sessions", "session_feed")
    report = hours.StoredHoursReport(spark, output, now, days)
    if report.read().isEmpty():
        report.build(events)
    report.take_late_events(events, feed.get_valid_events(feed_events)).show()


def log_load(spark: SparkSession, data: str, output: str, table: str) -> None:
    """Append incoming events to the log table and quarantine invalid ones."""
    feed_events, history = read_tables(spark, data, "session_feed", "users_sessions")
    log.load_feed(feed_events, table, output, history)


def facts_load(
    spark: SparkSession,
    data: str,
    output: str,
    dimension: str | None = None,
    first_day: date | None = None,
) -> None:
    """Write session facts partitioned by date, for the full log or from a start date onward."""
    events, accounts = read_tables(spark, data, "users_sessions", "user_accounts")
    versions = (
        SnapshotTable(spark, dimension).read()
        if dimension
        else read_table(spark, data, "dim_user")
    )
    facts.load_session_facts(events, accounts, versions, output, first_day)


def facts_rekey(spark: SparkSession, output: str, key_map: str) -> None:
    """Point the stored session facts at the versions that dimension-compact has kept."""
    facts.rekey_session_facts(output, SnapshotTable(spark, key_map).read())


def dimension_init(spark: SparkSession, data: str, output: str, namespace: str) -> None:
    """Create the staging and dimension tables, with an initial version for each staged user."""
    user_loads.create_tables(read_table(spark, data, "stg_user"), namespace, output)


def dimension_load(
    spark: SparkSession,
    dimension: str,
    data: str | None = None,
    versions_table: str | None = None,
    staging_table: str | None = None,
    load_time: datetime | None = None,
    null_safe: bool = False,
    table: str | None = None,
) -> None:
    """Merge the staging batch into the dimension."""
    dim_table = _open_snapshot_table(spark, dimension, data, "dim_user", versions_table)
    spec = replace(user_loads.USER_DIMENSION, null_safe=null_safe)
    user_loads.load_batch(
        dim_table, _read_input(spark, data, "stg_user", staging_table), load_time, spec
    )
    _register_catalog_table(dim_table, table)


def dimension_replay(
    spark: SparkSession,
    data: str,
    dimension: str,
    quarantine: str,
    table: str | None = None,
) -> None:
    """Replay feed batches that have not yet been applied to the dimension."""
    dim_table = _open_snapshot_table(spark, dimension, data, "dim_user")
    user_loads.replay_feed(
        dim_table,
        read_table(spark, data, "user_feed"),
        SnapshotTable(spark, quarantine),
    )
    _register_catalog_table(dim_table, table)


def dimension_rollback(
    spark: SparkSession,
    dimension: str,
    restore_time: datetime,
    table: str | None = None,
) -> None:
    """Roll back the dimension to its state at a given time."""
    dim_table = SnapshotTable(spark, dimension)
    repairs.roll_back(dim_table, restore_time)
    _register_catalog_table(dim_table, table)


def dimension_repair(
    spark: SparkSession, dimension: str, quarantine: str, table: str | None = None
) -> None:
    """Remove gaps, overlaps and duplicate current versions from the dimension."""
    dim_table = SnapshotTable(spark, dimension)
    repairs.repair_timeline(dim_table, SnapshotTable(spark, quarantine))
    _register_catalog_table(dim_table, table)


def dimension_compact(
    spark: SparkSession, dimension: str, key_map: str, table: str | None = None
) -> None:
    """Merge adjacent versions with the same location and record the dropped surrogate keys."""
    dim_table = SnapshotTable(spark, dimension)
    repairs.compact_history(dim_table, SnapshotTable(spark, key_map))
    _register_catalog_table(dim_table, table)


def rates_fetch(
    spark: SparkSession,
    lake: str,
    service_url: str,
    data: str | None = None,
    bases: list[str] | None = None,
    start_date: date = SCHEDULE_START,
    landing: str | None = None,
    last_day: date | None = None,
    first_day: date | None = None,
    connections: int = requests.DEFAULT_CONNECTIONS,
    retries: int = RetryPolicy.retries,
    delay: float = RetryPolicy.delay_seconds,
    timeout: float = RetryPolicy.timeout_seconds,
) -> None:
    """Fetch and load rates for dates missing from the lake, or for all dates from a given day onward."""
    fetcher = HttpFetcher(service_url)
    policy = RetryPolicy(retries, delay, timeout)
    bases_df = _build_rate_bases(spark, data, bases, start_date)
    target = RateLake(spark, lake)
    last_day = last_day or resolve_run_time().date()
    if first_day:
        pending = requests.build_due_requests(bases_df, last_day, first_day)
    else:
        pending = requests.find_pending_requests(bases_df, target.read(), last_day)
    _require_loaded(
        rate_loads.fetch_and_load(
            pending, fetcher, landing or target.landing, target, policy, connections
        )
    )


def rates_load(
    spark: SparkSession, data: str, lake: str, day: date, bases: list[str] | None = None
) -> None:
    """Load one day's rates from stored API responses."""
    bases_df = _build_rate_bases(spark, data, bases, day)
    _require_loaded(
        rate_loads.load_day(
            day,
            bases_df,
            read_table(spark, data, "rate_responses"),
            RateLake(spark, lake),
        )
    )


def rates_backfill(spark: SparkSession, data: str, lake: str, last_day: date) -> None:
    """Backfill rates for each base currency from its start date."""
    bases, responses = read_tables(spark, data, "rate_bases", "rate_responses")
    _require_loaded(
        rate_loads.backfill(last_day, bases, responses, RateLake(spark, lake))
    )


def rates_catch_up(spark: SparkSession, data: str, lake: str, last_day: date) -> None:
    """Load only the dates missing from the lake."""
    bases, responses = read_tables(spark, data, "rate_bases", "rate_responses")
    _require_loaded(
        rate_loads.catch_up(last_day, bases, responses, RateLake(spark, lake))
    )


def rates_rerun(
    spark: SparkSession, data: str, lake: str, first_day: date, last_day: date
) -> None:
    """Reload a date range, overwriting the dates that have a valid response."""
    responses = read_table(spark, data, "rate_responses")
    _require_loaded(
        rate_loads.reload_date_range(
            first_day, last_day, responses, RateLake(spark, lake)
        )
    )


def rates_compact(spark: SparkSession, lake: str, output: str) -> None:
    """Publish a validated copy of the lake, compacted into a few large files per month."""
    maintenance.compact_lake(RateLake(spark, lake).read(), SnapshotTable(spark, output))


def rates_import(spark: SparkSession, lake: str, output: str) -> None:
    """Import a lake in the legacy layout, preserving both of its dates."""
    maintenance.import_legacy_lake(lake, SnapshotTable(spark, output))


def payments_convert(
    spark: SparkSession, data: str, output: str, lake: str | None = None
) -> None:
    """Publish each payment in its ledger currency, using the best available conversion route."""
    rates = (
        RateLake(spark, lake).read() if lake else read_table(spark, data, "rate_lake")
    )
    SnapshotTable(spark, output).publish(
        conversion.to_ledger_currency(read_table(spark, data, "payments"), rates)
    )


def ledger_run(
    spark: SparkSession,
    data: str,
    base: str,
    lake: str,
    output: str,
    service_url: str,
    start_date: date = SCHEDULE_START,
    last_day: date | None = None,
    retries: int = RetryPolicy.retries,
    delay: float = RetryPolicy.delay_seconds,
    timeout: float = RetryPolicy.timeout_seconds,
) -> None:
    """Fetch missing rates for one base currency into the lake, then convert and publish all payments."""
    policy = RetryPolicy(retries, delay, timeout)
    settings = ledger.LedgerSettings(
        base, lake, output, last_day or resolve_run_time().date(), start_date, policy
    )
    _require_loaded(
        ledger.run_ledger(
            read_table(spark, data, "payments"), settings, HttpFetcher(service_url)
        )
    )


def catalog_import(
    spark: SparkSession, events_table: str, versions_table: str, output: str
) -> None:
    """Publish validated copies of a catalog's event log and dimension, with timezone-naive UTC timestamps."""
    sources = {"users_sessions": events_table, "dim_user": versions_table}
    transfer.import_catalog_tables(spark, sources, Release(spark, output))


def release(spark: SparkSession, lake: str, dimension: str, output: str) -> None:
    """Publish the rates and the dimension as a single release. If two writers conflict, one fails."""
    versions = user_loads.read_stored_versions(SnapshotTable(spark, dimension))
    Release(spark, output).publish(
        {"rate_lake": RateLake(spark, lake).read(), "dim_user": versions}
    )


def erase_departed(
    spark: SparkSession, output: str, cutoff: datetime, data: str | None = None
) -> None:
    """Erase users whose history ended before the cutoff from the tables in the output directory."""
    tables = (
        _open_snapshot_table(spark, f"{output}/{name}", data, name)
        for name in erasure.UserTables._fields
    )
    audit_table = SnapshotTable(
        spark, f"{output}/erasures/{resolve_run_time(cutoff):%Y%m%dT%H%M%S}"
    )
    erasure.erase_departed_users(erasure.UserTables(*tables), cutoff, audit_table)


def nightly(
    spark: SparkSession,
    data: str,
    output: str,
    now: datetime,
    load_time: datetime,
    day: date,
    service_url: str | None = None,
) -> None:
    """Run the hours report, the dimension load and one day's rate load or fetch. Rerun to resume."""
    fetcher = HttpFetcher(service_url) if service_url else None
    run_nightly(
        spark, NightlySettings(data, output, now, load_time, day), fetcher
    ).show(truncate=False)


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    data: str | None = None,
    lake: str | None = None,
    now: datetime | None = None,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run a streaming job on files arriving in a directory."""
    job_class, job_args = STREAMS[job], []
    if job_class is DailyHours:
        job_args = [now]
    elif job_class is DimensionLoad:
        job_args = [_read_input(spark, data, "dim_user")]
    elif job_class is DailyRevenue:
        job_args = [
            RateLake(spark, lake) if lake else _read_input(spark, data, "rate_lake")
        ]
    runner.start(
        job_class(spark, output, *job_args), inbox, interval, max_files
    ).awaitTermination()


def superseded(spark: SparkSession, output: str) -> None:
    """List the directories a table no longer references, so a retention job can delete them."""
    for folder in CommittedTable(
        spark, output
    ).superseded_folders() + list_replaced_folders(spark, output):
        print(folder)


def _read_input(
    spark: SparkSession, data: str | None, name: str, table: str | None = None
) -> DataFrame:
    """Read ``table`` from the catalog if given; otherwise read ``name`` from the data directory."""
    if table:
        return read_catalog_table(spark, table, name)
    require_settings(data=data)
    return read_table(spark, data, name)


def _open_snapshot_table(
    spark: SparkSession,
    folder: str,
    data: str | None,
    name: str,
    table: str | None = None,
) -> SnapshotTable:
    """Open the snapshot table in ``folder``, seeding it from :func:`_read_input` if it is new."""
    snapshot = SnapshotTable(spark, folder)
    return (
        snapshot
        if snapshot.version
        else SnapshotTable(spark, folder, _read_input(spark, data, name, table))
    )


def _build_rate_bases(
    spark: SparkSession, data: str | None, codes: list[str] | None, start_date: date
) -> DataFrame:
    if not codes:
        return _read_input(spark, data, "rate_bases")
    return spark.createDataFrame(
        [(code, start_date) for code in set(codes)], SCHEMAS["rate_bases"]
    )


def _register_catalog_table(dimension: SnapshotTable, table: str | None) -> None:
    if table and dimension.version:
        recreate_table(dimension.spark, table, SCHEMAS["dim_user"], dimension.location)


def _require_loaded(outcomes: DataFrame) -> None:
    require_no_violations(
        outcomes.filter(F.isnotnull("reason")),
        "the other days are loaded, but some requests failed",
    )


COMMANDS = [
    query,
    hours_report,
    hours_backfill,
    hours_refresh,
    log_load,
    facts_load,
    facts_rekey,
    dimension_init,
    dimension_load,
    dimension_replay,
    dimension_rollback,
    dimension_repair,
    dimension_compact,
    rates_fetch,
    rates_load,
    rates_backfill,
    rates_catch_up,
    rates_rerun,
    rates_compact,
    rates_import,
    payments_convert,
    ledger_run,
    catalog_import,
    release,
    erase_departed,
    nightly,
    stream,
    superseded,
]
