"""Orchestrate the nightly run: the hours report, the dimension load and the daily rates load."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.errors import SettingsError, require_settings
from daybook.plans.rates.loads import fetch_and_load, load_day
from daybook.plans.rates.requests import build_due_requests
from daybook.plans.sessions.hours import daily_hours
from daybook.plans.users.loads import load_batch
from daybook.session import run_concurrently
from daybook.sources import files
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import Fetcher
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlySettings:
    """Input path, output path and time parameters for a nightly run. Validated on construction."""

    data_dir: str
    output: str
    report_time: datetime
    load_time: datetime
    rate_day: date

    def __post_init__(self) -> None:
        require_settings(**asdict(self))
        for name, expected_type in type(self).__annotations__.items():
            if not isinstance(getattr(self, name), expected_type):
                raise SettingsError(
                    f"{name} must be a {expected_type.__name__}, got {getattr(self, name)!r}"
                )

    @property
    def run_log(self) -> str:
        """The directory that records this run's completed jobs. A run is identified by its time parameters."""
        run_id = f"{self.report_time:%Y%m%dT%H%M%S}-{self.load_time:%Y%m%dT%H%M%S}-{self.rate_day:%Y%m%d}"
        return f"{self.output}/run_log/run={run_id}"


def _report_hours(spark: SparkSession, settings: NightlySettings) -> DataFrame:
    report = daily_hours(
        read_table(spark, settings.data_dir, "users_sessions"), settings.report_time
    )
    return SnapshotTable(spark, f"{settings.output}/daily_session_hours").publish(
        report
    )


def _load_dimension(spark: SparkSession, settings: NightlySettings) -> DataFrame:
    versions, staging = read_tables(spark, settings.data_dir, "dim_user", "stg_user")
    return load_batch(
        SnapshotTable(spark, f"{settings.output}/dim_user", versions),
        staging,
        settings.load_time,
    )


def _load_rates(
    spark: SparkSession, settings: NightlySettings, fetcher: Fetcher | None = None
) -> DataFrame:
    lake = RateLake(spark, f"{settings.output}/rates")
    bases = read_table(spark, settings.data_dir, "rate_bases")
    if fetcher:
        fetch_and_load(
            build_due_requests(bases, settings.rate_day, settings.rate_day),
            fetcher,
            lake.landing,
            lake,
        )
    else:
        load_day(
            settings.rate_day,
            bases,
            read_table(spark, settings.data_dir, "rate_responses"),
            lake,
        )
    return lake.scan(settings.rate_day)


# Each job writes its output and returns the stored result. All jobs are idempotent.
JOBS = {
    "daily_session_hours": _report_hours,
    "user_dimension_load": _load_dimension,
    "rates_daily_load": _load_rates,
}


def run_nightly(
    spark: SparkSession, settings: NightlySettings, fetcher: Fetcher | None = None
) -> DataFrame:
    """Run the jobs not yet marked complete in the run log, and return the log as ``(job, n_rows)``.

    The jobs are independent and run concurrently. Failures are raised together after all jobs finish. Rates
    come from ``fetcher`` if provided, and otherwise from the recorded responses.
    """
    jobs = JOBS | {"rates_daily_load": partial(_load_rates, fetcher=fetcher)}

    def run_job(name: str) -> None:
        n_rows = jobs[name](spark, settings).count()
        files.create_text(
            spark,
            f"{settings.run_log}/{name}.json",
            json.dumps({"job": name, "n_rows": n_rows}),
        )
        logger.info("%s stored %d rows", name, n_rows)

    completion_markers = files.list_names(spark, settings.run_log)
    pending_jobs = [name for name in JOBS if f"{name}.json" not in completion_markers]
    futures = run_concurrently(spark, run_job, pending_jobs)
    failures = {
        name: future.exception()
        for name, future in zip(pending_jobs, futures)
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"nightly jobs failed: {', '.join(failures)}", list(failures.values())
        )
    return spark.read.schema("job string, n_rows bigint").json(settings.run_log)
