"""Exchange rate jobs and reports over a data directory. All writes go to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.defaults import LAST_DAY, RATE_DAY
from daybook.plans.rates import (
    answers,
    checks,
    correlation,
    cross_rates,
    loads,
    maintenance,
    requests,
    series,
)
from daybook.sources.rate_lake import REQUEST_KEYS, RateLake
from daybook.sources.rate_service import RetryPolicy, replay_recorded
from daybook.sources.scratch import scratch_folder, scratch_table
from daybook.sources.tables import read_table, read_tables

# Placeholder on a reserved domain that never resolves; real runs supply their own service URL.
SERVICE_URL = "https://rates.invalid"

RERUN_START = date(2025, 9, 1)
TREND_START = date(2025, 10, 1)


def _read_stored_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_lake")


def _create_scratch_lake(spark: SparkSession) -> RateLake:
    return RateLake(spark, scratch_folder(spark, "rate-lake"))


def rates_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day of rates into a new lake and return its contents."""
    lake = _create_scratch_lake(spark)
    loads.load_day(
        RATE_DAY, *read_tables(spark, data_dir, "rate_bases", "rate_responses"), lake
    )
    return lake.scan()


def rates_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new lake from each base currency's start date and return its contents."""
    lake = _create_scratch_lake(spark)
    loads.backfill(
        LAST_DAY, *read_tables(spark, data_dir, "rate_bases", "rate_responses"), lake
    )
    return lake.scan()


def rates_catchup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a catch-up load and return only the newly added rates."""
    lake = _create_scratch_lake(spark)
    bases, responses, archive = read_tables(
        spark, data_dir, "rate_bases", "rate_responses", "rate_lake"
    )
    loads.catch_up(LAST_DAY, bases, responses, lake, archive)
    return lake.scan()


def rates_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload September and October into a copy of the lake and return its contents."""
    lake = _create_scratch_lake(spark)
    lake.replace_days(_read_stored_rates(spark, data_dir))
    loads.reload_date_range(
        RERUN_START, LAST_DAY, read_table(spark, data_dir, "rate_responses"), lake
    )
    return lake.scan()


def rates_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses and return the outcome of each run."""
    policy = RetryPolicy(delay_seconds=0)
    runs = requests.build_replay_requests(
        read_table(spark, data_dir, "rate_responses"), policy
    )
    return requests.get_run_outcomes(
        requests.land_responses(
            runs, replay_recorded, policy, scratch_folder(spark, "landing")
        )
    )


def rates_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that are due but missing from the lake."""
    pending = requests.find_pending_requests(
        *read_tables(spark, data_dir, "rate_bases", "rate_lake"), LAST_DAY
    )
    return requests.with_locations(pending, SERVICE_URL)


def rates_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return them with their rejection reasons."""
    rejected = answers.get_rejected_responses(
        read_table(spark, data_dir, "rate_responses")
    )
    quarantined = scratch_table(spark, "rejected-responses").publish(rejected)
    return quarantined.select("response_id", *REQUEST_KEYS, "reason", "recovered")


def rates_backfill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill, returning the row count or failure reason for each due request."""
    bases, responses = read_tables(spark, data_dir, "rate_bases", "rate_responses")
    return loads.get_load_outcomes(
        loads.resolve_requests(requests.build_due_requests(bases, LAST_DAY), responses)
    )


def rates_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reliability metrics for the rate service."""
    return answers.summarize_service_health(
        read_table(spark, data_dir, "rate_responses")
    )


def rates_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lake by base currency and date, and publish the results."""
    return scratch_table(spark, "lake-audit").publish(
        checks.audit_partitions(_read_stored_rates(spark, data_dir))
    )


def rates_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that newer responses would add, remove or change in the lake."""
    return checks.find_rate_revisions(
        *read_tables(spark, data_dir, "rate_lake", "rate_responses")
    )


def rates_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that are outliers relative to the surrounding quotes in their time series."""
    return checks.detect_spikes(_read_stored_rates(spark, data_dir))


def rates_triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each base currency's quotes with the cross rates implied via USD."""
    return checks.check_triangular_consistency(_read_stored_rates(spark, data_dir))


def rates_currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake coverage metrics for each currency in the ``currencies`` table."""
    return checks.compute_currency_coverage(
        *read_tables(spark, data_dir, "currencies", "rate_lake")
    )


def rates_lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into monthly partitions and return its control totals."""
    archive = maintenance.compact_lake(
        _read_stored_rates(spark, data_dir), scratch_table(spark, "rate-archive")
    )
    return maintenance.summarize_archive(archive)


def rates_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the latest published rates to every calendar day."""
    return series.forward_fill_rates(
        *read_tables(spark, data_dir, "rate_bases", "rate_lake"), LAST_DAY
    )


def rates_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns, moving average and volatility of each currency pair."""
    return series.compute_rolling_stats(_read_stored_rates(spark, data_dir))


def rates_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly open, high, low, close and mean rates."""
    return series.summarize_by_month(_read_stored_rates(spark, data_dir))


def rates_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 rate dimension, with one row per interval of unchanged rate."""
    return scratch_table(spark, "dim_rate").publish(
        series.build_validity_intervals(_read_stored_rates(spark, data_dir))
    )


def rates_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency pair one day ahead from its October trend."""
    return series.forecast_trend(
        _read_stored_rates(spark, data_dir), TREND_START, LAST_DAY
    )


def rates_cross_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cross rates for each base currency."""
    return cross_rates.cross_table(_read_stored_rates(spark, data_dir))


def rates_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rate against USD using the shortest conversion path."""
    return cross_rates.find_routes_from_usd(_read_stored_rates(spark, data_dir))


def rates_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily currency returns for each base currency."""
    return correlation.move_correlations(_read_stored_rates(spark, data_dir))
