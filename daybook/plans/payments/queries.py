"""Query entry points that run the payment reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.defaults import LAST_DAY
from daybook.plans.payments import conversion, ledger, reports
from daybook.plans.rates.quotes import USD
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import RetryPolicy, replay_or_time_out
from daybook.sources.scratch import scratch_folder
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_tables

MONTH_END = date(2025, 10, 31)


def payments_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD at the latest rate as of the payment date."""
    converted = conversion.to_usd(
        *read_tables(spark, data_dir, "payments", "rate_lake")
    )
    return converted.select(
        "payment_id", "currency_code", "amount", "rate", "rate_day", "usd_amount"
    )


def payments_to_ledger_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to its ledger currency."""
    return conversion.to_ledger_currency(
        *read_tables(spark, data_dir, "payments", "rate_lake")
    )


def payments_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the session in which it was made."""
    return reports.attribute_to_sessions(
        *read_tables(spark, data_dir, "payments", "users_sessions")
    )


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly USD revenue by the payer's country at payment time."""
    inputs = read_tables(
        spark, data_dir, "payments", "rate_lake", "user_accounts", "dim_user"
    )
    return reports.revenue_by_country(*inputs)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily revenue per currency that would change if newer rate responses were loaded."""
    return reports.find_revenue_restatements(
        *read_tables(spark, data_dir, "payments", "rate_lake", "rate_responses")
    )


def user_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's current country, session time and payment totals."""
    inputs = read_tables(
        spark,
        data_dir,
        "user_accounts",
        "dim_user",
        "users_sessions",
        "payments",
        "rate_lake",
    )
    return reports.summarize_account_value(*inputs)


def currency_balance_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily balance with its booked and revalued USD amounts."""
    return ledger.revalued_balances(
        *read_tables(spark, data_dir, "payments", "rate_lake"), MONTH_END
    )


def rates_fetch_to_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on a copy of the USD lake with recorded responses; return the published payments."""
    stored_rates, responses, payments = read_tables(
        spark, data_dir, "rate_lake", "rate_responses", "payments"
    )
    lake_path = scratch_folder(spark, "rate-lake")
    output_path = scratch_folder(spark, "ledger")
    RateLake(spark, lake_path).replace_days(
        stored_rates.filter(F.col("base_currency") == USD)
    )
    settings = ledger.LedgerSettings(
        USD, lake_path, output_path, LAST_DAY, policy=RetryPolicy(delay_seconds=0)
    )
    ledger.run_ledger(payments, settings, replay_or_time_out, responses)
    return SnapshotTable(spark, output_path).read()
