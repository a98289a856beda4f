"""Daily pipeline from the rate service to the ledger, and revaluation of currency balances."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.functions.clock import resolve_run_time
from daybook.functions.values import coalesce_zero
from daybook.operators.calendar import explode_date_range
from daybook.plans.defaults import SCHEDULE_START
from daybook.plans.payments.conversion import convert_via_base, with_base_rates
from daybook.plans.rates.loads import fetch_and_load
from daybook.plans.rates.quotes import USD
from daybook.plans.rates.requests import find_pending_requests, with_recorded_responses
from daybook.sources.rate_lake import RateLake
from daybook.sources.rate_service import Fetcher, RetryPolicy
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import create_single_row_df


@dataclass(frozen=True)
class LedgerSettings:
    """Settings for a ledger run: base currency, lake and output paths, date range and retry policy."""

    base: str
    lake: str
    output: str
    today: date = field(default_factory=lambda: resolve_run_time().date())
    start_date: date = SCHEDULE_START
    policy: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        require_settings(**vars(self))


def run_ledger(
    payments: DataFrame,
    settings: LedgerSettings,
    fetcher: Fetcher,
    recorded_responses: DataFrame | None = None,
) -> DataFrame:
    """Fetch the dates missing from the rate lake, then convert and publish all payments.

    Returns the outcome of each request. A failed date is recorded in the lake's load log, stays pending for
    the next run, and does not block other dates or the conversion. If ``recorded_responses`` is given, the
    matching responses are attached to each request for a replay fetcher to use.
    """
    spark = payments.sparkSession
    lake = RateLake(spark, settings.lake)
    matches_base = F.col("base_currency") == settings.base
    bases = create_single_row_df(
        spark, base_currency=settings.base, start_date=settings.start_date
    )
    pending = find_pending_requests(
        bases, lake.read().filter(matches_base), settings.today
    )
    if recorded_responses is not None:
        pending = with_recorded_responses(
            pending, recorded_responses.filter(matches_base), settings.policy
        )
    outcomes = fetch_and_load(pending, fetcher, lake.landing, lake, settings.policy)
    SnapshotTable(spark, settings.output).publish(
        convert_via_base(payments, lake.read(), settings.base)
    )
    return outcomes


def revalued_balances(
    payments: DataFrame, lake: DataFrame, end_date: date
) -> DataFrame:
    """Compute each currency's daily balance and its USD value, from the first booked payment to ``end_date``.

    Payments are deduplicated and booked at the rate on the payment date; those without a rate or an amount
    are excluded. ``gain_usd`` is the FX gain on the previous day's balance, so its running total equals
    ``value_usd`` minus ``booked_usd``. Payments are pre-aggregated, limiting each window to one row per day.
    """
    keys = ["currency_code", "day"]
    rate = F.col("rate")
    balance = F.col("balance")
    amounts = payments.select(
        "payment_id", "currency_code", F.to_date("paid_at").alias("day"), "amount"
    ).dropna()
    daily_totals = (
        amounts.filter(F.col("day") <= end_date)
        .distinct()
        .groupBy(*keys)
        .agg(F.sum("amount").alias("amount"))
    )
    daily_totals = materialize(daily_totals, "daily-amounts")
    start_dates = daily_totals.groupBy("currency_code").agg(F.min("day").alias("day"))
    date_spine = explode_date_range(
        start_dates, "day", F.col("day"), F.lit(end_date)
    ).join(daily_totals, keys, "left")

    window = Window.partitionBy("currency_code").orderBy("day")
    gain = F.lag(balance).over(window) * (1 / rate - 1 / F.lag(rate).over(window))
    return (
        with_base_rates(date_spine, lake, USD, rate="currency_code")
        .filter(rate.isNotNull())
        .withColumns(
            {
                "balance": F.sum("amount").over(window),
                "booked": F.sum(F.col("amount") / rate).over(window),
            }
        )
        .filter(balance.isNotNull())
        .select(*keys, balance, "booked", rate, balance / rate, coalesce_zero(gain))
        .toDF(
            "currency_code",
            "balance_date",
            "balance",
            "booked_usd",
            "rate",
            "value_usd",
            "gain_usd",
        )
    )
