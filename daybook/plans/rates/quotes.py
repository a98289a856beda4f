"""Shared filters and helpers for selecting valid rates and quotes from the lake."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybook.functions.clock import is_in_dates
from daybook.functions.values import is_finite
from daybook.operators.joins import lookup_join
from daybook.sources.rate_lake import REQUEST_KEYS
from daybook.sources.scratch import materialize
from daybook.sources.stored import collect_distinct_dates

USD = "USD"
PAIR_KEYS = ["base_currency", "currency_code"]


def is_valid_rate() -> Column:
    """Check whether the rate is positive and finite."""
    return (F.col("rate") > 0) & is_finite(F.col("rate"))


def is_published() -> Column:
    """Check whether the rate was published on its logical date, not carried over a weekend or holiday."""
    return F.col("rate_date") == F.col("logical_date")


def get_quotes(lake: DataFrame) -> DataFrame:
    """Return quotes, defined as valid rates on their publication date."""
    return lake.filter(is_published() & is_valid_rate()).select(
        *PAIR_KEYS, "rate_date", "rate"
    )


def pair_date_window() -> WindowSpec:
    """Return a date-ordered window per currency pair. Partition size is bounded at one quote per day."""
    return Window.partitionBy(*PAIR_KEYS).orderBy("rate_date")


def get_latest_rates(lake: DataFrame) -> DataFrame:
    """Return valid rates for each base currency's latest stored date, excluding its rate against itself."""
    latest_dates = materialize(
        lake.groupBy("base_currency").agg(F.max("logical_date").alias("logical_date")),
        "last-days",
    )
    recent_rates = lake.filter(
        is_in_dates(
            F.col("logical_date"), collect_distinct_dates(latest_dates, "logical_date")
        )
    )
    valid_rates = recent_rates.filter(
        is_valid_rate() & (F.col("currency_code") != F.col("base_currency"))
    )
    return lookup_join(
        valid_rates.drop("rate_date"), latest_dates, REQUEST_KEYS, "left_semi"
    )
