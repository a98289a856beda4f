"""Time series transformations for each currency pair."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.calendar import explode_date_range
from daybook.operators.joins import lookup_join
from daybook.plans.rates.quotes import (
    PAIR_KEYS,
    pair_date_window,
    is_published,
    get_quotes,
)
from daybook.sources.rate_lake import LAKE_COLUMNS


def forward_fill_rates(bases: DataFrame, lake: DataFrame, last_day: date) -> DataFrame:
    """Forward-fill each base currency's latest published rate set to every day from its start to ``last_day``.

    Date ranges are computed once per publication, and rates are exploded to daily rows only after the join.
    """
    publication_keys = ["base_currency", "rate_date"]
    published = lake.filter(is_published() & (F.col("logical_date") <= last_day)).drop(
        "logical_date"
    )
    next_publication = F.lead("rate_date").over(
        Window.partitionBy("base_currency").orderBy("rate_date")
    )
    fill_ranges = (
        published.select(*publication_keys)
        .distinct()
        .withColumn("last", F.least(F.date_sub(next_publication, 1), F.lit(last_day)))
        .join(bases, "base_currency")
        .select(
            *publication_keys,
            F.greatest("rate_date", "start_date").alias("first"),
            "last",
        )
    )
    daily_rates = explode_date_range(
        lookup_join(published, fill_ranges, publication_keys, "inner"),
        "logical_date",
        F.col("first"),
        F.col("last"),
    )
    return daily_rates.select(
        *LAKE_COLUMNS, F.datediff("logical_date", "rate_date").alias("age_days")
    )


def compute_returns(lake: DataFrame) -> DataFrame:
    """Return each quote with its ``ratio`` to the pair's previous quote and that quote's date (``prev_date``)."""
    pair_window = pair_date_window()
    return get_quotes(lake).withColumns(
        {
            "prev_date": F.lag("rate_date").over(pair_window),
            "ratio": F.col("rate") / F.lag("rate").over(pair_window),
        }
    )


def compute_rolling_stats(lake: DataFrame, length: int = 10) -> DataFrame:
    """Extend :func:`compute_returns` with the rolling mean rate and volatility over the last ``length`` quotes."""
    rolling_window = pair_date_window().rowsBetween(1 - length, 0)
    return compute_returns(lake).withColumns(
        {
            f"mean_{length}": F.avg("rate").over(rolling_window),
            f"volatility_{length}": F.stddev_samp(F.log("ratio")).over(rolling_window),
        }
    )


def summarize_by_month(lake: DataFrame) -> DataFrame:
    """Compute the monthly open, high, low, close and mean rates for each currency pair."""
    return (
        get_quotes(lake)
        .groupBy(*PAIR_KEYS, F.trunc("rate_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_quotes"),
            F.min_by("rate", "rate_date").alias("open_rate"),
            F.max_by("rate", "rate_date").alias("close_rate"),
            F.max("rate_date").alias("close_date"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def build_validity_intervals(lake: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension by merging consecutive equal quotes. Each pair's last interval is open-ended."""
    pair_window = pair_date_window()
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_quotes = get_quotes(lake).withColumns(
        {
            "is_change": ~F.col("rate").eqNullSafe(F.lag("rate").over(pair_window)),
            "quotes_left": F.count("*").over(unbounded_window)
            - F.row_number().over(pair_window)
            + 1,
        }
    )
    return flagged_quotes.filter("is_change").select(
        *PAIR_KEYS,
        F.col("rate_date").alias("valid_from"),
        F.lead("rate_date").over(pair_window).alias("valid_to"),
        "rate",
        (
            F.col("quotes_left") - F.lead("quotes_left", default=0).over(pair_window)
        ).alias("n_quotes"),
    )


def forecast_trend(
    lake: DataFrame, first_day: date, last_day: date, min_quotes: int = 5
) -> DataFrame:
    """Fit a log-linear trend per currency pair from ``first_day`` to ``last_day`` and forecast the next day."""
    # With x = 0 on the forecast date, the intercept is the predicted log rate.
    x = F.datediff("rate_date", F.lit(last_day)) - 1
    y = F.log("rate")
    return (
        get_quotes(lake.filter(F.col("logical_date").between(first_day, last_day)))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("n_quotes"),
            F.exp(F.regr_slope(y, x)).alias("daily_factor"),
            F.exp(F.regr_intercept(y, x)).alias("forecast_rate"),
        )
        .filter(F.col("n_quotes") >= min_quotes)
    )
