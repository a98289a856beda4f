"""Data quality checks for the rate lake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.plans.rates.answers import (
    select_best_responses,
    decode,
    is_valid_response,
    to_rate_rows,
)
from daybook.plans.rates.quotes import (
    PAIR_KEYS,
    USD,
    pair_date_window,
    is_valid_rate,
    get_quotes,
)
from daybook.sources.rate_lake import REQUEST_KEYS
from daybook.sources.scratch import materialize


def audit_partitions(lake: DataFrame) -> DataFrame:
    """Report row count, invalid rates, staleness and row count change for each base and date partition."""
    counts = lake.groupBy(*REQUEST_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("rate")).alias("null_rates"),
        F.count_if(~is_valid_rate()).alias("bad_rates"),
        F.datediff("logical_date", F.max("rate_date")).alias("age_days"),
    )
    previous_count = F.lag("n_rows").over(
        Window.partitionBy("base_currency").orderBy("logical_date")
    )
    return counts.withColumn("row_change", F.col("n_rows") - previous_count)


def find_rate_revisions(lake: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the rates that a reload would add, remove or change in existing partitions."""
    matched_responses = lookup_join(
        responses, lake.select(*REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_semi"
    )
    valid_responses = materialize(
        select_best_responses(decode(matched_responses)).filter(is_valid_response()),
        "rate-answers",
    )
    join_keys = [*REQUEST_KEYS, "currency_code"]
    old = lookup_join(
        lake, valid_responses.select(*REQUEST_KEYS), REQUEST_KEYS, "left_semi"
    ).select(*join_keys, F.struct("rate").alias("old"))
    new = to_rate_rows(valid_responses).select(
        *join_keys, F.struct("rate").alias("new")
    )
    revision = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, join_keys, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*join_keys, revision, "old.rate", "new.rate")
        .toDF(*join_keys, "revision", "old_rate", "new_rate")
    )


def detect_spikes(
    lake: DataFrame, half_window: int = 3, factor: float = 2.0
) -> DataFrame:
    """Find quotes more than ``factor`` times above or below the median of up to ``half_window`` quotes on each side.

    Quotes with fewer than ``half_window`` neighbours in total are skipped.
    """
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    neighbour_rates = F.array(
        *(F.lead("rate", offset).over(pair_date_window()) for offset in offsets)
    )
    rate = F.col("rate")
    median = F.col("median_rate")
    n = F.size("neighbours")
    lower, upper = (F.get("neighbours", F.shiftright(index, 1)) for index in (n - 1, n))
    return (
        get_quotes(lake)
        .withColumn("around", neighbour_rates)
        # The median is bounded by the min and max, so this prefilter drops nearly all quotes without sorting.
        .filter(
            (rate > F.array_min("around") * factor)
            | (rate < F.array_max("around") / factor)
        )
        .withColumn("neighbours", F.sort_array(F.array_compact("around")))
        .withColumn("median_rate", lower / 2 + upper / 2)
        .filter(
            (n >= half_window) & ((rate > median * factor) | (rate < median / factor))
        )
        .select(
            *PAIR_KEYS,
            "rate_date",
            "rate",
            "median_rate",
            F.try_divide(rate, median).alias("factor")
        )
    )


def check_triangular_consistency(
    lake: DataFrame, pivot: str = USD, tolerance: float = 1.01
) -> DataFrame:
    """Measure, per base and date, how far quotes deviate from the cross rates implied via the ``pivot`` currency."""
    quotes = get_quotes(lake)
    from_pivot = F.col("base_currency") == pivot
    to_pivot = F.col("currency_code") == pivot
    first_legs = quotes.filter(to_pivot).select(
        "base_currency", "rate_date", F.col("rate").alias("first_leg")
    )
    second_legs = quotes.filter(from_pivot).select(
        "currency_code", "rate_date", F.col("rate").alias("second_leg")
    )
    joined = lookup_join(
        quotes.filter(~from_pivot & ~to_pivot),
        second_legs,
        ["currency_code", "rate_date"],
        "inner",
    )
    joined = lookup_join(joined, first_legs, ["base_currency", "rate_date"], "inner")

    implied = F.col("first_leg") * F.col("second_leg")
    factor = F.coalesce(
        F.try_divide(F.greatest("rate", implied), F.least("rate", implied)),
        F.lit(float("inf")),
    )
    return joined.groupBy("base_currency", "rate_date").agg(
        F.count("*").alias("n_checked"),
        F.count_if(factor > tolerance).alias("n_off"),
        F.max(factor).alias("worst_factor"),
    )


def compute_currency_coverage(currencies: DataFrame, lake: DataFrame) -> DataFrame:
    """Report each given currency's base and quote counts, and the date range and longest gap of its USD quotes."""
    quotes = get_quotes(lake)
    quote_counts = quotes.groupBy("currency_code").agg(
        F.count_distinct("base_currency").alias("n_bases"),
        F.count("*").alias("n_quotes"),
    )
    usd_coverage = (
        quotes.filter(F.col("base_currency") == USD)
        .withColumn(
            "gap", F.datediff("rate_date", F.lag("rate_date").over(pair_date_window()))
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("usd_days"),
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
        .drop("base_currency")
    )
    coverage = currencies.join(quote_counts, "currency_code", "left").join(
        usd_coverage, "currency_code", "left"
    )
    return coverage.fillna(0, ["n_bases", "n_quotes", "usd_days"])
