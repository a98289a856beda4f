"""Currency conversion at the latest valid rate on or before the payment date, with no staleness limit.

Rates are resolved once per distinct currency and day, not once per payment. They are then attached with a
plain equi-join, so the payments in a heavily skewed currency are never sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.values import coalesce_zero
from daybook.operators.joins import lookup_join
from daybook.plans.rates.quotes import PAIR_KEYS, USD, is_valid_rate
from daybook.sources.scratch import materialize


def rates_as_of(lookup_keys: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the as-of ``rate`` and ``rate_day`` for each ``(base_currency, currency_code, day)`` that has one."""
    quote = F.struct(F.col("logical_date").alias("rate_day"), "rate")
    valid_rates = lake.filter(is_valid_rate()).select(
        *PAIR_KEYS, F.col("logical_date").alias("day"), quote.alias("quote")
    )
    # A currency pair has at most one rate row and one lookup row per day, and the range frame includes both.
    latest = F.max("quote").over(Window.partitionBy(*PAIR_KEYS).orderBy("day"))
    merged = valid_rates.unionByName(
        lookup_keys.dropna().distinct(), allowMissingColumns=True
    ).withColumn("latest", latest)
    matched = merged.filter(F.isnull("quote") & F.isnotnull("latest")).select(
        *PAIR_KEYS, "day", "latest.*"
    )
    return materialize(matched, "rates-as-of")


def with_base_rates(
    df: DataFrame, lake: DataFrame, base: str, **currency_cols: str
) -> DataFrame:
    """Add rates against ``base`` as of each row's ``day``. ``currency_cols`` maps output names to currency columns.

    The base currency's own rate is always 1.
    """
    lookup_keys = df.select(
        F.lit(base).alias("base_currency"),
        F.explode(F.array(*currency_cols.values())),
        "day",
    )
    rates = rates_as_of(
        lookup_keys.toDF(*PAIR_KEYS, "day"), lake.filter(F.col("base_currency") == base)
    )
    for name, currency_col in currency_cols.items():
        df = lookup_join(
            df,
            rates.select("currency_code", "day", "rate").toDF(
                currency_col, "day", name
            ),
            [currency_col, "day"],
        )
        df = df.withColumn(
            name, F.when(F.col(currency_col) == base, 1.0).otherwise(F.col(name))
        )
    return df


def convert_via_base(
    payments: DataFrame, lake: DataFrame, base: str = USD
) -> DataFrame:
    """Deduplicate payments and convert them to their ledger currency using the cross rate through ``base``.

    An amount already in its ledger currency needs no rate. Otherwise a missing rate gives null.
    """
    dated = payments.withColumn("day", F.to_date("paid_at")).distinct()
    with_rates = with_base_rates(
        dated, lake, base, from_rate="currency_code", to_rate="ledger_currency"
    )
    amount = F.col("amount")
    same_currency = F.col("currency_code") == F.col("ledger_currency")
    converted = (
        F.when(same_currency, amount)
        .otherwise(amount * F.col("to_rate") / F.col("from_rate"))
        .alias("ledger_amount")
    )
    return with_rates.select(
        "payment_id",
        "currency_code",
        "ledger_currency",
        "from_rate",
        "to_rate",
        converted,
    )


def to_usd(payments: DataFrame, lake: DataFrame) -> DataFrame:
    """Deduplicate payments and add ``rate``, ``rate_day`` and ``usd_amount``; null where no rate is available."""
    is_usd = F.col("currency_code") == USD
    dated = payments.withColumn("day", F.to_date("paid_at"))
    lookup_keys = dated.filter(~is_usd).select(
        F.lit(USD).alias("base_currency"), "currency_code", "day"
    )
    rates = rates_as_of(lookup_keys, lake.filter(F.col("base_currency") == USD)).drop(
        "base_currency"
    )
    return (
        lookup_join(dated.distinct(), rates, ["currency_code", "day"])
        .withColumn("rate", F.when(is_usd, 1.0).otherwise(F.col("rate")))
        .withColumn("usd_amount", F.col("amount") / F.col("rate"))
        .drop("day")
    )


def revenue_totals() -> list[Column]:
    """Return the aggregate expressions that revenue reports apply to the output of :func:`to_usd`."""
    return [
        F.count("*").alias("n_payments"),
        F.count_if(F.isnull("usd_amount")).alias("n_unconverted"),
        coalesce_zero(F.sum("usd_amount")).alias("usd_revenue"),
    ]


def to_ledger_currency(payments: DataFrame, lake: DataFrame) -> DataFrame:
    """Deduplicate payments and convert each to its ledger currency using the first ``route`` that has rates.

    The routes, in priority order, are: same currency, direct rate (ledger currency as base), inverse
    rate, and cross rate through USD. A higher-priority route is used even if another has fresher rates.
    """
    payment_currency = F.col("currency_code")
    ledger_currency = F.col("ledger_currency")
    usd = F.lit(USD)
    legs = {
        "direct": (ledger_currency, payment_currency),
        "inverse": (payment_currency, ledger_currency),
        "usd_to_paid": (usd, payment_currency),
        "usd_to_ledger": (usd, ledger_currency),
    }
    join_keys = ["currency_code", "ledger_currency", "day"]
    dated = payments.withColumn("day", F.to_date("paid_at"))
    conversions = materialize(
        dated.select(*join_keys).dropna().distinct(), "conversions"
    )

    pairs = F.stack(
        F.lit(len(legs)), *(currency for pair in legs.values() for currency in pair)
    )
    lookup_keys = conversions.select(pairs.alias(*PAIR_KEYS), "day")
    rates = rates_as_of(
        lookup_keys,
        lookup_join(
            lake, lookup_keys.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
        ),
    )
    for name, (base, code) in legs.items():
        leg = rates.select(*PAIR_KEYS, "day", "rate").toDF(
            "leg_base", "leg_code", "day", name
        )
        conversions = lookup_join(
            conversions.withColumns({"leg_base": base, "leg_code": code}),
            leg,
            ["leg_base", "leg_code", "day"],
        )

    factors = {
        "same": F.when(payment_currency == ledger_currency, 1.0),
        "direct": 1 / F.col("direct"),
        "inverse": F.col("inverse"),
        "via_usd": F.col("usd_to_ledger") / F.col("usd_to_paid"),
    }
    route = F.coalesce(
        *(F.when(factor.isNotNull(), name) for name, factor in factors.items())
    )
    routes = conversions.select(
        *join_keys, route.alias("route"), F.coalesce(*factors.values()).alias("factor")
    )
    return lookup_join(
        dated.distinct(), materialize(routes, "routes"), join_keys
    ).select(
        "payment_id",
        "ledger_currency",
        F.coalesce("route", F.lit("none")).alias("route"),
        "factor",
        (F.col("amount") * F.col("factor")).alias("ledger_amount"),
    )
