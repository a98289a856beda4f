"""Reports that join payments to users and sessions. Redelivered payments are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.values import coalesce_unknown
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import OrderedRows
from daybook.operators.point_in_time import current_versions
from daybook.plans.payments.conversion import rates_as_of, revenue_totals, to_usd
from daybook.plans.rates.answers import select_best_responses, decode, to_rate_rows
from daybook.plans.rates.quotes import USD
from daybook.plans.sessions.pairing import get_closed_sessions, is_close, is_open
from daybook.plans.users.facts import with_user_attributes
from daybook.plans.users.loads import USER_DIMENSION
from daybook.sources.rate_lake import REQUEST_KEYS
from daybook.sources.scratch import materialize


def revenue_by_country(
    payments: DataFrame, lake: DataFrame, accounts: DataFrame, dim_user: DataFrame
) -> DataFrame:
    """Aggregate monthly USD revenue by the payer's country at payment time."""
    converted = to_usd(payments, lake).select("id_user", "paid_at", "usd_amount")
    enriched = with_user_attributes(
        converted, "paid_at", accounts, dim_user, ["country"]
    )
    month = F.trunc(F.to_date("paid_at"), "month")
    return enriched.groupBy(
        month.alias("month_start"), coalesce_unknown("country").alias("country")
    ).agg(*revenue_totals())


def find_revenue_restatements(
    payments: DataFrame, lake: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find the dates and currencies whose USD revenue would change if the latest valid responses were loaded.

    Amounts are pre-aggregated, so only one row per date and currency is joined to the old and new rates.
    """
    is_usd_base = F.col("base_currency") == USD
    stored = lake.filter(is_usd_base)
    updates = materialize(
        to_rate_rows(select_best_responses(decode(responses.filter(is_usd_base)))),
        "answered-rates",
    )
    reloaded = stored.join(
        updates.select(*REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_anti"
    ).unionByName(updates)

    join_keys = ["currency_code", "day"]
    non_usd_payments = payments.filter(
        (F.col("currency_code") != USD) & F.isnotnull("amount")
    ).distinct()
    totals = non_usd_payments.groupBy(
        "currency_code", F.to_date("paid_at").alias("day")
    )
    totals = materialize(
        totals.agg(F.count("*").alias("n_payments"), F.sum("amount").alias("amount")),
        "amounts",
    )
    lookups = totals.select(F.lit(USD).alias("base_currency"), *join_keys)
    for rate_col, rates in (("old_rate", stored), ("new_rate", reloaded)):
        totals = totals.join(
            rates_as_of(lookups, rates).select(
                *join_keys, F.col("rate").alias(rate_col)
            ),
            join_keys,
            "left",
        )
    return totals.filter(~F.col("old_rate").eqNullSafe(F.col("new_rate"))).select(
        F.col("day").alias("paid_date"),
        "currency_code",
        "n_payments",
        "old_rate",
        "new_rate",
        (F.col("amount") / F.col("old_rate")).alias("old_usd"),
        (F.col("amount") / F.col("new_rate")).alias("new_usd"),
    )


def summarize_account_value(
    accounts: DataFrame,
    dim_user: DataFrame,
    events: DataFrame,
    payments: DataFrame,
    lake: DataFrame,
) -> DataFrame:
    """Return each account's current country, closed session totals and USD payment totals."""
    countries = current_versions(dim_user.drop("name", "city"), USER_DIMENSION).select(
        "user_bk", "country"
    )
    session_totals = (
        get_closed_sessions(events)
        .groupBy("id_user")
        .agg(
            F.count("*").alias("n_sessions"),
            clock.to_hours(F.sum("duration_us")).alias("total_hours"),
        )
    )
    payment_totals = (
        to_usd(payments, lake)
        .groupBy("id_user")
        .agg(F.count("*").alias("n_payments"), F.sum("usd_amount").alias("usd_paid"))
    )
    user_countries = lookup_join(accounts, countries, ["user_bk"]).select(
        "id_user", "country"
    )
    return (
        user_countries.join(session_totals, "id_user", "left")
        .join(payment_totals, "id_user", "left")
        .fillna(0)
    )


def attribute_to_sessions(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Attribute each payment to the user's closed session in which it was made, if any.

    Payments and events are sorted into one timeline per user, with events first on timestamp ties. A payment
    is in a closed session if and only if the preceding event is an open and the following event is a close.
    Each payment is therefore compared with at most two events, and only sessions with a payment are built.
    """
    unique_payments = materialize(
        payments.select("payment_id", "id_user", "paid_at").distinct(), "payments"
    )
    timeline = events.select(
        "id_user", "date_action", F.lit(False).alias("is_payment"), "id", "action"
    ).union(
        unique_payments.dropna(subset="id_user").select(
            "id_user", "paid_at", F.lit(True), "payment_id", F.lit(None)
        )
    )
    is_payment = F.col("is_payment")
    seconds_since_open = clock.to_seconds(
        clock.micros_between(F.col("last_event.date_action"), F.col("date_action"))
    )
    rows_after_open = (
        OrderedRows.of(timeline, ["id_user"], ["date_action", "is_payment", "id"])
        .with_previous(follows_payment=is_payment)
        .with_max_before(
            "last_event", F.when(~is_payment, F.struct("date_action", "id", "action"))
        )
        .to_frame()
        .filter(
            is_open("last_event.action")
            & (is_payment | (F.col("follows_payment") & is_close()))
        )
        .select(
            is_payment,
            "id",
            F.col("last_event.id").alias("open_id"),
            seconds_since_open.alias("seconds"),
        )
    )
    rows_after_open = materialize(rows_after_open, "payments-and-closes")
    candidates = rows_after_open.filter(is_payment).select(
        F.col("id").alias("payment_id"), "open_id", "seconds"
    )
    close_events = rows_after_open.filter(~is_payment).select(
        "open_id", F.col("seconds").alias("session_seconds")
    )
    attributed = lookup_join(
        candidates.withColumnRenamed("seconds", "seconds_in"),
        close_events,
        ["open_id"],
        "inner",
    )
    return unique_payments.drop("paid_at").join(attributed, "payment_id", "left")
