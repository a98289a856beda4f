"""Load rate service responses into the rate lake.

The jobs differ only in which requests they process. All return one row per request, with the number of
rates written in ``n_rows`` and any failure ``reason``. The same rows are appended to the lake's load log.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError, require_settings
from daybook.functions.clock import resolve_run_time, timestamp_ntz_literal
from daybook.functions.values import coalesce_zero
from daybook.operators.joins import lookup_join
from daybook.plans.rates.answers import (
    select_best_responses,
    decode,
    to_rate_rows,
    reject_invalid_partition_values,
)
from daybook.plans.rates.requests import (
    DEFAULT_CONNECTIONS,
    build_due_requests,
    fetch_requests,
    find_pending_requests,
)
from daybook.sources.rate_lake import REQUEST_KEYS, RateLake
from daybook.sources.rate_service import Fetcher, RetryPolicy
from daybook.sources.scratch import materialize


def resolve_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to the ``rates`` of its latest valid response, or to a failure ``reason`` if it has none."""
    reason = F.when(F.isnull("response_id"), "no_response").otherwise(F.col("reason"))
    best_responses = reject_invalid_partition_values(
        select_best_responses(decode(responses))
    )
    return requests.join(best_responses, REQUEST_KEYS, "left").withColumn(
        "reason", reason
    )


def get_load_outcomes(resolved: DataFrame) -> DataFrame:
    """Build a load log record for each resolved request."""
    return resolved.select(
        *REQUEST_KEYS,
        "response_id",
        "reason",
        coalesce_zero(F.array_size("rates")).alias("n_rows"),
    )


def load_requests(
    requests: DataFrame, responses: DataFrame, lake: RateLake
) -> DataFrame:
    """Overwrite each request's partition with the rates from its latest valid response.

    Responses are validated before any partition is modified. A request without a valid response writes
    nothing, leaves its existing partition intact, and does not block the other requests.
    """
    resolved = materialize(resolve_requests(requests, responses), "rate-answers")
    lake.replace_days(to_rate_rows(resolved))
    outcomes = get_load_outcomes(resolved)
    outcomes.withColumn(
        "loaded_at", timestamp_ntz_literal(resolve_run_time())
    ).write.mode("append").parquet(lake.load_log)
    return outcomes


def fetch_and_load(
    requests: DataFrame,
    fetcher: Fetcher,
    landing_path: str,
    lake: RateLake,
    policy: RetryPolicy = RetryPolicy(),
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch ``requests``, write the raw responses to ``landing_path``, and load the valid ones into the lake."""
    requests = materialize(requests, "requests")
    responses = fetch_requests(requests, fetcher, landing_path, policy, connections)
    return load_requests(requests.select(*REQUEST_KEYS), responses, lake)


def load_day(
    logical_date: date, bases: DataFrame, responses: DataFrame, lake: RateLake
) -> DataFrame:
    """Load ``logical_date`` for the base currencies whose start date is on or before it."""
    require_settings(logical_date=logical_date, bases=bases, lake=lake)
    requests = build_due_requests(bases, logical_date, first_day=logical_date)
    return load_requests(
        requests, responses.filter(F.col("logical_date") == logical_date), lake
    )


def backfill(
    last_day: date, bases: DataFrame, responses: DataFrame, lake: RateLake
) -> DataFrame:
    """Load every date for each base currency, from its start date through ``last_day``."""
    require_settings(last_day=last_day, bases=bases, lake=lake)
    return load_requests(
        build_due_requests(bases, last_day),
        responses.filter(F.col("logical_date") <= last_day),
        lake,
    )


def catch_up(
    last_day: date,
    bases: DataFrame,
    responses: DataFrame,
    lake: RateLake,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Incrementally load the due dates missing from both the lake and its ``archive`` of earlier rates.

    Pending requests are derived only from the stored rows, so failed and interrupted dates stay pending.
    """
    require_settings(last_day=last_day, bases=bases, lake=lake)
    stored_rates = lake.scan() if archive is None else lake.scan().unionByName(archive)
    pending = materialize(
        find_pending_requests(bases, stored_rates, last_day), "pending-requests"
    )
    return load_requests(
        pending, lookup_join(responses, pending, REQUEST_KEYS, "left_semi"), lake
    )


def reload_date_range(
    first_day: date, last_day: date, responses: DataFrame, lake: RateLake
) -> DataFrame:
    """Load every base and date with responses from ``first_day`` through ``last_day``, even if already loaded."""
    require_settings(first_day=first_day, last_day=last_day, lake=lake)
    if first_day > last_day:
        raise SettingsError(
            f"the rerun starts on {first_day}, after its end on {last_day}"
        )
    responses_in_range = responses.filter(
        F.col("logical_date").between(first_day, last_day)
    )
    return load_requests(
        responses_in_range.select(*REQUEST_KEYS).distinct(), responses_in_range, lake
    )
