"""Build and execute rate service requests. Each request covers one base currency and one calendar day."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.functions.clock import (
    epoch_micros,
    resolve_run_time,
    timestamp_ntz_literal,
)
from daybook.operators.calendar import explode_date_range
from daybook.operators.reduce import latest_per_key
from daybook.sources import rate_service
from daybook.sources.rate_lake import REQUEST_KEYS
from daybook.sources.rate_service import Fetcher, RetryPolicy

RUN_KEYS = ["run_id", *REQUEST_KEYS]

DEFAULT_CONNECTIONS = 8


def build_due_requests(
    bases: DataFrame, last_day: date, first_day: date = date.min
) -> DataFrame:
    """Build daily requests per base currency from its ``start_date`` (or ``first_day``, if later) to ``last_day``."""
    start_date = F.greatest("start_date", F.lit(first_day.isoformat()).cast("date"))
    return explode_date_range(
        bases, "logical_date", start_date, F.lit(last_day)
    ).select(*REQUEST_KEYS)


def find_pending_requests(
    bases: DataFrame, stored_rates: DataFrame, last_day: date
) -> DataFrame:
    """Return the due requests that have no matching rows in ``stored_rates``."""
    return build_due_requests(bases, last_day).join(
        stored_rates.select(*REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_anti"
    )


def with_locations(requests: DataFrame, service_url: str) -> DataFrame:
    """Add each request's endpoint URL and target partition path, for display only."""
    base = F.col("base_currency")
    day = F.col("logical_date").cast("string")
    return requests.withColumns(
        {
            "endpoint": F.concat(F.lit(f"{service_url}/"), day, F.lit("?base="), base),
            "partition_path": F.concat(
                F.lit("base_currency="), base, F.lit("/date="), day
            ),
        }
    )


def land_responses(
    runs: DataFrame, fetcher: Fetcher, policy: RetryPolicy, landing_path: str
) -> DataFrame:
    """Execute the requests in ``runs``, append all attempts to ``landing_path`` as Parquet, and read it back.

    Failures are written like any other response, so a failed request never blocks the others.
    """
    require_settings(landing=landing_path)
    attempts = rate_service.fetch(runs, fetcher, policy)
    attempts = attempts.withColumn(
        "response_id", F.coalesce("response_id", F.xxhash64(*RUN_KEYS, "attempt"))
    )
    attempts.write.mode("append").parquet(landing_path)
    return runs.sparkSession.read.schema(attempts.schema).parquet(landing_path)


def fetch_requests(
    requests: DataFrame,
    fetcher: Fetcher,
    landing_path: str,
    policy: RetryPolicy = RetryPolicy(),
    connections: int = DEFAULT_CONNECTIONS,
    started_at: datetime | None = None,
) -> DataFrame:
    """Fetch ``requests`` as a new run, at most ``connections`` at a time, and return the run's stored attempts."""
    run_id = epoch_micros(timestamp_ntz_literal(resolve_run_time(started_at)))
    runs = requests.repartition(connections, *REQUEST_KEYS).withColumn("run_id", run_id)
    return land_responses(runs, fetcher, policy, landing_path).filter(
        F.col("run_id") == run_id
    )


def build_replay_requests(responses: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Build one request per recorded run, with its responses in ``recorded`` up to the policy's attempt limit."""
    return _collect_first_responses(responses, RUN_KEYS, "attempt", policy)


def with_recorded_responses(
    requests: DataFrame, responses: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Add a ``recorded`` array of the earliest responses for each base currency and date, across all runs."""
    joined = requests.join(
        _collect_first_responses(responses, REQUEST_KEYS, "fetched_at", policy),
        REQUEST_KEYS,
        "left",
    )
    return joined.withColumn("recorded", F.coalesce("recorded", F.array()))


def get_run_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each run's attempt count and final response. The body is null unless the response is ``ok``."""
    return latest_per_key(attempts, RUN_KEYS, ["attempt"]).select(
        *RUN_KEYS,
        F.col("attempt").alias("tries"),
        "ok",
        "response_id",
        "http_status",
        F.when(F.col("ok"), F.col("body")).alias("body"),
    )


def _collect_first_responses(
    responses: DataFrame, keys: list[str], order_col: str, policy: RetryPolicy
) -> DataFrame:
    attempt_window = Window.partitionBy(*keys).orderBy(order_col, "response_id")
    response_struct = F.struct("try_no", "response_id", "http_status", "body")
    return (
        responses.withColumn("try_no", F.row_number().over(attempt_window))
        .filter(F.col("try_no") <= policy.retries + 1)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(response_struct)).alias("recorded"))
    )
