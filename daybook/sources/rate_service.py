"""Fetch rates for many base currencies and dates in parallel on the executors, with retries."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.errors import SettingsError

FIRST_ERROR_STATUS = 400

_ATTEMPT_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "base_currency": pa.string(),
        "logical_date": pa.date32(),
        "run_id": pa.int64(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "ok": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry and timeout settings for a request. ``retries`` excludes the first attempt."""

    retries: int = 5
    delay_seconds: float = 60
    timeout_seconds: float = 10

    def __post_init__(self) -> None:
        if self.retries < 0 or self.delay_seconds < 0 or self.timeout_seconds <= 0:
            raise SettingsError(
                f"retries and delay cannot be negative, and the timeout must be positive: {self}"
            )


class Response(NamedTuple):
    """The result of one attempt. The status is None after a timeout, and only recorded responses have an ID."""

    http_status: int | None
    body: str | None
    response_id: int | None = None


# Called with the request's columns, the 1-based attempt number, and the timeout in seconds.
# Returning None ends the request without further retries.
Fetcher = Callable[[dict, int, float], Response | None]


@dataclass(frozen=True)
class HttpFetcher:
    """Calls ``GET service_url/DAY?base=BASE``."""

    service_url: str
    open_url: Callable = urlopen

    def __post_init__(self) -> None:
        if urlsplit(self.service_url).scheme not in ("http", "https"):
            raise SettingsError(
                f"the service address must start with https:// or http://, got {self.service_url!r}"
            )

    def __call__(self, request: dict, attempt: int, timeout_seconds: float) -> Response:
        query = urlencode({"base": request["base_currency"]})
        url = f"{self.service_url.rstrip('/')}/{request['logical_date'].isoformat()}?{query}"
        try:
            response = self.open_url(url, timeout=timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return Response(
                response.status, response.read().decode("utf-8-sig", errors="replace")
            )


def replay_recorded(
    request: dict, attempt: int, timeout_seconds: float
) -> Response | None:
    """Replay the request's ``recorded`` response for this attempt offline, or return None if none are left."""
    if attempt > len(request["recorded"]):
        return None
    recorded = request["recorded"][attempt - 1]
    return Response(recorded["http_status"], recorded["body"], recorded["response_id"])


def replay_or_time_out(request: dict, attempt: int, timeout_seconds: float) -> Response:
    """Like :func:`replay_recorded`, but treat a missing response as a retryable timeout."""
    return replay_recorded(request, attempt, timeout_seconds) or Response(
        http_status=None, body=None
    )


def fetch(requests_df: DataFrame, fetcher: Fetcher, policy: RetryPolicy) -> DataFrame:
    """Send the requests ``(run_id, base_currency, logical_date, ...)`` and return one row per attempt.

    An attempt is ``ok`` if it returns a JSON object with a non-error status; otherwise it is retried.
    Calls are sequential within each partition. Spark may recompute the result, so materialize it before use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for results in _fetch_with_retries(batch.to_pylist(), fetcher, policy):
                yield pa.RecordBatch.from_pylist(results, _ATTEMPT_SCHEMA)

    return requests_df.mapInArrow(
        fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
    )


def _fetch_with_retries(
    requests: list[dict], fetcher: Fetcher, policy: RetryPolicy
) -> Iterator[list[dict]]:
    """Send all requests, then retry failures in rounds so that the delay applies once per round."""
    for attempt in range(1, policy.retries + 2):
        if attempt > 1:
            time.sleep(policy.delay_seconds)
        results = [
            result
            for request in requests
            if (result := _fetch_once(request, attempt, fetcher, policy))
        ]
        yield results
        requests = [result["request"] for result in results if not result["ok"]]
        if not requests:
            return


def _fetch_once(
    request: dict, attempt: int, fetcher: Fetcher, policy: RetryPolicy
) -> dict | None:
    try:
        response = fetcher(request, attempt, policy.timeout_seconds)
    except (OSError, HTTPException):
        response = Response(http_status=None, body=None)
    if response is None:
        return None
    fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
    outcome = {
        "request": request,
        "attempt": attempt,
        "fetched_at": fetched_at,
        "ok": _is_successful(response),
    }
    return request | response._asdict() | outcome


def _is_successful(response: Response) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if (
        response.http_status is None
        or response.http_status >= FIRST_ERROR_STATUS
        or response.body is None
    ):
        return False
    try:
        return isinstance(
            json.loads(
                response.body,
                parse_constant=reject_constant,
                parse_int=str,
                parse_float=str,
            ),
            dict,
        )
    except (ValueError, RecursionError):
        return False
