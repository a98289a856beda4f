"""Tests for fetching rates with retries. All responses are stubbed, so no test opens a network connection."""

import io
from datetime import date, timedelta
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from daybook.plans.rates.requests import fetch_requests, get_run_outcomes
from daybook.sources.rate_service import Response, HttpFetcher, RetryPolicy
from daybook.sources.tables import SCHEMAS
from tests.build import make_df, collect_sorted

DAY = date(2025, 7, 1)


def make_requests_df(spark, *bases):
    return make_df(
        spark,
        "base_currency string, logical_date date",
        [(base, DAY) for base in bases],
    )


@pytest.fixture
def flaky():
    def fetch(request, attempt, timeout_seconds):
        """Fail the first N attempts with varying errors, where N is the integer value of `base_currency`."""
        if attempt > int(request["base_currency"]):
            return Response(200, '{"rates": {}}')
        if attempt == 1:
            raise TimeoutError
        return [Response(404, "{}"), Response(200, "[]"), Response(200, '{"a": NaN}')][
            attempt % 3
        ]

    return fetch


def test_retry_policy_defaults():
    assert RetryPolicy() == RetryPolicy(retries=5, delay_seconds=60, timeout_seconds=10)


def test_retries_up_to_five_times(spark, folder, flaky):
    attempts = fetch_requests(
        make_requests_df(spark, "0", "5", "6"),
        flaky,
        folder,
        RetryPolicy(delay_seconds=0),
    )
    outcomes = collect_sorted(
        get_run_outcomes(attempts), "base_currency", "tries", "ok"
    )
    assert outcomes == [("0", 1, True), ("5", 6, True), ("6", 6, False)]


def test_failed_requests_share_one_retry_delay(spark, folder, flaky):
    policy = RetryPolicy(delay_seconds=1)
    attempts = fetch_requests(
        make_requests_df(spark, "1", "01", "001"), flaky, folder, policy, connections=1
    )
    fetch_times = [
        fetched_at
        for _, fetched_at in collect_sorted(attempts, "attempt", "fetched_at")
    ]
    assert len(fetch_times) == 6 and fetch_times[3] - fetch_times[2] >= timedelta(
        seconds=1
    )


def test_each_run_appends_to_responses_table(spark, folder, flaky):
    for _ in range(2):
        assert (
            fetch_requests(
                make_requests_df(spark, "1"),
                flaky,
                folder,
                RetryPolicy(delay_seconds=0),
            ).count()
            == 2
        )
    responses = spark.read.schema(SCHEMAS["rate_responses"]).parquet(folder)
    assert collect_sorted(responses, "attempt", "http_status") == [
        (1, None),
        (1, None),
        (2, 200),
        (2, 200),
    ]
    assert responses.select("response_id").dropna().distinct().count() == 4


def test_http_fetcher_builds_url_and_passes_timeout():
    def echo_request(url, timeout):
        return addinfourl(io.BytesIO(f"{url} {timeout}".encode()), {}, url, 200)

    response = HttpFetcher("https://rates.invalid/v1/", echo_request)(
        {"base_currency": "A&B", "logical_date": DAY}, 1, 10
    )
    assert response == Response(
        200, "https://rates.invalid/v1/2025-07-01?base=A%26B 10"
    )


def test_http_fetcher_preserves_error_response_body():
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down \xff")
        )

    response = HttpFetcher("https://rates.invalid", raise_http_error)(
        {"base_currency": "USD", "logical_date": DAY}, 1, 10
    )
    assert response == Response(429, "slow down \ufffd")
