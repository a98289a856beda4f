"""Tests for rate service response validation. The corrupted response bodies are synthetic."""

import json
import random
from datetime import date

import pytest

from daybook.plans.rates.answers import select_best_responses, decode, to_rate_rows
from tests.build import parse_ts, make_df, collect_sorted

SUNDAY = date(2025, 7, 6)
FRIDAY = date(2025, 7, 4)
VALID_BODY = '{"rates":{"A":1}}'

REJECTION_REASONS = {
    VALID_BODY: None,
    f" \n{VALID_BODY}\t": None,
    '{"rates":{"A":0,"B":null,"C":-1.5E3},"base":"ZZZ","more":{"date":7,"x":1,"x":2}}': None,
    '{"rates":{"A":1},"end_mark":"anything"}': None,
    "": "bad_json",
    "null": "bad_json",
    f"[{VALID_BODY}]": "bad_json",
    VALID_BODY[:-1]: "bad_json",
    f"{VALID_BODY}]": "bad_json",
    f"{VALID_BODY},": "bad_json",
    f"5,{VALID_BODY}": "bad_json",
    f'{VALID_BODY},{{"end_mark":0}}]': "bad_json",
    '{"rates":{"A":1,}}': "bad_json",
    '{"rates":{"A":NaN}}': "bad_json",
    '{"rates":{"A":01}}': "bad_json",
    '{"rates":{"A":1 "B":2}}': "bad_json",
    '{"rates":{"A":tru,"B":2}}': "bad_json",
    '{"rates":[1,,2]}': "bad_json",
    '{"rates":{"A":1},"date":"\\q"}': "bad_json",
    '{"rates":{"A":1},"note":"line\nbreak"}': "bad_json",
    '{"a":' + "[" * 5000: "bad_json",
    "{}": "no_rates",
    '{"rates":{}}': "no_rates",
    '{"rates":7}': "no_rates",
    '{"rates":[{"A":1}]}': "no_rates",
    '{"RATES":{"A":1}}': "no_rates",
    '{"rates":{"A":"1.5"},"date":"never"}': "bad_rate",
    '{"rates":{"A":"Infinity"}}': "bad_rate",
    '{"rates":{"A":""}}': "bad_rate",
    '{"rates":{"A":[1],"B":2}}': "bad_rate",
    '{"rates":7,"rates":{"A":1}}': None,
    '{"rates":"{\\"B\\":1}","rates":{"A":1,"A":2}}': None,
    '{"more":{"rates":7},"rates":{"A":1}}': None,
    '{"rates":{"A":1},"rates":{}}': "no_rates",
    '{"rates":{"A":1},"rates":7}': "no_rates",
    '{"rates":{"A":1},"rates":null}': "no_rates",
    '{"rates":{"A":1},"r\\u0061tes":[]}': "no_rates",
    '{"rates":{"A":1},"rates":"{\\"B\\":1}"}': "no_rates",
    '{"rates":{"A":1},"rates":{"A":"1"}}': "bad_rate",
    '{"rates":{"A":1},"date":"2025-7-4"}': "bad_date",
    '{"rates":{"A":1},"date":"2025-07-04 00:00:00"}': "bad_date",
    '{"rates":{"A":1},"date":20250704}': "bad_date",
    '{"rates":{"A":1},"date":{"x":1,"x":2}}': "bad_date",
}


def make_responses_df(spark, *bodies):
    rows = [
        (response_id, "USD", SUNDAY, 1, 1, parse_ts("2025-07-07"), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, "rate_responses", rows)


def load_rates(spark, *bodies):
    return collect_sorted(
        to_rate_rows(select_best_responses(decode(make_responses_df(spark, *bodies)))),
        "currency_code",
        "rate",
        "rate_date",
    )


def test_decode_assigns_rejection_reasons(spark):
    assert (
        dict(
            collect_sorted(
                decode(make_responses_df(spark, *REJECTION_REASONS)), "body", "reason"
            )
        )
        == REJECTION_REASONS
    )


def get_reference_rejection_reason(body):
    try:
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json"
    if not isinstance(payload, dict):
        return "bad_json"
    rates = payload.get("rates")
    rate_date = payload.get("date")
    if not isinstance(rates, dict) or not rates:
        return "no_rates"
    if any(type(rate) not in (int, float, type(None)) for rate in rates.values()):
        return "bad_rate"
    try:
        return (
            None
            if rate_date is None
            or date.fromisoformat(rate_date).isoformat() == rate_date
            else "bad_date"
        )
    except (TypeError, ValueError):
        return "bad_date"


def generate_corrupted_bodies(count):
    rng = random.Random(11)
    seed_bodies = [
        '{"date":"2025-07-04","rates":{"A":1.5,"B":null,"C":2e3},"more":[1,{"x":true}]}',
        '{"rates":{"A":[1,{"x":"y"}],"B":-1},"date":{"x":[null]}}',
        '{"rates":[{"A":1},2],"date":null}',
    ]
    for _ in range(count):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", "", *'{}[]",:. \n\\0-e/'])
                + body[pos + rng.randint(0, 1) :]
            )
        yield body


def test_decode_matches_strict_parser_on_fuzzed_bodies(spark):
    expected = {
        body: get_reference_rejection_reason(body)
        for body in generate_corrupted_bodies(10_000)
    }
    assert len(set(expected.values())) == 5
    assert (
        dict(
            collect_sorted(
                decode(make_responses_df(spark, *expected)), "body", "reason"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("field", "rate_date"),
    [('"date":"2025-07-04",', FRIDAY), ("", SUNDAY), ('"date":null,', None)],
)
def test_rate_date_defaults_to_logical_date_only_when_absent(spark, field, rate_date):
    assert load_rates(spark, "{" + field + '"rates":{"A":1}}') == [
        ("A", 1.0, rate_date)
    ]


def test_duplicate_currency_code_keeps_last_rate(spark):
    body = '{"rates":{"B":5,"A":9,"a":3,"B":null,"A":16203}}'
    assert load_rates(spark, body) == [
        ("A", 16203.0, SUNDAY),
        ("B", None, SUNDAY),
        ("a", 3.0, SUNDAY),
    ]


def test_duplicate_json_field_keeps_last_value(spark):
    assert load_rates(
        spark, '{"date":"x","rates":{"A":1},"rates":{"B":2},"date":"2025-07-04"}'
    ) == [("B", 2.0, FRIDAY)]


def test_later_invalid_response_does_not_override_valid_response(spark):
    assert load_rates(
        spark, VALID_BODY, '{"rates":{"B":2}}', '{"rates":{"C":3},"date":"x"}'
    ) == [("B", 2.0, SUNDAY)]
