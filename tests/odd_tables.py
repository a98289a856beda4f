"""Generate small edge-case tables with many ties, nulls, duplicates, boundary values and one skewed key.

All data is synthetic, including the names and the deliberately malformed API responses.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from daybook.operators.scd import MIN_VALID_FROM, MAX_VALID_TO
from daybook.sources.tables import SCHEMAS, table_path
from tests.build import make_arrow_table

USERS = [7] * 6 + [-1, 0, 1, 2, 3, 4, 5, 2**62]
KEYS = ["hot"] * 12 + [
    "",
    " ",
    "K1",
    "ключ",
    "\uffff",
    "😀",
    None,
    *(f"k{n}" for n in range(25)),
]
NAMES = [
    "Ann",
    "ann ",
    "Bo",
    "\u00e9",
    "e\u0301",
    "",
    None,
    *(f"Name {n}" for n in range(6)),
]
COUNTRIES = ["Aland"] * 5 + ["Boria", "Boria", "aland", "", "(unknown)", "(all)", None]
CITIES = ["Port"] * 5 + ["Hill", "Port ", "(all)", None]
BASES = ["USD", "AAA", "usd", "007", "Ω/b=%41 :", ""]
CODES = ["USD", "AAA", "BBB", "PEG", "aaa", "", "Ω"]

DAYS = [
    datetime(2025, 9, 1),
    datetime(2025, 10, 5),
    *(datetime(2025, 10, day) for day in (8, *range(17, 32))),
]
TIMES_OF_DAY = [
    timedelta(hours=hours)
    for hours in (0, 0, 0.5, 1, 2.5, 11.5, 12, 12, 12.5, 18, 23.5)
]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, 900_000, 2_100_000)
]

MALFORMED_TIMESTAMPS = [
    *(
        None,
        "",
        "unset",
        "0000-01-01",
        "2025-02-29",
        "2025-10-3",
        "2025-10-30 ",
        " 2025-10-30",
        "2025-10-30\n",
    ),
    *(
        "2025-10-30T01:00:00",
        "2025-10-30 24:00:00",
        "2025-10-30 01:00",
        "2025-10-30 01:00:60",
        "２０２５-10-30",
    ),
    *("2025-10-30 01:00:00.", "2025-10-30 01:00:00.1234567", "2025-10-30 01:00:00Z"),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        "{}",
        '[{"rates":{"A":1}}]',
        "<html>paused</html>",
    ),
    *(
        '{"rates":{"A":1}',
        '{"rates":{"A":1}} x',
        '{"rates":{"A":1}}{}',
        '{"rates":{"A":1}},{}',
        "{'rates':{'A':1}}",
    ),
    *(
        '{"rates":null}',
        '{"rates":{}}',
        '{"rates":[1]}',
        '{"rates":"{\\"A\\":1}"}',
        '{"Rates":{"A":1}}',
    ),
    *(
        '{"rates":{"A":"1"}}',
        '{"rates":{"A":1,"B":true}}',
        '{"rates":{"A":{"B":1}}}',
        '{"rates":{"A":"NaN"}}',
    ),
    *(
        '{"rates":{"A":1},"date":5}',
        '{"rates":{"A":1},"date":"2025-02-30"}',
        '{"rates":{"A":1},"date":""}',
    ),
    *(
        '{"rates":{"A":1},"date":null}',
        '{"meta":{"date":"x","rates":1},"rates":{"A":null}}',
    ),
    *(
        '\n{ "rates": {"A":1, "B":0, "A":2e-3, "a":-1, "":4, "\\u00e9":5, "B":null} }\n',
    ),
]

# Rows with the minimum and maximum values of their types, and names that match only under full Unicode case mapping.
BOUNDARY_ROWS = {
    "session_feed": [
        (2**63 - 1, datetime.max, 1, "open", "9999-12-31 23:59:59.999999"),
        (-(2**63), datetime.min, 1, "close", "1582-10-10"),
    ],
    "dim_user": [
        ("x1", "far", "İΣ", "Aland", "Port", datetime.min, datetime.max),
        ("x2", "near", "İΣ".lower(), "Aland", "Port", MAX_VALID_TO, datetime.max),
    ],
    "rate_lake": [
        ("ENDS", date.min, "AAA", 1.0, None),
        ("ENDS", date.max, "AAA", 1.0, None),
    ],
    "payments": [
        (-100, 7, datetime.min, Decimal("-9999999999999999.99"), "USD", "USD"),
        (6000, 7, datetime.max, Decimal("9999999999999999.99"), "AAA", "BBB"),
    ],
}


def generate_tables(seed):
    """Generate the rows of every table as tuples in schema column order."""
    rng = random.Random(seed)
    tables = {
        "users_sessions": _generate_events(rng),
        "session_feed": _add_duplicates(rng, _generate_receipts(rng)),
        "user_accounts": [
            (7, "hot", None),
            (3, "stranger", None),
            (4, "stranger", None),
            (5, None, None),
        ]
        + [
            (user_id, rng.choice(KEYS), _generate_timestamp(rng))
            for user_id in (-1, 0, 1, 99, 2**62)
        ],
        "dim_user": _generate_user_versions(rng),
        "stg_user": [
            (key, *_generate_attributes(rng))
            for key in dict.fromkeys([*KEYS, "new"])
            if key not in (None, "k1")
        ],
        "user_feed": _add_duplicates(rng, _generate_user_records(rng)),
        "currencies": [
            (code, rng.choice(["a name", None])) for code in [*CODES, "NEVER"]
        ],
        "rate_bases": [
            (base, date(2025, 10, rng.randint(15, 27)))
            for base in BASES[:-2] + ["NEW", *BASES[-2:]]
        ]
        + [("LATE", date(2025, 11, 2))],
        "rate_responses": _generate_responses(rng),
        "rate_lake": _generate_rates(rng),
        "payments": _add_duplicates(rng, _generate_payments(rng)),
    }
    return {name: rows + BOUNDARY_ROWS.get(name, []) for name, rows in tables.items()}


def write_tables(data_dir, tables):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def _generate_timestamp(rng):
    return rng.choice(DAYS) + rng.choice(TIMES_OF_DAY) + rng.choice(TIME_OFFSETS)


def _generate_attributes(rng):
    return rng.choice(NAMES), rng.choice(COUNTRIES), rng.choice(CITIES)


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 20) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _generate_events(rng):
    actions = ["open"] * 5 + ["close"] * 5 + [None]
    events = [
        (rng.choice(USERS), rng.choice(actions), _generate_timestamp(rng))
        for _ in range(600)
    ]
    multi_week_session = [
        (50, "open", datetime(2025, 8, 3, 22, 15)),
        (50, "close", datetime(2025, 8, 25, 1)),
    ]
    events += events[:1] * 50 + multi_week_session + [(51, None, datetime(2025, 11, 3))]
    return [
        (event_id, *event)
        for event_id, event in zip(rng.sample(range(-50, 5000), len(events)), events)
    ]


def _generate_receipts(rng):
    actions = ["open", "close"] * 8 + [None, "", "Open", "open ", "😀" * 10, "é" * 11]
    receipts = [(6000, datetime(2025, 11, 1), 60, "open", "2025-10-25")]
    for receipt_id in rng.sample(range(-50, 5000), 250):
        event_time = _generate_timestamp(rng)
        raw_timestamp = rng.choice(
            [str(event_time)] * 4
            + [
                str(event_time.date()),
                rng.choice(MALFORMED_TIMESTAMPS),
                rng.choice(MALFORMED_TIMESTAMPS),
            ]
        )
        received_at = (
            event_time
            + timedelta(hours=rng.choice([0, 24, 48]))
            + rng.choice(TIME_OFFSETS)
        )
        receipts.append(
            (
                receipt_id,
                received_at,
                rng.choice([*USERS, 60, None]),
                rng.choice(actions),
                raw_timestamp,
            )
        )
    return receipts


def _generate_user_versions(rng):
    bounds = [
        None,
        MIN_VALID_FROM,
        datetime(2025, 7, 1),
        datetime(2025, 10, 1),
        datetime(2025, 10, 15),
    ]
    bounds += [_generate_timestamp(rng) for _ in range(14)]
    periods = [
        (rng.choice(KEYS), rng.choice(bounds), rng.choice(bounds + [MAX_VALID_TO] * 6))
        for _ in range(150)
    ]
    for key in ("k1", "k2", "chained"):
        starts = sorted(rng.sample(DAYS, 10))
        gaps = [
            timedelta(microseconds=rng.choice([0, 0, 1_000_000, 1_000_001, -1]))
            for _ in starts
        ]
        periods += [
            (key, start, end - gap) for start, end, gap in zip(starts, starts[1:], gaps)
        ]
    return [
        (f"{rng.getrandbits(64):016x}", key, *_generate_attributes(rng), start, end)
        for key, start, end in periods
    ]


def _generate_user_records(rng):
    keys = [*KEYS, "fresh", "fresh"]
    return [
        (
            record_id,
            datetime(2025, 11, rng.randint(2, 7), 2),
            rng.choice([None, _generate_timestamp(rng)]),
            rng.choice(keys),
        )
        + _generate_attributes(rng)
        for record_id in range(220)
    ]


def _generate_responses(rng):
    responses = []
    for response_id, edge_case_body in enumerate(EDGE_CASE_BODIES * 5):
        day = rng.choice(
            [
                date(2025, 8, 31),
                *(date(2025, 10, day) for day in (20, 24, 26, 26, 28, 30, 31)),
            ]
        )
        rates = {
            code: rng.choice([2.5, 2.5, 0.1, 310, None])
            for code in rng.sample(CODES, 4)
        }
        valid_body = json.dumps(
            {
                "base": "ZZZ",
                "date": str(day - timedelta(rng.randint(0, 2))),
                "rates": rates,
            }
        )
        body = edge_case_body if response_id < len(EDGE_CASE_BODIES) * 3 else valid_body
        status = (
            200
            if response_id < len(EDGE_CASE_BODIES)
            else rng.choice([200, 200, 200, 304, 399, 400, 503, None])
        )
        fetched_at = datetime(2025, 11, rng.randint(1, 3))
        responses.append(
            (
                response_id,
                rng.choice(BASES),
                day,
                rng.randint(1, 2),
                rng.randint(1, 4),
                fetched_at,
                status,
                body,
            )
        )
    success_after_retry_limit = [(503, "")] * 6 + [(200, '{"rates":{"AAA":1}}')]
    return responses + [
        (
            9000 - attempt,
            "USD",
            date(2025, 10, 29),
            3,
            attempt,
            datetime(2025, 11, 1),
            *response,
        )
        for attempt, response in enumerate(success_after_retry_limit, 1)
    ]


def _generate_rates(rng):
    def sample_rate(code):
        typical_rate = 2.5 if code == "PEG" else round(rng.uniform(2.4, 2.6), 1)
        return rng.choice(
            [typical_rate] * 90
            + [
                typical_rate * 10,
                typical_rate * 2,
                typical_rate / 2,
                None,
                0.0,
                -1.0,
                math.nan,
                math.inf,
            ]
        )

    rows = []
    for base, n_days in zip(BASES, (42, 42, 3, 3, 2, 2)):
        for day in (
            date(2025, 10, 25) - timedelta(days_ago)
            for days_ago in range(n_days)
            if days_ago != 9
        ):
            published_dates = [day] * 60 + [day - timedelta(1), None]
            rows += [
                (base, day, code, sample_rate(code), rng.choice(published_dates))
                for code in CODES
                if rng.random() < 0.97
            ]
    rate_date = date(2025, 10, 22)
    currency_pairs = [
        ("BBB", "C1"),
        ("C2", "C1"),
        ("C1", "C2"),
        ("C2", "C3"),
        ("ISLE", "FAR"),
    ]
    return rows + [
        (base, rate_date, code, rng.uniform(1, 9), rate_date)
        for base, code in currency_pairs
    ]


def _generate_payments(rng):
    amounts = [
        None,
        Decimal("0.00"),
        Decimal("-5.25"),
        Decimal("19.99"),
        Decimal("1234567.89"),
    ]
    codes = [*CODES, "USD", "AAA", "007", "C1", " USD", "(unknown)", None]
    return [
        (
            payment_id,
            rng.choice([*USERS, None]),
            _generate_timestamp(rng),
            rng.choice(amounts),
            rng.choice(codes),
            rng.choice(codes),
        )
        for payment_id in rng.sample(range(-50, 5000), 300)
    ]
