"""Compare PII spans with reference regexes. All addresses, numbers, names and credentials are synthetic."""

import random
import re

import pytest

from daybook.llm import pii
from tests.build import make_df, get_physical_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_docs_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

EXTRA_PII_CASES = {
    "write to kim [at] example [dot] org today": [
        ("spelled_email", "kim [at] example [dot] org")
    ],
    "phone: (415) 555-0132.": [("local_phone", "(415) 555-0132")],
    "order 123-456-7890 has shipped": [],
    "+1 (415) 555-0132": [],
    "+1 (415) 555-0132 4111111111111111": [
        ("adjoining_card", "4111111111111111"),
        ("local_phone", "(415) 555-0132"),
    ],
    "serial 1234567812345678": [],
    "SSN 219-09-9999, part 000-12-3456": [("national_id", "219-09-9999")],
    "IBAN DE89 3704 0044 0532 0130 00 and sku XY12 ABCD EFGH": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    'token = "made4the1test" password=changeme': [("credential", "made4the1test")],
    "Dear Maria Exempel, see the Apache License and Blue Mountain": [
        ("name", "Maria Exempel")
    ],
    "version 1.2.3.400 of 2024": [],
}

LONG_TEXTS = [
    "a" * 300_000 + "@",
    "1" * 300_000,
    "1 " * 100_000,
    "x@y" + ".z" * 100_000,
    "é a@b.co " * 10_000,
]


def generate_fuzz_texts():
    rng = random.Random(6)
    fragments = [
        *"@.. -+()_%aZ10\né😀",
        "b@c.de",
        "10.0.0.1",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]


SHORT_TEXTS = [
    *EXTRA_PII_CASES,
    *EDGE_CASE_TEXTS,
    "a@b.c_d@e.f",
    *generate_fuzz_texts(),
]
TEXTS = SHORT_TEXTS + LONG_TEXTS


@pytest.fixture(scope="module")
def spans(spark):
    return [
        row.spans for row in collect_by_id(pii.find_pii(make_docs_df(spark, TEXTS)))
    ]


def test_high_confidence_spans_match_reference_regexes(spans):
    for text, doc_spans in zip(SHORT_TEXTS, spans):
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert [
            (span.kind, span.start, span.end)
            for span in doc_spans
            if span.kind in HIGH_CONFIDENCE_RULES
        ] == expected, text
    assert {
        span.kind for doc_spans in spans for span in doc_spans if span.certain
    } == set(HIGH_CONFIDENCE_RULES)


@pytest.mark.parametrize("text", EXTRA_PII_CASES)
def test_detects_extra_pii_spans(spans, text):
    extra_spans = [
        (span.kind, text[span.start : span.end])
        for span in spans[TEXTS.index(text)]
        if not span.certain
    ]
    assert extra_spans == EXTRA_PII_CASES[text]


def test_handles_long_texts_and_many_spans(spans):
    assert [len(doc_spans) for doc_spans in spans[len(SHORT_TEXTS) :]] == [
        0,
        0,
        0,
        1,
        10_000,
    ]
    assert (spans[-1][-1].start, spans[-1][-1].end) == (89_993, 89_999)


def test_disagreeing_labeler_gets_lower_sensitivity(spark):
    rng = random.Random(7)
    numbers = [str(rng.randrange(4 * 10**15, 5 * 10**15)) for _ in range(3000)]
    cards = [number for number in numbers if passes_luhn(extract_digits(number))]
    texts = [
        f"{rng.choice(['card', 'order'])} {value}"
        for value in [*cards, *range(1000, 1300)]
    ]
    label_model = pii.fit_classifier(
        pii.find_candidates(make_docs_df(spark, texts))
    ).labelers
    sensitivity = dict(zip(pii.LABELERS, label_model.sensitivity))
    assert sensitivity["context"] < 0.65 and sensitivity["checksum"] > 0.95


def test_redaction(spark):
    cases = {
        "é😀 a@b.co, 8.8.4.4\n": "é😀 [EMAIL], [IP]\n",
        "me@10.0.0.1 ok": "[EMAIL] ok",
        "4111 1111 1111 1111": "[CARD]",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(*row, -1) for row in enumerate(cases)] * 2,
    )
    expected = [
        (doc_id, after, -1 if after == before else len(after))
        for doc_id, (before, after) in enumerate(cases.items())
    ]
    assert collect_sorted(pii.redact(docs_df)) == sorted(expected * 2)


def test_candidate_plan_has_no_python_udfs_or_shuffles(spark):
    candidates_df = pii.find_candidates(
        spark.range(1).selectExpr("id as doc_id", "string(id) as text")
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(candidates_df)
    )
