"""Compare quality metrics with brute-force counts and check verdicts on synthetic low-quality text."""

from collections import Counter

import numpy as np
import pytest

from daybook.llm import quality
from daybook.llm.label_model import LabelModel
from tests.build import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_docs_df,
    split_words,
)

TEXT_GENERATOR = TextGenerator(1)
CLEAN_TEXTS = [
    TEXT_GENERATOR.text(length) for length in [10, 30_000, *range(20, 320, 2)]
]
# Synthetic texts, deliberately corrupted.
LOW_QUALITY_TEXTS = [
    corrupt(TEXT_GENERATOR.words(80))
    for corrupt in (
        " | ".join,
        lambda words: "$$$ ".join(words),
        lambda words: "!! ".join(words).upper(),
    )
    for _ in range(8)
]
SINGLE_VOTE_TEXT = " ".join(
    f"{word} x{index * 7919:09d}" for index, word in enumerate(TEXT_GENERATOR.words(40))
)
DISTINCT_WORDS = [f"w{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(45)]
BOUNDARY_TEXTS = [
    " ".join(DISTINCT_WORDS[:9]),
    " ".join(DISTINCT_WORDS + DISTINCT_WORDS[:5]),
    " ".join(DISTINCT_WORDS[:44] + DISTINCT_WORDS[:5]),
]
REPETITION_TEXTS = ["a\n\n \n \na\na \n\u00a0\n\u00a0\na\r\n", "a b c d", "e a b c d e"]
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    SINGLE_VOTE_TEXT,
    *BOUNDARY_TEXTS,
    *REPETITION_TEXTS,
    *EDGE_CASE_TEXTS,
    *[CLEAN_TEXTS[5]] * 100,
]


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_by_id(quality.score_quality(make_docs_df(spark, TEXTS)))


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(verdicts):
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in verdicts
    ]
    assert counts == list(map(brute_force, TEXTS))


def test_keeps_clean_text_and_rejects_low_quality_text(verdicts):
    assert all(verdicts[TEXTS.index(text)].kept for text in CLEAN_TEXTS)
    assert not any(
        verdicts[TEXTS.index(text)].kept for text in LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
    )
    assert not any(
        verdicts[TEXTS.index(text)].base_failed for text in LOW_QUALITY_TEXTS
    )


def test_base_rule_boundary_values(verdicts):
    assert [verdicts[TEXTS.index(text)].base_failed for text in BOUNDARY_TEXTS] == [
        True,
        False,
        True,
    ]


def test_single_negative_vote_can_be_outvoted(verdicts):
    row = verdicts[TEXTS.index(SINGLE_VOTE_TEXT)]
    assert (row.objections, row.kept) == ("digits", True)


def test_filter_matches_scoring_verdicts(spark, verdicts):
    filtered_rows = collect_sorted(
        quality.filter_by_quality(make_docs_df(spark, TEXTS))
    )
    assert filtered_rows == [
        (row.doc_id, TEXTS[row.doc_id]) for row in verdicts if row.kept
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.95, 0.9, 0.6, 0.8, 0.7])
    specificity = np.array([0.9, 0.7, 0.6, 0.95, 0.8])
    true_labels = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels, sensitivity, specificity
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.assumed(5, 0.5, 0.7, 0.7).fitted(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.prevalence == pytest.approx(0.7, abs=0.02)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert model.specificity == pytest.approx(specificity, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == true_labels[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == true_labels[:, 0]
    )
