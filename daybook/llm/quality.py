"""Heuristic quality rules combined using weak supervision.

Each rule evaluates one text metric and votes positive, votes negative or abstains. Rule accuracies are estimated
from the unlabeled corpus, and a text is kept if its posterior probability of being good is high enough. Unlike a
filter that requires every rule to pass, a single negative vote does not necessarily reject a text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.documents import filter_texts, map_texts, text_hash
from daybook.llm.label_model import LabelModel
from daybook.llm.words import TokenizedTexts, mix64, window_hashes
from daybook.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


class Rule(NamedTuple):
    """A rule that votes positive if ``part`` / ``whole`` is at most ``good``, and negative if it exceeds ``bad``."""

    part: str
    whole: str
    good: float
    bad: float


RULES = {
    "symbols": Rule("n_symbols", "n_words", 0.03, 0.10),
    "letterless_words": Rule("n_letterless_words", "n_words", 0.08, 0.20),
    "punctuation": Rule("n_punctuation", "word_chars", 0.07, 0.15),
    "punctuation_runs": Rule("n_run_words", "n_words", 0.04, 0.15),
    "digits": Rule("n_digits", "word_chars", 0.10, 0.35),
    "capitals": Rule("n_upper_words", "n_words", 0.10, 0.35),
    "exclamations": Rule("n_exclaimed_words", "n_words", 0.05, 0.20),
    "long_words": Rule("word_chars", "n_words", 10.0, 15.0),
    "repeated_lines": Rule("n_dup_lines", "n_lines", 0.10, 0.35),
    "repeated_passages": Rule("n_repeat_words", "n_words", 0.10, 0.30),
    "stutter": Rule("n_stutter_words", "n_words", 0.05, 0.20),
    "dominant_word": Rule("n_top_word", "n_words", 0.12, 0.20),
}

# Pseudocounts added to each ratio's denominator, so that one unusual token cannot flip a rule's vote.
_PADDING = {"n_words": 10, "word_chars": 50, "n_lines": 2}

# The prior assumes that good texts rarely get a negative vote and that bad texts violate only some of the rules.
PRIOR = LabelModel.assumed(
    len(RULES), prevalence=0.8, sensitivity=0.99, specificity=0.3
)

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VOTES_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _BASE_COUNTS),
        "base_failed boolean, votes array<tinyint>",
    ]
)


def score_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Score each document's quality using a label model fitted on all of ``docs``.

    Returns ``doc_id`` and

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in five-word windows that occur more than once;
    - ``base_failed``: fewer than ten words or over 20% repeated words, which rejects the text regardless of votes;
    - ``kept``, the ``probability`` of being good, and ``objections`` (the rules that voted negative).

    Null and empty texts have no words and fail. A probability equal to ``min_probability`` passes.
    """
    votes_df = materialize(_collect_votes(docs), "quality-votes")
    probability = _fit(votes_df).posterior_column(F.col("votes"))
    return votes_df.select(
        "doc_id",
        *_BASE_COUNTS,
        "base_failed",
        (~F.col("base_failed") & (probability >= min_probability)).alias("kept"),
        probability.alias("probability"),
        F.array_join(
            F.filter(F.lit(list(RULES)), lambda _, index: F.col("votes")[index] < 0),
            ",",
        ).alias("objections"),
    )


def fit_quality_model(docs: DataFrame) -> LabelModel:
    """Estimate the accuracy of each rule in :data:`RULES`, in order, from all documents."""
    return _fit(_collect_votes(docs))


def filter_by_quality(
    docs: DataFrame, min_probability: float = 0.5, model: LabelModel | None = None
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``.

    Texts are never shuffled or copied. They are read twice, or once if a fitted ``model`` is given.
    """
    model = model or fit_quality_model(docs)

    def should_keep(texts: pa.StringArray) -> np.ndarray:
        counts = _compute_text_stats(texts)
        return ~_fails_base_checks(counts) & (
            model.posterior(_apply_rules(counts)) >= min_probability
        )

    return filter_texts(docs, should_keep)


def _collect_votes(docs: DataFrame) -> DataFrame:
    def evaluate_batch(texts: pa.StringArray) -> dict:
        counts = _compute_text_stats(texts)
        return counts | {
            "base_failed": _fails_base_checks(counts),
            "votes": _apply_rules(counts).tolist(),
        }

    return map_texts(docs, evaluate_batch, _VOTES_SCHEMA, "doc_id", text_hash())


def _fit(votes_df: DataFrame) -> LabelModel:
    """Fit the label model on distinct texts, so that a heavily duplicated text cannot become its own class.

    At most 3**12 vote patterns are collected to the driver.
    """
    patterns = sorted(
        votes_df.groupBy("votes").agg(F.count_distinct("text_hash")).collect()
    )
    vote_matrix = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(RULES))
    return PRIOR.fitted(vote_matrix, np.array([count for _, count in patterns]))


def _fails_base_checks(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _apply_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per rule. All rules abstain on texts with no words."""
    votes = []
    for rule in RULES.values():
        ratio = counts[rule.part] / (counts[rule.whole] + _PADDING[rule.whole])
        votes.append(
            np.select(
                [counts["n_words"] == 0, ratio <= rule.good, ratio > rule.bad],
                [0, 1, -1],
            )
        )
    return np.column_stack(votes)


def _compute_text_stats(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    n_lines, n_dup_lines = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    return {
        "n_words": words.counts(),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_punctuation": sum_per_text(
            pc.count_substring_regex(vocabulary, r"[^\pL\pM\pN]")
        ),
        "n_digits": sum_per_text(pc.count_substring_regex(vocabulary, r"\pN")),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_run_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"[^\pL\pM\pN]{3}|[!?]{2}")
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_exclaimed_words": sum_per_text(pc.match_substring(vocabulary, "!")),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        **_count_repeats(words),
    }


def _count_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _count_repeats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    # Hash each (text, word) pair so that the whole batch can be counted in a single pass.
    hashes = mix64(words.owners * len(words.vocabulary) + words.ids)
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    starts = starts[
        _frequencies(window_hashes(hashes, range(REPEAT_WINDOW))[starts]) > 1
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    n_top_word = np.zeros(words.n_texts, np.int64)
    np.maximum.at(n_top_word, words.owners, _frequencies(hashes))
    n_adjacent_dups = np.bincount(
        words.owners[1:][hashes[1:] == hashes[:-1]], minlength=words.n_texts
    )
    return {
        "n_repeat_words": words.total(is_repeated),
        "n_top_word": n_top_word,
        "n_stutter_words": n_adjacent_dups,
    }


def _frequencies(values: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element in ``values``."""
    ids = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(ids)[ids]
