"""Compare Bloom filter model scores with a reference model that uses exact in-memory counts."""

from collections import Counter
from dataclasses import replace
from math import ceil, log10, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import bloom
from daybook.llm.ngram_counts import count_ngrams
from daybook.llm.ngram_model import fit_ngram_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    collect_by_id,
    make_docs_df,
    split_words,
)

END_TOKEN = ""
BUCKET_EDGES = [ceil(2 * 1.5**step - 1.01) for step in range(40)]


def generate_phrases(generator, n_phrases):
    """Generate synthetic text in which every second word is determined by the previous word."""
    return " ".join(
        f"{word} {word[::-1].upper()}" for word in generator.words(n_phrases)
    )


TEXT_GENERATOR = TextGenerator(11)
TRAINING_TEXTS = [
    *(generate_phrases(TEXT_GENERATOR, 40) for _ in range(150)),
    generate_phrases(TEXT_GENERATOR, 8_000),
    *EDGE_CASE_TEXTS,
    *["again and again"] * 60,
]
FLUENT_TEXTS = [generate_phrases(TEXT_GENERATOR, 40) for _ in range(10)]
SHUFFLED_TEXTS = [
    " ".join(TEXT_GENERATOR.random.sample(text.split(), 80)) for text in FLUENT_TEXTS
]
EVAL_TEXTS = [
    *FLUENT_TEXTS,
    *SHUFFLED_TEXTS,
    *EDGE_CASE_TEXTS,
    "never seen before",
    TRAINING_TEXTS[150],
]


def get_token_ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *split_words(ascii_lower(text)), END_TOKEN]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def quantize_count(count):
    return count and next(
        sqrt(low * (high - 1))
        for low, high in zip(BUCKET_EDGES, BUCKET_EDGES[1:])
        if count < high
    )


def brute_force_scores(order, novelty):
    counts = Counter(
        ngram
        for text in TRAINING_TEXTS
        for ngrams in get_token_ngrams(text, order)
        for ngram in ngrams
    )
    denominator = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    for text in EVAL_TEXTS:
        token_ngrams, score = get_token_ngrams(text, order), 0
        for unigram, *higher_order_ngrams in token_ngrams:
            probability = (quantize_count(counts[unigram]) + 1) / denominator
            for ngram, factor in zip(higher_order_ngrams, novelty):
                if context_count := quantize_count(counts[ngram[:-1]]):
                    backoff_mass = factor * sqrt(context_count)
                    probability = (
                        quantize_count(counts[ngram]) + backoff_mass * probability
                    ) / (context_count + backoff_mass)
            score += log10(probability)
        unigram_counts = [counts[ngrams[0]] for ngrams in token_ngrams]
        yield len(unigram_counts), sum(map(bool, unigram_counts)), sum(
            log10((count + 1) / denominator) for count in unigram_counts
        ), score


def train_and_score(spark, **settings):
    model = fit_ngram_model(make_docs_df(spark, TRAINING_TEXTS), **settings)
    rows = collect_by_id(score_texts(make_docs_df(spark, EVAL_TEXTS), model))
    return model, np.array(
        [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    )


@pytest.mark.parametrize(
    "bounds",
    [{}, {"max_filter_bytes": 1 << 20, "max_frequent_words": 50}],
    ids=["all broadcast", "most joined"],
)
def test_scores_are_exact_without_false_positives(spark, bounds):
    model, actual = train_and_score(spark, order=3, bits_per_entry=4000, **bounds)
    assert (model.filter_level > 1 and model.word_level > 1) == bool(bounds)
    assert model.filter.value.nbytes <= bounds.get("max_filter_bytes", 128 << 20)
    assert actual == pytest.approx(
        np.array(list(brute_force_scores(3, model.smoothing.novelty))), rel=1e-9
    )


def test_first_level_false_positives_in_partial_filter_do_not_affect_scores(spark):
    docs_df = make_docs_df(spark, EVAL_TEXTS)
    model = fit_ngram_model(
        make_docs_df(spark, TRAINING_TEXTS),
        order=3,
        bits_per_entry=4000,
        max_filter_bytes=1 << 20,
    )
    assert model.filter_level > 1

    # Inject false positives so that every scored n-gram passes the first probe, regardless of its count.
    false_positives_df = count_ngrams(docs_df, 3).select(
        "key", F.lit(model.filter_level).alias("level")
    )
    bloom_filter = bloom.build(
        model.counts.select("key", "level").union(false_positives_df),
        16 << 20,
        model.filter_level,
    )
    rows = collect_by_id(
        score_texts(
            docs_df, replace(model, filter=spark.sparkContext.broadcast(bloom_filter))
        )
    )
    expected = [score for *_, score in brute_force_scores(3, model.smoothing.novelty)]
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-9)


def test_default_filter_is_nearly_exact_and_scores_fluent_text_higher(spark):
    model, actual = train_and_score(spark)
    expected = np.array(list(brute_force_scores(2, model.smoothing.novelty)))
    assert actual[:, :3] == pytest.approx(expected[:, :3], rel=1e-9)
    assert actual[:20, 3] == pytest.approx(expected[:20, 3], rel=0.03)
    (fluent_base_scores, fluent_scores), (_, shuffled_scores) = (
        actual[:10, 2:].T,
        actual[10:20, 2:].T,
    )
    assert (fluent_scores > fluent_base_scores).all() and (
        fluent_scores > shuffled_scores + 50
    ).all()


def test_model_trained_on_empty_corpus_scores_zero(spark):
    rows = collect_by_id(
        score_texts(
            make_docs_df(spark, ["a b", None]), fit_ngram_model(make_docs_df(spark, []))
        )
    )
    assert [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows] == [
        (3, 0, 0, 0),
        (1, 0, 0, 0),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries_df = spark.range(100_000, numPartitions=3).select(
        F.xxhash64("id").alias("key"), F.lit(1).alias("level")
    )
    bloom_filter = bloom.build(entries_df, 250_000)
    keys = entries_df.toArrow()["key"].to_numpy().view(np.uint64)
    assert (
        bloom.contains(bloom_filter, keys, 0).all()
        and bloom.contains(bloom_filter, keys, 1).all()
    )
    assert bloom.contains(bloom_filter, keys, 2).mean() < 0.025
