"""Toxicity scoring with a weighted lexicon.

A single Aho-Corasick automaton matches all terms and exception phrases in each normalised variant of a text (see
:mod:`daybook.llm.folding`). The weights of matches outside exception phrases are summed, normalised by text
length, and converted to a probability. The lexicon is seeded with a short list of insults and trained on labels.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import chain
from math import ceil, exp
from operator import ior

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    map_texts,
    iter_text_chunks,
    prepare_text_column,
    text_hash,
)
from daybook.llm.folding import folding
from daybook.llm.logistic import fit_logistic
from daybook.llm.words import TokenizedTexts, mix64, window_hashes
from daybook.sources.scratch import materialize

# English insults and threats that seed the lexicon. A trailing * matches any suffix.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile",
    "jerk",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "shit",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
SEED_WEIGHT = 3.0

# Allowlist of harmless phrases that contain a seed term.
EXCEPTIONS = (
    "bastard sword",
    "clean and jerk",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "out the trash",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
    "winners and losers",
)

MAX_EXAMPLES = 500_000
MAX_TERMS = 100_000

# A learned term is a word or a prefix of one of these lengths. It must reach a minimum weight (the natural log of
# its toxic-to-clean rate ratio) and a minimum significance (the log-likelihood ratio of its counts).
_STEM_LENGTHS = range(4, 8)
_MIN_WEIGHT = 2.5
_MIN_EVIDENCE = 7.0

# A text contributes a full count for a term that occurs once per this many words, and proportionally less if rarer.
# Long texts contain almost every word, so they would otherwise make insults look clean or neutral words look toxic.
_WORDS_PER_FULL_USE = 100

# Counts are fixed-point integers (thousandths), so their sums do not depend on row order.
_FULL_USE = 1000

# Additive smoothing: each term gets this many pseudo-documents, toxic at the overall base rate.
_SMOOTHING = 2.0

# Added to a text's word count so that very short texts do not get an inflated density.
_LENGTH_PIVOT = 50
_TERMS_PER_FLUSH = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the coefficients that map ``log(1 + density)`` to log odds."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -5.0
    slope: float = 4.0


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_matches``, match ``density`` and toxicity ``score`` from 0 to 1.

    Terms match whole words, or prefixes if they end in ``*``. If several terms start at the same word, only the
    highest-weighted one counts. Repeated matches each count in full. Density is the weight per hundred words,
    maximised over the text's normalised variants, so a longer text with the same match rate does not score lower.
    Texts with no matches, including null and empty ones, get density 0 and the minimum score.
    """
    score = 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.log1p("density")))
    return _match_lexicon(docs_df, lexicon, "doc_id").withColumn("score", score)


def fit_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``labels_df`` (``doc_id``, ``toxic``), then calibrate its scores.

    Trains on at most ``max_examples`` labelled documents, sampled by hash, and keeps the ``max_terms`` most
    significant terms. Null ids and labels other than 0 and 1 are ignored, and conflicting labels for an id
    resolve to 1. With no labels, the result gives the same scores as ``base_lexicon``.
    """
    examples_df = _sample_examples(docs_df, labels_df, max_examples)
    lexicon = replace(
        base_lexicon,
        weights=_learn_weights(examples_df, base_lexicon.weights, max_terms),
    )

    # Rounding limits the collected result to a few hundred distinct values.
    log_density = F.round(F.log1p("density"), 2).alias("strength")
    histogram = (
        _match_lexicon(examples_df, lexicon, "toxic")
        .groupBy(log_density, "toxic")
        .count()
        .collect()
    )
    log_densities, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(log_densities), log_densities])
    intercept, slope = fit_logistic(
        features, labels, counts, np.array([base_lexicon.intercept, base_lexicon.slope])
    )
    return replace(lexicon, intercept=float(intercept), slope=max(float(slope), 0.0))


def _match_lexicon(
    docs_df: DataFrame, lexicon: Lexicon, passthrough_col: str
) -> DataFrame:
    normalizer = folding()
    matcher = _make_matcher(lexicon)

    def match_batch(texts: pa.StringArray) -> dict:
        density, n_matches = zip(
            *(
                max(map(matcher, normalizer.readings(text)))
                for text in texts.to_pylist()
            )
        )
        return {"n_matches": n_matches, "density": density}

    return map_texts(
        docs_df, match_batch, "n_matches long, density double", passthrough_col
    )


def _make_matcher(lexicon: Lexicon) -> Callable[[list[str]], tuple[float, int]]:
    """Build a function that maps words to ``(density, n_matches)``. Exception phrases have a weight of ``None``."""
    automaton = ahocorasick.Automaton()
    terms_by_weight = sorted(lexicon.weights.items(), key=lambda item: item[1])
    for term, weight in [
        *terms_by_weight,
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if words := folding().words(term):
            pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
            automaton.add_word(pattern, (weight, pattern))
    automaton.make_automaton()

    def match_words(words: list[str]) -> tuple[float, int]:
        best_matches, excluded_offsets = {}, set()
        for end, (weight, pattern) in (
            automaton.iter(f" {' '.join(words)} ") if len(automaton) else ()
        ):
            start = end + 1 - len(pattern)
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                best_matches[start] = max(
                    best_matches.get(start, ()), (weight, pattern)
                )
        weights = [
            weight
            for start, (weight, _) in best_matches.items()
            if start not in excluded_offsets
        ]
        return sum(weights) / ((len(words) + _LENGTH_PIVOT) / 100), len(weights)

    return match_words


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts for training. Both broadcasts are limited to ``max_examples`` rows.

    Texts with the same label are deduplicated on each of two MinHash values. Otherwise every rare word in a
    heavily duplicated toxic text would look toxic.
    """
    valid_labels_df = labels_df.filter(
        F.isnotnull("doc_id") & F.col("toxic").isin(0, 1)
    )
    sampled_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_df = sampled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_df), "doc_id"
    )

    def compute_minhashes(texts: pa.StringArray) -> dict:
        tokens = TokenizedTexts.of(texts)
        is_full_shingle = tokens.remaining() >= 5
        shingles = window_hashes(tokens.hashes(), range(5))[is_full_shingle]
        minhashes = {}
        for name, hashes in {"first": shingles, "second": mix64(shingles)}.items():
            values = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(values, tokens.owners[is_full_shingle], hashes.view(np.int64))
            minhashes[name] = pa.array(values, mask=tokens.counts() < 5)
        return minhashes

    examples_df = map_texts(
        labelled_df,
        compute_minhashes,
        "first long, second long",
        "doc_id",
        text_hash(),
        "toxic",
    )
    for minhash_col in ("first", "second"):
        grouped = examples_df.groupBy("toxic", F.coalesce(minhash_col, "text_hash"))
        examples_df = grouped.agg(
            F.min(F.struct(*examples_df.columns)).alias("row")
        ).select("row.*")
    examples_df = (
        examples_df.select(*ROW_KEY, "toxic").orderBy(*ROW_KEY).limit(max_examples)
    )
    return materialize(
        join_on_row_key(docs_df, F.broadcast(examples_df), "inner").select(
            "doc.text", "toxic"
        ),
        "toxicity-examples",
    )


def _learn_weights(
    examples_df: DataFrame, seeds: Mapping[str, float], max_terms: int
) -> dict[str, float]:
    """Weight each term by the log ratio of its rates in toxic and clean texts, using seed weights as priors."""
    n_texts, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    seed_table = pa.table(
        {
            "term": pa.array(seeds.keys(), pa.string()),
            "ratio": pa.array(map(exp, seeds.values()), "f8"),
        }
    )
    counts_df = _count_terms(examples_df).unionByName(
        examples_df.sparkSession.createDataFrame(seed_table), allowMissingColumns=True
    )
    toxic, clean = (
        F.coalesce(F.sum(name), F.lit(0)) / _FULL_USE for name in ("toxic", "clean")
    )
    seed_ratio = F.max("ratio")

    weight = F.log(
        (toxic / base_rate + _SMOOTHING * F.coalesce(seed_ratio, F.lit(1.0)))
        / (clean / (1 - base_rate) + _SMOOTHING)
    )
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0.0)
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    log_likelihood_ratio = F.when(F.isnotnull(seed_ratio), float("inf")).otherwise(
        log_likelihood_ratio
    )
    terms_df = counts_df.groupBy("term").agg(
        weight.alias("weight"),
        log_likelihood_ratio.alias("evidence"),
        seed_ratio.alias("ratio"),
    )
    min_weight = F.least(F.lit(_MIN_WEIGHT), F.log("ratio") / 2)
    meets_thresholds = (F.col("weight") >= min_weight) & (
        F.col("evidence") >= _MIN_EVIDENCE
    )
    top_terms_df = (
        terms_df.filter(meets_thresholds)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return {row.term: row.weight for row in top_terms_df.collect()}


def _count_terms(examples_df: DataFrame) -> DataFrame:
    """Return partial sums of each ``term``'s length-normalised counts in ``toxic`` and ``clean`` texts."""
    normalizer = folding()

    def update_counts(text: str, term_counts: Counter) -> None:
        variants = normalizer.readings(text)
        word_counts = reduce(ior, map(Counter, variants))
        words = list(word_counts.elements())
        prefix_counts = Counter(
            [
                f"{word[:length]}*"
                for length in _STEM_LENGTHS
                for word in words
                if len(word) >= length
            ]
        )
        occurrence_weight = ceil(
            _FULL_USE * _WORDS_PER_FULL_USE / (len(variants[0]) + _LENGTH_PIVOT)
        )
        for term, count in chain(word_counts.items(), prefix_counts.items()):
            term_counts[term] = term_counts.get(term, 0) + min(
                count * occurrence_weight, _FULL_USE
            )

    def flush(counters: list[Counter]) -> Iterator[pa.RecordBatch]:
        for label, counter in enumerate(counters):
            terms = pa.array(list(counter), pa.string())
            counts = np.fromiter(counter.values(), np.int64)
            yield pa.record_batch(
                {"term": terms, "toxic": counts * label, "clean": counts * (1 - label)}
            )
            counter.clear()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [Counter(), Counter()]
        for chunk, texts in iter_text_chunks(batches):
            for text, label in zip(texts.to_pylist(), chunk["toxic"].to_pylist()):
                update_counts(text, counters[label])
            if sum(map(len, counters)) > _TERMS_PER_FLUSH:
                yield from flush(counters)
        yield from flush(counters)

    return examples_df.select(prepare_text_column(examples_df), "toxic").mapInArrow(
        count_partition, "term string, toxic long, clean long"
    )
