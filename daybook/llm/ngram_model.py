"""Score texts with an n-gram model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized to a *level* on a logarithmic scale, and its n-gram is inserted into the filter once per
level up to that one. The filter is broadcast to the executors, which recover a count by probing successive levels
until a probe fails. False positives can only inflate a count, and never above the counts of its sub-n-grams.

The filter's size is bounded. It is filled in descending order of frequency, and n-grams that do not fit are
looked up by joining the counts table, so the model is never pruned. In that case the join also verifies hits at
the filter's lowest level, where a single false positive would skip all lower levels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm import bloom
from daybook.llm.documents import map_texts
from daybook.llm.ngram_counts import NGrams, count_ngrams, ngram_mask
from daybook.llm.words import to_list_array
from daybook.operators.joins import lookup_join
from daybook.sources.scratch import materialize

ORDER = 2

# Size limits for the broadcast variables: the Bloom filter and the exact counts of the most frequent words.
MAX_FILTER_BYTES = 128 << 20
MAX_FREQUENT_WORDS = 1 << 20

# Gives a false positive rate of about 1 in 60.
BITS_PER_ENTRY = 10

# Levels 1, 2, 3, ... cover the counts 1, 2 to 3, 4 to 5, 6 to 9, and so on. The offset keeps integer counts away
# from the level boundaries, where floating-point error could change the result.
_LEVEL_BASE, _LEVEL_OFFSET = 1.5, 1.01
_N_LEVELS = 100


class Smoothing(NamedTuple):
    """Witten-Bell interpolation with an add-one smoothed unigram base distribution.

    Following Heaps' law, a history seen ``c`` times is assumed to have ``novelty * sqrt(c)`` distinct
    successors, so the filter only needs to store counts. There is one ``novelty`` value for each n above 1.
    """

    n_tokens: int
    n_words: int
    novelty: tuple[float, ...]

    @property
    def denominator(self) -> int:
        """The add-one smoothing denominator, including one vocabulary entry for unknown words."""
        return self.n_tokens + self.n_words + 1

    def score(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, given the levels of its n-grams."""
        counts = _representative_counts()[levels]
        probability = (counts[0] + 1) / self.denominator
        for n, novelty in enumerate(self.novelty, 2):
            history = np.roll(counts[n - 2], 1) * ngram_mask(lengths, n)
            backoff = novelty * np.sqrt(history.clip(min=1))
            probability = (
                np.minimum(counts[n - 1], history) + backoff * probability
            ) / (history + backoff)
        return np.add.reduceat(
            np.log10(probability.clip(max=1)), np.cumsum(lengths) - lengths
        )


@dataclass(frozen=True)
class NGramModel:
    """A fitted n-gram model, as returned by :func:`fit_ngram_model`.

    ``counts`` contains all n-grams. The filter contains those at or above ``filter_level``, and
    ``frequent_words`` contains the sorted keys and exact counts of the words at or above ``word_level``.
    """

    counts: DataFrame
    smoothing: Smoothing
    filter: Broadcast
    filter_level: int
    frequent_words: Broadcast
    word_level: int

    @property
    def trusted_level(self) -> int:
        """The level below which filter results are looked up in ``counts``; 0 if the filter holds every level."""
        return self.filter_level + 1 if self.filter_level > 1 else 0


def fit_ngram_model(
    docs: DataFrame,
    order: int = ORDER,
    bits_per_entry: float = BITS_PER_ENTRY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> NGramModel:
    """Fit a model on all n-grams in ``docs``. Rows are not deduplicated, and an empty text is one end token."""
    if order < 1 or bits_per_entry <= 0:
        raise SettingsError("order must be at least 1, and bits_per_entry positive")
    counts = materialize(count_ngrams(docs, order), "ngram-counts").withColumn(
        "level", _quantize_count(F.col("count"))
    )
    distinct, total = np.zeros((2, order, _N_LEVELS), np.int64)
    for n, level, n_grams, n_tokens in (
        counts.groupBy("n", "level").agg(F.count("*"), F.sum("count")).collect()
    ):
        distinct[n - 1, level], total[n - 1, level] = n_grams, n_tokens

    filter_bytes = (
        _reverse_cumsum(_reverse_cumsum(distinct.sum(axis=0))) * bits_per_entry / 8
    )
    filter_level = _lowest_level(filter_bytes <= max_filter_bytes)
    bloom_filter = bloom.build(
        counts.filter(F.col("level") >= filter_level),
        filter_bytes[filter_level],
        filter_level,
    )

    word_level = _lowest_level(_reverse_cumsum(distinct[0]) <= max_frequent_words)
    frequent_words = counts.filter(
        (F.col("n") == 1) & (F.col("level") >= word_level)
    ).select("key", "count")
    frequent_words = [
        column.to_numpy() for column in frequent_words.toArrow().sort_by("key").columns
    ]

    novelty = tuple(_fit_novelty(total[n - 1], distinct[n, 1]) for n in range(1, order))
    smoothing = Smoothing(int(total[0].sum()), int(distinct[0].sum()), novelty)
    broadcast = docs.sparkSession.sparkContext.broadcast
    return NGramModel(
        counts,
        smoothing,
        broadcast(bloom_filter),
        filter_level,
        broadcast(frequent_words),
        word_level,
    )


def score_texts(docs: DataFrame, model: NGramModel) -> DataFrame:
    """Score every row. A null or empty text is treated as a single end token.

    Returns ``doc_id``, ``n_tokens``, the model's log10 probability as ``score``, and the ``perplexity``. As a
    baseline, ``n_known`` counts the tokens seen in training and ``base_score`` is the log10 probability under an
    add-one smoothed unigram model; both use exact counts. A model fitted on no data scores every text 0.
    """
    probed_df = materialize(
        _score_with_bloom_filter(docs, model).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "ngram-probes",
    )
    level = F.col("level")

    rare_words_df = model.counts.filter(
        (F.col("n") == 1) & (level < model.word_level)
    ).select("key", "count")
    rare_words_df = (
        lookup_join(
            probed_df.select("row", F.explode("rare_words").alias("key")),
            rare_words_df,
            ["key"],
            "inner",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    overflow_df = model.counts.filter(level < model.trusted_level).select(
        "key", "level"
    )
    overflow_df = (
        lookup_join(
            probed_df.select("row", F.inline("misses")), overflow_df, ["key"], "inner"
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct("place", "level")).alias("found"))
    )
    rescore = _make_rescorer(model.smoothing)
    rescored_df = overflow_df.join(probed_df, "row").select(
        "row", rescore("levels", "found").alias("full_score")
    )

    log_count_sum = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    score = F.coalesce("full_score", "score")
    return (
        probed_df.join(rare_words_df, "row", "left")
        .join(rescored_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (
                log_count_sum - F.col("n_tokens") * log10(model.smoothing.denominator)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _score_with_bloom_filter(docs: DataFrame, model: NGramModel) -> DataFrame:
    """Score texts using only the broadcast data, and list the keys that need a lookup in the counts table."""
    bloom_filter = model.filter
    min_level = model.filter_level
    words = model.frequent_words
    smoothing = model.smoothing
    order = len(smoothing.novelty) + 1
    trusted_level = model.trusted_level

    def score_batch(texts: pa.StringArray) -> dict:
        ngrams = NGrams.of(texts, order)
        starts = np.cumsum(ngrams.lengths) - ngrams.lengths
        text_idx = np.repeat(np.arange(len(texts)), ngrams.lengths)
        keys = ngrams.keys.view(np.int64)
        word_counts = _exact_counts(keys[0], *words.value)
        is_rare = word_counts == 0

        levels = _read_levels(bloom_filter.value, min_level, ngrams)
        needs_lookup = (levels < trusted_level) & [
            ngram_mask(ngrams.lengths, n + 1) for n in range(order)
        ]
        # Treat these n-grams as unseen unless the join finds a match.
        levels[needs_lookup] = 0
        token_idx, order_idx = np.nonzero(needs_lookup.T)
        positions = (token_idx - starts[text_idx[token_idx]]) * order + order_idx
        misses = pa.StructArray.from_arrays(
            [keys[order_idx, token_idx], positions], ["key", "place"]
        )
        miss_counts = np.bincount(text_idx[token_idx], minlength=len(texts))
        return {
            "n_tokens": ngrams.lengths,
            "n_frequent": np.add.reduceat(~is_rare, starts, dtype=np.int64),
            "frequent_logs": np.add.reduceat(np.log10(word_counts + 1), starts),
            "rare_words": to_list_array(
                keys[0, is_rare], text_idx[is_rare], len(texts)
            ),
            "score": smoothing.score(levels, ngrams.lengths),
            "misses": to_list_array(misses, text_idx[token_idx], len(texts)),
            "levels": [
                chunk.tobytes() if n else None
                for chunk, n in zip(np.split(levels.T, starts[1:]), miss_counts)
            ],
        }

    schema = (
        "n_tokens long, n_frequent long, frequent_logs double, rare_words array<long>, "
        "score double, misses array<struct<key: long, place: long>>, levels binary"
    )
    return map_texts(docs, score_batch, schema, "doc_id")


def _read_levels(
    bloom_filter: np.ndarray, min_level: int, ngrams: NGrams
) -> np.ndarray:
    """Return each n-gram's level by probing successive levels, or 0 if it is not in the filter."""
    levels = np.zeros(ngrams.keys.shape, np.uint8)
    upper_bounds = np.full(ngrams.keys.shape[1], _N_LEVELS - 1)
    for order_idx, keys in enumerate(ngrams.keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        max_levels = np.zeros(len(unique_keys), int)
        key_levels = np.zeros(len(unique_keys), np.uint8)
        np.maximum.at(
            max_levels,
            inverse,
            upper_bounds * ngram_mask(ngrams.lengths, order_idx + 1),
        )
        level = min_level
        active_idx = np.arange(len(unique_keys))
        while len(active_idx := active_idx[max_levels[active_idx] >= level]):
            active_idx = active_idx[
                bloom.contains(bloom_filter, unique_keys[active_idx], level)
            ]
            key_levels[active_idx] = level
            level += 1
        levels[order_idx] = key_levels[inverse]
        upper_bounds = np.minimum(
            levels[order_idx], np.roll(levels[order_idx], 1)
        ).astype(int)
    return levels


def _make_rescorer(smoothing: Smoothing) -> Callable[[str, str], Column]:
    """Return a UDF that rescores a text after filling in the levels found by the join."""

    def rescore_text(packed_levels: bytes, updates: pa.StructArray) -> float:
        levels = np.frombuffer(packed_levels, np.uint8).copy()
        levels[updates.field("place").to_numpy()] = updates.field("level").to_numpy()
        levels_by_token = levels.reshape(-1, len(smoothing.novelty) + 1)
        return smoothing.score(levels_by_token.T, np.array([len(levels_by_token)]))[0]

    @F.arrow_udf("double")
    def rescore(levels: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(
            [
                rescore_text(packed.as_py(), updates.values)
                for packed, updates in zip(levels, found)
            ],
            pa.float64(),
        )

    return rescore


def _exact_counts(
    keys: np.ndarray, known_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(known_keys):
        return np.zeros(len(keys), np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    positions = np.searchsorted(known_keys, unique_keys).clip(max=len(known_keys) - 1)
    return np.where(known_keys[positions] == unique_keys, counts[positions], 0)[inverse]


def _quantize_count(count: Column) -> Column:
    return (F.floor(F.log(_LEVEL_BASE, (count + _LEVEL_OFFSET) / 2)) + 1).cast("int")


def _representative_counts() -> np.ndarray:
    """Return each level's representative count: the geometric mean of its lowest and highest counts."""
    min_counts = np.array(
        [
            0,
            *(ceil(2 * _LEVEL_BASE**step - _LEVEL_OFFSET) for step in range(_N_LEVELS)),
        ],
        float,
    )
    return np.sqrt(min_counts[:-1] * (min_counts[1:] - 1))


def _reverse_cumsum(per_level: np.ndarray) -> np.ndarray:
    return np.cumsum(per_level[::-1])[::-1]


def _lowest_level(within_limit: np.ndarray) -> int:
    return 1 + int(np.argmax(within_limit[1:]))


def _fit_novelty(history_tokens: np.ndarray, n_singletons: int) -> float:
    """Grid-search for the novelty whose backoff mass best matches the Good-Turing estimate for unseen n-grams."""
    candidates = np.geomspace(0.25, 4096, 141)
    backoff_mass = (
        candidates[:, None] / (candidates[:, None] + np.sqrt(_representative_counts()))
    ) @ history_tokens
    return float(candidates[np.abs(backoff_mass - n_singletons).argmin()])
