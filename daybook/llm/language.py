"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one logistic classifier per bit is trained on character n-grams to
predict that bit. Codewords are far apart in Hamming distance, so the prediction tolerates some classifier
errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a codeword is the sum of
the classifiers' losses against its bits, each weighted by the classifier's validation accuracy on that language.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import DataQualityError
from daybook.llm.documents import map_texts
from daybook.llm.logistic import sigmoid

UNDETERMINED = "und"

# Maximum number of training passages, and the length of each.
MAX_PASSAGES = 16_000
PASSAGE_CHARS = 120

# With at most 100 bits per codeword, these limit the broadcast model to about 26 MB.
MAX_LANGUAGES = 1024
_FEATURE_BITS = 16

_LONGEST_NGRAM = 4
_BLOCK_CHARS = 1 << 18
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Added to the text length when normalizing counts, so very short texts don't get confident predictions.
_LENGTH_PIVOT = 20

_EPOCHS = 3
_LEARNING_RATE = 1.0

# Every Nth passage of each language is held out to measure classifier accuracy.
_VALIDATION_STEP = 8


@dataclass(frozen=True)
class LanguageModel:
    """A ±1 codeword and per-bit weights for each language, and per-bit coefficients for each hashed n-gram."""

    languages: Sequence[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    coefficients: np.ndarray


def codewords(n_languages: int) -> np.ndarray:
    """Build the codebook: an exhaustive code for up to six languages, otherwise the best of 100 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(n_languages)
    candidates = (
        rng.choice([-1.0, 1.0], (n_languages, ceil(10 * log2(n_languages))))
        for _ in range(100)
    )
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    ).astype(int)


def decode(
    logits: np.ndarray, codebook: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Convert the classifiers' logits to a probability per language. The nearest codeword scores highest."""
    distances = (bit_weights * np.logaddexp(0, -codebook * logits)).sum(axis=1)
    # Codewords differ in about half their bits, so doubling a difference in mean loss puts it on the log-odds scale.
    scores = np.exp(2 * (distances.min() - distances))
    return scores / scores.sum()


def fit_language_model(
    docs: DataFrame, max_passages: int = MAX_PASSAGES
) -> LanguageModel:
    """Train a language classifier on at most ``max_passages`` passages from ``docs`` (``text``, ``lang``).

    Passages are sampled by hash from the full length of each text, roughly balanced across languages. Rows
    with a null language or no letters are ignored, and passages are deduplicated.
    """
    languages, passages = _sample_passages(docs, max_passages)
    codebook = codewords(len(languages))
    examples = [
        (_extract_features(text), languages.index(language))
        for text, language in passages
    ]
    training, validation = [], []
    label_counts = np.zeros(len(languages), int)
    for features, label in examples:
        label_counts[label] += 1
        (training if label_counts[label] % _VALIDATION_STEP else validation).append(
            (features, label)
        )

    coefficients = _train(training, codebook)
    n_correct = np.ones(codebook.shape)
    for (buckets, values), label in validation:
        n_correct[label] += codebook[label] * (values @ coefficients[buckets]) > 0
    return LanguageModel(
        languages,
        codebook,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        coefficients,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.8
) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A prediction is ambiguous if its score exceeds the second best by less than ``min_margin``. Ties are broken
    by language name. Texts that are null or have no letters are labeled ``und``, scored 0 and marked ambiguous,
    as is every text if the model has no languages.
    """
    coefficients = docs.sparkSession.sparkContext.broadcast(model.coefficients)
    languages = model.languages
    codebook = model.codewords
    bit_weights = model.bit_weights

    def predict(text: str) -> tuple[str, float, bool]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets, values = _extract_features(text)
        probabilities = decode(
            values @ coefficients.value[buckets], codebook, bit_weights
        )
        second_best, best = sorted([0.0, *probabilities.tolist()])[-2:]
        return languages[probabilities.argmax()], best, best - second_best < min_margin

    def predict_batch(texts: pa.StringArray) -> dict:
        return dict(
            zip(
                ("lang_pred", "score", "ambiguous"),
                zip(*map(predict, texts.to_pylist())),
            )
        )

    return map_texts(
        docs,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean",
        "doc_id",
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the text's character n-grams and their normalized frequencies."""
    padded = f" {text.lower()} "
    counts = np.zeros(1 << _FEATURE_BITS, np.int32)
    for start in range(0, len(padded), _BLOCK_CHARS):
        block = padded[start : start + _BLOCK_CHARS + _LONGEST_NGRAM - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        hashes = np.zeros_like(code_points)
        for offset in range(min(_LONGEST_NGRAM, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * _HASH_FACTOR
            np.add.at(
                counts, hashes[:_BLOCK_CHARS] >> (32 - _FEATURE_BITS), np.int32(1)
            )
    buckets = np.flatnonzero(counts > 0)
    return buckets, counts[buckets] / (len(padded) + _LENGTH_PIVOT)


def _train(examples: Sequence[tuple], codebook: np.ndarray) -> np.ndarray:
    """Train one logistic regression per codeword bit, vectorized across bits, using SGD with AdaGrad."""
    coefficients = np.zeros((1 << _FEATURE_BITS, codebook.shape[1]), np.float32)
    squared_grad_sums = np.full_like(coefficients, 1e-6)
    for (buckets, values), label in list(examples) * _EPOCHS:
        weights = coefficients[buckets]
        gradient = np.outer(values, sigmoid(values @ weights) - (codebook[label] > 0))
        squared_grad_sums[buckets] = updated_sums = (
            squared_grad_sums[buckets] + gradient**2
        )
        coefficients[buckets] = weights - _LEARNING_RATE * gradient / np.sqrt(
            updated_sums
        )
    return coefficients


def _sample_passages(
    docs: DataFrame, max_passages: int
) -> tuple[list[str], list[tuple[str, str]]]:
    """Return the sorted languages and a stratified sample of (passage, language) pairs in pseudo-random order."""
    valid_docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    valid_docs = valid_docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    valid_docs = valid_docs.withColumns(
        {"n": F.ceil(F.length("text") / PASSAGE_CHARS), "text_hash": F.xxhash64("text")}
    )
    counts = (
        valid_docs.select("lang", "text_hash", "n").distinct().groupBy("lang").sum("n")
    )
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise DataQualityError(f"lang has more than {MAX_LANGUAGES} different values")
    if not counts:
        return [], []

    rates = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([max_passages / len(counts) / n for n in counts.values()]),
    )
    is_sampled = F.pmod(F.xxhash64("text_hash", "number"), F.lit(1 << 53)) / (
        1 << 53
    ) < F.col("rate")
    passages = (
        valid_docs.withColumn("rate", rates[F.col("lang")])
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .filter(is_sampled)
        .select(
            F.substring(
                "text", F.col("number") * PASSAGE_CHARS + 1, PASSAGE_CHARS
            ).alias("passage"),
            "lang",
        )
        .distinct()
    )
    return (
        sorted(counts),
        passages.orderBy(F.xxhash64("passage"), "lang").limit(max_passages).collect(),
    )
