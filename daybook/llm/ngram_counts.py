"""Distributed counting of all word n-grams in a corpus.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token, which also serves as the
context for the first word. Each n-gram is identified by a 64-bit hash.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.bloom import key_range_index
from daybook.llm.documents import iter_text_chunks, prepare_text_column
from daybook.llm.words import GOLDEN_GAMMA, TokenizedTexts, hash_all

# Number of tokens a task buffers before it emits partial counts.
_TOKENS_PER_FLUSH = 2_000_000

# Bytes of input text per key range, which bounds the number of distinct n-grams in a range.
_TEXT_BYTES_PER_RANGE = 8 << 20


class NGrams(NamedTuple):
    """Hash keys of the n-grams ending at each token in a batch of texts. Row ``n - 1`` holds those of order ``n``."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, order: int) -> "NGrams":
        """Hash n-grams of up to ``order`` tokens. Words are never empty, so the empty string is the end token."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        counts = words.counts()
        keys = [np.insert(words.hashes(), np.cumsum(counts), hash_all([b""]))]
        for _ in range(1, order):
            keys.append(np.roll(keys[-1], 1) * GOLDEN_GAMMA + keys[0])
        return cls(np.stack(keys), counts + 1)


def ngram_mask(lengths: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the tokens with enough preceding context for an n-gram, given the text ``lengths``."""
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return positions >= n - 2


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each n-gram ``key``, for ``n`` from 1 to ``order``.

    Counts are aggregated map-side and shuffled as packed arrays, one per key range. A frequent n-gram therefore
    adds no more shuffle data than a rare one, and hashing prevents skew across ranges.
    """
    n_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(ceil(n_bytes / _TEXT_BYTES_PER_RANGE), n_partitions)

    def flush(buffers: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for n, buffer in enumerate(buffers, 1):
            keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer.clear()
            ranges, starts = np.unique(
                key_range_index(keys, n_ranges), return_index=True
            )
            spans = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
            packed = {
                name: pa.array([values[span].tobytes() for span in spans], pa.binary())
                for name, values in {
                    "keys": keys,
                    "counts": counts.astype(np.uint32),
                }.items()
            }
            yield pa.record_batch(
                {"n": np.full(len(ranges), n, np.int32), "range": ranges, **packed}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [[] for _ in range(order)]
        for _, texts in iter_text_chunks(batches):
            ngrams = NGrams.of(texts, order)
            for n, keys in enumerate(ngrams.keys, 1):
                buffers[n - 1].append(keys[ngram_mask(ngrams.lengths, n)])
            if sum(map(len, buffers[0])) >= _TOKENS_PER_FLUSH:
                yield from flush(buffers)
        if buffers[0]:
            yield from flush(buffers)

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            keys, key_indices = np.unique(
                np.append(keys, _unpack(batch["keys"], np.uint64)), return_inverse=True
            )
            counts = np.bincount(
                key_indices, np.append(counts, _unpack(batch["counts"], np.uint32))
            ).astype(np.int64)
        yield pa.record_batch(
            {
                "n": pa.repeat(group_key[0], len(keys)),
                "key": keys.view(np.int64),
                "count": counts,
            }
        )

    texts = docs.select(prepare_text_column(docs))
    partial_counts = texts.mapInArrow(
        count_partition, "n int, range long, keys binary, counts binary"
    )
    return partial_counts.groupBy("n", "range").applyInArrow(
        merge_counts, "n int, key long, count long"
    )


def _unpack(column: Sequence[pa.BinaryScalar], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_py() for value in column), dtype)
