"""Tokenization and hashing for batches of texts, stored as flat arrays."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_SEED = 42

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Hash each value with XXH64, using the same seed as Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(HASH_SEED)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads integers over all 64 bits."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the ``hashes`` at ``offsets`` from each position into one hash, zero-padding past the end."""
    combined = np.zeros_like(hashes)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return combined


def to_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` gives each value's group and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded tokens of a batch of texts, in order, split on ASCII whitespace.

    Token ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``. String operations run
    once per vocabulary entry.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        tokens = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_parent_indices(token_lists).to_numpy(),
            len(texts),
        )
        return tokens.respelled(tokens.vocabulary)

    def respelled(self, vocabulary: pa.StringArray) -> Self:
        """Return a copy that uses ``vocabulary``, dropping tokens that map to an empty string."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        return type(self)(
            vocabulary, self.ids[is_nonempty], self.owners[is_nonempty], self.n_texts
        )

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def positions(self) -> np.ndarray:
        """Return each token's zero-based position within its text."""
        counts = self.counts()
        return np.arange(len(self.ids)) - (np.cumsum(counts) - counts)[self.owners]

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.cumsum(self.counts())[self.owners] - np.arange(len(self.ids))

    def hashes(self) -> np.ndarray:
        """Return the hash of each token's UTF-8 bytes."""
        return hash_all(
            self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )[self.ids]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integers or booleans for each text."""
        return np.bincount(self.owners, token_values, self.n_texts).astype(np.int64)
