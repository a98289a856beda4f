"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of the 4,096 codewords. Two words
that differ in one bit either decode to the same codeword, or each is at distance 4 from the other's codeword.
A word's hash keys are the index of its own codeword plus any smaller codeword indices of its one-bit
neighbours. Two words within distance 1 therefore always share a key, the smaller of their codeword indices,
and each word has one to six keys.
"""

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# The generator polynomial of the cyclic code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

_CORRECTABLE_BITS = 3
_MAX_KEYS = 6


class Decoder(NamedTuple):
    """Lookup tables for syndrome decoding. A codeword is its 12-bit index followed by its check bits."""

    check_bits: np.ndarray
    corrections: np.ndarray

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all hash keys of ``words`` as parallel arrays of word positions and codeword indices."""
        data_bits = words >> CHECK_BITS
        syndromes = self.check_bits[data_bits] ^ (words & ((1 << CHECK_BITS) - 1))
        candidates = data_bits[:, None] ^ self.corrections[syndromes]
        is_key = candidates < candidates[:, :1]
        is_key[:, 0] = True
        return np.nonzero(is_key)[0], candidates[is_key]


@cache
def decoder() -> Decoder:
    """Build the decoding tables. Each syndrome's row starts, and is padded, with its nearest-codeword correction."""
    bits = [1 << position for position in range(WORD_BITS)]
    errors = (
        sum(error_bits)
        for weight in range(_CORRECTABLE_BITS + 1)
        for error_bits in combinations(bits, weight)
    )
    error_by_syndrome = {_syndrome(error): error for error in errors}
    bit_syndromes = [(bit, _syndrome(bit)) for bit in bits]
    corrections = []
    for syndrome, correction in sorted(error_by_syndrome.items()):
        alternatives = sorted(
            {bit ^ error_by_syndrome[syndrome ^ delta] for bit, delta in bit_syndromes}
            - {correction}
        )
        corrections.append(
            [correction] * (_MAX_KEYS - len(alternatives)) + alternatives
        )
    check_bits = [_syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    return Decoder(np.array(check_bits), np.array(corrections) >> CHECK_BITS)


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial over GF(2)."""
    while word >> CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - GENERATOR.bit_length())
    return word
