"""Byte-level BPE encoding and decoding with tiktoken and a user-supplied rank file."""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm.documents import map_texts
from daybook.sources import files

# Pre-tokenization pattern that GPT-2-style byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe chunk boundaries, which no SPLIT_PATTERN match or lookahead crosses: whitespace after non-whitespace,
# and punctuation after a letter or digit.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)

MAX_RANKS = 1 << 21
PIECE_CHARS = 1 << 16


@dataclass
class Tokenizer:
    """Tokenizer that matches tiktoken's ``encode_ordinary`` but encodes long texts in chunks.

    Special token strings are treated as ordinary text. Each task builds its own encoder from the broadcast ranks.
    """

    ranks: Broadcast
    piece_chars: int = PIECE_CHARS

    def __post_init__(self) -> None:
        if self.piece_chars < 1:
            raise SettingsError("piece_chars must be at least 1")

    @classmethod
    def from_file(
        cls, spark: SparkSession, rank_file: str, piece_chars: int = PIECE_CHARS
    ) -> Self:
        """Load ``<base64 token> <rank>`` lines from any Spark-readable storage. Executors don't need the file."""
        lines = filter(
            None, map(str.split, files.read_text(spark, rank_file).splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if len(ranks) > MAX_RANKS or any(
            bytes([value]) not in ranks for value in range(256)
        ):
            raise SettingsError(
                f"{rank_file} must rank every single byte, and at most {MAX_RANKS} tokens"
            )
        return cls(spark.sparkContext.broadcast(ranks), piece_chars)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids."""
        return np.concatenate(
            [np.array(self._encode_piece(chunk), "<i4") for chunk in self._pieces(text)]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may contain incomplete UTF-8 sequences."""
        return self._splitting.decode_bytes(ids.tolist())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "piece_chars": self.piece_chars}

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "split",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "whole",
            pat_str="(?s).+",
            mergeable_ranks=self.ranks.value,
            special_tokens={},
        )

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self.piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_piece(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self.piece_chars:
            return self._splitting.encode_ordinary(chunk)
        # A long chunk with no safe boundary can cause a stack overflow in tiktoken's regex engine.
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._merging.encode_ordinary(match[0])
        ]


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row. Null or empty text produces no tokens.

    ``token_ids`` is an integer array or, if ``packed``, a binary column of little-endian 32-bit integers.
    If ``round_trip`` is set, an additional ``decoded`` column contains the decoded bytes.
    """

    def encode_batch(texts: pa.StringArray) -> dict:
        encoded = [tokenizer.encode(text) for text in texts.to_pylist()]
        return {
            "n_tokens": [len(ids) for ids in encoded],
            "token_ids": [ids.tobytes() for ids in encoded] if packed else encoded,
            "decoded": (
                [tokenizer.decode(ids) for ids in encoded] if round_trip else None
            ),
        }

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs,
        encode_batch,
        f"{schema}, decoded binary" if round_trip else schema,
        "doc_id",
    )


def make_decoder(tokenizer: Tokenizer) -> Callable[[Column | str], Column]:
    """Create a UDF that decodes arrays of token ids to raw bytes.

    The UDF returns null if the array is null or contains a null or out-of-vocabulary id.
    """

    def decode_row(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return tokenizer.decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([decode_row(ids) for ids in column], pa.binary())

    return decode
