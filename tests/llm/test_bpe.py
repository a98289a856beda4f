"""Tests that BPE encoding matches tiktoken on unchunked text and round-trips losslessly."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from daybook.errors import SettingsError
from daybook.llm import bpe
from daybook.llm.queries import default_tokenizer
from tests.build import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, make_docs_df


@pytest.fixture(scope="module")
def tokenizer(spark):
    return default_tokenizer(spark)


@pytest.fixture(scope="module")
def whole(tokenizer):
    ranks = tokenizer.ranks.value
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("packed", [False, True])
def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, whole, packed):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(9).text(200_000), "漢字、かな。" * 30_000]
    for text, row in zip(
        texts,
        collect_by_id(
            bpe.encode(make_docs_df(spark, texts), tokenizer, packed, round_trip=True)
        ),
    ):
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert (ids, row.n_tokens, row.decoded) == (
            whole(text or ""),
            len(ids),
            (text or "").encode(),
        )


@pytest.mark.parametrize("piece_chars", [1, 4])
def test_chunking_at_safe_boundaries_preserves_token_ids(tokenizer, whole, piece_chars):
    rng = random.Random(10)
    chunking_tokenizer = bpe.Tokenizer(tokenizer.ranks, piece_chars)
    fragments = [
        *" \t\r\n\n\u00a0\x1c\x85'.!_-。1²é\u0301漢😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "ing",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 20)))
        assert chunking_tokenizer.encode(text).tolist() == whole(text), repr(text)


def test_whitespace_run_exceeding_regex_limit_round_trips(tokenizer):
    text = " " * 1_100_000 + "end"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decoder_returns_raw_bytes_and_null_for_unknown_ids(spark, tokenizer):
    partial_utf8_id = tokenizer.ranks.value[b"\xc3"]
    ids = [[partial_utf8_id], [], None, [None], [10**6], [-1]]
    df = make_df(spark, "doc_id int, ids array<int>", list(enumerate(ids))).coalesce(1)
    decoded = collect_by_id(df.withColumn("raw", bpe.make_decoder(tokenizer)("ids")))
    assert [row.raw for row in decoded] == [b"\xc3", b"", None, None, None, None]


def test_rejects_rank_file_with_missing_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(SettingsError):
        bpe.Tokenizer.from_file(spark, str(tmp_path / "ranks"))
