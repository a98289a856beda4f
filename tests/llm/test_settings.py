"""Test handling of settings that would otherwise drop documents, hang or be silently ignored."""

import pytest
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.llm import bpe, ngram_model, simhash, urls
from tests.build import make_df
from tests.llm.corpus import make_docs_df


def test_rejects_zero_shingle_words(spark):
    with pytest.raises(SettingsError, match="shingle_words"):
        simhash.drop_near_duplicates(
            make_docs_df(spark, ["one text", "quite another"]), shingle_words=0
        )


def test_rejects_zero_piece_chars(spark):
    with pytest.raises(SettingsError, match="piece_chars"):
        bpe.Tokenizer(spark.sparkContext.broadcast({}), piece_chars=0)


def test_rejects_zero_bits_per_entry(spark):
    with pytest.raises(SettingsError, match="bits_per_entry"):
        ngram_model.fit_ngram_model(make_docs_df(spark, ["one text"]), bits_per_entry=0)


def test_url_rule_ignores_case_in_host_but_not_in_path(spark):
    pages_df = make_df(
        spark,
        "page_id bigint, url string",
        [(1, "http://a.example.org/Ads"), (2, "http://example.org/ads")],
    )
    verdicts_df = urls.judge_urls(
        pages_df, F.lit(False), [urls.UrlRule(urls.BLOCK, "Example.ORG", "/Ads")]
    )
    assert {row.page_id: row.verdict for row in verdicts_df.collect()} == {
        1: urls.BLOCK,
        2: urls.ALLOW,
    }
