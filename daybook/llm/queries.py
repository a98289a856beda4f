"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.llm import (
    bpe,
    decontamination,
    language,
    ngram_model,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    urls,
)
from daybook.llm.pii_kinds import KINDS
from daybook.llm.tables import read_table

N_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

# Documents in this fold are excluded from training.
HELD_OUT_FOLD = 2


def is_held_out(n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out fold. Null IDs are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Tokenizer:
    """Load the tokenizer from :data:`RANK_FILE` in a local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=tokenizer_dir)
    return bpe.Tokenizer.from_file(
        spark, f"file://{Path(tokenizer_dir, RANK_FILE).absolute()}"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify documents that contain a benchmark passage, and count their contaminated words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.score_contamination(docs, benchmark)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``certain`` PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.certain
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with the labels of one of four folds held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_lexicon(docs, labels.filter(~is_held_out(4)))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(4), "score", predicted, "n_matches")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of each document's size, checksum, shard and slot, with shards balanced by row count."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, N_SHARDS).select(
        "row.*",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to its host's spam rate."""
    return urls.judge_urls(
        read_table(spark, data_dir, "pages"), urls.looks_like_spam("html"), URL_RULES
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(docs, default_tokenizer(spark), packed=True, round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under an n-gram model fitted with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ngram_model.fit_ngram_model(docs.filter(~is_held_out(7)))
    train_tokens = F.lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    return ngram_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out(4)))
    )
    return predictions.select(
        "doc_id", is_held_out(4), "lang_pred", "score", "ambiguous"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
