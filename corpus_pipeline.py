"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See :mod:`daybook.llm` for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import bpe, decontamination, pii, quality, simhash
from daybook.llm.queries import default_tokenizer
from daybook.llm.tables import read_table
from daybook.sources.scratch import discarding_intermediates, scratch_folder
from daybook.sources.stored import SnapshotTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return pii.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a SHA-256 digest of the decoded bytes for round-trip validation."""
    encoded = bpe.encode(docs, default_tokenizer(spark), round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed as Parquet under ``output`` (default: a new scratch directory) and read back for
    the next stage. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = SnapshotTable(spark, f"{output}/{name}")
        if not checkpoint.version:
            with discarding_intermediates(spark):
                checkpoint.publish(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs
