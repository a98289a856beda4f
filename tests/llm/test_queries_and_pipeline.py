"""Test the built-in queries and the pipeline on a synthetic edge-case corpus and on empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from daybook.llm import queries
from daybook.llm.tables import SCHEMAS
from daybook.sources.stored import SnapshotTable
from tests.build import make_arrow_table, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

EXPECTED_SCHEMAS = {
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean, n_overlap_words bigint, item_id bigint",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_groups: "doc_id bigint, fingerprint string, component_id bigint",
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "doc text_hash fingerprint spans votes kept n_rows item_id score row".split()
)

WRITER = TextGenerator(13)
CLEAN_TEXTS = [WRITER.text(length) for length in [*range(30, 130, 5), 40_000]]
LEAKED_TEXT = WRITER.text(30)
# The email address is synthetic.
PII_TEXT = f"{WRITER.text(40)} kim@example.org {WRITER.text(20)}"
REJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].lower(),
    f"{WRITER.text(50)} {LEAKED_TEXT}",
    " | ".join(WRITER.words(60)),
    *EDGE_CASE_TEXTS,
]
DOCUMENTS = [
    *enumerate([*CLEAN_TEXTS, PII_TEXT, *REJECTED_TEXTS]),
    (2, CLEAN_TEXTS[2]),
    (None, CLEAN_TEXTS[3]),
]
SORTED_DOC_IDS = sorted(
    ((doc_id,) for doc_id, _ in DOCUMENTS),
    key=lambda row: -1 if row[0] is None else row[0],
)


def write_corpus(corpus_dir, tables):
    for name, schema in SCHEMAS.items():
        extra_columns = [
            column for column in CONFLICTING_COLUMNS if f"{column} " not in schema
        ]
        rows = [(*row, *extra_columns) for row in tables.get(name, [])]
        table = make_arrow_table(
            ", ".join([schema, *(f"`{column}` string" for column in extra_columns)]),
            rows,
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    tables = {
        "documents": [
            (doc_id, text, [None, "aa", "bb"][(doc_id or 0) % 3], None, len(text or ""))
            for doc_id, text in DOCUMENTS
        ],
        "labels": [
            (doc_id, None, [None, 0, 0, 1][(doc_id or 0) % 4])
            for doc_id, _ in DOCUMENTS
        ],
        "benchmark": [(1, LEAKED_TEXT), (1, LEAKED_TEXT), (None, None)],
        "pages": [
            (doc_id, text and f"http://{text[:9]}.net/", text)
            for doc_id, text in DOCUMENTS
        ],
    }
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Run every query on both corpora concurrently, since a single query leaves most cores idle."""

    def run_query(query, corpus_dir):
        result_df = query(spark, corpus_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_sorted(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {
            query: [
                pool.submit(run_query, query, corpus_dir)
                for corpus_dir in (odd_corpus, empty_corpus)
            ]
            for query in EXPECTED_SCHEMAS
        }


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(results, query):
    (schema, rows), (empty_schema, empty_rows) = (
        future.result() for future in results[query]
    )
    assert schema.startswith(EXPECTED_SCHEMAS[query]) and empty_schema == schema
    assert [row[:1] for row in rows] == SORTED_DOC_IDS
    assert empty_rows == []


def test_digests(results):
    def get_result_row(query, text):
        doc_id = next(
            candidate_id for candidate_id, doc_text in DOCUMENTS if doc_text == text
        )
        return next(
            row[1:] for row in results[query][0].result()[1] if row[0] == doc_id
        )

    def sha256(content):
        return hashlib.sha256(content).hexdigest()

    span = f"email:{PII_TEXT.index('kim@')}:{PII_TEXT.index('.org') + 4}"
    assert get_result_row(queries.personal_data, PII_TEXT) == (
        1,
        0,
        0,
        0,
        sha256(span.encode()),
        span,
    )
    assert get_result_row(queries.personal_data, None) == (0, 0, 0, 0, sha256(b""), "")
    assert get_result_row(queries.token_digests, None) == (0, sha256(b""), sha256(b""))
    assert get_result_row(queries.token_digests, "one") == (
        1,
        sha256((505).to_bytes(4, "little")),
        sha256(b"one"),
    )
    assert get_result_row(queries.near_duplicate_groups, None)[0] == "0" * 16
    for text in EDGE_CASE_TEXTS:
        content = (text or "").encode()
        assert get_result_row(queries.document_shards, text)[:3] == (
            len(content) + 1,
            zlib.crc32(content),
            "rows",
        )


def test_each_stage_takes_effect_and_preserves_extra_columns(spark, odd_corpus, folder):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    extra_row_counts = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and set(
            collect_sorted(docs_df, *CONFLICTING_COLUMNS)
        ) == {tuple(CONFLICTING_COLUMNS)}
        stage(spark, docs_df, odd_corpus).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        extra_row_counts.append(docs_df.count() - len(CLEAN_TEXTS))
    assert extra_row_counts == [6, 2, 1, 1, 1]
    tokenizer = queries.default_tokenizer(spark)
    texts = [*CLEAN_TEXTS, PII_TEXT.replace("kim@example.org", "[EMAIL]")]
    expected = [
        (doc_id, tokenizer.encode(text).tolist()) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(docs_df, "doc_id", "token_ids") == expected


def test_pipeline_is_idempotent_on_empty_corpus(spark, empty_corpus, folder):
    for _ in range(2):
        tokens_df = corpus_pipeline.run(spark, empty_corpus, folder)
        assert (tokens_df.columns, tokens_df.count()) == (
            ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
            0,
        )
    assert {
        SnapshotTable(spark, f"{folder}/{name}").version
        for name, _ in corpus_pipeline.STAGES
    } == {1}
