"""Tests for the corpus query CLI, using synthetic text."""

import pyarrow.parquet as pq
import pytest

from daybook.llm import cli
from daybook.llm.tables import SCHEMAS
from daybook.sources.stored import SnapshotTable
from tests.build import make_arrow_table, collect_sorted
from tests.llm.corpus import TextGenerator


@pytest.fixture
def options(tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([TextGenerator(1).text(80), "too short", None])
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    return ["--data", str(tmp_path), "--output", str(tmp_path / "result")]


def test_writes_result_to_printed_path(spark, options, capsys):
    assert cli.main(["quality-verdicts", *options]) == 0
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted(result, "doc_id", "n_words", "kept") == [
        (0, 80, True),
        (1, 2, False),
        (2, 0, False),
    ]


def test_reports_missing_setting_without_publishing(
    spark, options, capsys, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert cli.main(["token-digests", *options]) == 1
    assert "TOKENIZER_DIR" in capsys.readouterr().err
    assert not SnapshotTable(spark, options[-1]).version


@pytest.mark.parametrize(
    "arguments", [[], ["no-such-query"], ["personal-data", "--data", "somewhere"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
