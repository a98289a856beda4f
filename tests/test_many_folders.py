"""Tests that a heavily partitioned lake has no per-file driver overhead and matches Spark's native layout."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from daybook.plans.rates import loads, maintenance
from daybook.plans.rates import queries as rates
from daybook.plans.warehouse.queries import nightly_warehouse_run
from daybook.sources import files, small_files
from daybook.sources.rate_lake import RateLake
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_tables
from daybook.streaming.queries import stream_rates_lake_load
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure
from tests.odd_tables import write_tables

SATURDAY = date(2025, 10, 25)
SUNDAY = date(2025, 10, 26)
BASES = ["EUR", "USD"]
STORED = [(base, SATURDAY, "A", 1.0, SATURDAY) for base in BASES]
ANSWERED = [(base, SUNDAY, "A", 2.0, SUNDAY) for base in BASES]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    # Synthetic rate service responses.
    responses = [
        (n, base, SUNDAY, 1, 1, parse_ts("2025-10-27"), 200, '{"rates":{"A":2}}')
        for n, base in enumerate(BASES)
    ]
    tables = {
        "rate_bases": [(base, SATURDAY) for base in BASES],
        "rate_lake": STORED,
        "rate_responses": responses,
    }
    return write_tables(tmp_path_factory.mktemp("rates"), tables)


@pytest.fixture
def indexed(monkeypatch):
    """Track the daily partition files that the driver adds to a file index."""
    original_parquet = DataFrameReader.parquet
    indexed_files = set()

    def parquet_spy(*args, **kwargs):
        df = original_parquet(*args, **kwargs)
        indexed_files.update(
            path for path in df.inputFiles() if "/base_currency=" in path
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return indexed_files


def test_backfill_indexes_no_files_on_driver(spark, data, indexed):
    assert collect_sorted(rates.rates_backfill_load(spark, data)) == ANSWERED
    assert not indexed


def test_writes_one_file_per_partition_across_arrow_batches(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rows = [
        (base, SUNDAY, f"{n:05d}", float(n), None)
        for base in BASES
        for n in range(10_500)
    ]
    lake = RateLake(spark, str(tmp_path))
    lake.replace_days(make_df(spark, "rate_lake", rows))
    assert [
        len(list(partition_dir.iterdir()))
        for partition_dir in tmp_path.glob("base_currency=*/*")
    ] == [1, 1]
    assert collect_sorted(lake.scan()) == collect_sorted(lake.read()) == rows


def test_mounted_and_hadoop_filesystems_have_same_partitions_and_rows(
    spark, tmp_path, configure
):
    configure({"fs.viewfs.mounttable.lakes.link./all": tmp_path.as_uri()})
    bases = [
        "",
        "usd",
        "USD",
        "a/b",
        "a+b c",
        "100%",
        "%41",
        "x=y:z",
        "[*]",
        "a\nb",
        "_",
        "007",
    ]
    rates_df = make_df(
        spark,
        "rate_lake",
        [(base, day, "A", None, SATURDAY) for base in bases for day in (SUNDAY, None)],
    )
    viewfs_lake = RateLake(spark, "viewfs://lakes/all/other")
    for lake in (viewfs_lake, RateLake(spark, f"file:{tmp_path}/a mount")):
        lake.replace_days(rates_df)
        assert (
            collect_sorted(lake.scan())
            == collect_sorted(lake.read())
            == collect_sorted(rates_df)
        )
    assert collect_sorted(
        RateLake(spark, f"{tmp_path}/other").scan()
    ) == collect_sorted(rates_df)
    roots = (tmp_path / "other", tmp_path / "a mount")
    spark_partitions, arrow_partitions = (
        {path.relative_to(root) for path in root.glob("base_currency=*/*")}
        for root in roots
    )
    assert spark_partitions == arrow_partitions


def test_scan_reads_staged_partitions_after_interrupted_swap(
    spark, folder, monkeypatch
):
    lake = RateLake(spark, folder)
    corrected_row = ("USD", SUNDAY, "B", 3.0, SUNDAY)
    assert collect_sorted(lake.scan()) == []
    lake.replace_days(make_df(spark, "rate_lake", STORED + ANSWERED))
    inject_failure(monkeypatch, files.FileStore, "rename", call=2)
    with pytest.raises(Stop):
        lake.replace_days(make_df(spark, "rate_lake", [corrected_row]))
    assert collect_sorted(lake.scan()) == sorted([*STORED, ANSWERED[0], corrected_row])
    assert collect_sorted(lake.scan(SUNDAY)) == [ANSWERED[0], corrected_row]


def test_scan_error_includes_corrupt_file_name(spark, tmp_path):
    partition_dir = tmp_path / "base_currency=USD" / f"date={SUNDAY}"
    partition_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file.
    (partition_dir / "cut.parquet").write_bytes(b"PAR1")
    with pytest.raises(PySparkException, match="cut.parquet"):
        RateLake(spark, str(tmp_path)).scan().collect()


def make_file_listing(spark, root, contents):
    """Write one Parquet file per item in ``contents`` and return an ordered, single-partition listing."""
    for index, content in enumerate(contents):
        pq.write_table(pa.table(content), root / f"{index}.parquet")
    return make_df(
        spark,
        "path string, number int",
        [(f"/{n}.parquet", n) for n in range(len(contents))],
    ).coalesce(1)


def test_files_with_same_schema_are_cast_in_one_batch(spark, tmp_path, monkeypatch):
    listing_df = make_file_listing(
        spark, tmp_path, [{"rate": [number]} for number in range(50)]
    )
    original_nulls, null_array_sizes = pa.nulls, []
    monkeypatch.setattr(
        pa,
        "nulls",
        lambda n_rows: null_array_sizes.append(n_rows) or original_nulls(n_rows),
    )
    # Run the mapInArrow function in-process so its calls to pa.nulls can be counted.
    monkeypatch.setattr(
        type(listing_df),
        "mapInArrow",
        lambda df, func, _: list(func(df.toArrow().to_batches())),
    )
    (batch,) = small_files.read_files(
        listing_df, str(tmp_path), "code string, rate double"
    )
    assert batch.to_pylist() == [
        {"code": None, "rate": float(n), "number": n} for n in range(50)
    ]
    assert null_array_sizes == [50]


def test_mixed_schema_read_preserves_row_to_file_mapping(spark, tmp_path):
    matching = {"code": ["A", "A"], "rate": [1.5, 1.5]}
    drifted = {"RATE": [2, None], "note": [0, 0], "Code": [None, "B"]}
    listing_df = make_file_listing(
        spark,
        tmp_path,
        [matching, drifted, drifted, {"code": []}, {"code": ["C"]}, matching],
    )
    assert collect_sorted(
        small_files.read_files(listing_df, str(tmp_path), "code string, rate double")
    ) == [
        *[(None, 2.0, number) for number in (1, 2)],
        *[("A", 1.5, number) for number in (0, 0, 5, 5)],
        *[("B", None, number) for number in (1, 2)],
        ("C", None, 4),
    ]


def test_combining_files_does_not_overflow_dictionary_indices(spark, tmp_path):
    codes = [
        pa.DictionaryArray.from_arrays(pa.array([0], pa.int8()), [str(n)])
        for n in range(200)
    ]
    listing_df = make_file_listing(spark, tmp_path, [{"code": code} for code in codes])
    assert collect_sorted(
        small_files.read_files(listing_df, str(tmp_path), "code string"),
        "number",
        "code",
    ) == [(n, str(n)) for n in range(200)]


def test_cast_error_includes_file_name(spark, tmp_path):
    # The non-numeric rate is deliberately invalid test data.
    listing_df = make_file_listing(
        spark, tmp_path, [{"rate": [text]} for text in ("1.5", "high", "2")]
    )
    with pytest.raises(PySparkException, match="while reading .*/1.parquet"):
        small_files.read_files(listing_df, str(tmp_path), "rate double").collect()


def test_catch_up_indexes_no_files_on_driver(spark, data, folder, indexed):
    lake = RateLake(spark, folder)
    lake.replace_days(make_df(spark, "rate_lake", STORED))
    outcomes_df = loads.catch_up(
        SUNDAY, *read_tables(spark, data, "rate_bases", "rate_responses"), lake
    )
    assert collect_sorted(outcomes_df, "base_currency", "logical_date") == [
        (base, SUNDAY) for base in BASES
    ]
    assert collect_sorted(rates.rates_catchup_load(spark, data)) == ANSWERED
    assert not indexed


def test_streaming_load_indexes_no_files_on_driver(spark, data, indexed):
    assert collect_sorted(stream_rates_lake_load(spark, data)) == ANSWERED
    assert not indexed


def test_rerun_indexes_no_files_on_driver(spark, data, indexed):
    assert collect_sorted(rates.rates_rerun_overwrite(spark, data)) == sorted(
        STORED + ANSWERED
    )
    assert not indexed


def test_replace_days_avoids_per_partition_jvm_calls(spark, folder, monkeypatch):
    def make_rate_rows(rate):
        return sorted(
            (base, SUNDAY - timedelta(n), "A", rate, SUNDAY)
            for base in BASES
            for n in range(600)
        )

    lake = RateLake(spark, folder)
    original_call = JavaMember.__call__
    jvm_calls = []
    lake.replace_days(make_df(spark, "rate_lake", make_rate_rows(1.0)))

    def jvm_call_spy(member, *args):
        jvm_calls.append(member.name)
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", jvm_call_spy)
    lake.replace_days(make_df(spark, "rate_lake", make_rate_rows(2.0)))
    assert jvm_calls.count("rename") + jvm_calls.count("exists") < 20
    assert collect_sorted(lake.scan()) == make_rate_rows(2.0)


@pytest.mark.parametrize(
    "kind, int96",
    [
        (pa.timestamp("ns"), False),
        (pa.timestamp("ns"), True),
        (pa.timestamp("ms", "Asia/Tokyo"), False),
        (pa.date32(), False),
    ],
)
def test_legacy_import_indexes_one_file_per_schema_on_driver(
    spark, tmp_path, indexed, kind, int96
):
    bases = ["[*]{", "eur", "usd"]
    for base in bases:
        partition_dir = tmp_path / "old" / f"base_currency={base}" / f"date={SUNDAY}"
        partition_dir.mkdir(parents=True)
        published_at = pa.array([parse_ts("2025-10-25 23:00")]).cast(kind)
        table = pa.table(
            {"date": published_at, "base_currency": [base], "currency_code": ["A"]}
        )
        pq.write_table(
            table, partition_dir / "data.parquet", use_deprecated_int96_timestamps=int96
        )
    imported_df = maintenance.import_legacy_lake(
        str(tmp_path / "old"), SnapshotTable(spark, str(tmp_path / "new"))
    )
    assert collect_sorted(imported_df) == [
        (base, SUNDAY, "A", None, SATURDAY, 1) for base in bases
    ]
    assert len(indexed) == 1


def test_nightly_run_indexes_no_rate_files_on_driver(spark, data, indexed):
    assert dict(collect_sorted(nightly_warehouse_run(spark, data)))[
        "rates_daily_load"
    ] == len(ANSWERED)
    assert not indexed


def test_daily_load_indexes_no_files_on_driver(spark, data, indexed):
    assert collect_sorted(rates.rates_daily_load(spark, data)) == ANSWERED
    assert not indexed
