"""Tests for how the rate load and maintenance jobs write files in the rate lake."""

import json
from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.errors import DataQualityError, SettingsError
from daybook.plans.rates import loads, maintenance
from daybook.sources import files
from daybook.sources.rate_lake import RateLake
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_table
from tests.build import Stop, parse_ts, make_df, collect_sorted, inject_failure

FRIDAY, SATURDAY, SUNDAY = (date(2025, 7, day) for day in (4, 5, 6))


@pytest.fixture
def lake(spark, folder):
    return RateLake(spark, folder)


@pytest.fixture
def bases(spark):
    return make_df(spark, "rate_bases", [("USD", FRIDAY)])


def make_responses_df(spark, rates_by_date):
    rows = [
        (
            logical_date.day,
            "USD",
            logical_date,
            1,
            1,
            parse_ts("2025-07-07"),
            200,
            json.dumps({"date": str(FRIDAY), "rates": rates}),
        )
        for logical_date, rates in rates_by_date.items()
    ]
    return make_df(spark, "rate_responses", rows)


def read_stored_rates(lake):
    return collect_sorted(lake.read(), "logical_date", "currency_code", "rate")


def test_partition_layout_and_file_format(spark, lake, bases, tmp_path):
    loads.load_day(
        SUNDAY,
        bases,
        make_responses_df(spark, {SATURDAY: {"A": 1}, SUNDAY: {"A": 1.5}}),
        lake,
    )
    (path,) = tmp_path.glob("base_currency=*/*/*.parquet")
    assert path.parent == tmp_path / "base_currency=USD" / "date=2025-07-06"
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    assert parquet_file.read().to_pylist() == [
        {"currency_code": "A", "rate": 1.5, "rate_date": FRIDAY}
    ]


def test_backfill_logs_failed_dates_and_continues(spark, lake, bases):
    loads.backfill(
        SUNDAY,
        bases,
        make_responses_df(spark, {FRIDAY: {}, SUNDAY: {"A": 1, "B": 2}}),
        lake,
    )
    assert read_stored_rates(lake) == [(SUNDAY, "A", 1), (SUNDAY, "B", 2)]
    load_log = collect_sorted(
        spark.read.parquet(lake.load_log), "logical_date", "reason", "n_rows"
    )
    assert load_log == [
        (FRIDAY, "no_rates", 0),
        (SATURDAY, "no_response", 0),
        (SUNDAY, None, 2),
    ]


def test_reload_overwrites_only_partitions_with_valid_response(
    spark, lake, bases, tmp_path
):
    loads.backfill(
        SUNDAY,
        bases,
        make_responses_df(
            spark, {FRIDAY: {"A": 1}, SATURDAY: {"A": 1}, SUNDAY: {"A": 1}}
        ),
        lake,
    )
    unaffected_files = set(tmp_path.glob("*/date=2025-07-0[45]/*.parquet"))
    corrected_responses = make_responses_df(
        spark, {FRIDAY: {"A": 9}, SATURDAY: {}, SUNDAY: {"B": 2}}
    )
    for _ in range(2):
        outcomes = loads.reload_date_range(SATURDAY, SUNDAY, corrected_responses, lake)
        assert read_stored_rates(lake) == [
            (FRIDAY, "A", 1),
            (SATURDAY, "A", 1),
            (SUNDAY, "B", 2),
        ]
    assert collect_sorted(outcomes, "logical_date", "reason") == [
        (SATURDAY, "no_rates"),
        (SUNDAY, None),
    ]
    assert len(unaffected_files) == 2 and all(
        path.exists() for path in unaffected_files
    )


def test_catch_up_skips_loaded_dates_and_retries_failed_dates(spark, lake, bases):
    loads.catch_up(
        SUNDAY, bases, make_responses_df(spark, {FRIDAY: {"A": 1}, SATURDAY: {}}), lake
    )
    outcomes = loads.catch_up(
        SUNDAY,
        bases,
        make_responses_df(spark, {FRIDAY: {"A": 9}, SATURDAY: {"A": 2}}),
        lake,
    )
    assert collect_sorted(outcomes, "logical_date", "reason") == [
        (SATURDAY, None),
        (SUNDAY, "no_response"),
    ]
    assert read_stored_rates(lake) == [(FRIDAY, "A", 1), (SATURDAY, "A", 2)]


def test_partially_written_partition_is_not_treated_as_loaded(
    spark, lake, bases, tmp_path
):
    # Simulate a killed job: a truncated file in the staging directory and an empty partition directory.
    staging_dir = (
        tmp_path / ".spark-staging-1" / "base_currency=USD" / "date=2025-07-04"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_bytes(b"PAR1")
    (tmp_path / "base_currency=USD" / "date=2025-07-04").mkdir(parents=True)
    loads.catch_up(FRIDAY, bases, make_responses_df(spark, {FRIDAY: {"A": 1}}), lake)
    assert read_stored_rates(lake) == [(FRIDAY, "A", 1)]


def test_failed_write_preserves_existing_partition(spark, lake, bases):
    loads.load_day(FRIDAY, bases, make_responses_df(spark, {FRIDAY: {"A": 1}}), lake)
    with pytest.raises(PySparkException):
        lake.replace_days(
            lake.read().withColumn("rate", F.raise_error("disk full").cast("double"))
        )
    assert read_stored_rates(lake) == [(FRIDAY, "A", 1)]


@pytest.mark.parametrize("n_renames", [2, 3])
def test_crash_during_partition_swap_loses_no_data(
    spark, lake, tmp_path, monkeypatch, n_renames
):
    def make_rates_df(*rates):
        return make_df(
            spark,
            "rate_lake",
            [("USD", logical_date, "A", rate, FRIDAY) for logical_date, rate in rates],
        )

    lake.replace_days(make_rates_df((FRIDAY, 1.0), (SATURDAY, 1.0)))
    # Rename order: the commit marker, the old partition, then the new partition.
    inject_failure(monkeypatch, files.FileStore, "rename", call=n_renames)
    with pytest.raises(Stop):
        lake.replace_days(make_rates_df((FRIDAY, 2.0)))
    assert read_stored_rates(lake) == [(FRIDAY, "A", 2), (SATURDAY, "A", 1)]
    lake.replace_days(make_rates_df((SUNDAY, 3.0)))
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "date", "rate") == [
        (FRIDAY, 2),
        (SATURDAY, 1),
        (SUNDAY, 3),
    ]


def test_invalid_partition_value_does_not_block_other_base_currencies(spark, lake):
    valid_bases = ["USD", "L" * 241]
    invalid_bases = ["L" * 300, "/" * 81, "__HIVE_DEFAULT_PARTITION__", "A\0"]
    responses = make_responses_df(spark, {FRIDAY: {"A": 1}}).withColumn(
        "base_currency", F.explode(F.lit(valid_bases + invalid_bases))
    )
    outcomes = loads.reload_date_range(FRIDAY, FRIDAY, responses, lake)
    expected = dict.fromkeys(valid_bases) | dict.fromkeys(
        invalid_bases, "unwritable_base"
    )
    assert dict(collect_sorted(outcomes, "base_currency", "reason")) == expected
    assert {row.base_currency for row in lake.read().collect()} == set(valid_bases)


def test_settings_are_validated_before_writing(spark, lake, bases, tmp_path):
    with pytest.raises(SettingsError, match="lake_folder"):
        RateLake(spark, " ")
    with pytest.raises(SettingsError, match="logical_date"):
        loads.load_day(None, bases, make_responses_df(spark, {}), lake)
    with pytest.raises(SettingsError):
        loads.reload_date_range(SUNDAY, FRIDAY, make_responses_df(spark, {}), lake)
    assert not list(tmp_path.iterdir())


def test_compaction_is_idempotent_and_writes_one_file_per_month(
    spark, odd_data, folder
):
    source = read_table(spark, odd_data, "rate_lake")
    archive = SnapshotTable(spark, folder)
    for _ in range(2):
        maintenance.compact_lake(source, archive)
    assert archive.read().count() == source.count()
    expected_partitions = {
        f"month_start={logical_date.replace(day=1)}"
        for (logical_date,) in collect_sorted(source, "logical_date")
    }
    assert sorted(
        path.split("/")[-2] for path in archive.read().inputFiles()
    ) == sorted(expected_partitions)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("currency_code <> 'PEG'"),
        lambda df: df.replace(2.5, 2.6, "rate"),
    ],
    ids=["lost rows", "changed values"],
)
def test_corrupted_compaction_output_is_not_published(
    spark, odd_data, folder, monkeypatch, damage
):
    archive = SnapshotTable(spark, folder)
    original_publish = archive.publish
    monkeypatch.setattr(
        archive, "publish", lambda df, **kwargs: original_publish(damage(df), **kwargs)
    )
    with pytest.raises(DataQualityError):
        maintenance.compact_lake(read_table(spark, odd_data, "rate_lake"), archive)
    assert SnapshotTable(spark, folder).version == 0


def write_legacy_partition(root, logical_date, unit):
    partition_dir = root / "old" / "base_currency=USD" / f"date={logical_date}"
    partition_dir.mkdir(parents=True)
    dates = pd.to_datetime(["2025-07-04", None, "1969-12-31"]).astype(
        f"datetime64[{unit}]"
    )
    data = {
        "date": dates,
        "base_currency": "USD",
        "currency_code": ["A", "B", "C"],
        "rate": [1.5, 2.0, 0.0],
    }
    pd.DataFrame(data).to_parquet(partition_dir / "data.parquet", index=False)


def test_legacy_import_rejects_mixed_timestamp_units(spark, tmp_path):
    write_legacy_partition(tmp_path, SATURDAY, "ns")
    write_legacy_partition(tmp_path, SUNDAY, "us")
    with pytest.raises(DataQualityError):
        maintenance.import_legacy_lake(
            str(tmp_path / "old"), SnapshotTable(spark, str(tmp_path / "new"))
        )


@pytest.mark.parametrize("unit", ["ns", "us", "ms"])
def test_legacy_import_preserves_partition_date_and_rate_date(spark, tmp_path, unit):
    write_legacy_partition(tmp_path, SUNDAY, unit)
    imported = maintenance.import_legacy_lake(
        str(tmp_path / "old"), SnapshotTable(spark, str(tmp_path / "new"))
    )
    assert collect_sorted(imported) == [
        ("USD", SUNDAY, "A", 1.5, FRIDAY, 2),
        ("USD", SUNDAY, "B", 2.0, None, None),
        ("USD", SUNDAY, "C", 0.0, date(1969, 12, 31), 20276),
    ]


def test_legacy_import_respects_configured_shuffle_partitions(
    spark, tmp_path, configure, monkeypatch
):
    n_partitions = spark.sparkContext.defaultParallelism + 9
    configure({"spark.sql.shuffle.partitions": n_partitions})
    write_legacy_partition(tmp_path, SUNDAY, "ns")
    target = SnapshotTable(spark, str(tmp_path / "new"))
    monkeypatch.setattr(target, "publish", lambda df: df)
    assert (
        maintenance.import_legacy_lake(
            str(tmp_path / "old"), target
        ).rdd.getNumPartitions()
        == n_partitions
    )


def test_legacy_import_preserves_nulls_and_duplicates_and_skips_empty_files(
    spark, tmp_path
):
    schema = pa.schema(
        {
            "date": pa.timestamp("ns"),
            "base_currency": "string",
            "currency_code": "string",
            "rate": "f8",
        }
    )
    # These invalid rates are synthetic test data.
    invalid_row = {
        "date": pd.Timestamp(FRIDAY),
        "base_currency": "USD",
        "currency_code": "",
        "rate": -1.0,
    }
    for logical_date, rows in {
        FRIDAY: [],
        SATURDAY: [{}],
        SUNDAY: [invalid_row, invalid_row],
    }.items():
        partition_dir = tmp_path / "old" / "base_currency=USD" / f"date={logical_date}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), partition_dir / "data.parquet"
        )
    imported = maintenance.import_legacy_lake(
        str(tmp_path / "old"), SnapshotTable(spark, str(tmp_path / "new"))
    )
    assert collect_sorted(imported) == [
        (None, SATURDAY, None, None, None, None),
        *[("USD", SUNDAY, "", -1.0, FRIDAY, 2)] * 2,
    ]
