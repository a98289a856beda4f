"""Rate lake maintenance: file compaction and migration from the legacy layout."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import DataQualityError
from daybook.functions.clock import MICROS_PER_DAY
from daybook.functions.values import floor_div, is_finite
from daybook.operators.quality import require_same_rows
from daybook.sources import files, small_files
from daybook.sources.rate_lake import LAKE_COLUMNS
from daybook.sources.stored import SnapshotTable

LEGACY_FILE_SCHEMA = "date {}, base_currency string, currency_code string, rate double"

_LEGACY_READ_SETTINGS = {
    # Spark does not support nanosecond timestamps, so read them as longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.session.timeZone": "UTC",
    # Each file is only a few kilobytes, so lower the open cost to pack more files into each task.
    "spark.sql.files.openCostInBytes": "128k",
}


def compact_lake(lake: DataFrame, archive: SnapshotTable) -> DataFrame:
    """Compact ``lake`` into a few large files per month, publishing only if the rows match the source."""
    source = lake.select(
        *LAKE_COLUMNS, F.trunc("logical_date", "month").alias("month_start")
    )
    return archive.publish(
        source,
        partition_by=["month_start"],
        verify=lambda staged: require_same_rows(source, staged, by="month_start"),
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Compute control totals for a compacted lake by base currency and month."""
    currency_totals = archive.groupBy(
        "base_currency", "month_start", "currency_code"
    ).agg(
        F.count("*").alias("n_rows"),
        # A day-of-month bitmask avoids a second distinct count over all rows.
        F.bit_or(F.expr("shiftleft(1L, day(logical_date))")).alias("days"),
        F.count_if(F.isnull("rate")).alias("null_rates"),
        F.count_if(F.isnull("rate_date")).alias("null_dates"),
        F.sum(F.when(is_finite(F.col("rate")), F.abs("rate")).otherwise(0.0)).alias(
            "rate_sum"
        ),
    )
    return currency_totals.groupBy("base_currency", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.bit_count(F.bit_or("days")).cast("long").alias("n_days"),
        F.count("*").alias("n_codes"),
        *(F.sum(name).alias(name) for name in ("null_rates", "null_dates", "rate_sum")),
    )


def import_legacy_lake(folder: str, target: SnapshotTable) -> DataFrame:
    """Import ``base_currency=BASE/date=DAY/data.parquet`` files that also have a column called ``date``.

    Read as a partitioned table, the folder's date (the day asked for) would hide the column (the day of
    publication). So the files are read without partition discovery, and the day is taken from each path.
    The column may be a date or a timestamp of any unit, but a lake whose files disagree on it is refused.
    """
    # Use a separate session so the read settings do not affect other jobs.
    spark = target.spark.newSession()
    for name, value in _LEGACY_READ_SETTINGS.items():
        spark.conf.set(name, value)
    # New sessions inherit only startup config. Copy this setting, as it controls the number of Python tasks per pass.
    spark.conf.set(
        "spark.sql.shuffle.partitions",
        target.spark.conf.get("spark.sql.shuffle.partitions"),
    )
    legacy = _read_legacy_files(spark, folder)
    is_nanos = dict(legacy.dtypes)["date"] == "bigint"
    rate_date = _nanos_to_date(F.col("date")) if is_nanos else F.to_date("date")
    rates = legacy.withColumn("rate_date", rate_date).select(*LAKE_COLUMNS)
    return target.publish(
        rates.withColumn("age_days", F.datediff("logical_date", "rate_date"))
    )


def _read_legacy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all legacy files, deriving ``logical_date`` from each file's partition path."""

    def parse_partition_date(path_col: str) -> Column:
        return F.to_date(F.regexp_extract(path_col, r"/date=([^/]+)/[^/]+$", 1))

    has_partitions = any("=" in name for name in files.list_names(spark, folder))
    if has_partitions and (mount_path := files.get_mounted_path(spark, folder)):
        listing = small_files.list_files(spark, mount_path)
        # Escape glob characters so Spark treats these paths literally.
        sample_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
            for path in small_files.sample_file_per_schema(listing, mount_path)
        ]
        schema = LEGACY_FILE_SCHEMA.format(
            _infer_date_type(spark, folder, sample_paths)
        )
        return small_files.read_files(
            listing.withColumn("logical_date", parse_partition_date("path")),
            mount_path,
            schema,
        )
    schema = LEGACY_FILE_SCHEMA.format(
        _infer_date_type(spark, folder, []) if has_partitions else "date"
    )
    legacy = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    return legacy.withColumn(
        "logical_date", parse_partition_date("_metadata.file_path")
    )


def _infer_date_type(spark: SparkSession, folder: str, paths: list[str]) -> str:
    """Infer the type of ``date`` from the Parquet footers of ``paths`` under ``folder`` (all files if empty)."""
    locations = [folder + path for path in paths] or [folder]
    try:
        date_type = dict(
            spark.read.parquet(
                *locations, recursiveFileLookup=True, mergeSchema=True
            ).dtypes
        ).get("date")
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise DataQualityError(
            f"the files in {folder} differ in their column types; import each kind apart"
        ) from error
    if date_type not in ("bigint", "date", "timestamp", "timestamp_ntz"):
        raise DataQualityError(
            f"the files in {folder} need a date or timestamp in their column date, not {date_type}"
        )
    return date_type


def _nanos_to_date(nanos: Column) -> Column:
    return F.date_from_unix_date(floor_div(nanos, 1_000 * MICROS_PER_DAY).cast("int"))
