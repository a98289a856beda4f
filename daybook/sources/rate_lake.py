"""The rate lake: Snappy Parquet in ``base_currency=BASE/date=DAY`` folders, one per request.

``DAY`` is the day that was asked for (``logical_date``). The day on which the rates were published, which
is earlier on weekends and holidays, is kept inside the files as ``rate_date``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.operators.joins import lookup_join
from daybook.sources import files
from daybook.sources.partitions import (
    replace_partitions,
    list_pending_writes,
    write_one_file_each,
)
from daybook.sources.small_files import (
    ESCAPE_PATTERN,
    NULL_PARTITION_NAME,
    list_files,
    extract_partition_value,
    read_files,
)
from daybook.sources.tables import SCHEMAS, create_empty_df

REQUEST_KEYS = ["base_currency", "logical_date"]
LAKE_COLUMNS = [*REQUEST_KEYS, "currency_code", "rate", "rate_date"]

_FILE_SCHEMA = "currency_code string, rate double, rate_date date"
_STORED_SCHEMA = f"{_FILE_SCHEMA}, base_currency string, date date"

# File name length limit on most file systems.
_MAX_NAME_BYTES = 255


def has_valid_partition_value() -> Column:
    """Check that ``base_currency`` can round-trip through a partition folder name."""
    base = F.col("base_currency")
    n_bytes = (
        len("base_currency=")
        + F.octet_length(base)
        + 2 * F.regexp_count(base, F.lit(ESCAPE_PATTERN))
    )
    return (
        (n_bytes <= _MAX_NAME_BYTES)
        & (base != NULL_PARTITION_NAME)
        & ~base.contains("\0")
    )


class RateLake:
    """Reads and writes the rate lake at ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        require_settings(lake_folder=root)
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def load_log(self) -> str:
        """Path of the load log, which records each request's outcome. Readers of the lake skip this folder."""
        return f"{self.root}/_meta/load_log"

    @property
    def landing(self) -> str:
        """Default landing path for raw responses from the rate service."""
        return f"{self.root}/_meta/landing"

    def read(self, day: date | None = None) -> DataFrame:
        """Read all rates, or only those for ``day`` without listing other dates.

        Filters on base currency or logical date prune partitions. If a load was interrupted during its
        commit, its pending partitions are read from staging.
        """
        return self._with_waiting_days(self._read_folders, day)

    def scan(self, day: date | None = None) -> DataFrame:
        """Return the same rows as :meth:`read`, for jobs that scan every base currency and need no file index.

        On a mounted file system, the executors list the files again for each action and the driver holds no
        per-file metadata. In that case, filters on the result do not prune partitions.
        """
        return self._with_waiting_days(self._scan_folders, day)

    def replace_days(self, rates_df: DataFrame) -> None:
        """Overwrite only the (base currency, date) partitions present in ``rates_df``.

        Each partition is staged as a single file and then renamed, so it is never partially visible.
        """
        output_df = rates_df.select(*LAKE_COLUMNS).withColumnRenamed(
            "logical_date", "date"
        )
        replace_partitions(
            output_df, self.root, ["base_currency", "date"], write=write_one_file_each
        )

    def _with_waiting_days(
        self, read_fn: Callable[[str, date | None], DataFrame], day: date | None
    ) -> DataFrame:
        rates_df = read_fn(self.root, day)
        for staging_dir in list_pending_writes(self.spark, self.root):
            pending_df = read_fn(staging_dir, day)
            rates_df = lookup_join(
                rates_df,
                pending_df.select(*REQUEST_KEYS).distinct(),
                REQUEST_KEYS,
                "left_anti",
            ).unionByName(pending_df)
        return rates_df

    def _scan_folders(self, root: str, day: date | None) -> DataFrame:
        mounted_path = files.get_mounted_path(self.spark, root)
        if not mounted_path or not files.exists(self.spark, root):
            return self._read_folders(root, day)
        files_df = list_files(
            self.spark, mounted_path, within=f"date={day}" if day else None
        )
        files_df = files_df.filter(
            F.col("path").rlike("^/base_currency=[^/]*/date=[^/]*/")
        ).withColumns(
            {
                "base_currency": extract_partition_value("base_currency"),
                "date": extract_partition_value("date").cast("date"),
            }
        )
        return _to_lake_rows(read_files(files_df, mounted_path, _FILE_SCHEMA))

    def _read_folders(self, root: str, day: date | None) -> DataFrame:
        path_glob = f"{root}/base_currency=*/date={day}" if day else root
        if not files.glob_exists(self.spark, path_glob):
            return create_empty_df(self.spark, SCHEMAS["rate_lake"])
        return _to_lake_rows(
            self.spark.read.schema(_STORED_SCHEMA)
            .option("basePath", root)
            .parquet(path_glob)
        )


def _to_lake_rows(stored_df: DataFrame) -> DataFrame:
    # Partition paths encode empty strings and nulls the same way, and base_currency is never null.
    return (
        stored_df.fillna("", "base_currency")
        .withColumnRenamed("date", "logical_date")
        .select(*LAKE_COLUMNS)
    )
