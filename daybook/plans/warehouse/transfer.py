"""Import tables from a catalog and publish them as a single release."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import require_settings
from daybook.functions.clock import epoch_micros, hour_start, format_timestamp
from daybook.operators.quality import require_same_rows
from daybook.sources.stored import Release
from daybook.sources.tables import convert_to_utc_ntz

NULL_TIME_LABEL = "(none)"


def import_catalog_tables(
    spark: SparkSession, sources: Mapping[str, str], target: Release
) -> dict[str, DataFrame]:
    """Copy catalog tables, given as ``{name: "namespace.table"}``, converting zoned timestamps to UTC NTZ.

    All columns are preserved. The copies are published together, and only if each matches its source, with
    timestamps compared as epoch microseconds. Rerunning replaces them.
    """
    require_settings(**sources)
    source_dfs = {name: spark.table(source) for name, source in sources.items()}

    def verify(name: str, copy_df: DataFrame) -> None:
        source_df, stored_df = (
            _convert_times_to_micros(df).withColumn("_table", F.lit(name))
            for df in (source_dfs[name], copy_df)
        )
        require_same_rows(source_df, stored_df, by="_table")

    return target.publish(
        {name: convert_to_utc_ntz(df) for name, df in source_dfs.items()}, verify
    )


def compute_hourly_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and min/max timestamp per timestamp column and hour. Nulls form their own group."""

    def unpivot_timestamps(name: str, df: DataFrame) -> DataFrame:
        map_args = [
            arg
            for column, dtype in df.dtypes
            if dtype == "timestamp_ntz"
            for arg in (F.lit(column), column)
        ]
        exploded = F.explode(F.create_map(*map_args)).alias("column_name", "time")
        return df.select(F.lit(name).alias("table_name"), exploded)

    timestamps = reduce(
        DataFrame.union, (unpivot_timestamps(name, df) for name, df in tables.items())
    )
    hourly_totals = timestamps.groupBy(
        "table_name", "column_name", hour_start(F.col("time")).alias("utc_hour")
    ).agg(
        F.count("*").alias("n_rows"),
        format_timestamp(F.min("time")).alias("first_time"),
        format_timestamp(F.max("time")).alias("last_time"),
    )
    hour_label = F.substring(
        format_timestamp(F.col("utc_hour")), 1, len("yyyy-MM-dd HH")
    )
    return hourly_totals.withColumn(
        "utc_hour", F.coalesce(hour_label, F.lit(NULL_TIME_LABEL))
    )


def summarize_release(release: Release) -> DataFrame:
    """Read back a published release and return each table's name, release version and row count."""
    counts = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(release.version).alias("version"),
            F.count("*").alias("n_rows"),
        )
        for name, df in release.read().items()
    )
    return reduce(DataFrame.union, counts)


def _convert_times_to_micros(df: DataFrame) -> DataFrame:
    converters = {"timestamp": F.unix_micros, "timestamp_ntz": epoch_micros}
    return df.withColumns(
        {
            name: converters[dtype](F.col(name))
            for name, dtype in df.dtypes
            if dtype in converters
        }
    )
