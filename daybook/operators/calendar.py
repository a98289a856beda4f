"""Date range expansion and date spines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_date_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end`` inclusive, or drop it if ``start > end``."""
    return df.withColumn(
        output_col, F.explode(F.when(start <= end, F.sequence(start, end)))
    )


def build_date_spine(df: DataFrame, date_col: Column, output_col: str) -> DataFrame:
    """Return every date from the earliest to the latest ``date_col`` in ``df``, including dates with no rows."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return explode_date_range(
        bounds_df, output_col, F.col("first"), F.col("last")
    ).select(output_col)
