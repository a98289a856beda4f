"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.values import all_of


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping only the key columns from ``left_df``."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    if also is not None:
        conditions.append(also)
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), all_of(conditions), how
    ).drop(*right_aliases.values())


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``lookup_df`` with few rows per key.

    Null keys never match. Spark broadcasts ``lookup_df`` if it is small enough; otherwise adaptive query execution
    (AQE) splits the skewed partitions of ``fact_df``. AQE only does this when both sides come directly from the
    join's own shuffle, which is not the case if ``lookup_df`` was just grouped by the same keys or the result is
    about to be. The null-safe comparison uses a different partitioning, which forces a dedicated shuffle.
    """
    return join_null_safe(
        fact_df, lookup_df.dropna(subset=list(join_keys)), join_keys, how, also
    )
