"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key by ``order``; nulls sort first.

    Uses an aggregate rather than a ranking window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
