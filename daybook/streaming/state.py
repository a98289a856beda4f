"""Idempotent write helpers for exactly-once processing of micro-batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.joins import join_null_safe
from daybook.sources.stored import (
    DatePartitionedTable,
    SnapshotTable,
    collect_distinct_dates,
)


def is_batch_committed(table: DatePartitionedTable, batch_id: int) -> bool:
    """Return whether the batch is committed to ``table``, whose writes must record ``batch_id`` as progress."""
    return table.progress.get("batch_id", -1) >= batch_id


def append_new_rows(
    table: DatePartitionedTable,
    df: DataFrame,
    keys: Sequence[str],
    near: Column | None = None,
    dates: list[date] | None = None,
) -> list[date]:
    """Append rows whose ``keys`` are not already in ``table``, and return all distinct dates in ``df``.

    ``df`` must be unique on ``keys``. Duplicates share a date regardless of when they arrive, so only
    those date partitions are searched, further filtered by the optional ``near`` predicate.
    Pass ``dates`` if they are all known in advance to avoid an extra scan of ``df``.
    """
    if dates is None:
        dates = collect_distinct_dates(df, table.date_column)
    existing = table.read(dates).filter(F.lit(True) if near is None else near)
    table.append(join_null_safe(df, existing.select(*keys), keys, "left_anti"))
    return dates


def restate(summary: SnapshotTable, replace_where: Column, updates: DataFrame) -> None:
    """Replace the rows matching ``replace_where`` with ``updates``, in a table too small to partition."""
    summary.publish(
        summary.read().filter(~replace_where).unionByName(updates).hint("rebalance")
    )
