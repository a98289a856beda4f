"""A date-partitioned, merge-on-read table that applies corrections by writing only the changed rows."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.stored import DatePartitionedTable

# 1 marks an inserted row; -1 marks a retraction, which is a copy of the row it cancels.
SIGN_COLUMN = "sign"


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts and retractions that turn ``old`` into ``new``. Unchanged rows are omitted."""
    return _compute_net_changes(
        old.withColumn(SIGN_COLUMN, F.lit(-1)).unionByName(
            new.select(*old.columns, F.lit(1).alias(SIGN_COLUMN))
        )
    )


class ChangeLog:
    """Appends inserts and retractions, which cancel out on read and when a fragmented partition is compacted."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        date_column: str,
        split_by: Sequence[str] = (),
    ) -> None:
        self.table = DatePartitionedTable(
            spark, root, f"{schema}, {SIGN_COLUMN} bigint", date_column, split_by
        )

    def read(
        self,
        dates: Iterable[date] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows. ``narrow`` filters the log before the shuffle that applies retractions."""
        return _compute_net_changes(narrow(self._signed(dates))).drop(SIGN_COLUMN)

    def change(self, changes: DataFrame, progress: dict | None = None) -> None:
        """Write a :func:`difference` computed against a subset of the current rows."""
        if fragmented_dates := self.table.fragmented_dates:
            changes = _compute_net_changes(
                changes.unionByName(self._signed(fragmented_dates))
            )
        self.table.replace(fragmented_dates, changes, progress)

    def reset(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not contain duplicate rows."""
        self.table.replace(
            self.table.dates, df.withColumn(SIGN_COLUMN, F.lit(1).cast("long"))
        )

    def _signed(self, dates: Iterable[date] | None) -> DataFrame:
        """Read the raw log. Null signs count as inserts, so a plain date-partitioned table can be read as a log."""
        return self.table.read(dates).fillna(1, SIGN_COLUMN)


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*changes.drop(SIGN_COLUMN).columns)
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
        .filter(F.col(SIGN_COLUMN) != 0)
    )
