"""Parquet tables with atomic commits.

Parquet has no transactions, and overwriting a folder deletes the old data before the new data is durable.
Each write therefore goes to a new folder, and a versioned commit file under ``_commits`` lists the folders
that make up the table. Readers never see a partial write, and a failed run leaves the table unchanged. The
commit also stores the job's ``progress``, so data and progress stay consistent after a failure. Nothing is deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.errors import ConcurrentWriteError
from daybook.sources import files
from daybook.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Compact a date partition into one folder once appends have spread it across this many.
MAX_FOLDERS_PER_DATE = 32

# Once settled rows span this many folders, compact all but the first into one.
MAX_SETTLED_FOLDERS = 32

_WRITE_NAME = re.compile(r"write=(?P<version>\d+)-\w+")


def collect_distinct_dates(df: DataFrame, day: Column | str) -> list[date]:
    """Return the distinct dates in ``df``, ascending. Dates have low cardinality, so collecting them is safe."""
    return sorted(row[0] for row in df.select(day).distinct().collect())


class CommittedTable:
    """A table as of the latest commit when it was opened, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        commit_files = files.list_names(spark, f"{self.root}/_commits")
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in commit_files
                if name.endswith(".json")
            ),
            default=0,
        )
        self._commit = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )

    @property
    def progress(self) -> dict:
        """Progress metadata that jobs have committed along with their data."""
        return self._commit.get("progress", {})

    def write_names(self) -> list[str]:
        """List the folder names of all writes, whether published, superseded, failed or in progress."""
        return list(
            filter(_WRITE_NAME.fullmatch, files.list_names(self.spark, self.root))
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded and failed writes, which can be deleted once no reader is using them."""
        referenced = {name for names in self._folders.values() for name in names}
        partly_referenced = {
            name.partition("/")[0] for name in referenced if "/" in name
        }
        writes = map(_WRITE_NAME.fullmatch, self.write_names())
        # A write for the next version may still be running.
        names = {
            write.string for write in writes if int(write["version"]) <= self.version
        } - partly_referenced
        for write in partly_referenced:
            names |= {
                f"{write}/{part}"
                for part in files.list_names(self.spark, f"{self.root}/{write}")
                if "=" in part
            }
        return [f"{self.root}/{name}" for name in sorted(names - referenced)]

    @property
    def _folders(self) -> dict[str, list[str]]:
        """Mapping from each part of the table to the write folders that contain its data."""
        return self._commit.get("folders", {})

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _read_folders(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}" for name in names)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        write_name = f"write={self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            f"{self.root}/{write_name}",
            partitionBy=list(partition_by),
            compression="snappy",
        )
        return write_name

    def _record(self, progress: dict | None, **metadata: object) -> None:
        commit = {**metadata, "progress": {**self.progress, **(progress or {})}}
        try:
            files.create_text(
                self.spark, self._commit_path(self.version + 1), json.dumps(commit)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has moved past version {self.version}"
            ) from error
        self.version, self._commit = self.version + 1, commit
        logger.info("published version %d of %s", self.version, self.root)


class SnapshotTable(CommittedTable):
    """A table where each write replaces either all rows or only those that are not yet settled (final).

    Reads return ``initial`` until the first write, so an existing table can be adopted without copying it.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ) -> None:
        super().__init__(spark, root)
        self._initial = initial

    @property
    def location(self) -> str:
        """Path of the plain Parquet folder with the published rows, or a glob if they span several folders."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        names = [name for names in self._folders.values() for name in names]
        return (
            f"{self.root}/{names[0]}"
            if len(names) == 1
            else f"{self.root}/{{{','.join(names)}}}"
        )

    def read(self) -> DataFrame:
        """Read the published snapshot."""
        if not self.version and self._initial is not None:
            return self._initial
        return self._read(self.location, self._commit["schema"])

    def read_unsettled(self) -> DataFrame:
        """Read the unsettled rows, or all rows if the latest commit was not made by :meth:`advance`."""
        if "settled" not in self._folders:
            return self.read()
        return self._read_folders(self._folders["unsettled"], self._commit["schema"])

    def publish(
        self,
        df: DataFrame,
        progress: dict | None = None,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``verify`` is called with the written data before the commit and can raise to abort it.
        """
        write_name = self._write(
            df.hint("rebalance", *partition_by) if partition_by else df, partition_by
        )
        schema = df.schema.toNullable().toDDL()
        stored_df = self._read(f"{self.root}/{write_name}", schema)
        if verify:
            verify(stored_df)
        self._record(progress, folders={"all": [write_name]}, schema=schema)
        return stored_df

    def advance(
        self,
        df: DataFrame,
        settled: Column,
        progress: dict | None = None,
        then: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Replace the rows from :meth:`read_unsettled` with ``df`` and return the full stored table.

        Rows matching ``settled`` are final. They are stored in separate files that later calls touch only for
        compaction. ``then`` receives the written unsettled rows and returns extra rows for the same commit.
        """
        schema = df.schema.toNullable().toDDL()
        settled_folders = self._folders.get("settled", [])
        if len(settled_folders) >= MAX_SETTLED_FOLDERS:
            df = df.unionByName(self._read_folders(settled_folders[1:], schema))
            settled_folders = settled_folders[:1]
        write_name = self._write(
            df.withColumn("part", F.when(settled, "settled").otherwise("unsettled")),
            ["part"],
        )
        new_folders = {
            name: [f"{write_name}/{name}"]
            for name in files.list_names(self.spark, f"{self.root}/{write_name}")
        }
        folders = {
            "settled": settled_folders + new_folders.get("part=settled", []),
            "unsettled": new_folders.get("part=unsettled", []),
        }
        if then:
            folders["unsettled"] += [
                self._write(then(self._read_folders(folders["unsettled"], schema)))
            ]
        self._record(
            progress,
            folders=folders if any(folders.values()) else {"all": [write_name]},
            schema=schema,
        )
        return self.read()

    def include(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows not already in the table. Useful for quarantine tables."""
        output_df = df.distinct()
        if self.version:
            output_df = self.read_unsettled().unionByName(
                output_df.subtract(self.read().select(*df.columns))
            )
        self.advance(output_df, settled=F.lit(True))

    def _read(self, location: str, schema: str) -> DataFrame:
        """Read ``location`` and restore the declared column order, since Spark moves partition columns last."""
        return (
            self.spark.read.schema(schema)
            .parquet(location)
            .select(*StructType.fromDDL(schema).names)
        )


class Release(CommittedTable):
    """A set of tables published in one atomic commit, so that readers never see a mix of versions."""

    def read(self) -> dict[str, DataFrame]:
        """Return the published tables by name, or an empty dict before the first write."""
        return {
            name: self._read_folders(folders, self._commit["schemas"][name])
            for name, folders in self._folders.items()
        }

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        verify: Callable[[str, DataFrame], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Commit ``tables`` as the next release and return them as stored. Fails if another writer committed first.

        ``verify`` is called with each table's name and written data before the commit and can raise to abort
        the whole release.
        """
        folders = {name: [self._write(df)] for name, df in tables.items()}
        schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
        for name in tables if verify else ():
            verify(name, self._read_folders(folders[name], schemas[name]))
        self._record(None, folders=folders, schemas=schemas)
        return self.read()


class DatePartitionedTable(CommittedTable):
    """A table partitioned by a non-null date column, where a write processes only the affected partitions.

    The ``split_by`` columns define subpartitions within each date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        date_column: str,
        split_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root)
        self.date_column = date_column
        self._partition_by = [date_column, *split_by]
        self._empty = create_empty_df(spark, schema)
        self._columns = self._empty.columns

    @property
    def dates(self) -> list[date]:
        """The dates that have rows, ascending."""
        return sorted(date.fromisoformat(day) for day in self._folders)

    @property
    def fragmented_dates(self) -> list[date]:
        """The dates whose partitions are due for compaction."""
        return [
            day
            for day in self.dates
            if len(self._folders[day.isoformat()]) >= MAX_FOLDERS_PER_DATE
        ]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates``, or the whole table by default. Other partitions are not listed."""
        paths = [
            f"{self.root}/{folder}/{self.date_column}={day}"
            for day in (self.dates if dates is None else sorted(set(dates)))
            for folder in self._folders.get(day.isoformat(), [])
        ]
        if not paths:
            return self._empty
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.root
        )
        return reader.parquet(*paths).select(*self._columns)

    def note(self, progress: dict) -> None:
        """Commit ``progress`` without changing any rows."""
        self._record(progress, folders=self._folders)

    def append(self, df: DataFrame, progress: dict | None = None) -> None:
        """Append ``df`` to the table and compact any fragmented partitions."""
        fragmented = self.fragmented_dates
        self.replace(
            fragmented, df.select(*self._columns).union(self.read(fragmented)), progress
        )

    def replace(
        self, dates: Iterable[date], df: DataFrame, progress: dict | None = None
    ) -> None:
        """Atomically drop the partitions for ``dates`` and append ``df``."""
        dropped_dates = {day.isoformat() for day in dates}
        folders = {
            day: names
            for day, names in self._folders.items()
            if day not in dropped_dates
        }
        write_name = self._write(
            df.select(*self._columns).hint("rebalance", *self._partition_by),
            self._partition_by,
        )
        for name in files.list_names(self.spark, f"{self.root}/{write_name}"):
            column, _, value = name.partition("=")
            if column == self.date_column:
                day = date.fromisoformat(value).isoformat()
                folders[day] = [*folders.get(day, []), write_name]
        self._record(progress, folders=folders)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: dict | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``, which must include the date column."""
        dates = collect_distinct_dates(df, self.date_column)
        unmatched_df = self.read(dates).join(df.select(*keys), list(keys), "left_anti")
        self.replace(dates, unmatched_df.unionByName(df), progress)
