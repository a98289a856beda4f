"""Overwrite selected partitions of a plain Hive-style table that any Parquet reader can read.

New partitions are first written under ``_staged``. A commit manifest then marks the write as complete, and its
folders are moved into place in parallel. A folder that is new to the table is moved in one rename, including
its subpartitions. Replaced folders are kept under ``_replaced``. If the job fails after writing the manifest,
the next write completes the moves, so no partition is ever lost or partially written.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.clock import resolve_run_time
from daybook.operators.spread import repartition_by_keys
from daybook.sources import files, small_files

_COMMIT_MANIFEST = "_complete.json"
_PARALLEL_MOVES = 16
_MAX_PENDING_MOVES = 1024

# The v2 committer lets tasks commit files directly. This is safe because nothing reads a staged write
# until its manifest exists.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "compression": "snappy",
}


def write_as_dealt(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write without repartitioning: each task writes a file to every partition it has rows for."""
    rows.write.options(**_WRITE_OPTIONS).parquet(folder, partitionBy=list(partition_by))


def write_one_file_each(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Write a single file per partition. Intended for tables with many small partitions."""
    if mounted_path := files.get_mounted_path(rows.sparkSession, folder):
        small_files.write_partitions(rows, mounted_path, partition_by)
    else:
        write_as_dealt(repartition_by_keys(rows, partition_by), folder, partition_by)


def replace_partitions(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    also_clear: Callable[[str], bool] | None = None,
    write: Callable[[DataFrame, str, Sequence[str]], None] = write_as_dealt,
) -> None:
    """Overwrite the partitions present in ``rows``. Concurrent writers are not supported.

    ``also_clear`` is a predicate on existing values of the first partition column, passed as strings.
    Matching partitions are dropped even if ``rows`` has no data for them.
    """
    spark = rows.sparkSession
    recover_pending_writes(spark, root)
    staging_dir = (
        f"{root}/_staged/{resolve_run_time():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    )
    write(rows, staging_dir, partition_by)
    to_drop = []
    if also_clear:
        unstaged = set(_list_partitions(spark, root)) - set(
            _list_partitions(spark, staging_dir)
        )
        to_drop = [
            name for name in sorted(unstaged) if also_clear(name.partition("=")[2])
        ]
    files.write_text(
        spark,
        f"{staging_dir}/{_COMMIT_MANIFEST}",
        json.dumps({"depth": len(partition_by), "emptied": to_drop}),
    )
    _commit_staged_write(spark, root, staging_dir)


def list_pending_writes(spark: SparkSession, root: str) -> list[str]:
    """List staged writes that have a manifest but are not fully moved into place, oldest first."""
    staging_dirs = (
        f"{root}/_staged/{name}" for name in files.list_names(spark, f"{root}/_staged")
    )
    return [
        folder
        for folder in staging_dirs
        if files.exists(spark, f"{folder}/{_COMMIT_MANIFEST}")
    ]


def recover_pending_writes(spark: SparkSession, root: str) -> None:
    """Finish committing the staged writes left by interrupted jobs."""
    for staging_dir in list_pending_writes(spark, root):
        _commit_staged_write(spark, root, staging_dir)


def list_replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders archived by completed writes. They are safe to delete at any time."""
    return [
        f"{root}/_replaced/{name}"
        for name in files.list_names(spark, f"{root}/_replaced")
    ]


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.list_names(spark, folder) if "=" in name]


def _commit_staged_write(spark: SparkSession, root: str, staging_dir: str) -> None:
    """Move the remaining staged partitions into place. Every step is safe to retry after a failure."""
    manifest = json.loads(files.read_text(spark, f"{staging_dir}/{_COMMIT_MANIFEST}"))
    store = files.FileStore(spark, root)

    def move_partition(path: str) -> list[str]:
        """Move one partition into place, or return its subpartitions if it must be merged with an existing one."""
        if store.exists(f"{root}/{path}"):
            if path.count("/") + 1 < manifest["depth"]:
                store.make_folder(f"{staging_dir}/_old/{path}")
                return [
                    f"{path}/{name}"
                    for name in store.list_names(f"{staging_dir}/{path}")
                ]
            store.rename(f"{root}/{path}", f"{staging_dir}/_old/{path}")
        if path not in manifest["emptied"]:
            store.rename(f"{staging_dir}/{path}", f"{root}/{path}")
        return []

    store.make_folder(f"{staging_dir}/_old")
    pending = _list_partitions(spark, staging_dir) + manifest["emptied"]
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        while pending:
            # Traverse depth-first to avoid holding all of the table's subpartition paths in memory.
            batch = pending[-_MAX_PENDING_MOVES:]
            pending[-_MAX_PENDING_MOVES:] = [
                path
                for children in pool.map(move_partition, batch)
                for path in children
            ]
    files.move(spark, staging_dir, f"{root}/_replaced/{staging_dir.rpartition('/')[2]}")
