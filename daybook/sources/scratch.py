"""Working storage that outlives executors, in the shared folder named by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from daybook.sources import files
from daybook.sources.catalog import create_namespace
from daybook.sources.stored import SnapshotTable

_materialized: ContextVar[list[str]] = ContextVar("materialized")


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a folder in the warehouse, which executors also share."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir.rstrip("/")
        if checkpoint_dir
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current Spark application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_shared_folder(spark)}/daybook-{app_id}/{label}-{uuid.uuid4().hex[:12]}"
    )


def scratch_table(
    spark: SparkSession, label: str, initial: DataFrame | None = None
) -> SnapshotTable:
    """Create a table in scratch storage for a job that has no output location."""
    return SnapshotTable(spark, scratch_folder(spark, label), initial)


def scratch_namespace(spark: SparkSession) -> str:
    """Create a catalog namespace in scratch storage so that a trial run does not redefine existing tables."""
    name = f"daybook_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, name, scratch_folder(spark, "namespace"))
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so that it is computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the copy supports column
    pruning and has size statistics, which Spark uses to decide whether to broadcast.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder, mode="errorifexists")
    _materialized.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` created within this context."""
    created_folders: list[str] = []
    token = _materialized.set(created_folders)
    try:
        yield
    finally:
        _materialized.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
