"""Runs streaming jobs over Parquet files as they arrive in an input directory."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.errors import SettingsError, require_settings
from daybook.sources import files
from daybook.sources.scratch import discarding_intermediates, scratch_folder
from daybook.sources.tables import SCHEMAS


class StreamJob(ABC):
    """Base class for streaming jobs that store their output, state and checkpoint under ``folder``."""

    # Name of the source table, which determines the stream's schema.
    source: str

    # Whether files that arrive together must be processed in the same micro-batch.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        require_settings(folder=folder)
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""


def start(
    job: StreamJob,
    input_dir: str,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start ``job`` on the unprocessed files under ``input_dir``, with at most ``max_files`` per micro-batch.

    With a ``trigger_interval`` such as "5 minutes" the query keeps polling; otherwise it stops once caught up.
    """
    if max_files and job.needs_whole_deliveries:
        raise SettingsError(
            f"{type(job).__name__} takes deliveries whole, so max_files cannot be set"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(job.spark):
            job.apply(batch, batch_id)

    reader = job.spark.readStream.schema(SCHEMAS[job.source]).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        reader.parquet(input_dir)
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{job.folder}/checkpoint").start()


def process_available(
    job: StreamJob, input_dir: str, max_files: int | None = None
) -> None:
    """Process all pending files in ``input_dir``, blocking until the query finishes."""
    start(job, input_dir, max_files=max_files).awaitTermination()


def replay_table(
    job: StreamJob, df: DataFrame, arrival_order: Column, n_batches: int = 3
) -> DataFrame:
    """Replay a table through ``job`` in order of the numeric column ``arrival_order`` and return the result.

    The range of ``arrival_order`` is split into equal-width buckets, one per batch. The stream stops after
    each batch and resumes from its checkpoint for the next.
    """
    spark = job.spark
    folder = scratch_folder(job.spark, "replay")
    min_arrival, max_arrival = df.agg(
        F.min(arrival_order), F.max(arrival_order)
    ).first()
    # Clamp to the last bucket: the maximum falls outside the buckets, as do all values if they are equal.
    bucket = F.least(
        F.width_bucket(
            arrival_order, F.lit(min_arrival), F.lit(max_arrival), n_batches
        ),
        F.lit(n_batches),
    )
    df.withColumn("delivery", bucket).write.parquet(
        f"{folder}/waiting", partitionBy="delivery"
    )
    for number in range(1, n_batches + 1):
        staging_path = f"{folder}/waiting/delivery={number}"
        if files.exists(spark, staging_path):
            files.move(spark, staging_path, f"{folder}/inbox/delivery-{number}")
            process_available(job, f"{folder}/inbox")
    return job.result()
