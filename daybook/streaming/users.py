"""Loads the user dimension from a stream of feed batches."""

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.users.loads import replay_feed, with_adopted_flag
from daybook.sources.stored import SnapshotTable
from daybook.streaming.runner import StreamJob


class DimensionLoad(StreamJob):
    """Merges feed batches, which must arrive complete and in order, into a table seeded with ``initial_dimension``.

    The dimension tracks its last applied batch, so redelivered batches are skipped.
    """

    source = "user_feed"
    needs_whole_deliveries = True

    def __init__(
        self, spark: SparkSession, folder: str, initial_dimension: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.dimension = SnapshotTable(spark, f"{folder}/dim_user", initial_dimension)
        self.quarantine = SnapshotTable(spark, f"{folder}/quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        replay_feed(self.dimension, batch, self.quarantine)

    def result(self) -> DataFrame:
        return with_adopted_flag(self.dimension.read())
