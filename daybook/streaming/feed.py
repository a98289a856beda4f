"""Validate and route incoming session events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans.sessions.feed import validate_receipts
from daybook.sources.stored import DatePartitionedTable
from daybook.sources.tables import SCHEMAS
from daybook.streaming.runner import StreamJob
from daybook.streaming.state import append_new_rows


class FeedIngest(StreamJob):
    """Stores each receipt once, with its raw values, under ``route=accepted``, ``late`` or ``rejected``.

    A valid receipt is late if it was received more than ``grace`` after its event.
    """

    source = "session_feed"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_period: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self.grace = grace_period
        derived_schema = "event_time timestamp_ntz, broken_rules array<string>, received_date date, route string"
        schema = f"{SCHEMAS[self.source]}, {derived_schema}"
        self.receipts = DatePartitionedTable(
            spark, f"{folder}/receipts", schema, "received_date", split_by=["route"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("valid")
        event_time = F.col("event_time")
        is_late = F.col("received_at") > event_time + F.lit(self.grace)
        derived_columns = {
            "route": F.when(~is_valid, "rejected")
            .when(is_late, "late")
            .otherwise("accepted"),
            "event_time": F.when(is_valid, event_time),
            "received_date": F.to_date("received_at"),
        }
        append_new_rows(
            self.receipts,
            validate_receipts(batch_df.distinct()).withColumns(derived_columns),
            ["receipt_id"],
        )

    def result(self) -> DataFrame:
        return self.receipts.read().select(
            "receipt_id", "route", "id_user", "action", "event_time"
        )
