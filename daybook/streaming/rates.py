"""Streaming ingestion of exchange rate API responses into the rate lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join
from daybook.plans.rates import answers
from daybook.plans.rates.answers import (
    RECENCY_ORDER,
    select_best_responses,
    is_valid_response,
    to_rate_rows,
)
from daybook.sources.rate_lake import REQUEST_KEYS, RateLake
from daybook.sources.scratch import materialize
from daybook.sources.stored import DatePartitionedTable, collect_distinct_dates
from daybook.sources.tables import SCHEMAS
from daybook.streaming.runner import StreamJob
from daybook.streaming.state import is_batch_committed


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("logical_date", "month"))


class LakeLoad(StreamJob):
    """Overwrites each base currency and date with any newer valid response, and quarantines invalid responses.

    ``origins`` tracks the source response for each stored day. It is updated only after the lake, so
    retrying an interrupted batch rewrites the same days.
    """

    source = "rate_responses"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lake = RateLake(spark, f"{folder}/rates")
        origins_schema = "base_currency string, logical_date date, fetched_at timestamp_ntz, response_id bigint, month date"
        quarantine_schema = f"{SCHEMAS[self.source]}, reason string, month date"
        self.origins = DatePartitionedTable(
            spark, f"{folder}/origins", origins_schema, "month"
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{folder}/quarantine", quarantine_schema, "month"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        decoded = answers.reject_invalid_partition_values(answers.decode(batch))
        decoded = materialize(
            answers.keep_quarantine_bodies(decoded), "decoded-responses"
        )
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(
                _with_month(decoded.filter(~is_valid_response())),
                {"batch_id": batch_id},
            )

        months = collect_distinct_dates(_with_month(decoded), "month")
        origins = self.origins.read(months).select(
            *REQUEST_KEYS, F.struct(*RECENCY_ORDER).alias("origin")
        )
        is_stale = F.struct(*RECENCY_ORDER) <= F.col("origin")
        updates = lookup_join(
            select_best_responses(decoded.filter(is_valid_response())),
            origins,
            REQUEST_KEYS,
            "left_anti",
            also=is_stale,
        )
        updates = materialize(_with_month(updates), "newer-answers")
        self.lake.replace_days(to_rate_rows(updates))
        self.origins.upsert(
            updates.select(*REQUEST_KEYS, *RECENCY_ORDER, "month"),
            [*REQUEST_KEYS, "month"],
        )

    def result(self) -> DataFrame:
        return self.lake.scan()
