"""Incremental revenue aggregation over a stream of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.clock import is_in_dates
from daybook.functions.values import coalesce_unknown
from daybook.plans.payments.conversion import revenue_totals, to_usd
from daybook.sources.rate_lake import RateLake
from daybook.sources.stored import DatePartitionedTable, SnapshotTable
from daybook.sources.tables import create_empty_df
from daybook.streaming.runner import StreamJob
from daybook.streaming.state import append_new_rows, restate


class DailyRevenue(StreamJob):
    """Records each payment once, in USD at the rates in ``lake``, and maintains totals per day and currency.

    A :class:`RateLake` is re-read for each batch to pick up newly loaded days.
    """

    source = "payments"

    def __init__(
        self, spark: SparkSession, folder: str, lake: DataFrame | RateLake
    ) -> None:
        super().__init__(spark, folder)
        self.lake = lake
        booked_schema = (
            "payment_id bigint, paid_date date, currency_code string, usd_amount double"
        )
        totals_schema = "paid_date date, currency_code string, n_payments bigint, n_unconverted bigint, usd_revenue double"
        self.booked = DatePartitionedTable(
            spark, f"{folder}/booked", booked_schema, "paid_date"
        )
        self.totals = SnapshotTable(
            spark, f"{folder}/totals", create_empty_df(spark, totals_schema)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rates = self.lake.read() if isinstance(self.lake, RateLake) else self.lake
        converted = to_usd(batch, rates).withColumn("paid_date", F.to_date("paid_at"))
        dates = append_new_rows(self.booked, converted, ["payment_id"])
        by_day = self.booked.read(dates).groupBy(
            "paid_date", coalesce_unknown("currency_code").alias("currency_code")
        )
        restate(
            self.totals,
            is_in_dates(F.col("paid_date"), dates),
            by_day.agg(*revenue_totals()),
        )

    def result(self) -> DataFrame:
        return self.totals.read()
