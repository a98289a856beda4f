"""Event log maintenance: loading, deduplication, auditing and time-shifting for test runs."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_ntz_literal
from daybook.operators.ordered import OrderedRows
from daybook.plans.sessions import feed as feed_checks
from daybook.plans.sessions.pairing import order_user_events, is_close, is_open
from daybook.sources import files
from daybook.sources.catalog import recreate_table
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import SCHEMAS

LOG_COLUMNS = ["id", "id_user", "action", "date_action"]

# Loaded rows keep their receipt_id, so a retry can skip rows that an interrupted run already appended.
LOG_TABLE_SCHEMA = f"{SCHEMAS['users_sessions']}, receipt_id bigint"


def define_log_table(table: str, folder: str, history: DataFrame) -> None:
    """Register ``table`` in the catalog over ``folder``, seeding it with ``history`` if no data exists yet."""
    spark = history.sparkSession
    location = f"{folder}/events"
    if not files.exists(spark, location):
        staging_path = f"{folder}/draft-{uuid.uuid4().hex[:12]}"
        history.select(*LOG_COLUMNS).write.parquet(staging_path)
        files.move(spark, staging_path, location)
    recreate_table(spark, table, LOG_TABLE_SCHEMA, location)


def load_feed(
    feed: DataFrame, table: str, folder: str, history: DataFrame
) -> DataFrame:
    """Append valid receipts that are not yet loaded, quarantine invalid ones, and return the log.

    New events get consecutive ids in receipt order, starting after the table's maximum id.
    """
    spark = feed.sparkSession
    define_log_table(table, folder, history)
    SnapshotTable(spark, f"{folder}/quarantine").include(
        feed_checks.get_invalid_receipts(feed)
    )

    log = spark.table(table)
    max_id = log.agg(F.max("id")).first()[0] or 0
    # This lower bound lets Parquet min/max statistics skip files containing only earlier receipts.
    min_receipt_id = feed.agg(F.min("receipt_id")).first()[0]
    loaded_ids = log.filter(F.col("receipt_id") >= F.lit(min_receipt_id)).select(
        "receipt_id"
    )
    new_events = materialize(
        feed_checks.get_valid_events(feed).join(loaded_ids, "receipt_id", "left_anti"),
        "new-events",
    )

    numbered_events = (
        OrderedRows.of(new_events, [], ["receipt_id"]).with_row_number("id").to_frame()
    )
    numbered_events.withColumn("id", F.col("id") + max_id).select(
        *log.columns
    ).write.insertInto(table)
    return spark.table(table).select(*LOG_COLUMNS)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the smallest id and recording the occurrence count in ``copies``."""
    return (
        events.groupBy("id_user", "action", "date_action")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select(*LOG_COLUMNS, "copies")
    )


def shift_event_times(
    events: DataFrame, now: datetime, margin: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Shift all event timestamps by the same offset so that the latest is ``margin`` before ``now``."""
    offset = events.agg(
        timestamp_ntz_literal(now - margin) - F.max("date_action")
    ).scalar()
    shifted_events = events.withColumn("date_action", F.col("date_action") + offset)
    return shifted_events.withColumn("event_date", F.to_date("date_action"))


def audit_event_sequences(events: DataFrame) -> DataFrame:
    """Count each user's open events by outcome, unmatched close events and late-arriving rows."""
    has_next = F.col("next_id").isNotNull()
    next_is_open = is_open("next_action")
    next_is_close = is_close("next_action")
    closed_count = F.count_if(is_open() & next_is_close)
    outcome_counts = (
        order_user_events(events)
        .with_next(next_id="id", next_action="action")
        .to_frame()
        .groupBy("id_user")
        .agg(
            F.count("*").alias("n_events"),
            closed_count.alias("closed"),
            F.count_if(is_open() & next_is_open).alias("reopened"),
            F.count_if(is_open() & has_next & ~next_is_open & ~next_is_close).alias(
                "interrupted"
            ),
            F.count_if(is_open() & ~has_next).alias("still_open"),
            (F.count_if(is_close()) - closed_count).alias("stray_closes"),
        )
    )
    late_counts = (
        OrderedRows.of(events, ["id_user"], ["id"])
        .with_max_before("latest_so_far", F.col("date_action"))
        .to_frame()
        .groupBy("id_user")
        .agg(
            F.count_if(F.col("date_action") < F.col("latest_so_far")).alias("late_rows")
        )
    )
    return outcome_counts.join(late_counts, "id_user")
