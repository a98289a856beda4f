"""Pair open and close events into sessions.

The log has no session id. A session is closed only if the same user's next event, ordered by timestamp and
then id, is a close. Anything else (another open, a null action, no event) leaves it unclosed.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import micros_between, timestamp_ntz_literal
from daybook.functions.values import is_true
from daybook.operators.ordered import OrderedRows
from daybook.sources.tables import convert_to_utc_ntz

OPEN, CLOSE = "open", "close"

USER_SORT_KEYS = ["id_user", "date_action", "id"]


def is_open(action_column: str = "action") -> Column:
    """Return whether the action opens a session. The result is never null."""
    return is_true(F.col(action_column) == OPEN)


def is_close(action_column: str = "action") -> Column:
    """Return whether the action closes a session. The result is never null."""
    return is_true(F.col(action_column) == CLOSE)


def filter_opens(events: DataFrame) -> DataFrame:
    """Return the events that open a session."""
    return events.filter(F.col("action") == OPEN)


def filter_date_range(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter events to an inclusive date range. The predicate is pushed down to the Parquet scan."""
    return convert_to_utc_ntz(events).filter(
        F.to_date("date_action").between(start_date, end_date)
    )


def order_user_events(
    events: DataFrame, candidates: DataFrame | None = None
) -> OrderedRows:
    """Order each user's events by timestamp and then id, splitting high-volume users across tasks to handle skew.

    See :meth:`OrderedRows.of` for ``candidates``, whose timestamps must be timezone-naive.
    """
    partition_key, *sort_keys = USER_SORT_KEYS
    return OrderedRows.of(
        convert_to_utc_ntz(events), [partition_key], sort_keys, candidates
    )


def pair_events(events: DataFrame) -> DataFrame:
    """Return one row per open event, with the next event's action and timestamp and a ``closed`` flag."""
    events_with_next = (
        order_user_events(events)
        .with_next(next_action="action", next_time="date_action")
        .to_frame()
    )
    return filter_opens(events_with_next).select(
        F.col("id").alias("open_id"),
        "id_user",
        F.col("date_action").alias("open_time"),
        "next_action",
        "next_time",
        is_close("next_action").alias("closed"),
    )


def impute_close_times(sessions: DataFrame, now: datetime) -> DataFrame:
    """Add ``close_time``, using ``now`` for unclosed sessions, even those that open after ``now``."""
    return sessions.withColumn(
        "close_time",
        F.when(F.col("closed"), F.col("next_time")).otherwise(
            timestamp_ntz_literal(now)
        ),
    )


def get_closed_sessions(events: DataFrame) -> DataFrame:
    """Return closed sessions with their date and duration. A user's closed sessions never overlap."""
    return (
        pair_events(events)
        .filter("closed")
        .select(
            "open_id",
            "id_user",
            "open_time",
            F.col("next_time").alias("close_time"),
            F.to_date("open_time").alias("session_date"),
            micros_between(F.col("open_time"), F.col("next_time")).alias("duration_us"),
        )
    )
