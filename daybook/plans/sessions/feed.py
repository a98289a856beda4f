"""Validate incoming events against the event log's constraints. Whitespace and case are not normalized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import parse_timestamp
from daybook.functions.values import any_of, is_true, true_condition_names
from daybook.operators.quality import exceeds_max_length, is_not_in
from daybook.plans.sessions.pairing import CLOSE, OPEN

MAX_ACTION_LENGTH = 10


def validate_receipts(feed: DataFrame) -> DataFrame:
    """Add the parsed ``event_time``, the failed rule names in ``broken_rules``, and a ``valid`` flag."""
    rules = {
        "user_null": F.col("id_user").isNull(),
        "time_null": F.col("date_action").isNull(),
        "time_invalid": F.col("date_action").isNotNull() & F.col("event_time").isNull(),
        "action_not_allowed": is_not_in("action", [OPEN, CLOSE]),
        "action_too_long": exceeds_max_length("action", MAX_ACTION_LENGTH),
    }
    return feed.withColumn(
        "event_time", parse_timestamp(F.col("date_action"))
    ).withColumns(
        {
            "broken_rules": true_condition_names(rules),
            "valid": ~is_true(any_of(rules.values())),
        }
    )


def get_rule_violations(feed: DataFrame) -> DataFrame:
    """Return one row per receipt and violated rule. Valid receipts are filtered out before the shuffle."""
    return (
        get_invalid_receipts(feed)
        .select("receipt_id", F.explode("broken_rules").alias("rule"))
        .distinct()
    )


def get_invalid_receipts(feed: DataFrame) -> DataFrame:
    """Return the invalid receipts with their original columns and ``broken_rules``."""
    return (
        validate_receipts(feed)
        .filter(~F.col("valid"))
        .select(*feed.columns, "broken_rules")
    )


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated valid receipts as ``(receipt_id, id_user, action, date_action)`` with parsed timestamps."""
    valid_receipts = validate_receipts(feed).filter("valid")
    return valid_receipts.select(
        "receipt_id", "id_user", "action", F.col("event_time").alias("date_action")
    ).distinct()
