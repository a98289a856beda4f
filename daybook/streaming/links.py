"""Stores each event in a stream with a link to the same user's next event.

Links are partitioned by the date of that *next* event, or ``date.max`` if there is none yet. A new event can
only invalidate links of the same user that end at or after it. A batch therefore reads only the partitions from
its earliest date onward, relinks only the affected events, regardless of their age, and writes only the changes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.values import is_true
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import is_boundary_candidate
from daybook.plans.sessions.log import LOG_COLUMNS
from daybook.plans.sessions.pairing import (
    USER_SORT_KEYS,
    order_user_events,
    is_close,
    is_open,
)
from daybook.sources.change_log import ChangeLog, difference
from daybook.sources.scratch import materialize
from daybook.sources.tables import SCHEMAS

_SCHEMA = f"{SCHEMAS['users_sessions']}, next_id bigint, next_time timestamp_ntz, next_date date, is_session boolean"


def open_link_log(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the link change log in ``folder``. Open-to-close links are stored in separate partitions."""
    return ChangeLog(spark, folder, _SCHEMA, "next_date", split_by=["is_session"])


def compute_link_changes(links: ChangeLog, events: DataFrame) -> DataFrame | None:
    """Return the signed changes that new ``events`` make to ``links``, or None if there are no events.

    The events are scanned twice: once to find the affected links and once to build the new ones.
    """
    # Boundary candidates keep their id and so get their own row, which avoids another scan to find the boundaries.
    boundary_id = F.when(
        is_boundary_candidate(links.table.spark, USER_SORT_KEYS), F.col("id")
    ).alias("id")
    batch_summary = materialize(
        events.groupBy("id_user", boundary_id).agg(
            F.min("date_action").alias("date_action")
        ),
        "arrivals",
    )
    min_date = batch_summary.agg(F.to_date(F.min("date_action"))).first()[0]
    if min_date is None:
        return None
    user_min_times = batch_summary.groupBy("id_user").agg(
        F.min("date_action").alias("since")
    )

    def filter_affected_links(stored_links: DataFrame) -> DataFrame:
        return lookup_join(
            stored_links,
            user_min_times,
            ["id_user"],
            "left_semi",
            also=~is_true(F.col("next_time") < F.col("since")),
        )

    dates = [day for day in links.table.dates if day >= min_date]
    old_links = links.read(dates, filter_affected_links)
    if dates:
        old_links = materialize(old_links, "breakable-links")
    affected_events = old_links.select(*LOG_COLUMNS).unionByName(
        events.select(*LOG_COLUMNS)
    )
    boundary_candidates = old_links.select(*USER_SORT_KEYS).unionByName(
        batch_summary.filter(F.isnotnull("id"))
    )
    new_links = order_user_events(affected_events, boundary_candidates).with_next(
        next_id="id", after="action", next_time="date_action"
    )
    new_links = new_links.with_columns(
        next_date=F.coalesce(F.to_date("next_time"), F.lit(date.max)),
        is_session=is_open() & is_close("after"),
    )
    return difference(old_links, new_links.to_frame())
