"""Erase departed users from the dimension, accounts and event log, and unlink their payments."""

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import DataQualityError, SettingsError, require_settings
from daybook.functions.clock import (
    resolve_run_time,
    timestamp_ntz_literal,
    format_timestamp,
)
from daybook.functions.values import is_true
from daybook.operators.joins import lookup_join
from daybook.operators.quality import require_no_violations
from daybook.operators.scd import VALID_TO
from daybook.sources import files
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable


class UserTables(NamedTuple):
    """The stored tables that reference users, in erasure order.

    Accounts identify which payments and events to erase, so they come after both and stay available on restart.
    """

    payments: SnapshotTable
    users_sessions: SnapshotTable
    user_accounts: SnapshotTable
    dim_user: SnapshotTable


def find_departed_users(tables: UserTables, cutoff: datetime) -> DataFrame:
    """Return the business keys whose versions all expired before ``cutoff``, with their record counts per table."""
    payments, events, accounts, versions = (table.read() for table in tables)
    histories = versions.dropna(subset="user_bk").groupBy("user_bk")
    histories = histories.agg(
        F.every(is_true(F.col(VALID_TO) < timestamp_ntz_literal(cutoff))).alias(
            "departed"
        ),
        format_timestamp(F.max(VALID_TO)).alias("departed_at"),
        F.count("*").alias("n_versions"),
    )
    departed_keys = materialize(
        histories.filter("departed").drop("departed"), "departed-keys"
    )
    event_counts = events.groupBy("id_user").agg(F.count("*").alias("n_events"))
    payment_counts = payments.groupBy("id_user").agg(
        F.count_distinct("payment_id").alias("n_payments")
    )
    record_counts = (
        lookup_join(accounts, departed_keys, ["user_bk"], "left_semi")
        .join(event_counts, "id_user", "left")
        .join(payment_counts, "id_user", "left")
        .groupBy("user_bk")
        .agg(
            F.count("*").alias("n_accounts"),
            *(F.sum(name).alias(name) for name in ("n_events", "n_payments")),
        )
    )
    return departed_keys.join(record_counts, "user_bk", "left").fillna(0)


def erase_departed_users(
    tables: UserTables, cutoff: datetime, audit_table: SnapshotTable
) -> DataFrame:
    """Erase the users found by :func:`find_departed_users` from ``tables`` and return them.

    The users are first saved to ``audit_table``, which is specific to this erasure. Rerunning with the same
    audit table resumes the job and returns the same counts. Each table is validated before it is published.

    No files are deleted. If earlier snapshots of the tables still exist, the job raises an error listing
    them. Rerun it after the retention job has removed them to confirm the erasure.
    """
    require_settings(cutoff=cutoff)
    cutoff = resolve_run_time(cutoff)
    if not audit_table.version:
        old_snapshots = [
            f"{table.root}/{name}" for table in tables for name in table.write_names()
        ]
        metadata = {
            "cutoff": cutoff.isoformat(),
            "erasure": uuid.uuid4().hex,
            "earlier_states": old_snapshots,
        }
        audit_table.publish(find_departed_users(tables, cutoff), metadata)
    if audit_table.progress["cutoff"] != cutoff.isoformat():
        raise SettingsError(
            f"{audit_table.root} records the erasure up to {audit_table.progress['cutoff']}"
        )

    departed = audit_table.read()
    completion_marker = {"erasure": audit_table.progress["erasure"]}
    if departed.isEmpty() and all(table.version for table in tables):
        return departed
    user_ids = lookup_join(
        tables.user_accounts.read(), departed, ["user_bk"], "left_semi"
    ).select("id_user")
    user_ids = materialize(user_ids, "departed-users")
    business_keys = departed.select("user_bk")
    delete_counts = departed.agg(
        *map(F.sum, ["n_events", "n_accounts", "n_versions"])
    ).first()
    for table, keys_df, expected_deletes in zip(
        tables, [user_ids, user_ids, business_keys, business_keys], [0, *delete_counts]
    ):
        if not completion_marker.items() <= table.progress.items():
            _erase_from_table(
                table,
                keys_df,
                expected_deletes or 0,
                completion_marker,
                unlink=table is tables.payments,
            )

    if old_snapshots := [
        folder
        for folder in audit_table.progress["earlier_states"]
        if files.exists(audit_table.spark, folder)
    ]:
        raise DataQualityError(
            f"the tables are erased, but these earlier states must still be removed: {old_snapshots}"
        )
    return departed


def _erase_from_table(
    table: SnapshotTable,
    keys_df: DataFrame,
    expected_deletes: int,
    progress: dict,
    unlink: bool,
) -> None:
    """Delete rows matching the single key column of ``keys_df`` or, with ``unlink``, set that column to null."""
    before_df, (key,) = table.read(), keys_df.columns

    def verify(after_df: DataFrame) -> None:
        require_no_violations(
            lookup_join(after_df.select(key), keys_df, [key], "left_semi"),
            f"{table.root} would keep erased users",
        )
        if (actual_deletes := before_df.count() - after_df.count()) != expected_deletes:
            raise DataQualityError(
                f"{table.root} would lose {actual_deletes} rows instead of {expected_deletes}"
            )

    if unlink:
        flagged_df = lookup_join(
            before_df, keys_df.withColumn("_erased", F.lit(True)), [key]
        )
        remaining_df = flagged_df.withColumn(
            key, F.when(F.isnull("_erased"), F.col(key))
        ).drop("_erased")
    else:
        remaining_df = lookup_join(before_df, keys_df, [key], "left_anti")
    table.publish(remaining_df, progress, verify=verify)
