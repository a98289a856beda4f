"""Entry points for running user dimension jobs and reports against a data directory.

Jobs start from ``dim_user`` and publish to scratch storage, so the source directory is never modified.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.scd import VALID_FROM, VALID_TO
from daybook.plans.defaults import LAST_DAY, LOAD_TIME, SCHEDULE_START
from daybook.plans.users import facts, history, identity, loads, repairs
from daybook.plans.users.history import format_load_result, format_validity_bounds
from daybook.sources.scratch import scratch_folder, scratch_namespace, scratch_table
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import read_table, read_tables

PAST_TIME = datetime(2025, 10, 1)
RESTORE_TIME = datetime(2025, 10, 15)
OUTAGE = timedelta(hours=6)


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_user")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_user")


def _create_scratch_dimension(spark: SparkSession, data_dir: str) -> SnapshotTable:
    return scratch_table(spark, "dim_user", _read_versions(spark, data_dir))


def user_dimension_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a dimension table with an initial version for each staged user."""
    namespace = scratch_namespace(spark)
    loads.create_tables(
        _staging(spark, data_dir), namespace, scratch_folder(spark, "users")
    )
    return format_validity_bounds(spark.table(f"{namespace}.dim_user"))


def user_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging batch and return the updated dimension."""
    result = loads.load_batch(
        _create_scratch_dimension(spark, data_dir), _staging(spark, data_dir), LOAD_TIME
    )
    return format_load_result(result)


def user_dimension_load_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging batch with null-safe change detection and return the updated dimension."""
    spec = replace(loads.USER_DIMENSION, null_safe=True)
    result = loads.load_batch(
        _create_scratch_dimension(spark, data_dir),
        _staging(spark, data_dir),
        LOAD_TIME,
        spec,
    )
    return format_load_result(result)


def user_dimension_load_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after a two-step load is interrupted between steps and retried six hours later."""
    partially_loaded = _create_scratch_dimension(spark, data_dir)
    loads.apply_updates(partially_loaded, _staging(spark, data_dir), LOAD_TIME)
    result = loads.load_in_steps(
        SnapshotTable(spark, partially_loaded.root),
        _staging(spark, data_dir),
        LOAD_TIME + OUTAGE,
    )
    return format_load_result(result)


def user_dimension_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full backlog of nightly batches and return the updated dimension."""
    feed = read_table(spark, data_dir, "user_feed")
    result = loads.replay_feed(
        _create_scratch_dimension(spark, data_dir),
        feed,
        scratch_table(spark, "keyless-records"),
    )
    return format_load_result(result)


def user_dimension_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return placeholder versions for active users missing from the dimension."""
    events, accounts = read_tables(spark, data_dir, "users_sessions", "user_accounts")
    placeholders = format_validity_bounds(
        loads.add_inferred_members(
            _create_scratch_dimension(spark, data_dir), events, accounts
        )
    )
    return placeholders.select(
        "user_bk",
        "user_sk",
        VALID_FROM,
        VALID_TO,
        "n_accounts",
        "n_events",
        "first_seen",
    )


def staging_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw user feed and publish it as a staging batch."""
    feed = read_table(spark, data_dir, "user_feed")
    return loads.stage_feed(
        feed, scratch_table(spark, "stg_user"), scratch_table(spark, "keyless-records")
    )


def user_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the load outcome for each user in the staging batch."""
    return loads.preview_changes(
        _read_versions(spark, data_dir), _staging(spark, data_dir)
    )


def user_dimension_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension with each staged name applied to all versions of that user."""
    return format_validity_bounds(
        repairs.overwrite_user_names(
            _create_scratch_dimension(spark, data_dir), _staging(spark, data_dir)
        )
    )


def user_dimension_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension rolled back to :data:`RESTORE_TIME`."""
    return format_validity_bounds(
        repairs.roll_back(_create_scratch_dimension(spark, data_dir), RESTORE_TIME)
    )


def user_dimension_repair_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after repairing gaps, overlaps and duplicate current versions."""
    quarantine = scratch_table(spark, "unplaceable-versions")
    return format_validity_bounds(
        repairs.repair_timeline(_create_scratch_dimension(spark, data_dir), quarantine)
    )


def user_dimension_compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after merging adjacent versions with the same location."""
    return format_validity_bounds(
        repairs.compact_history(
            _create_scratch_dimension(spark, data_dir), scratch_table(spark, "key-map")
        )
    )


def user_dimension_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild user history using the effective time of each change in the feed."""
    feed = read_table(spark, data_dir, "user_feed")
    quarantine = scratch_table(spark, "unplaceable-points")
    return format_validity_bounds(
        repairs.rebuild_history(
            _create_scratch_dimension(spark, data_dir), feed, quarantine
        )
    ).drop("user_sk")


def user_dimension_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attributes as of :data:`PAST_TIME` alongside their current location."""
    return history.compare_as_of_with_current(
        _read_versions(spark, data_dir), PAST_TIME
    )


def user_dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute change with its old and new values."""
    return history.build_change_log(_read_versions(spark, data_dir))


def user_dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dimension version and integrity violation."""
    return history.find_integrity_violations(_read_versions(spark, data_dir))


def country_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly migration flows between countries."""
    return history.compute_migration_flows(_read_versions(spark, data_dir))


def daily_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per country for each day from ``SCHEDULE_START`` to ``LAST_DAY``."""
    return history.count_users_by_country(
        _read_versions(spark, data_dir), SCHEDULE_START, LAST_DAY
    )


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster business keys that likely belong to the same person."""
    return identity.cluster_identities(_read_versions(spark, data_dir))


def session_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the session facts, each referencing its user dimension version."""
    inputs = read_tables(spark, data_dir, "users_sessions", "user_accounts", "dim_user")
    return facts.load_session_facts(*inputs, scratch_folder(spark, "session-facts"))


def session_fact_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session facts after dimension compaction, flagging remapped rows as ``rekeyed``."""
    facts_path = scratch_folder(spark, "session-facts")
    key_map = scratch_table(spark, "key-map")
    facts.load_session_facts(
        *read_tables(spark, data_dir, "users_sessions", "user_accounts", "dim_user"),
        facts_path,
    )
    repairs.compact_history(_create_scratch_dimension(spark, data_dir), key_map)
    rekeyed_ids = facts.rekey_session_facts(facts_path, key_map.read()).withColumn(
        "rekeyed", F.lit(True)
    )
    return (
        facts.read_session_facts(spark, facts_path)
        .join(rekeyed_ids, "open_id", "left")
        .fillna(False, "rekeyed")
    )


def session_hours_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session hours per city, per country and overall."""
    return facts.aggregate_hours_by_location(
        *read_tables(spark, data_dir, "users_sessions", "user_accounts", "dim_user")
    )
