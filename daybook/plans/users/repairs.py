"""Jobs that rewrite the user dimension's history. Each publishes its result atomically."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import resolve_run_time, timestamp_ntz_literal
from daybook.functions.values import is_true
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import OrderedRows
from daybook.operators.reduce import latest_per_key
from daybook.operators.scd import MAX_VALID_TO, VALID_FROM, VALID_TO, is_current
from daybook.plans.users.history import (
    VERSION_BOUNDARY_OFFSET,
    has_key_and_start,
    order_user_versions,
    is_valid_version,
)
from daybook.plans.users.loads import (
    USER_DIMENSION,
    build_batch_progress,
    validate_staging_keys,
    get_last_batch_time,
    read_stored_versions,
)
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable


def overwrite_user_names(dimension: SnapshotTable, staging: DataFrame) -> DataFrame:
    """Apply each staged name to all versions of that user, flagging changed rows as ``renamed``."""
    validate_staging_keys(staging)
    staged_names = staging.select(
        "user_bk", F.col("name").alias("staged_name")
    ).dropna()
    new_name = F.coalesce("staged_name", "name")
    updates = {"name": new_name, "renamed": ~new_name.eqNullSafe(F.col("name"))}
    updated = lookup_join(
        read_stored_versions(dimension), staged_names, ["user_bk"]
    ).withColumns(updates)
    return dimension.publish(updated.drop("staged_name"))


def roll_back(dimension: SnapshotTable, restore_time: datetime) -> DataFrame:
    """Roll back the dimension to ``restore_time``, flagging versions that become current again as ``reopened``.

    Overwritten names cannot be restored. The high-water mark is capped at ``restore_time`` so that later
    feed batches can be replayed.
    """
    restore_ts = timestamp_ntz_literal(restore_time)
    should_reopen = is_true(F.col(VALID_TO) > restore_ts) & ~is_current()
    updates = {
        VALID_TO: F.when(should_reopen, timestamp_ntz_literal(MAX_VALID_TO)).otherwise(
            F.col(VALID_TO)
        ),
        "reopened": should_reopen,
    }
    restored = (
        read_stored_versions(dimension)
        .filter(~is_true(F.col(VALID_FROM) > restore_ts))
        .withColumns(updates)
    )
    last_batch_time = get_last_batch_time(dimension)
    return dimension.publish(
        restored,
        build_batch_progress(
            last_batch_time and min(last_batch_time, resolve_run_time(restore_time))
        ),
    )


def repair_timeline(dimension: SnapshotTable, quarantine: SnapshotTable) -> DataFrame:
    """Remove gaps and overlaps between each user's versions, flagging changed rows as ``repaired``.

    Start times are authoritative and end times are adjusted to match. Rows with a null key or start time,
    and rows superseded by another with the same start time, are quarantined.
    """
    versions = read_stored_versions(dimension)
    start = F.col(VALID_FROM)
    end = F.col(VALID_TO)
    next_start = F.col("next_start")
    timeline = (
        order_user_versions(versions.filter(has_key_and_start()))
        .with_next(next_start=VALID_FROM)
        .to_frame()
    )
    timeline = materialize(timeline, "version-sequence")
    is_superseded = next_start.eqNullSafe(start)

    duplicates = timeline.filter(is_superseded).select(
        *USER_DIMENSION.columns, F.lit("same_start").alias("reason")
    )
    quarantine.include(_get_invalid_history_rows(versions).unionByName(duplicates))

    new_end = F.coalesce(
        next_start, F.when(end > start, end), timestamp_ntz_literal(MAX_VALID_TO)
    )
    repaired = timeline.filter(~is_superseded).withColumns(
        {VALID_TO: new_end, "repaired": ~new_end.eqNullSafe(end)}
    )
    return dimension.publish(repaired.drop("next_start"))


def compact_history(dimension: SnapshotTable, key_map: SnapshotTable) -> DataFrame:
    """Merge adjacent versions with the same country and city, recording the count in ``n_merged``.

    A ``(dropped_sk, kept_sk)`` row is added to ``key_map`` for each dropped surrogate key so that facts can
    be rekeyed to the merged version. The map is published first, so a key is never dropped without a mapping.
    """
    versions = read_stored_versions(dimension)
    location = F.struct(*USER_DIMENSION.versioned)
    start = F.col(VALID_FROM)
    previous_end = F.col("previous_end")
    sort_key = F.struct(VALID_FROM, "user_sk")
    extends_previous = is_true(
        (location == F.col("previous_place"))
        & start.between(previous_end, previous_end + F.lit(VERSION_BOUNDARY_OFFSET))
    )
    merge_groups = (
        order_user_versions(versions.filter(is_valid_version()))
        .with_previous(previous_place=location, previous_end=VALID_TO)
        .with_columns(own_head=F.when(~extends_previous, sort_key))
        .with_max_before("earlier_head", F.col("own_head"))
        .to_frame()
        .select(
            *USER_DIMENSION.columns,
            F.coalesce("own_head", "earlier_head")["user_sk"].alias("kept_sk")
        )
    )
    merge_groups = materialize(merge_groups, "version-chains")
    dropped_versions = merge_groups.filter(F.col("user_sk") != F.col("kept_sk"))
    _extend_key_map(
        key_map,
        dropped_versions.select(F.col("user_sk").alias("dropped_sk"), "kept_sk"),
    )

    merged = merge_groups.groupBy(
        F.col("kept_sk").alias("user_sk"), "user_bk", *USER_DIMENSION.versioned
    ).agg(
        F.max_by("name", VALID_FROM).alias("name"),
        F.min(VALID_FROM).alias(VALID_FROM),
        F.max(VALID_TO).alias(VALID_TO),
        F.count("*").alias("n_merged"),
    )
    invalid_versions = versions.filter(~is_valid_version()).withColumn(
        "n_merged", F.lit(1)
    )
    return dimension.publish(invalid_versions.unionByName(merged))


def rebuild_history(
    dimension: SnapshotTable, feed: DataFrame, quarantine: SnapshotTable
) -> DataFrame:
    """Rebuild history by merging feed records with stored versions in effective-time order.

    Stored end times are ignored and comparisons are null-safe. A version that starts at a stored row keeps
    that row's surrogate key; one that starts at a feed record gets a new key.
    """
    feed_records = feed.withColumn(VALID_FROM, F.coalesce("changed_at", "load_ts"))
    change_records = (
        read_stored_versions(dimension)
        .unionByName(feed_records, allowMissingColumns=True)
        .select(
            "user_bk", VALID_FROM, "change_id", "user_sk", *USER_DIMENSION.attributes
        )
    )
    quarantine.include(_get_invalid_history_rows(change_records))
    deduplicated = latest_per_key(
        change_records.filter(has_key_and_start()),
        ["user_bk", VALID_FROM],
        ["change_id", "user_sk"],
    )

    location = F.struct(*USER_DIMENSION.versioned)
    ends_version = ~location.eqNullSafe(F.col("next_place"))
    versions = (
        OrderedRows.of(
            materialize(deduplicated, "history-points"), ["user_bk"], [VALID_FROM]
        )
        .with_next(next_place=location, next_start=VALID_FROM)
        .with_columns(
            end=F.when(
                ends_version,
                F.coalesce("next_start", timestamp_ntz_literal(MAX_VALID_TO)),
            )
        )
        .with_max_before("previous_end", F.col("end"))
        .to_frame()
        .groupBy("user_bk", "previous_end", *USER_DIMENSION.versioned)
        .agg(
            F.min_by("user_sk", VALID_FROM).alias("user_sk"),
            F.max_by("name", VALID_FROM).alias("name"),
            F.min(VALID_FROM).alias(VALID_FROM),
            F.max("end").alias(VALID_TO),
        )
    )
    return dimension.publish(
        versions.withColumn("user_sk", F.coalesce("user_sk", F.uuid())).select(
            *USER_DIMENSION.columns
        )
    )


def _get_invalid_history_rows(df: DataFrame) -> DataFrame:
    reason = F.when(F.isnull("user_bk"), "null_key").otherwise("null_start")
    return df.filter(~has_key_and_start()).withColumn("reason", reason)


def _extend_key_map(key_map: SnapshotTable, mappings: DataFrame) -> None:
    """Upsert ``mappings`` into the key map, remapping existing entries whose target key is now dropped."""
    if key_map.version:
        redirects = mappings.select(
            F.col("dropped_sk").alias("kept_sk"), F.col("kept_sk").alias("onward_sk")
        )
        existing_mappings = lookup_join(
            key_map.read().join(mappings, "dropped_sk", "left_anti"),
            redirects,
            ["kept_sk"],
        )
        mappings = mappings.union(
            existing_mappings.select("dropped_sk", F.coalesce("onward_sk", "kept_sk"))
        )
    key_map.publish(mappings)
