"""User dimension loads. Name is an SCD Type 1 attribute; country and city are SCD Type 2.

A load reads and rewrites only the current versions. Expired versions are appended to the history, and
both changes are committed atomically.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import SettingsError
from daybook.functions.clock import resolve_run_time, timestamp_ntz_literal
from daybook.operators import scd
from daybook.operators.joins import lookup_join
from daybook.operators.quality import require_primary_key
from daybook.operators.reduce import latest_per_key
from daybook.sources.catalog import recreate_table
from daybook.sources.scratch import materialize
from daybook.sources.stored import SnapshotTable
from daybook.sources.tables import SCHEMAS, convert_to_utc_ntz

USER_DIMENSION = scd.DimensionSpec(
    "user_sk",
    business_key=("user_bk",),
    overwritten=("name",),
    versioned=("country", "city"),
)

# Maximum number of backlog batches merged per pass. Limits the rows held at once for a single key.
BATCHES_PER_PASS = 32

# Flag column: true for pre-existing versions, null for versions inserted by the loads.
ADOPTED = "adopted"


def read_stored_versions(
    dimension: SnapshotTable, spec: scd.DimensionSpec = USER_DIMENSION
) -> DataFrame:
    """Read the dimension's versions, dropping any audit columns added by the previous job."""
    return convert_to_utc_ntz(dimension.read()).select(*spec.columns)


def validate_staging_keys(
    staging: DataFrame, spec: scd.DimensionSpec = USER_DIMENSION
) -> None:
    """Reject a batch with null or duplicate business keys, which would create duplicate versions."""
    require_primary_key(staging, spec.business_key, "the staging batch")


def get_last_batch_time(dimension: SnapshotTable) -> datetime | None:
    """Return the high-water mark of the feed batches applied to the dimension, if any."""
    iso_timestamp = dimension.progress.get("last_batch")
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def build_batch_progress(batch_time: datetime | None) -> dict:
    """Build the progress metadata published with the dimension and read by :func:`get_last_batch_time`."""
    return {"last_batch": batch_time.isoformat() if batch_time else None}


def create_tables(staging: DataFrame, namespace: str, base_path: str) -> SnapshotTable:
    """Recreate ``stg_user`` and ``dim_user`` in ``namespace`` and return the dimension.

    The dimension is seeded with one version per staged user, valid from ``scd.MIN_VALID_FROM``.
    """
    spark = staging.sparkSession
    validate_staging_keys(staging)
    initial_data = {
        "stg_user": staging,
        "dim_user": scd.new_versions(staging, USER_DIMENSION, scd.MIN_VALID_FROM),
    }
    for name, df in initial_data.items():
        table = SnapshotTable(spark, f"{base_path}/{name}")
        table.publish(df, build_batch_progress(None))
        recreate_table(spark, f"{namespace}.{name}", SCHEMAS[name], table.location)
    return SnapshotTable(spark, f"{base_path}/dim_user")


def load_batch(
    dimension: SnapshotTable,
    staging: DataFrame,
    load_time: datetime | None = None,
    spec: scd.DimensionSpec = USER_DIMENSION,
) -> DataFrame:
    """Atomically merge a staging batch at ``load_time``, which defaults to the current time."""
    validate_staging_keys(staging, spec)
    load_time = resolve_run_time(load_time)
    updated = scd.update_current(
        _read_mutable_versions(dimension, spec), staging, spec, load_time
    )
    return dimension.advance(
        updated,
        ~scd.is_current(),
        then=lambda current: scd.missing_versions(current, staging, spec, load_time),
    )


def apply_updates(
    dimension: SnapshotTable, staging: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Run the update step of :func:`load_in_steps`, leaving users who moved without a current version."""
    validate_staging_keys(staging)
    updated = scd.update_current(
        _read_mutable_versions(dimension),
        staging,
        USER_DIMENSION,
        resolve_run_time(load_time),
    )
    return dimension.advance(updated, ~scd.is_current())


def load_in_steps(
    dimension: SnapshotTable, staging: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Merge a batch in two separate commits: updates, then inserts.

    If the job fails between commits, rerun it. The retry has nothing left to update and inserts at its own
    load time, so users who moved have a gap in their history for the duration of the outage.
    """
    load_time = resolve_run_time(load_time)
    apply_updates(dimension, staging, load_time)
    merged = scd.insert_missing(
        _read_mutable_versions(dimension), staging, USER_DIMENSION, load_time
    )
    return dimension.advance(merged, ~scd.is_current())


def replay_feed(
    dimension: SnapshotTable,
    feed: DataFrame,
    quarantine: SnapshotTable,
    batches_per_pass: int = BATCHES_PER_PASS,
) -> DataFrame:
    """Apply feed batches newer than the dimension's high-water mark, oldest first.

    A batch consists of the records sharing a ``load_ts``, deduplicated to the highest ``change_id`` per key.
    Records with a null key are quarantined. The high-water mark is committed with the dimension, so a
    restart neither repeats nor skips a batch.
    """
    if batches_per_pass < 1:
        raise SettingsError(
            f"batches_per_pass must be at least 1, got {batches_per_pass}"
        )
    while True:
        last_batch_time = get_last_batch_time(dimension)
        backlog = (
            feed.filter(F.col("load_ts") > timestamp_ntz_literal(last_batch_time))
            if last_batch_time
            else feed
        )
        batch_times = [
            row.load_ts
            for row in backlog.select("load_ts")
            .distinct()
            .orderBy("load_ts")
            .take(batches_per_pass)
        ]
        if batch_times:
            records = backlog.filter(
                F.col("load_ts") <= timestamp_ntz_literal(batch_times[-1])
            )
            quarantine.include(get_keyless_records(records))
            staged = latest_per_key(
                records.dropna(subset="user_bk"), ["user_bk", "load_ts"], ["change_id"]
            )
            merged = scd.merge_batches(
                _read_mutable_versions(dimension), staged, USER_DIMENSION, "load_ts"
            )
            dimension.advance(
                merged, ~scd.is_current(), build_batch_progress(batch_times[-1])
            )
        if len(batch_times) < batches_per_pass:
            return dimension.read()


def get_keyless_records(feed: DataFrame) -> DataFrame:
    """Return the raw feed records with a null business key."""
    return feed.filter(F.isnull("user_bk"))


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return each key's latest record by effective time, with counts of distinct records and attribute variants."""
    recency = F.struct(
        F.coalesce("changed_at", "load_ts").alias("true_since"), "change_id"
    )
    variants = (
        feed.dropna(subset="user_bk")
        .distinct()
        .groupBy("user_bk", *USER_DIMENSION.attributes)
        .agg(F.max(recency).alias("recency"), F.count("*").alias("n_records"))
    )
    latest = F.max_by(
        F.struct(*USER_DIMENSION.attributes, "recency.change_id"), "recency"
    )
    return (
        variants.groupBy("user_bk")
        .agg(
            latest.alias("latest"),
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_variants"),
        )
        .select("user_bk", "latest.*", "n_records", "n_variants")
    )


def stage_feed(
    feed: DataFrame, staging: SnapshotTable, quarantine: SnapshotTable
) -> DataFrame:
    """Deduplicate the raw feed into a staging batch, validating key uniqueness before publishing it."""
    quarantine.include(get_keyless_records(feed))
    batch = materialize(get_latest_records(feed), "staging-batch")
    validate_staging_keys(batch)
    return staging.publish(batch)


def preview_changes(versions: DataFrame, staging: DataFrame) -> DataFrame:
    """Dry-run a load of ``staging`` and report each user's outcome, including changes ignored because of nulls."""
    outcome = (
        F.when(F.col("n_versions") == 0, "new")
        .when(F.col("n_current") == 0, "returning")
        .when(F.col("n_expired") > 0, "moved")
        .when(F.col("n_overwritten") > 0, "renamed")
        .when(F.col("n_unequal") > 0, "blocked_by_null")
        .otherwise("unchanged")
    )
    return scd.preview_batch(versions, staging, USER_DIMENSION).select(
        "user_bk",
        outcome.alias("outcome"),
        "n_current",
        "n_expired",
        F.col("n_overwritten").alias("n_renamed"),
        (F.col("n_expired") == F.col("n_current")).alias("inserts"),
    )


def find_unknown_users(
    events: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return activity metrics for business keys that have events but are missing from the dimension."""
    activity = events.groupBy("id_user").agg(
        F.count("*").alias("n_events"), F.min("date_action").alias("first_seen")
    )
    known_keys = versions.select("user_bk").distinct()
    unmatched_accounts = lookup_join(
        accounts.dropna(subset="user_bk"), known_keys, ["user_bk"], "left_anti"
    )
    return (
        activity.join(unmatched_accounts, "id_user")
        .groupBy("user_bk")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("n_events").alias("n_events"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def add_inferred_members(
    dimension: SnapshotTable, events: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Insert and return a placeholder version for each user found by :func:`find_unknown_users`.

    Placeholders have null attributes and span the full validity range.
    """
    null_attributes = {
        name: F.lit(None).cast("string") for name in USER_DIMENSION.attributes
    }
    unknown_users = find_unknown_users(
        events, accounts, read_stored_versions(dimension)
    ).withColumns(null_attributes)
    placeholders = materialize(
        scd.new_versions(unknown_users, USER_DIMENSION, scd.MIN_VALID_FROM),
        "placeholders",
    )
    inserts = placeholders.select(*USER_DIMENSION.columns)
    dimension.advance(
        _read_mutable_versions(dimension).unionByName(
            inserts, allowMissingColumns=True
        ),
        ~scd.is_current(),
    )
    return placeholders


def with_adopted_flag(
    versions: DataFrame, spec: scd.DimensionSpec = USER_DIMENSION
) -> DataFrame:
    """Select the dimension columns and :data:`ADOPTED`, which defaults to true if the last write was not a load."""
    return versions.select(
        *spec.columns,
        ADOPTED if ADOPTED in versions.columns else F.lit(True).alias(ADOPTED),
    )


def _read_mutable_versions(
    dimension: SnapshotTable, spec: scd.DimensionSpec = USER_DIMENSION
) -> DataFrame:
    """Read the current versions and any expired versions not yet archived by a load."""
    return with_adopted_flag(convert_to_utc_ntz(dimension.read_unsettled()), spec)
