"""Slowly changing dimensions: Type 1 overwrites and Type 2 history.

A dimension has one row per version, valid from ``_valid_from`` (inclusive) to ``_valid_to`` (exclusive).
These functions compute its next state; the caller is responsible for writing it. Historical versions are never
shuffled, and a key may have any number of current versions. Extra columns are passed through, and are null
on new versions.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.clock import timestamp_ntz_literal
from daybook.functions.values import all_of, any_of, is_true
from daybook.operators.joins import lookup_join

VALID_FROM, VALID_TO = "_valid_from", "_valid_to"

# Sentinels for the start of a version that has always been valid and the end of one that is still current.
MIN_VALID_FROM = datetime(1000, 1, 1)
MAX_VALID_TO = datetime(9999, 12, 31, 23, 59, 59)


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles and change detection rules for a dimension.

    By default comparisons follow SQL: a null is neither equal nor unequal to any value, so a
    change to or from null is not detected. With ``null_safe``, null compares like any other value.
    """

    surrogate_key: str
    business_key: tuple[str, ...]
    overwritten: tuple[str, ...]
    versioned: tuple[str, ...]
    null_safe: bool = False

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that a staging batch provides in addition to the business key."""
        return self.overwritten + self.versioned

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of the dimension, in schema order."""
        return (
            self.surrogate_key,
            *self.business_key,
            *self.attributes,
            VALID_FROM,
            VALID_TO,
        )

    def needs_new_version(self, old: Column, new: Column) -> Column:
        """Return whether any Type 2 attribute differs between two structs; false if ``new`` is null."""
        return is_true(
            new.isNotNull()
            & any_of(~self._same(old, new, name) for name in self.versioned)
        )

    def needs_overwrite(self, old: Column, new: Column) -> Column:
        """Return whether a Type 1 attribute differs while all Type 2 attributes are equal."""
        type2_unchanged = all_of(self._same(old, new, name) for name in self.versioned)
        return is_true(
            new.isNotNull()
            & type2_unchanged
            & any_of(~self._same(old, new, name) for name in self.overwritten)
        )

    def _same(self, old: Column, new: Column, name: str) -> Column:
        return (
            old[name].eqNullSafe(new[name])
            if self.null_safe
            else old[name] == new[name]
        )


def is_current() -> Column:
    """Return whether a version is current; false if ``_valid_to`` is null."""
    return F.col(VALID_TO).eqNullSafe(timestamp_ntz_literal(MAX_VALID_TO))


def new_versions(
    staging: DataFrame, spec: DimensionSpec, valid_from: datetime
) -> DataFrame:
    """Create a current version for every staged row. Surrogate keys are random, so materialize the result once."""
    validity = {
        VALID_FROM: timestamp_ntz_literal(valid_from),
        VALID_TO: timestamp_ntz_literal(MAX_VALID_TO),
    }
    return _with_surrogate_keys(staging.withColumns(validity), spec)


def update_current(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec, load_time: datetime
) -> DataFrame:
    """Expire current versions with a Type 2 change, and overwrite those with only Type 1 changes.

    An expired version keeps its previous Type 1 values.
    """
    old = F.struct(*spec.attributes)
    new = F.col("_staged")
    needs_overwrite = spec.needs_overwrite(old, new)
    changes = {
        name: F.when(needs_overwrite, new[name]).otherwise(F.col(name))
        for name in spec.overwritten
    }
    changes[VALID_TO] = F.when(
        spec.needs_new_version(old, new), timestamp_ntz_literal(load_time)
    ).otherwise(F.col(VALID_TO))
    updated = (
        _join_staging(versions.filter(is_current()), staging, spec)
        .withColumns(changes)
        .drop("_staged")
    )
    return versions.filter(~is_current()).unionByName(updated)


def missing_versions(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec, load_time: datetime
) -> DataFrame:
    """Return a new version, valid from ``load_time``, for every staged key with no current version."""
    current_keys = versions.filter(is_current()).select(*spec.business_key).distinct()
    missing = staging.join(current_keys, list(spec.business_key), "left_anti")
    return new_versions(missing, spec, load_time).select(*spec.columns)


def insert_missing(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec, load_time: datetime
) -> DataFrame:
    """Append the rows from :func:`missing_versions` to the dimension."""
    return versions.unionByName(
        missing_versions(versions, staging, spec, load_time), allowMissingColumns=True
    )


def merge_batch(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec, load_time: datetime
) -> DataFrame:
    """Upsert a batch with one row per business key. The merge is idempotent and never deletes rows."""
    return insert_missing(
        update_current(versions, staging, spec, load_time), staging, spec, load_time
    )


def merge_batches(
    versions: DataFrame, batches: DataFrame, spec: DimensionSpec, load_time_col: str
) -> DataFrame:
    """Upsert several batches in one pass, equivalent to calling :func:`merge_batch` on each in order.

    ``batches`` has one row per business key and ``load_time_col`` value. A key's rows are collected
    into one array, so the caller must limit the number of batches.

    A key's batches are applied to each of its current versions independently, until one expires it. New
    versions start once all of these have expired, and from then on only one is current at a time.
    """
    keys = list(spec.business_key)
    fields = [VALID_FROM, VALID_TO, *spec.attributes]
    updates = (
        batches.withColumns(
            {
                VALID_FROM: F.col(load_time_col),
                VALID_TO: timestamp_ntz_literal(MAX_VALID_TO),
            }
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_offers"))
    )

    def apply_update(version: Column, update: Column) -> Column:
        overwritten = version
        for name in spec.overwritten:
            overwritten = overwritten.withField(name, update[name])
        return (
            F.when(version[VALID_TO] != timestamp_ntz_literal(MAX_VALID_TO), version)
            .when(
                spec.needs_new_version(version, update),
                version.withField(VALID_TO, update[VALID_FROM]),
            )
            .when(spec.needs_overwrite(version, update), overwritten)
            .otherwise(version)
        )

    def extend_history(history: Column, update: Column) -> Column:
        updated_history = F.transform(
            history, lambda version: apply_update(version, update)
        )
        is_superseded = spec.needs_new_version(F.element_at(history, -1), update)
        return F.when(is_superseded, F.array_append(updated_history, update)).otherwise(
            updated_history
        )

    initial_version = F.struct(*fields)
    existing = (
        lookup_join(versions.filter(is_current()), updates, keys)
        .withColumn(
            "_version",
            F.coalesce(
                F.aggregate("_offers", initial_version, apply_update), initial_version
            ),
        )
        .select(*versions.drop(*fields).columns, "_version.*")
    )
    expiry_times = existing.groupBy(*keys).agg(F.max(VALID_TO).alias("_vacant_from"))
    remaining = F.filter(
        "_offers", lambda update: ~is_true(update[VALID_FROM] < F.col("_vacant_from"))
    )
    history = F.aggregate(
        F.slice("_offers", 2, F.size("_offers")),
        F.slice("_offers", 1, 1),
        extend_history,
    )
    inserted = (
        updates.join(expiry_times, keys, "left")
        .withColumn("_offers", remaining)
        .select(*keys, F.inline(history))
    )
    all_existing = versions.filter(~is_current()).unionByName(existing)
    return all_existing.unionByName(
        _with_surrogate_keys(inserted, spec), allowMissingColumns=True
    )


def preview_batch(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Dry-run :func:`merge_batch`, counting the affected versions for each staged key.

    ``n_unequal`` counts the current versions that differ in any attribute under null-safe comparison.
    """
    keys = list(spec.business_key)
    old = F.struct(*spec.attributes)
    new = F.col("_staged")
    conditions = {
        "n_versions": F.lit(True),
        "n_current": is_current(),
        "n_expired": is_current() & spec.needs_new_version(old, new),
        "n_overwritten": is_current() & spec.needs_overwrite(old, new),
        "n_unequal": is_current() & (old != new),
    }
    counts = (
        _join_staging(versions, staging, spec, "inner")
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return staging.select(*keys).join(counts, keys, "left").fillna(0, list(conditions))


def _join_staging(
    versions: DataFrame, staging: DataFrame, spec: DimensionSpec, how: str = "left"
) -> DataFrame:
    staged = staging.select(
        *spec.business_key, F.struct(*spec.attributes).alias("_staged")
    )
    return lookup_join(versions, staged, spec.business_key, how)


def _with_surrogate_keys(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    return df.select(F.uuid().alias(spec.surrogate_key), "*")
