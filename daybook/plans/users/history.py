"""User dimension history reports: point-in-time snapshots, change logs, migration flows and integrity checks."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.clock import format_timestamp
from daybook.functions.values import is_true, true_condition_names, coalesce_unknown
from daybook.operators import point_in_time
from daybook.operators.calendar import explode_date_range
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import OrderedRows
from daybook.operators.scd import VALID_FROM, VALID_TO, is_current
from daybook.plans.users.loads import ADOPTED, USER_DIMENSION, with_adopted_flag

# Legacy loads ended a version one second before the next began. This offset does not count as a gap.
VERSION_BOUNDARY_OFFSET = timedelta(seconds=1)


def has_key_and_start() -> Column:
    """Return whether a row has a non-null business key and start time."""
    return F.isnotnull("user_bk") & F.isnotnull(VALID_FROM)


def is_valid_version() -> Column:
    """Return whether a version has a business key and a non-empty validity period. Never evaluates to null."""
    return F.isnotnull("user_bk") & is_true(F.col(VALID_FROM) < F.col(VALID_TO))


def order_user_versions(versions: DataFrame) -> OrderedRows:
    """Order each user's versions by start time, breaking ties by surrogate key."""
    return OrderedRows.of(versions, ["user_bk"], [VALID_FROM, "user_sk"])


def format_validity_bounds(versions: DataFrame) -> DataFrame:
    """Format validity bounds as strings, since many clients do not support timestamps in years 1000 and 9999."""
    return versions.withColumns(
        {name: format_timestamp(F.col(name)) for name in (VALID_FROM, VALID_TO)}
    )


def format_load_result(versions: DataFrame) -> DataFrame:
    """Format the loaded dimension, setting ``old_sk`` to the surrogate key for pre-existing versions."""
    old_sk = F.when(F.col(ADOPTED), F.col("user_sk"))
    return (
        format_validity_bounds(with_adopted_flag(versions))
        .withColumn("old_sk", old_sk)
        .drop(ADOPTED)
    )


def compare_as_of_with_current(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's attributes at ``as_of`` alongside their current location."""
    snapshot = point_in_time.versions_at(versions, USER_DIMENSION, as_of).select(
        "user_bk", "user_sk", *USER_DIMENSION.attributes
    )
    current = point_in_time.current_versions(
        versions.drop("name"), USER_DIMENSION
    ).select(
        "user_bk",
        F.col("user_sk").alias("current_sk"),
        F.col("country").alias("current_country"),
        F.col("city").alias("current_city"),
    )
    return snapshot.join(current, "user_bk", "left")


def build_change_log(versions: DataFrame) -> DataFrame:
    """Return one row per attribute change between a user's consecutive versions, using null-safe comparison."""
    lagged_versions = (
        order_user_versions(versions.filter(has_key_and_start()))
        .with_previous(previous=F.struct(*USER_DIMENSION.attributes))
        .to_frame()
        .filter(F.isnotnull("previous"))
    )
    unpivot_exprs = [
        expr
        for name in USER_DIMENSION.attributes
        for expr in (F.lit(name), F.col("previous")[name], F.col(name))
    ]
    return (
        lagged_versions.select(
            "*",
            F.stack(F.lit(len(USER_DIMENSION.attributes)), *unpivot_exprs).alias(
                "attribute", "old", "new"
            ),
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "user_sk",
            "attribute",
            "user_bk",
            format_timestamp(F.col(VALID_FROM)).alias("changed_at"),
            F.col("old").alias("old_value"),
            F.col("new").alias("new_value"),
        )
    )


def compute_migration_flows(versions: DataFrame) -> DataFrame:
    """Compute monthly gross and net moves for each origin and destination country."""
    moves = (
        order_user_versions(
            versions.filter(has_key_and_start() & F.isnotnull("country"))
        )
        .with_previous(from_country="country")
        .to_frame()
        .filter(F.col("country") != F.col("from_country"))
        .withColumn(
            "move_month", F.substring(format_timestamp(F.col(VALID_FROM)), 1, 7)
        )
        .withColumnRenamed("country", "to_country")
    )
    group_cols = ["move_month", "from_country", "to_country"]
    flows = moves.groupBy(*group_cols).agg(
        F.count("*").alias("n_moves"), F.count_distinct("user_bk").alias("n_users")
    )
    country_pair_window = Window.partitionBy(
        "move_month", F.least(*group_cols[1:]), F.greatest(*group_cols[1:])
    )
    reverse_moves = F.sum("n_moves").over(country_pair_window) - F.col("n_moves")
    return flows.withColumn("net_moves", F.col("n_moves") - reverse_moves)


def count_users_by_country(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count users per country at the start of each day from ``first_day`` to ``last_day``, inclusive.

    Periods covering the same date range are aggregated before being exploded, which avoids generating
    one row per user per day.
    """

    def last_date_before(bound_col: str) -> Column:
        return F.to_date(F.col(bound_col) - F.lit(timedelta.resolution))

    start_date = F.greatest(
        F.date_add(last_date_before(VALID_FROM), 1), F.lit(first_day)
    )
    end_date = F.least(last_date_before(VALID_TO), F.lit(last_day))
    # Safe to filter early: a version that covers no snapshot time cannot supersede another in any snapshot.
    periods = point_in_time.build_timeline(
        versions.filter(start_date <= end_date), USER_DIMENSION, ["country"]
    )
    range_counts = periods.groupBy(
        coalesce_unknown("country").alias("country"),
        start_date.alias("first"),
        end_date.alias("last"),
    ).count()
    daily_counts = explode_date_range(
        range_counts, "snapshot_date", F.col("first"), F.col("last")
    )
    return daily_counts.groupBy("snapshot_date", "country").agg(
        F.sum("count").alias("n_users")
    )


def find_integrity_violations(versions: DataFrame) -> DataFrame:
    """Return one row per version and integrity violation.

    Checks for null keys or bounds, empty periods, overlaps, gaps and multiple current versions.
    """

    def select_violations(df: DataFrame, **conditions: Column) -> DataFrame:
        return df.select(
            "user_sk",
            F.explode(true_condition_names(conditions)).alias("fault"),
            "user_bk",
        )

    start = F.col(VALID_FROM)
    end = F.col(VALID_TO)
    covered_until = F.col("covered_until")
    row_violations = select_violations(
        versions,
        null_key=F.isnull("user_bk"),
        null_bound=start.isNull() | end.isNull(),
        empty_period=start >= end,
    )
    current = versions.filter(is_current())
    duplicate_keys = current.groupBy("user_bk").count().filter(F.col("count") > 1)
    uniqueness_violations = select_violations(
        lookup_join(current, duplicate_keys, ["user_bk"], "left_semi"),
        several_current=F.lit(True),
    )
    timeline = (
        order_user_versions(versions.filter(is_valid_version()))
        .with_max_before("covered_until", end)
        .to_frame()
    )
    timeline_violations = select_violations(
        timeline,
        overlap=start < covered_until,
        gap=start > covered_until + F.lit(VERSION_BOUNDARY_OFFSET),
    )
    return row_violations.union(uniqueness_violations).union(timeline_violations)
