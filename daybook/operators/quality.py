"""Data quality checks for table constraints, which file storage does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import DataQualityError
from daybook.functions.values import any_of
from daybook.operators.joins import join_null_safe

_MAX_ERROR_EXAMPLES = 5


def is_not_in(column: str, allowed: Sequence[str]) -> Column:
    """Return whether a value violates ``CHECK (column IN (...))``. As in SQL, nulls pass."""
    return ~F.col(column).isin(*allowed)


def exceeds_max_length(column: str, max_length: int) -> Column:
    """Return whether a value is too long for ``VARCHAR(max_length)``, which counts code points."""
    return F.char_length(column) > max_length


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate primary key values, with their row counts in ``n_rows``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return counts.filter(
        (F.col("n_rows") > 1) | any_of(F.col(key).isNull() for key in keys)
    )


def count_variants(
    df: DataFrame, flagged_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the total and distinct rows for each key value in ``flagged_keys``.

    One variant means a harmless redelivery; more mean conflicting duplicates.
    """
    matched = join_null_safe(df, flagged_keys.select(*keys), keys, "left_semi")
    variants = matched.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return variants.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )


def find_orphan_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from ``parent``, with their row counts. As in SQL, nulls pass.

    Both tables share one aggregation, so a task holds each key once. A join would group and sort both sides.
    """
    all_keys = df.select(key, F.lit(False).alias("_is_parent")).union(
        parent.select(key, F.lit(True))
    )
    by_key = all_keys.dropna(subset=key).groupBy(key)
    counts = by_key.agg(
        F.count("*").alias("n_rows"), F.bool_or("_is_parent").alias("_has_parent")
    )
    return counts.filter(~F.col("_has_parent")).drop("_has_parent")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise unless ``keys`` are unique and non-null."""
    require_no_violations(
        find_primary_key_violations(df, keys), f"{table_name} has null or repeated keys"
    )


def require_same_rows(source: DataFrame, target: DataFrame, by: str) -> None:
    """Raise unless ``target`` matches the row count and checksum of ``source`` for every value of ``by``.

    The checksum is a sum of 64-bit row hashes, so the comparison does not shuffle the rows themselves.
    """
    # xxhash64 skips nulls, so hash the null flags too to detect values shifted between columns.
    row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).cast(
        "decimal(20,0)"
    )
    signed = source.withColumn("_sign", F.lit(1)).unionByName(
        target.withColumn("_sign", F.lit(-1))
    )
    diffs = signed.groupBy(by).agg(
        F.sum("_sign").alias("rows_missing"),
        F.sum(row_hash * F.col("_sign")).alias("checksum_gap"),
    )
    is_mismatch = (F.col("rows_missing") != 0) | (F.col("checksum_gap") != 0)
    require_no_violations(diffs.filter(is_mismatch), "the copy differs from its source")
