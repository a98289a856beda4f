"""Audit primary and foreign key constraints, which file-based tables do not enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.quality import (
    find_primary_key_violations,
    count_variants,
    find_orphan_keys,
)
from daybook.session import run_concurrently
from daybook.sources.scratch import materialize

BATCH_COLUMN = "load_ts"

PRIMARY_KEYS = {
    "users_sessions": ["id"],
    "dim_user": ["user_sk"],
    "stg_user": ["user_bk"],
    "session_feed": ["receipt_id"],
    "payments": ["payment_id"],
    "user_feed": [BATCH_COLUMN, "user_bk"],
}

# (child table, key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = [
    ("users_sessions", "id_user", "user_accounts"),
    ("session_feed", "id_user", "user_accounts"),
    ("payments", "id_user", "user_accounts"),
    ("user_accounts", "user_bk", "dim_user"),
    ("rate_lake", "base_currency", "rate_bases"),
    ("rate_responses", "base_currency", "rate_bases"),
]


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per null or duplicate primary key value in each table (and batch).

    The first pass reads only the key columns. Full rows are compared only for the violating keys, so a
    table without violations is never read in full.
    """

    def audit_primary_key(name: str) -> DataFrame:
        df, keys = tables[name], PRIMARY_KEYS[name]
        violations = materialize(
            find_primary_key_violations(df, keys), f"{name}-suspects"
        )
        return count_variants(df, violations, keys).select(
            F.lit(name).alias("table_name"),
            (
                F.col(BATCH_COLUMN)
                if BATCH_COLUMN in keys
                else F.lit(None).cast("timestamp_ntz")
            ).alias(BATCH_COLUMN),
            F.col(keys[-1]).cast("string").alias("key_value"),
            "n_rows",
            "n_variants",
        )

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.union,
        (
            future.result()
            for future in run_concurrently(spark, audit_primary_key, list(tables))
        ),
    )


def find_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per orphaned foreign key value, with its row count."""
    violation_dfs = [
        find_orphan_keys(tables[child], tables[parent], column).select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent).alias("missing_from"),
            F.col(column).cast("string").alias("key_value"),
            "n_rows",
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, violation_dfs)
