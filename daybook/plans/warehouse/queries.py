"""Query entry points that run the warehouse-wide jobs on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.defaults import LOAD_TIME, RATE_DAY, REPORT_TIME
from daybook.plans.warehouse import erasure, keys, transfer
from daybook.plans.warehouse.nightly import NightlySettings, run_nightly
from daybook.sources.scratch import scratch_folder, scratch_table
from daybook.sources.stored import Release
from daybook.sources.tables import SCHEMAS, read_table

RETENTION_CUTOFF = datetime(2025, 10, 30)


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly jobs against scratch storage and return each job's output row count."""
    output_dir = scratch_folder(spark, "warehouse")
    return run_nightly(
        spark, NightlySettings(data_dir, output_dir, REPORT_TIME, LOAD_TIME, RATE_DAY)
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys across all tables and feeds."""
    return keys.key_violations(
        {name: read_table(spark, data_dir, name) for name in keys.PRIMARY_KEYS}
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced user IDs, business keys and base currencies missing from their parent tables."""
    return keys.find_foreign_key_violations(
        {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    )


def departed_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase departed users from scratch copies of the tables and return the affected record counts per user."""
    copies = (
        scratch_table(spark, name, read_table(spark, data_dir, name))
        for name in erasure.UserTables._fields
    )
    return erasure.erase_departed_users(
        erasure.UserTables(*copies), RETENTION_CUTOFF, scratch_table(spark, "erasure")
    )


def object_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rates and the dimension as one release, then read it back and return a summary."""
    release_dir = scratch_folder(spark, "release")
    Release(spark, release_dir).publish(
        {name: read_table(spark, data_dir, name) for name in ("rate_lake", "dim_user")}
    )
    return transfer.summarize_release(Release(spark, release_dir))
