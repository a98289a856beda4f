"""Manage namespaces and external tables in the Spark catalog."""

from pyspark.sql import SparkSession

from daybook.errors import SettingsError
from daybook.sources import files


def _location_clause(spark: SparkSession, location: str) -> str:
    escaped = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped}'"


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} {_location_clause(spark, location) if location else ''}"
    )


def recreate_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """Create or replace ``namespace.table`` with ``schema`` over the Parquet files at ``location``.

    The namespace is created if it is missing. Dropping the old definition deletes no files: the tables
    created here are external, and an existing table of any other type is rejected.
    """
    namespace = name.rpartition(".")[0]
    if not namespace or not all(part.isidentifier() for part in name.split(".")):
        raise SettingsError(f"expected a table name like namespace.table, got {name!r}")
    create_namespace(spark, namespace)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise SettingsError(
                f"{name} is not an external table; dropping it could delete its data"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {_location_clause(spark, location)}"
    )
