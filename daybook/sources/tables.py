"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.clock import from_epoch_micros

# A data_dir of the form "catalog:NAMESPACE" refers to the tables in that catalog namespace.
CATALOG_PREFIX = "catalog:"

SCHEMAS = {
    "users_sessions": "id bigint, id_user bigint, action string, date_action timestamp_ntz",
    "session_feed": (
        "receipt_id bigint, received_at timestamp_ntz, id_user bigint, action string, date_action string"
    ),
    "user_accounts": "id_user bigint, user_bk string, signed_up_at timestamp_ntz",
    "dim_user": (
        "user_sk string, user_bk string, name string, country string, city string, "
        "_valid_from timestamp_ntz, _valid_to timestamp_ntz"
    ),
    "stg_user": "user_bk string, name string, country string, city string",
    "user_feed": (
        "change_id bigint, load_ts timestamp_ntz, changed_at timestamp_ntz, "
        "user_bk string, name string, country string, city string"
    ),
    "currencies": "currency_code string, currency_name string",
    "rate_bases": "base_currency string, start_date date",
    "rate_responses": (
        "response_id bigint, base_currency string, logical_date date, run_id bigint, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "rate_lake": "base_currency string, logical_date date, currency_code string, rate double, rate_date date",
    "payments": (
        "payment_id bigint, id_user bigint, paid_at timestamp_ntz, amount decimal(18,2), "
        "currency_code string, ledger_currency string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder or catalog namespace using its declared schema."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return read_catalog_table(
            spark, f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}", name
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, catalog_table: str, name: str) -> DataFrame:
    """Read ``catalog_table`` and cast it to the declared schema of the input table ``name``."""
    return convert_to_utc_ntz(spark.table(catalog_table)).select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        )
    )


def convert_to_utc_ntz(df: DataFrame) -> DataFrame:
    """Convert each ``timestamp`` column to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    # In a UTC session a plain cast is equivalent and allows predicate pushdown.
    is_utc_session = df.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC"
    ntz_columns = {
        name: (
            F.col(name).cast("timestamp_ntz")
            if is_utc_session
            else from_epoch_micros(F.unix_micros(name))
        )
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return df.withColumns(ntz_columns) if ntz_columns else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
