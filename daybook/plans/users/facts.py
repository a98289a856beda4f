"""Point-in-time joins between facts and the user dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions import clock
from daybook.functions.values import coalesce_unknown
from daybook.operators.joins import lookup_join
from daybook.operators.point_in_time import attach_version
from daybook.plans.sessions.pairing import get_closed_sessions
from daybook.plans.users.loads import USER_DIMENSION
from daybook.sources.partitions import recover_pending_writes, replace_partitions
from daybook.sources.scratch import materialize
from daybook.sources.stored import collect_distinct_dates
from daybook.sources.tables import create_single_row_df

ROLLUP_LABEL = "(all)"

_FACT_COLUMNS = {
    "open_id": "bigint",
    "id_user": "bigint",
    "session_date": "date",
    "duration_us": "bigint",
    "user_bk": "string",
    "user_sk": "string",
}


def with_user_attributes(
    facts: DataFrame,
    timestamp_col: str,
    accounts: DataFrame,
    versions: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Look up ``user_bk`` by ``id_user`` and add the user's ``columns`` as of ``timestamp_col``."""
    keyed_facts = lookup_join(facts, accounts.select("id_user", "user_bk"), ["id_user"])
    return attach_version(keyed_facts, timestamp_col, versions, USER_DIMENSION, columns)


def build_session_facts(
    events: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per closed session, referencing the user version valid when the session opened."""
    facts = with_user_attributes(
        get_closed_sessions(events), "open_time", accounts, versions, ["user_sk"]
    )
    return facts.select(*_FACT_COLUMNS)


def load_session_facts(
    events: DataFrame,
    accounts: DataFrame,
    versions: DataFrame,
    path: str,
    first_day: date | None = None,
) -> DataFrame:
    """Overwrite the date-partitioned fact table with the result of :func:`build_session_facts` and return it.

    If ``first_day`` is set, earlier events are not read and earlier partitions are left unchanged.
    """
    if first_day:
        events = events.filter(F.to_date("date_action") >= first_day)
    facts = build_session_facts(events, accounts, versions).hint(
        "rebalance", "session_date"
    )
    replace_partitions(
        facts,
        path,
        ["session_date"],
        also_clear=lambda day: not first_day or day >= str(first_day),
    )
    return read_session_facts(events.sparkSession, path)


def read_session_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table written by :func:`load_session_facts`."""
    schema = ", ".join(map(" ".join, _FACT_COLUMNS.items()))
    return spark.read.schema(schema).parquet(path).select(*_FACT_COLUMNS)


def rekey_session_facts(path: str, key_map: DataFrame) -> DataFrame:
    """Remap the facts' surrogate keys after dimension compaction and return the ``open_id`` of each updated row.

    Only partitions containing stale keys are rewritten, so rerunning is a no-op.
    """
    recover_pending_writes(key_map.sparkSession, path)
    facts = read_session_facts(key_map.sparkSession, path)
    key_lookup = key_map.withColumnRenamed("dropped_sk", "user_sk")
    stale_facts = materialize(
        lookup_join(facts, key_lookup, ["user_sk"], "left_semi").select(
            "open_id", "session_date"
        ),
        "stale-facts",
    )
    facts_to_rewrite = facts.filter(
        clock.is_in_dates(
            F.col("session_date"), collect_distinct_dates(stale_facts, "session_date")
        )
    )
    rekeyed_facts = lookup_join(facts_to_rewrite, key_lookup, ["user_sk"]).withColumn(
        "user_sk", F.coalesce("kept_sk", "user_sk")
    )
    replace_partitions(
        rekeyed_facts.drop("kept_sk").hint("rebalance", "session_date"),
        path,
        ["session_date"],
    )
    return stale_facts.select("open_id")


def aggregate_hours_by_location(
    events: DataFrame, accounts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Roll up closed sessions by the user's location at session open: per city, per country and overall."""
    sessions = with_user_attributes(
        get_closed_sessions(events),
        "open_time",
        accounts,
        versions,
        ["country", "city"],
    )
    user_totals = sessions.groupBy(
        coalesce_unknown("country").alias("country"),
        coalesce_unknown("city").alias("city"),
        "id_user",
    )
    user_totals = user_totals.agg(
        F.count("*").alias("n_sessions"), F.sum("duration_us").alias("total_us")
    )
    # A rollup over empty input produces no grand total, so always add a zero-valued row.
    zero_row = create_single_row_df(events.sparkSession, n_sessions=0, total_us=0)
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        user_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup("country", "city")
        .agg(
            grain.alias("grain"),
            F.sum("n_sessions").alias("n_sessions"),
            F.count_distinct("id_user").alias("n_users"),
            clock.to_hours(clock.sum_micros(F.col("total_us"))).alias("total_hours"),
        )
        .filter((F.col("n_sessions") > 0) | (F.col("grain") == "all"))
        .select("grain", "country", "city", "n_sessions", "n_users", "total_hours")
        .fillna(ROLLUP_LABEL)
    )
