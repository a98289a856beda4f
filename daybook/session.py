"""Create a Spark session and share it across concurrent jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these affect results. The master, resource sizing and directories come from the cluster configuration.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "daybook", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults in ``SESSION_SETTINGS``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, job: Callable, arguments: Sequence
) -> list[Future]:
    """Run ``job`` concurrently on each item in ``arguments`` and block until every call completes or fails."""
    with ThreadPoolExecutor(max(len(arguments), 1)) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in arguments
        ]
