"""Registry of the built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.models import queries as models
from daybook.plans.payments import queries as payments
from daybook.plans.rates import queries as rates
from daybook.plans.sessions import queries as sessions
from daybook.plans.users import queries as users
from daybook.plans.warehouse import queries as warehouse
from daybook.streaming import queries as streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``queries`` module. Each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in (sessions, users, rates, payments, models, warehouse, streams)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
