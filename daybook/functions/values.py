"""Column helpers for boolean logic, arithmetic and null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``AND``, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL ``OR``, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer floor division; ``/`` would lose precision by converting to double."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with the ``UNKNOWN`` label used in reports."""
    return F.coalesce(text, F.lit(UNKNOWN))


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
