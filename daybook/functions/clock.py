"""Date, timestamp and duration helpers.

All stored timestamps are timezone-naive. Several Spark built-ins (``date_trunc``, ``date_format``,
``timestamp_diff``) convert such values through the session time zone, which shifts those that fall
in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)

# Accepted formats: yyyy-MM-dd, and HH:mm:ss with up to six fractional digits.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return ``now``, defaulting to the current time. Timezone-aware values are converted to naive UTC."""
    run_time = now or datetime.now(timezone.utc)
    return (
        run_time.astimezone(timezone.utc).replace(tzinfo=None)
        if run_time.tzinfo
        else run_time
    )


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would produce a timezone-aware timestamp."""
    return F.lit(resolve_run_time(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check if ``day`` is in ``dates``. Casts from strings because PySpark has no date literals before year 1000."""
    return day.isin([F.lit(value.isoformat()).cast("date") for value in dates])


def day_start(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(F.to_date(moment)) + F.make_dt_interval(hours=F.hour(moment))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, truncated toward zero."""
    return (end - start).cast("long")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), moment)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def sum_micros(micros: Column) -> Column:
    """Sum durations exactly. Uses a decimal because the total microseconds of a large log overflow 64 bits."""
    return F.sum(micros.cast("decimal(28,0)"))


def to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros.cast("double") / MICROS_PER_SECOND


def to_minutes(micros: Column) -> Column:
    """Convert microseconds to fractional minutes."""
    return micros.cast("double") / MICROS_PER_MINUTE


def to_hours(micros: Column) -> Column:
    """Convert microseconds to fractional hours. Apply once, after summing, to keep totals deterministic."""
    return micros.cast("double") / MICROS_PER_HOUR


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional space-separated time (default: midnight), returning null for invalid input."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_timestamp(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` for consumers such as pandas that cannot represent year 9999."""
    text = moment.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )
