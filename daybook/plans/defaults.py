"""Default reporting dates for the built-in queries."""

from datetime import date, datetime

REPORT_TIME = datetime(2025, 10, 30, 12)
LAST_DAY = REPORT_TIME.date()
SCHEDULE_START = date(2025, 7, 1)

# The end of the event log, which is also when the next staging batch is loaded.
LOAD_TIME = datetime(2025, 11, 1)

# The date loaded by a single run of the exchange rate job.
RATE_DAY = date(2025, 10, 26)
