"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp, or None to null. Avoids Python datetime's local time conversion."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Truncate the timestamp to the start of its UTC period of ``period_micros`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(
        (F.unix_seconds(period_start(timestamp, DAY)) / (DAY // SECOND)).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
