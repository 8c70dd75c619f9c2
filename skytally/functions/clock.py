"""Date and time functions based on Unix time, so results are UTC in any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _period_number_sql(timestamp: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def period_number(timestamp: str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to ``timestamp``."""
    return F.expr(_period_number_sql(timestamp, seconds))


def period_start(timestamp: str, seconds: int) -> Column:
    return F.expr(
        f"timestamp_seconds({_period_number_sql(timestamp, seconds)} * {seconds})"
    )


def utc_date(timestamp: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_period_number_sql(timestamp, SECONDS_PER_DAY)}))"
    )


def hour_of_day(timestamp: str) -> Column:
    return F.expr(f"pmod({_period_number_sql(timestamp, SECONDS_PER_HOUR)}, 24)")


def day_of_week(timestamp: str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday). The epoch was a Thursday."""
    return F.expr(f"pmod({_period_number_sql(timestamp, SECONDS_PER_DAY)} + 4, 7) + 1")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 1e6")


def format_compact_utc(timestamp: str) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` in UTC, truncating fractional seconds."""
    return F.format_string(
        "%s_%02d%02d%02d",
        F.translate(utc_date(timestamp).cast("string"), "-", ""),
        hour_of_day(timestamp),
        F.expr(f"pmod({_period_number_sql(timestamp, 60)}, 60)"),
        F.expr(f"pmod({_period_number_sql(timestamp, 1)}, 60)"),
    )
