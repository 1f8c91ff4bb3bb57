"""Time arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

MINUTE_MS = 60_000
DAY_MS = 86_400_000


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{to_millis(duration)} milliseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for 64-bit values."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    epoch_ms = unix_millis(timestamp)
    return timestamp_millis(epoch_ms - pmod(epoch_ms, to_millis(interval)))


def to_local_date(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the local date of ``timestamp`` in ``time_zone``."""
    local_ts = (
        timestamp if time_zone == "UTC" else from_utc_timestamp(timestamp, time_zone)
    )
    return date_from_unix_date(floor_div(unix_millis(local_ts), DAY_MS).cast("int"))


def ms_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_millis(end) - unix_millis(start)


def parse_instant_ms(text: Column) -> Column:
    """Parse a producer timestamp to epoch milliseconds, returning null if it is invalid.

    Accepts 13-digit epoch milliseconds, or ``yyyy-MM-ddTHH:mm:ss.SSS`` with ``Z`` or a
    ``+HH:MM`` offset. The date must be a valid calendar date.
    """
    iso_pattern = (
        r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
        r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
    )
    local_ts = concat(text.substr(1, 23), lit("Z")).try_cast("timestamp")
    sign = when(text.substr(24, 1) == "-", -1).otherwise(1)
    offset_minutes = text.substr(25, 2).try_cast("long") * 60 + text.substr(
        28, 2
    ).try_cast("long")
    offset_ms = when(text.endswith("Z"), 0).otherwise(sign * offset_minutes * MINUTE_MS)
    return when(text.rlike(iso_pattern), unix_millis(local_ts) - offset_ms).when(
        text.rlike(r"\A\d{13}\z"), text.try_cast("long")
    )
