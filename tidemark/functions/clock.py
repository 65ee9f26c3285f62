"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column, ceil_div, floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Metric evaluation interval. Evaluation times (ticks) are aligned to the epoch.
TICK_SECONDS = 15

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(ts), seconds) * seconds)


def ceil_time(ts: Column | str, seconds: int) -> Column:
    """Round ``ts`` up to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(
        ceil_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND) * seconds
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(ts), SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at which ``date`` starts in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC. Uses ``to_csv`` because ``date_format`` takes no time zone."""
    formatted = F.to_csv(F.struct(ts), {"timeZone": "UTC", "timestampFormat": pattern})
    return F.when(F.isnotnull(ts), formatted)


def recency_key(micros: Column | str, tie_break: Column | str) -> Column:
    """Pack a time in microseconds and a long tie-breaker into one decimal sort key.

    A struct would give the same ordering but force a sort-based aggregation, whereas a
    fixed-width decimal allows hash aggregation.
    """
    return as_column(micros).cast("decimal(18, 0)") * F.lit(
        Decimal(2**64)
    ) + as_column(tie_break)


def latest(value: Column | str, ts: str = "ts", tie_break: str = "event_id") -> Column:
    """Aggregate to the latest non-null value, breaking ties by the highest ``tie_break``."""
    return F.max_by(
        value, F.when(F.isnotnull(value), recency_key(F.unix_micros(ts), tie_break))
    )
