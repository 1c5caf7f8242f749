"""Time-zone independent timestamp helpers (all in UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def to_micros(value: datetime | str) -> int:
    """Microseconds since the epoch; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts`` as a date."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def utc_hour(ts: Column) -> Column:
    """``ts`` rounded down to the whole UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def sql_ts(value: datetime | str) -> str:
    """The same instant as a DuckDB TIMESTAMPTZ literal."""
    micros = to_micros(value)
    return f"make_timestamptz({micros}::BIGINT)"
