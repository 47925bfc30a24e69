"""UTC date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DAY_SECONDS = 24 * 3600
REFRESH_SECONDS = 3 * 3600

# Timestamp formats used in landed rows, file names and the scored table.
TIME_FORMATS = {
    "iso": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "file": "yyyyMMdd_HHmmss",
    "job": "yyyy-MM-dd HH:mm:ss",
}

_ISO_WITH_ZONE = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a full ISO-8601 timestamp with a time zone; return null for any other input."""
    return F.when(F.rlike(text, F.lit(_ISO_WITH_ZONE)), F.try_to_timestamp(text))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def publish_day() -> Column:
    """Return the UTC date of a headline's ``published_at``, or null if it is invalid."""
    return utc_day(parse_iso_timestamp("published_at"))


def publish_week() -> Column:
    """Return the Monday of the UTC week containing a headline's ``published_at``."""
    return F.trunc(publish_day(), "week")


def refresh_slot(timestamp: Column | str, slots_ahead: int = 0) -> Column:
    """Return the start of the timestamp's three-hour UTC slot, offset by ``slots_ahead`` slots."""
    slot = F.floor(F.unix_seconds(timestamp) / REFRESH_SECONDS) + slots_ahead
    return F.timestamp_seconds(slot * REFRESH_SECONDS)


def format_time(timestamp: Column | str, format_name: str) -> Column:
    """Format a timestamp in UTC using one of the ``TIME_FORMATS``."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timeZone": "UTC", "timestampFormat": TIME_FORMATS[format_name]}
    return F.when(F.isnotnull(timestamp), F.to_csv(F.struct(timestamp), options))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def fixed_or_current_timestamp(at: datetime | None = None) -> Column:
    """Return ``at`` as a literal if given, otherwise the query or micro-batch start time."""
    return F.current_timestamp() if at is None else F.lit(as_utc(at))
