"""Time codecs: ISO-8601 text, compact ``yyyyMMddHHmmss`` numbers and version-1 UUID times.

All of them assume a UTC session (see ``dealsmith.config.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
COMPACT_FORMAT = "yyyyMMddHHmmss"
DISPLAY_FORMAT = "HH:mm:ss yyyy-MM-dd"

# Offset between the UUID epoch (1582-10-15) and the Unix epoch, in 100-ns intervals.
UUID_EPOCH_OFFSET = 122192928000000000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c) -> Column:
    """ISO-8601 ``YYYY-MM-DDTHH:MM:SSZ`` text to a UTC timestamp; null, '' or bad text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_FORMAT))


def parse_compact(c) -> Column:
    """A compact ``yyyyMMddHHmmss`` number or digit string to a timestamp; impossible times give null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(text, F.lit(COMPACT_FORMAT)))


def to_compact(c) -> Column:
    """A timestamp back to its compact ``yyyyMMddHHmmss`` number."""
    return F.date_format(_col(c), COMPACT_FORMAT).cast("bigint")


def display_time(c) -> Column:
    """A timestamp as ``HH:mm:ss yyyy-MM-dd`` text."""
    return F.date_format(_col(c), DISPLAY_FORMAT)


def uuid_time_millis(c) -> Column:
    """Milliseconds since 1970 held in a version-1 UUID.

    The 60-bit time is hex characters 16-18, 10-13 and 1-8 (1-based, hyphens counted), counted in
    100-ns intervals since 1582-10-15; it is truncated to whole milliseconds.
    """
    u = F.lower(_col(c))
    hex_time = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    ticks = F.conv(hex_time, 16, 10).cast("decimal(20,0)")
    return F.floor((ticks - F.lit(UUID_EPOCH_OFFSET)) / F.lit(10000)).cast("bigint")


def uuid_time(c) -> Column:
    """The creation time held in a version-1 UUID, as a UTC timestamp at millisecond precision."""
    return F.timestamp_millis(uuid_time_millis(c))
