"""UTC timestamp and epoch-second helpers. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The feed's ISO 8601 timestamp format, e.g. 2026-06-16T08:15:00Z.
INSTANT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """Parse a feed timestamp to epoch seconds; return null for other formats or invalid dates."""
    return F.when(
        text.rlike(rf"\A{INSTANT_PATTERN}\z"),
        F.unix_seconds(text.try_cast("timestamp")),
    )


def seconds_of(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to decimal epoch seconds with microsecond precision."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)")


def epoch_to_timestamp_ntz(epoch_seconds: Column | str) -> Column:
    """Convert integer epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def time_bucket_index(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a time, counted from the Unix epoch."""
    return F.floor(epoch_seconds / bucket_seconds)
