"""Local time arithmetic on `timestamp_ntz` columns.

Avoids `date_format`, `date_trunc` and `timestamp_diff`, which convert through the session time zone
and shift timestamps that fall within its DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    minute,
    second,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Range of epoch seconds that stays within the years 1 to 9999 in every time zone.
_EARLIEST_EPOCH = -62_135_510_400
_LATEST_EPOCH = 253_402_214_399


def _epoch_origin() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_to_local_timestamp(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to a local timestamp in `time_zone`, or null if outside the supported range."""
    utc_timestamp = _epoch_origin() + expr("INTERVAL 1 SECOND") * epoch_seconds
    local_timestamp = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
    return when(epoch_seconds.between(_EARLIEST_EPOCH, _LATEST_EPOCH), local_timestamp)


def to_local_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 in local time, ignoring DST transitions."""
    return (timestamp - _epoch_origin()).cast("bigint")


def hour_index(local_seconds: Column) -> Column:
    """Return the hourly bucket, counted from 1970, of a `to_local_seconds` value."""
    return floor(local_seconds / HOUR_SECONDS)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp - make_dt_interval(mins=minute(timestamp), secs=second(timestamp))


def combine_date_time(date: Column, hour_minute: Column) -> Column:
    """Combine a date and an `HH:mm` string into a local timestamp."""
    return concat(date.cast("string"), lit(" "), hour_minute).try_cast("timestamp_ntz")


def zero_pad(number: Column) -> Column:
    """Zero-pad a number from 0 to 99 to two digits."""
    return lpad(number.cast("string"), 2, "0")


def format_hour_minute(timestamp: Column) -> Column:
    """Format a timestamp as `HH:mm`, dropping the seconds."""
    return concat(zero_pad(hour(timestamp)), lit(":"), zero_pad(minute(timestamp)))
