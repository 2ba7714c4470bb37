"""Parsing, hourly sampling and correction of dock status readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from dockcast.functions.parsing import byte_substring, status_time
from dockcast.operators.frames import keep_first_per_key, with_computed_columns
from dockcast.sources.schemas import HOURLY_STATUS

COUNT_COLUMNS = ["bikes_available", "docks_available"]
HISTORY_COLUMNS = [
    "station_id",
    *COUNT_COLUMNS,
    "local_date",
    "local_time",
    "reported_at",
    "release_tag",
]


def has_zero_minute_text() -> Column:
    """Check whether the minute field of `time_text` is 00. Much cheaper than parsing the timestamp."""
    return byte_substring(col("time_text"), 15, 2) == "00"


def has_valid_counts() -> Column:
    """Check whether the bike and dock counts are both non-null and non-negative."""
    return (col("bikes_available") >= 0) & (col("docks_available") >= 0)


def shortage_type() -> Column:
    """Return `empty` if no bikes are available, else `full` if no docks are available, else null."""
    return when(col("bikes_available") == 0, "empty").when(
        col("docks_available") == 0, "full"
    )


def with_times(readings: DataFrame) -> DataFrame:
    """Add `reported_at`, `local_date` and `local_time`, all null where `time_text` cannot be parsed."""
    parsed = with_computed_columns(readings, reported_at=status_time(col("time_text")))
    reported_at = col("reported_at")
    return parsed.withColumns(
        {
            "local_date": reported_at.cast("date"),
            "local_time": when(
                reported_at.isNotNull(), byte_substring(col("time_text"), 12, 5)
            ),
        }
    )


def parse_valid_readings(readings: DataFrame) -> DataFrame:
    """Parse readings, keeping those with a station ID and a valid timestamp."""
    parsed = with_times(readings.where(col("station_id").isNotNull()))
    return parsed.where(col("reported_at").isNotNull()).select(*HISTORY_COLUMNS)


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the raw readings that `parse_valid_readings` drops, with a rejection `reason`."""
    is_missing_station = col("station_id").isNull()
    rejected = readings.where(
        is_missing_station | status_time(col("time_text")).isNull()
    )
    return rejected.withColumn(
        "reason", when(is_missing_station, "no_station").otherwise("bad_time")
    )


def sample_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings at minute 00: a point sample of each hour, not an average."""
    return parse_valid_readings(readings.where(has_zero_minute_text())).select(
        *HOURLY_STATUS.names
    )


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Keep one parsed reading per station and second, preferring the latest release, then the highest counts."""
    sort_order = [desc(column) for column in ["release_tag", *COUNT_COLUMNS]]
    return keep_first_per_key(history, ["reported_at", "station_id"], sort_order)


def with_corrections(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge newly parsed readings into the corrected history and deduplicate the result."""
    return deduplicate_readings(stored.unionByName(changes))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Parse readings, deduplicate them to apply corrections, then keep those with valid bike and dock counts."""
    return deduplicate_readings(parse_valid_readings(readings)).where(
        has_valid_counts()
    )
