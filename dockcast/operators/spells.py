"""Detection of continuous shortage periods (spells) and gaps in station feeds.

Readings can be heavily skewed toward one station, so no window spans a station's full raw
history. Readings are pre-aggregated by day or hour, and only those aggregates, whose count
is bounded by the date range, are sorted per station.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    when,
)

from dockcast.functions.clock import HOUR_SECONDS, hour_index, to_local_seconds
from dockcast.operators import status

# A longer gap between readings is treated as a feed outage, so they are not consecutive.
MAX_GAP_SECONDS = HOUR_SECONDS


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def _run_id(continuation_column: str, window: WindowSpec) -> Column:
    """Return a run ID that increments on each row where `continuation_column` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(~col(continuation_column).eqNullSafe(True)).over(cumulative_window)


def daily_runs(cleaned_readings: DataFrame) -> DataFrame:
    """Group consecutive shortage readings into runs per station and day, flagged with `opens_day` and `closes_day`.

    If a day ends without a shortage, its last reading yields an extra row with a null `spell_kind`.
    The input has at most one reading per station and second, limiting each window partition to 86,400 rows.
    """
    day_window = Window.partitionBy("station_id", "local_date").orderBy("reported_at")
    previous_time = lag("reported_at").over(day_window)
    is_within_max_gap = (
        _seconds_between(previous_time, col("reported_at")) <= MAX_GAP_SECONDS
    )
    readings = cleaned_readings.select(
        "station_id",
        "local_date",
        "reported_at",
        status.shortage_type().alias("spell_kind"),
    )
    flagged = readings.withColumns(
        {
            "continues": is_within_max_gap
            & (lag("spell_kind").over(day_window) == col("spell_kind")),
            "opens_day": previous_time.isNull(),
            "closes_day": lead("reported_at").over(day_window).isNull(),
        }
    )
    return (
        flagged.where(isnotnull("spell_kind") | col("closes_day"))
        .withColumn("run_no", _run_id("continues", day_window))
        .groupBy("station_id", "local_date", "run_no", "spell_kind")
        .agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("last_seen_at"),
            count("*").alias("reading_count"),
            bool_or("opens_day").alias("opens_day"),
            bool_or("closes_day").alias("closes_day"),
        )
        .drop("run_no")
    )


def merge_daily_runs(runs: DataFrame) -> DataFrame:
    """Merge `daily_runs` across day boundaries into spells. `is_open` marks spells with no later reading.

    Only runs at a day boundary (at most two per day) enter the station-wide window partition.
    """
    is_day_boundary = col("opens_day") | col("closes_day")
    window = Window.partitionBy("station_id", "inner_date").orderBy("started_at")
    is_continuation = (
        col("opens_day")
        & lag("closes_day").over(window)
        & (lag("spell_kind").over(window) == col("spell_kind"))
        & (
            _seconds_between(lag("last_seen_at").over(window), col("started_at"))
            <= MAX_GAP_SECONDS
        )
    )
    is_last = col("closes_day") & lead("started_at").over(window).isNull()
    return (
        runs.withColumn("inner_date", when(~is_day_boundary, col("local_date")))
        .withColumns({"continues": is_continuation, "is_last": is_last})
        .where(isnotnull("spell_kind"))
        .withColumn("spell_no", _run_id("continues", window))
        .groupBy("station_id", "inner_date", "spell_no", "spell_kind")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            _seconds_between(F.min("started_at"), F.max("last_seen_at")).alias(
                "duration_seconds"
            ),
            F.sum("reading_count").alias("reading_count"),
            bool_or("is_last").alias("is_open"),
        )
        .drop("inner_date", "spell_no")
    )


def filter_runs_for_alerts(runs: DataFrame, min_seconds: int) -> DataFrame:
    """Keep the `daily_runs` rows that can contribute to an alert or close one."""
    meets_min_duration = (
        _seconds_between(col("started_at"), col("last_seen_at")) >= min_seconds
    )
    return runs.where(
        col("closes_day")
        | ((col("spell_kind") == "empty") & (col("opens_day") | meets_min_duration))
    )


def empty_alerts(spells: DataFrame, min_seconds: int) -> DataFrame:
    """Return the spells in which a station had no bikes for at least `min_seconds`."""
    alerts = spells.where(
        (col("spell_kind") == "empty") & (col("duration_seconds") >= min_seconds)
    )
    return alerts.select(
        "station_id", "started_at", "last_seen_at", "reading_count", "is_open"
    )


def find_feed_gaps(history: DataFrame) -> DataFrame:
    """Find gaps between each station's readings and count the hourly samples missed in each gap.

    A gap is longer than an hour, so it can only occur between the last reading of one hourly
    bucket and the first reading of another.
    """
    hourly_bounds = history.groupBy(
        "station_id", hour_index(to_local_seconds(col("reported_at")))
    ).agg(
        F.min("reported_at").alias("next_seen_at"),
        F.max("reported_at").alias("hour_end"),
    )
    gap_start = col("last_seen_at")
    gap_end = col("next_seen_at")
    lost_hours = hour_index(to_local_seconds(gap_end) - 60) - hour_index(
        to_local_seconds(gap_start)
    )
    previous_end = lag("hour_end").over(
        Window.partitionBy("station_id").orderBy("next_seen_at")
    )
    return (
        hourly_bounds.select(
            "station_id", previous_end.alias("last_seen_at"), "next_seen_at"
        )
        .withColumns(
            {
                "gap_seconds": _seconds_between(gap_start, gap_end),
                "lost_hours": lost_hours,
            }
        )
        .where(col("gap_seconds") > MAX_GAP_SECONDS)
    )
