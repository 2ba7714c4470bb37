"""Time-weighted station downtime and lost ride estimates.

A share of readings equals a share of time only if a station reports at regular intervals. Many report
in bursts, so each reading is treated as valid until the next one, or until the gap counts as a feed outage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from dockcast.functions.aggregates import weighted_count
from dockcast.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    hour_index,
    to_local_seconds,
)
from dockcast.operators import rides
from dockcast.operators.spells import MAX_GAP_SECONDS

# Minimum in-stock time for a per-period demand rate; below this, a few rides would inflate the estimate.
_MIN_STOCKED_SECONDS = HOUR_SECONDS


def _with_validity_intervals(cleaned_readings: DataFrame) -> DataFrame:
    """Add each reading's validity interval [`since`, `until`) in seconds, split at midnight.

    A reading shortly before midnight is duplicated into the next day, so a window partition never
    holds more than one day of one station.
    """
    second, day = col("second"), col("day")
    days = sequence(
        floor(second / DAY_SECONDS), floor((second + MAX_GAP_SECONDS - 1) / DAY_SECONDS)
    )
    next_reading_time = lead(second).over(
        Window.partitionBy("station_id", "day").orderBy(second)
    )
    return (
        cleaned_readings.withColumn("second", to_local_seconds(col("reported_at")))
        .withColumn("day", explode(days))
        .withColumn("since", greatest(second, day * DAY_SECONDS))
        .withColumn(
            "until",
            least(next_reading_time, second + MAX_GAP_SECONDS, (day + 1) * DAY_SECONDS),
        )
        .where(col("since") < col("until"))
    )


def _seconds_by_state() -> list[Column]:
    return [
        F.sum("seconds").alias("known_seconds"),
        weighted_count(col("bikes_available") == 0, "seconds").alias(
            "no_bikes_seconds"
        ),
        weighted_count(col("docks_available") == 0, "seconds").alias(
            "no_docks_seconds"
        ),
    ]


def compute_daily_downtime(cleaned_readings: DataFrame) -> DataFrame:
    """Compute the seconds with a known state, with no bikes and with no docks, per station and day."""
    mean_bikes = (
        F.sum(col("bikes_available") * col("seconds")) / F.sum("seconds")
    ).alias("mean_bikes")
    intervals = _with_validity_intervals(cleaned_readings).withColumn(
        "seconds", col("until") - col("since")
    )
    daily_stats = intervals.groupBy("station_id", "day").agg(
        *_seconds_by_state(), mean_bikes
    )
    with_date = daily_stats.withColumn(
        "day", date_from_unix_date(col("day").cast("int"))
    )
    return with_date.withColumnRenamed("day", "local_date")


def _build_timeline(cleaned_readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Union each station's reading intervals, split by hour, with its `departures`, and add `has_bikes`.

    `has_bikes` is null for departures that fall outside every reading's validity interval.
    """
    since = col("since")
    until = col("until")
    hour = col("hour")
    hourly_intervals = (
        _with_validity_intervals(cleaned_readings)
        .withColumn("hour", explode(sequence(hour_index(since), hour_index(until - 1))))
        .withColumn("since", greatest(since, hour * HOUR_SECONDS))
        .withColumn("seconds", least(until, (hour + 1) * HOUR_SECONDS) - since)
        .select(
            "station_id",
            "since",
            "seconds",
            struct("until", "bikes_available").alias("reading"),
        )
    )
    trip_starts = rides.with_start_time(
        trips.where(isnotnull("start_station_id")).distinct()
    )
    departures = trip_starts.groupBy(
        col("start_station_id").alias("station_id"),
        to_local_seconds(col("started_at")).alias("since"),
    ).agg(count("*").alias("departures"))
    station_hour_window = Window.partitionBy("station_id", hour_index(since)).orderBy(
        since
    )
    return (
        hourly_intervals.unionByName(departures, allowMissingColumns=True)
        .withColumn(
            "reading", last("reading", ignorenulls=True).over(station_hour_window)
        )
        .withColumn(
            "has_bikes",
            when(since < col("reading.until"), col("reading.bikes_available") > 0),
        )
    )


def estimate_lost_rides(cleaned_readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate the rides each station lost while empty, alongside its actual departures.

    Demand is the station's departures per second while a valid reading showed bikes, grouped by
    hour of day and workday/weekend. Periods with less than an hour in stock fall back to the
    station's overall rate. `unrated_hours` is non-zero only for stations that were never in stock.
    """
    has_bikes = col("has_bikes")
    hour = hour_index(col("since"))
    is_weekend = weekday(date_from_unix_date(floor(hour / 24).cast("int"))) >= 5
    period_stats = (
        _build_timeline(cleaned_readings, trips)
        .fillna(0, ["departures", "seconds"])
        .groupBy("station_id", is_weekend, pmod(hour, lit(24)))
        .agg(
            F.sum("departures").alias("departures"),
            weighted_count(has_bikes, "departures").alias("served"),
            weighted_count(has_bikes, "seconds").alias("stocked"),
            weighted_count(~has_bikes, "seconds").alias("empty"),
        )
    )
    has_period_rate = col("stocked") >= _MIN_STOCKED_SECONDS
    lost_at_period_rate = F.sum(
        when(has_period_rate, col("empty") * col("served") / col("stocked")).otherwise(
            0.0
        )
    )
    station_rate = try_divide(F.sum("served"), F.sum("stocked"))
    empty_hours = F.sum("empty") / HOUR_SECONDS
    return period_stats.groupBy("station_id").agg(
        F.sum("departures").alias("departures"),
        empty_hours.alias("empty_hours"),
        when(isnull(station_rate), empty_hours).otherwise(0.0).alias("unrated_hours"),
        (
            lost_at_period_rate
            + weighted_count(~has_period_rate, "empty") * zeroifnull(station_rate)
        ).alias("lost_rides"),
    )
