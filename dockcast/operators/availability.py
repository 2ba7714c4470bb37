"""Bike and dock availability reports, computed from all minute-level station readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from dockcast.functions import clock
from dockcast.functions.aggregates import weighted_count, zero_fraction
from dockcast.operators import status
from dockcast.operators.joins import skew_join
from dockcast.operators.medians import (
    ROW_COUNT_COLUMN,
    histogram_groups,
    lower_median,
    median,
)
from dockcast.operators.sizing import prepare_lookup

# Maximum age at which a weather report can still be matched to a later reading.
MAX_WEATHER_AGE_SECONDS = 3 * clock.HOUR_SECONDS

_LISTING_KEY = ["station_id", "release_tag"]


def _shortage_fractions() -> list[Column]:
    return [
        zero_fraction("bikes_available").alias("no_bikes_share"),
        zero_fraction("docks_available").alias("no_docks_share"),
    ]


def _weighted_zero_fraction(column: str) -> Column:
    return try_divide(
        weighted_count(col(column) == 0, ROW_COUNT_COLUMN),
        weighted_count(isnotnull(column), ROW_COUNT_COLUMN),
    )


def aggregate_daily_by_station_name(
    dated_readings: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute daily median counts and shortage shares by the station name in each reading's release.

    A reading counts once per listing of its station. Both sides are pre-aggregated, so duplicate
    listings multiply the weights instead of causing join fan-out.
    """
    reading_counts = dated_readings.groupBy(
        *_LISTING_KEY, "local_date", *status.COUNT_COLUMNS
    ).count()
    listing_counts = listings.groupBy(*_LISTING_KEY, "station_name").agg(
        count("*").alias("listing_count")
    )
    joined = reading_counts.join(prepare_lookup(listing_counts), _LISTING_KEY, "left")
    weight = col("count") * coalesce("listing_count", lit(1))
    daily_stats = histogram_groups(
        joined, ["station_name", "local_date"], status.COUNT_COLUMNS, weight
    ).agg(
        median("bikes_available").alias("median_bikes"),
        median("docks_available").alias("median_docks"),
        _weighted_zero_fraction("bikes_available").alias("no_bikes_share"),
        _weighted_zero_fraction("docks_available").alias("no_docks_share"),
        F.sum(ROW_COUNT_COLUMN).alias("reading_count"),
    )
    return daily_stats.select("local_date", *daily_stats.drop("local_date").columns)


def compute_daily_city_medians(
    readings: DataFrame, station_cities: DataFrame
) -> DataFrame:
    """Compute each city's daily lower median of bikes and free docks, which is always an observed value.

    The counts have low cardinality, so a histogram is smaller and cheaper than a quantile sketch
    and has no rank error.
    """
    valid_readings = status.parse_valid_readings(
        readings.where(status.has_valid_counts())
    )
    reading_counts = valid_readings.groupBy(
        "station_id", "local_date", *status.COUNT_COLUMNS
    ).count()
    with_city = reading_counts.join(prepare_lookup(station_cities), "station_id")
    return histogram_groups(
        with_city, ["city", "local_date"], status.COUNT_COLUMNS, col("count")
    ).agg(
        F.sum(ROW_COUNT_COLUMN).alias("reading_count"),
        lower_median("bikes_available").alias("median_bikes"),
        lower_median("docks_available").alias("median_docks"),
    )


def compute_weekly_profile(cleaned_readings: DataFrame) -> DataFrame:
    """Compute each station's average availability by weekday (Monday is 0) and hour of day."""
    time_keys = [
        weekday("local_date").alias("day_of_week"),
        hour("reported_at").alias("hour_of_day"),
    ]
    return cleaned_readings.groupBy("station_id", *time_keys).agg(
        count("*").alias("reading_count"),
        avg("bikes_available").alias("mean_bikes"),
        *_shortage_fractions(),
    )


def audit_dock_capacity(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Count readings per station and release where bikes plus free docks are below, at or above capacity."""
    reported = when(
        status.has_valid_counts(),
        col("bikes_available").cast("bigint") + col("docks_available"),
    )
    counts = (
        readings.where(col("station_id").isNotNull())
        .groupBy(*_LISTING_KEY, reported.alias("reported"))
        .count()
    )
    capacity = listings.groupBy(*_LISTING_KEY).agg(
        F.max("dock_count").alias("dock_count")
    )
    surplus = col("reported") - col("dock_count")
    comparisons = {
        "under_count": surplus < 0,
        "matching_count": surplus == 0,
        "over_count": surplus > 0,
    }
    return (
        counts.join(capacity, _LISTING_KEY, "left")
        .groupBy(*_LISTING_KEY, "dock_count")
        .agg(
            F.sum("count").alias("reading_count"),
            weighted_count(isnull("reported"), "count").alias("invalid_count"),
            *[
                when(isnotnull("dock_count"), weighted_count(condition, "count")).alias(
                    name
                )
                for name, condition in comparisons.items()
            ],
        )
    )


def _weather_validity_intervals(weather: DataFrame, max_age_seconds: int) -> DataFrame:
    """Return the interval in which each report is its city's latest, with one row per overlapping hour."""
    valid_from = clock.to_local_seconds(
        clock.combine_date_time(col("local_date"), col("local_time"))
    )
    next_report = lead("since").over(Window.partitionBy("city").orderBy("since"))
    hours = sequence(clock.hour_index(col("since")), clock.hour_index(col("until")))
    return (
        weather.select("city", "summary", valid_from.alias("since"))
        .withColumn("until", least(next_report - 1, col("since") + max_age_seconds))
        .select(
            col("city").alias("period_city"),
            explode(hours).alias("hour"),
            "since",
            "until",
            "summary",
        )
    )


def aggregate_by_weather(
    readings: DataFrame,
    station_cities: DataFrame,
    weather: DataFrame,
    max_age_seconds: int = MAX_WEATHER_AGE_SECONDS,
) -> DataFrame:
    """Compute shortage shares by city and the latest weather summary as of each cleaned reading.

    The as-of join runs as an equi-join on city and clock hour, which avoids sorting readings
    within a city and distributes a large city's rows across its hours.
    """
    local_seconds = clock.to_local_seconds(col("reported_at")).alias("second")
    cleaned_readings = status.clean_readings(readings).select(
        "station_id", local_seconds, *status.COUNT_COLUMNS
    )
    with_city = skew_join(
        cleaned_readings, station_cities, ["station_id"], origin=readings
    )
    join_condition = (
        (col("city") == col("period_city"))
        & (clock.hour_index(col("second")) == col("hour"))
        & col("second").between(col("since"), col("until"))
    )
    return (
        with_city.join(
            prepare_lookup(_weather_validity_intervals(weather, max_age_seconds)),
            join_condition,
            "left",
        )
        .groupBy("city", isnotnull("since").alias("has_weather"), "summary")
        .agg(count("*").alias("reading_count"), *_shortage_fractions())
    )


def build_daily_overview(
    trip_stats: DataFrame, rides_with_weather: DataFrame, daily_availability: DataFrame
) -> DataFrame:
    """Return one row per day with ride statistics and the worst shortages; null dates share one row."""
    weather_counts = rides_with_weather.groupBy("local_date").agg(
        count_if("has_weather").alias("rows_with_weather")
    )
    unioned = trip_stats.unionByName(weather_counts, True).unionByName(
        daily_availability, True
    )

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).alias(column)

    return unioned.groupBy("local_date").agg(
        sum_or_zero("ride_count"),
        F.max("median_duration").alias("median_duration"),
        sum_or_zero("rows_with_weather"),
        count("reading_count").alias("name_count"),
        sum_or_zero("reading_count"),
        F.max("no_bikes_share").alias("worst_no_bikes_share"),
        F.max("no_docks_share").alias("worst_no_docks_share"),
    )
