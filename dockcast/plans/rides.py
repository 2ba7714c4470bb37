"""Ride reports and exploratory analysis comparing rides with bike availability."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.defaults import TIME_ZONE
from dockcast.operators import availability, downtime, releases, rides, stations, status
from dockcast.plans.dataset import Dataset
from dockcast.sources.scratch import materialize, delete_materialized
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently


def daily_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count and exact median duration per day."""
    return rides.daily_stats(rides.parse_trips(Dataset(spark, data_dir)["trips"]))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile of ride duration."""
    return rides.duration_quantiles(Dataset(spark, data_dir)["trips"])


def trips_with_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rides with daily weather on date and the rider's home ZIP code."""
    data = Dataset(spark, data_dir)
    return rides.with_daily_weather(
        rides.parse_trips(data["trips"]),
        rides.parse_daily_weather(data["daily_weather"]),
    )


def trip_weather_preview(
    spark: SparkSession, data_dir: str, *, rows: int = 40
) -> DataFrame:
    """Preview the first rides joined with the mean temperature for their ZIP code."""
    data = Dataset(spark, data_dir)
    return rides.preview_weather_join(
        rides.parse_trips(data["trips"]),
        rides.parse_daily_weather(data["daily_weather"]),
        rows,
    )


def zip_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rides have matching daily weather, per home ZIP code."""
    data = Dataset(spark, data_dir)
    return rides.zip_coverage(data["trips"], data["daily_weather"])


def approx_distinct_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rider home ZIP codes per city and system-wide."""
    data = Dataset(spark, data_dir)
    return rides.estimate_distinct_zips(data["trips"], data.station_cities())


def weekday_ride_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts and durations by day of week and rider type."""
    return rides.weekday_pattern(Dataset(spark, data_dir)["trips"])


def ride_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's ridership trend, averaging out weekly seasonality."""
    data = Dataset(spark, data_dir)
    return rides.city_trend(data["trips"], data.station_cities())


def city_hourly_rides_weather(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Join hourly weather with ride departures by city and hour."""
    data = Dataset(spark, data_dir, time_zone)
    return rides.hourly_with_weather(
        data["trips"], data.station_cities(), data.weather()
    )


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station's hourly departures and arrivals with its bike count at the start of the hour."""
    data = Dataset(spark, data_dir)
    return rides.station_flow(data["trips"], data["status_readings"])


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes staff relocated to and from each station, which ride counts do not capture."""
    return rides.count_relocations(Dataset(spark, data_dir)["trips"])


def lost_ride_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides lost while each station was empty, to measure the impact of shortages."""
    data = Dataset(spark, data_dir)
    return downtime.estimate_lost_rides(data.trusted_readings(), data["trips"])


def _write_exploration_reports(
    warehouse: Warehouse,
    parsed_trips: DataFrame,
    parsed_weather: DataFrame,
    listings: DataFrame,
    parsed_readings: DataFrame,
) -> DataFrame:
    trip_stats, rides_with_weather, daily_availability, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            "daily_trip_stats", rides.daily_stats(parsed_trips)
        ),
        lambda: warehouse.overwrite(
            "trips_with_daily_weather",
            rides.with_daily_weather(parsed_trips, parsed_weather),
        ),
        lambda: warehouse.overwrite(
            "daily_availability",
            availability.aggregate_daily_by_station_name(parsed_readings, listings),
        ),
        lambda: warehouse.overwrite(
            "city_centroids", stations.compute_city_centroids(listings)
        ),
    )
    return availability.build_daily_overview(
        trip_stats, rides_with_weather, daily_availability
    )


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four exploratory tables to `reports/` and return a summary with one row per day."""
    data = Dataset(spark, data_dir)
    return _write_exploration_reports(
        Warehouse.at(spark, out_dir).within("reports"),
        rides.parse_trips(data["trips"]),
        rides.parse_daily_weather(data["daily_weather"]),
        data["station_listings"],
        status.with_times(data["status_readings"]),
    )


def explore_release_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the `exploration_report` analysis on the release archives, writing to `reports/archives/`.

    Each archive is extracted once for all four file kinds. Rejected records are quarantined in
    `rejects/release_archives`.
    """
    warehouse = Warehouse.at(spark, out_dir)
    archives = Dataset(spark, data_dir)["release_archives"]
    blocks = materialize(
        releases.extract_release_blocks(
            archives, "station", "status", "trip", "weather"
        )
    )
    parsers = [
        releases.station_lines,
        releases.status_lines,
        releases.trips,
        releases.daily_weather,
    ]
    listings, readings, trips, daily_weather = run_concurrently(
        spark, *[partial(materialize, parse(blocks)) for parse in parsers]
    )
    warehouse.quarantine("release_archives", releases.rejected(listings, readings))
    overview = _write_exploration_reports(
        warehouse.within("reports/archives"),
        trips,
        daily_weather.drop("archive_name", "release_tag"),
        releases.filter_valid_rows(listings).withColumn("landmark", col("city")),
        releases.filter_valid_rows(readings),
    )
    delete_materialized(blocks, listings, readings, trips, daily_weather)
    return overview
