"""Jobs that process stations and the sites for which weather data is requested."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import sites, stations
from dockcast.plans.dataset import Dataset


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings to the latest row per station, as used for training and scoring."""
    return Dataset(spark, data_dir).stations()


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each station across all releases."""
    return stations.get_distinct_versions(Dataset(spark, data_dir)["station_listings"])


def city_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each city's stations, for use as the location in weather requests."""
    return stations.compute_city_centroids(Dataset(spark, data_dir)["station_listings"])


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations added, removed, moved, renamed or resized in each release."""
    return stations.detect_changes(Dataset(spark, data_dir)["station_listings"])


def nearest_weather_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that are closer to another city's weather site than to their own."""
    data = Dataset(spark, data_dir)
    return sites.find_nearest_site(data.stations(), data["weather_sites"])


def cluster_weather_sites(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Propose better weather sites by clustering the stations, with the current sites as initial centroids."""
    data = Dataset(spark, data_dir)
    return sites.cluster_sites(data.stations(), data["weather_sites"], iterations)
