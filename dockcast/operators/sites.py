"""Geospatial operators for stations and weather sites: nearest-neighbor search and clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    cos,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from dockcast.operators.joins import skew_join
from dockcast.operators.nearest import MAX_BROADCAST_SITES, find_nearest_candidates
from dockcast.sources.scratch import materialize, delete_materialized

EARTH_RADIUS_KM = 6371.0

# Exceeds the maximum distance between unit vectors, which keeps time slots separate in the search.
_SLOT_SPACING = 4.0

# Convergence tolerance: floating-point summation order can change a mean coordinate by this much.
_ROUNDING_DEGREES = 1e-12


def _filter_valid_coordinates(locations: DataFrame) -> DataFrame:
    return locations.where(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )


def _deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by coordinates, keeping the first by name to match the nearest-site tie-breaker."""
    by_coordinates = sites.groupBy(
        col("latitude").alias("site_latitude"), col("longitude").alias("site_longitude")
    )
    return by_coordinates.agg(F.min("city").alias("site"))


def _with_unit_vector(locations: DataFrame, prefix: str = "") -> DataFrame:
    """Add unit vector columns `x`, `y` and `z`, whose Euclidean distances preserve great-circle ordering."""
    latitude = radians(f"{prefix}latitude")
    longitude = radians(f"{prefix}longitude")
    return locations.withColumns(
        {
            f"{prefix}x": cos(latitude) * cos(longitude),
            f"{prefix}y": cos(latitude) * sin(longitude),
            f"{prefix}z": sin(latitude),
        }
    )


def _distance_to_site_km() -> Column:
    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(col(f"site_{axis}") - col(axis)) / 2), 2)

    longitude_term = (
        cos(radians("latitude"))
        * cos(radians("site_latitude"))
        * haversine("longitude")
    )
    half_chord = sqrt(haversine("latitude") + longitude_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def add_missing_city_sites(sites: DataFrame, parsed_listings: DataFrame) -> DataFrame:
    """Add a site for each city without one, located at the centroid of its station versions."""
    version_columns = [
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "dock_count",
        "city",
        "installed_date",
    ]
    versions = (
        _filter_valid_coordinates(parsed_listings)
        .where(col("city") != "")
        .select(*version_columns)
        .distinct()
    )
    city_centroids = versions.groupBy("city").agg(
        avg("latitude").alias("mean_latitude"),
        avg("longitude").alias("mean_longitude"),
        count_distinct("station_id").alias("station_count"),
    )
    return sites.join(city_centroids, "city", "full").select(
        "city",
        *[
            coalesce(axis, f"mean_{axis}").alias(axis)
            for axis in ["latitude", "longitude"]
        ],
        isnull("latitude").alias("is_new"),
        zeroifnull("station_count").alias("station_count"),
    )


def find_nearest_site(
    stations: DataFrame,
    sites: DataFrame,
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Find each station's nearest weather site by great-circle distance and compare it with its city's site."""
    station_columns = ["station_id", "city", "latitude", "longitude"]
    sites = _filter_valid_coordinates(sites)
    candidates = find_nearest_candidates(
        _with_unit_vector(_filter_valid_coordinates(stations).select(*station_columns)),
        _with_unit_vector(_deduplicate_sites(sites), "site_"),
        ["station_id"],
        [(axis, f"site_{axis}") for axis in "xyz"],
        max_broadcast_sites,
    )
    nearest = candidates.groupBy(*station_columns).agg(
        F.min(struct(_distance_to_site_km().alias("km"), "site")).alias("nearest")
    )
    city_sites = sites.withColumnsRenamed(
        {"latitude": "site_latitude", "longitude": "site_longitude"}
    )
    return skew_join(nearest, city_sites, ["city"], "left").select(
        "station_id",
        "city",
        col("nearest.site").alias("nearest_city"),
        col("nearest.km").alias("nearest_km"),
        _distance_to_site_km().alias("own_km"),
        col("nearest.site").eqNullSafe(col("city")).alias("is_own"),
    )


def find_nearest_available(
    slot_predictions: DataFrame,
    stations: DataFrame,
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """For each station and `slot_no` predicted empty, find the nearest station predicted to have bikes.

    The alternative is null if the station lacks valid coordinates, or if no station with valid coordinates
    has bikes in that slot. All slots are searched at once, separated by an offset in a fourth dimension.
    """
    keys = ["station_id", "slot_no", "local_date", "local_time"]
    coordinates = _filter_valid_coordinates(stations).select(
        "station_id", "latitude", "longitude"
    )
    predictions = materialize(
        slot_predictions.select(*keys, "prediction").join(
            coordinates, "station_id", "left"
        )
    )
    geolocated = predictions.where(isnotnull("latitude")).withColumn(
        "layer", col("slot_no") * _SLOT_SPACING
    )
    site_columns = [
        col(axis).alias(f"site_{axis}") for axis in ["latitude", "longitude", "layer"]
    ]
    available_stations = (
        geolocated.where(col("prediction") == 0)
        .groupBy(*site_columns)
        .agg(F.min("station_id").alias("site"))
    )
    candidates = find_nearest_candidates(
        _with_unit_vector(geolocated.where(col("prediction") == 1)),
        _with_unit_vector(available_stations, "site_"),
        ["station_id", "slot_no"],
        [(axis, f"site_{axis}") for axis in ["x", "y", "z", "layer"]],
        max_broadcast_sites,
    )
    nearest = F.min(
        struct(
            _distance_to_site_km().alias("distance_km"),
            col("site").alias("alternative_id"),
        )
    )
    alternatives = (
        candidates.where(col("layer") == col("site_layer"))
        .groupBy(*keys)
        .agg(nearest.alias("nearest"))
    )
    empty_stations = predictions.where(col("prediction") == 1)
    return empty_stations.join(alternatives, keys, "left").select(
        *keys, "nearest.alternative_id", "nearest.distance_km"
    )


def cluster_sites(
    stations: DataFrame,
    sites: DataFrame,
    max_iterations: int,
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Run k-means on stations, with sites as initial centroids, until convergence or `max_iterations`.

    Spark ML's `KMeans` does not accept initial centroids and requires every task to hold all centroids.
    """
    weighted_points = materialize(
        _filter_valid_coordinates(stations).groupBy("latitude", "longitude").count()
    )
    centroids = materialize(
        _filter_valid_coordinates(sites).withColumn(
            "station_count", lit(0).cast("bigint")
        )
    )
    axes = [("latitude", "site_latitude"), ("longitude", "site_longitude")]
    delta_lat, delta_lon = (
        col(point_axis) - col(site_axis) for point_axis, site_axis in axes
    )
    nearest_site = F.min(struct(delta_lat * delta_lat + delta_lon * delta_lon, "site"))[
        "site"
    ].alias("city")

    def weighted_mean(axis: str) -> Column:
        """Compute the new coordinate. The old centroid has zero weight and is the fallback for an empty cluster."""
        mean = try_divide(F.sum(col(axis) * col("count")), F.sum("count"))
        return coalesce(mean, F.min(axis)).alias(axis)

    def centroid_shift(axis: str) -> Column:
        return F.abs(weighted_mean(axis) - F.max(when(col("count") == 0, col(axis))))

    has_moved = (
        greatest(centroid_shift("latitude"), centroid_shift("longitude"))
        > _ROUNDING_DEGREES
    ).alias("has_moved")
    aggregations = [
        weighted_mean("latitude"),
        weighted_mean("longitude"),
        F.sum("count").alias("station_count"),
        has_moved,
    ]
    for _ in range(max_iterations):
        candidates = find_nearest_candidates(
            weighted_points,
            _deduplicate_sites(centroids),
            ["latitude", "longitude"],
            axes,
            max_broadcast_sites,
        )
        assignments = candidates.groupBy(*weighted_points.columns).agg(nearest_site)
        zero_weight_centroids = centroids.select(
            "latitude", "longitude", lit(0).alias("count"), "city"
        )
        previous_centroids = centroids
        centroids = materialize(
            assignments.unionByName(zero_weight_centroids)
            .groupBy("city")
            .agg(*aggregations)
        )
        delete_materialized(previous_centroids, candidates)
        if centroids.where("has_moved").isEmpty():
            break
    delete_materialized(weighted_points)
    return centroids.drop("has_moved")
