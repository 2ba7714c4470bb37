"""Test nearest-site search and k-means clustering against brute-force reference implementations."""

import math
import random

import pytest

from dockcast.defaults import BOARD_SLOTS
from dockcast.operators import board, nearest, sites
from dockcast.operators.nearest import MAX_BROADCAST_SITES
from dockcast.plans import board_sql
from dockcast.plans import stations as jobs
from dockcast.plans.dataset import Dataset
from dockcast.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_station_listing


def filter_valid_coordinates(df):
    non_null_rows = [
        row for row in df.collect() if None not in (row.latitude, row.longitude)
    ]
    return [
        row
        for row in non_null_rows
        if abs(row.latitude) <= 90 and abs(row.longitude) <= 180
    ]


def haversine_km(origin, target):
    delta_lat = math.radians(target.latitude - origin.latitude)
    delta_lon = math.radians(target.longitude - origin.longitude)
    lon_term = (
        math.cos(math.radians(origin.latitude))
        * math.cos(math.radians(target.latitude))
        * math.sin(delta_lon / 2) ** 2
    )
    return (
        2 * 6371 * math.asin(min(1, math.sqrt(math.sin(delta_lat / 2) ** 2 + lon_term)))
    )


def brute_force_nearest_sites(dataset):
    sites_by_city = {
        site.city: site for site in filter_valid_coordinates(dataset["weather_sites"])
    }
    for station in (
        filter_valid_coordinates(dataset.stations()) if sites_by_city else []
    ):
        nearest_km, nearest_city = min(
            (haversine_km(station, site), site.city) for site in sites_by_city.values()
        )
        own_city_km = (
            haversine_km(station, sites_by_city[station.city])
            if station.city in sites_by_city
            else None
        )
        yield station.station_id, station.city, nearest_city, nearest_km, own_city_km, nearest_city == station.city


def brute_force_centroids(dataset, iterations):
    centroids = {
        site.city: (site.latitude, site.longitude)
        for site in filter_valid_coordinates(dataset["weather_sites"])
    }
    points = (
        [
            (station.latitude, station.longitude)
            for station in filter_valid_coordinates(dataset.stations())
        ]
        if centroids
        else []
    )
    for _ in range(iterations):
        clusters = {city: [] for city in centroids}
        for lat, lon in points:
            _, city = min(
                ((lat - site_lat) ** 2 + (lon - site_lon) ** 2, city)
                for city, (site_lat, site_lon) in centroids.items()
            )
            clusters[city].append((lat, lon))
        centroids |= {
            city: [sum(axis) / len(members) for axis in zip(*members)]
            for city, members in clusters.items()
            if members
        }
    return [(city, *centroids[city], len(clusters[city])) for city in centroids]


@pytest.fixture
def world(spark, inputs):
    """Build a global dataset with a dense cluster, distance ties, polar and antimeridian points, and location skew."""
    rng = random.Random(3)

    def sample_global_point():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    def sample_cluster_point():
        return rng.gauss(37, 0.01), rng.gauss(-122, 0.01)

    site_rows = [(f"Far_{n}", *sample_global_point()) for n in range(40)] + [
        (f"Near_{n}", *sample_cluster_point()) for n in range(200)
    ]
    site_rows += [
        ("b_twin", 5.0, 5.0),
        ("B_twin", 5.0, 5.0),
        ("West", -20.0, 30.75),
        ("East", -20.0, 31.25),
    ]
    site_rows += [
        ("Dateline", 0.0, 179.99),
        ("Pole", 90.0, 0.0),
        ("Nowhere", 95.0, 0.0),
    ]
    points = (
        [sample_global_point() for _ in range(150)]
        + [sample_cluster_point() for _ in range(150)]
        + [(37.0, -122.0)] * 150
    )
    points += [
        (5.0, 5.0),
        (-20.0, 31.0),
        (0.0, -179.99),
        (89.9, 100.0),
        (None, 3.0),
        (3.0, 181.0),
        (math.nan, 0.0),
    ]
    listings = [
        make_station_listing(
            station_id,
            rng.choice([None, "Unknown", "Nowhere", "Near 1", "East"]),
            latitude=lat,
            longitude=lon,
        )
        for station_id, (lat, lon) in enumerate(points)
    ]
    return Dataset(spark, inputs(weather_sites=site_rows, station_listings=listings))


@pytest.mark.parametrize("broadcast_sites", [MAX_BROADCAST_SITES, 60, 0])
def test_nearest_site_matches_brute_force(world, broadcast_sites):
    actual_df = sites.find_nearest_site(
        world.stations(), world["weather_sites"], broadcast_sites
    )
    assert_same_rows(actual_df, list(brute_force_nearest_sites(world)))


@pytest.mark.parametrize(
    ("broadcast_sites", "iterations"), [(MAX_BROADCAST_SITES, 10), (0, 2)]
)
def test_clustering_matches_brute_force(world, broadcast_sites, iterations):
    actual_df = sites.cluster_sites(
        world.stations(), world["weather_sites"], iterations, broadcast_sites
    )
    assert_same_rows(actual_df, brute_force_centroids(world, iterations))


def test_join_based_search_finds_nearest_available_stations(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    predictions_df = board.filter_to_horizon(
        dataset.predictions(batch_id=dataset.newest_batch()), BOARD_SLOTS
    )
    expected = run_sql(small_dir, board_sql.NEAREST_AVAILABLE_STATION)
    assert_same_rows(
        sites.find_nearest_available(predictions_df, dataset.stations(), 0), expected
    )


def test_grid_is_refined_only_for_points_near_dense_clusters(world, monkeypatch):
    stations_per_level = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "_cell" in materialized_df.columns:
            stations_per_level.append(
                materialized_df.select("station_id").distinct().count()
            )
        return materialized_df

    monkeypatch.setattr(nearest, "materialize", materialize_spy)
    sites.find_nearest_site(
        world.stations().where("station_id < 160"), world["weather_sites"], 60
    )
    assert stations_per_level[0] == 160 and 10 <= max(stations_per_level[1:]) < 25


def test_join_based_search_handles_single_site(spark, inputs):
    dataset = Dataset(
        spark,
        inputs(
            weather_sites=[("Cove", -37.0, 58.0)],
            station_listings=[make_station_listing(1)],
        ),
    )
    assert_same_rows(
        sites.find_nearest_site(dataset.stations(), dataset["weather_sites"], 0),
        list(brute_force_nearest_sites(dataset)),
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_site_jobs_match_brute_force(spark, request, folder):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    assert_same_rows(
        jobs.nearest_weather_site(spark, dataset.data_dir),
        list(brute_force_nearest_sites(dataset)),
    )
    assert_same_rows(
        jobs.cluster_weather_sites(spark, dataset.data_dir),
        brute_force_centroids(dataset, 10),
    )


def test_nearest_weather_site_is_empty_without_sites(spark, inputs):
    assert (
        jobs.nearest_weather_site(
            spark, inputs(station_listings=[make_station_listing(1)])
        ).count()
        == 0
    )
