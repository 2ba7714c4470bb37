"""End-to-end tests from release archives to reports, weather requests and published predictions, on synthetic data."""

from datetime import date

import pytest

from dockcast.plans import ingest, releases, rides, scoring, training, weather
from dockcast.plans.dataset import Dataset
from dockcast.sources.inputs import read_input
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows

RELEASE = {
    "201408_station_data.csv": "header\n1,Mill,10,20,15,Alder Bay,8/6/2013\n2,Pier,12,22,15,Alder Bay,\n3,broken",
    "201408_status_data.csv": "header\n1,0,5,2013-10-01 08:00:00\n1,2,5,2013-10-01 08:01:00\n9,1,0,2013-10-02 08:07:00",
    "in/201408_trip_data.csv": (
        "Trip ID,Duration,Start Date,Start Station,a,b,c,d,e,Type,Zip\n"
        "1,60,10/1/2013 8:00,Mill,,,,,,Customer,501\n2,90,10/1/2013 9:00,Mill,,,,,,Customer,9\n3,30,soon"
    ),
}
WEATHER = {
    "201408_weather_data.csv": "PDT,Mean TemperatureF,Zip\n10/1/2013,60,00501\n10/1/2013,61,501"
}
ARCHIVES = [
    ("a.zip", samples.make_zip_archive(RELEASE)),
    ("b.zip", samples.make_zip_archive(WEATHER)),
    ("cut.zip", b"PK"),
]


def test_exploration_aggregates_across_archives(spark, inputs, out_dir):
    overview_df = rides.explore_release_archives(
        spark, inputs(release_archives=ARCHIVES), out_dir
    )
    assert_same_rows(
        overview_df,
        [
            (date(2013, 10, 1), 2, 75.0, 2, 1, 2, 0.5, 0.0),
            (date(2013, 10, 2), 0, None, 0, 1, 1, 0.0, 1.0),
            (None, 1, 30.0, 0, 0, 0, None, None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/reports/archives/city_centroids"),
        [("Alder_Bay", 11.0, 21.0, 2)],
    )
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/release_archives").select(
        "archive_name", "reason"
    )
    assert_same_rows(rejects_df, [("a.zip", "field_count"), ("cut.zip", "bad_archive")])


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_exploration_ride_count_matches_archive_trips(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    total_rides = sum(
        day.ride_count
        for day in rides.explore_release_archives(spark, data_dir).collect()
    )
    assert total_rides == releases.archive_trips(spark, data_dir).count()


def test_registers_new_weather_sites_and_preserves_existing_sites(
    spark, inputs, out_dir
):
    data_dir = inputs(
        release_archives=ARCHIVES,
        station_listings=[
            samples.make_station_listing(
                1, "Alder Bay", name="Mill", latitude=10.0, longitude=20.0
            ),
            samples.make_station_listing(
                1, "Alder Bay", name="Old Mill", latitude=14.0, longitude=24.0
            ),
            samples.make_station_listing(4, "Cove"),
            samples.make_station_listing(5, ""),
            samples.make_station_listing(6, "Nowhere", latitude=91.0),
        ],
        weather_sites=[("Cove", 1.0, 2.0), ("Dune", 3.0, 4.0)],
        weather_docs=[
            (f"2013-10-0{day}/weather_Cove.json", samples.make_weather_document([]))
            for day in (1, 2)
        ],
    )
    date_range = {"first_date": date(2013, 10, 1), "last_date": date(2013, 10, 2)}
    assert_same_rows(
        weather.register_weather_sites(spark, data_dir, out_dir, **date_range),
        [
            ("Alder_Bay", 12.0, 22.0, True, 2, 2),
            ("Cove", 1.0, 2.0, False, 1, 0),
            ("Dune", 3.0, 4.0, False, 0, 2),
        ],
    )
    assert read_input(spark, out_dir, "weather_sites").count() == 3
    assert spark.read.parquet(f"{out_dir}/missing_weather").count() == 4


def test_predictions_include_archive_stations_and_training_preserves_ingested_tables(
    spark, small_dir, out_dir
):
    def count_ingested_rows() -> dict[str, int]:
        return {
            table: spark.read.parquet(f"{out_dir}/{table}").count()
            for table in expected_counts
        }

    expected_counts = dict(
        to_sorted_rows(
            ingest.ingest_all_sources(spark, small_dir).select(
                "table_name", "row_count"
            )
        )
    )
    predictions = scoring.archives_to_predictions(spark, small_dir, out_dir).toPandas()
    archive_stations = releases.archive_stations(spark, small_dir).toPandas()
    assert set(
        archive_stations.station_id[archive_stations.city.isin(predictions.city)]
    ) < set(predictions.station_id)
    assert (
        predictions.observation_count[
            predictions.station_id.isin(archive_stations.station_id)
        ].max()
        > 0
    )
    observation_counts = dict(
        Dataset(spark, small_dir).observations().groupBy("station_id").count().collect()
    )
    non_archive_predictions = predictions[
        ~predictions.station_id.isin(archive_stations.station_id)
    ]
    assert (
        non_archive_predictions.observation_count
        == non_archive_predictions.station_id.map(observation_counts).fillna(0)
    ).all()
    assert not predictions.duplicated(["station_id", "local_date", "local_time"]).any()
    assert (predictions.prediction == (predictions.margin > 0)).all()

    curated_predictions = scoring.predict_from_curated(
        spark, small_dir, out_dir
    ).toPandas()
    assert sorted(curated_predictions.margin) == sorted(predictions.margin)
    training.train_empty_model(spark, small_dir, out_dir)
    assert count_ingested_rows() == expected_counts
