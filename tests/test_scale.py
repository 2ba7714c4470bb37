"""Scalability tests for physical plans, data skew and approximate aggregations."""

import gzip
import random
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when
from dockcast.operators import releases, sizing
from dockcast.operators.joins import skew_join
from dockcast.operators.observations import observe
from dockcast.plans import (
    board,
    board_sql,
    ingest,
    monitoring,
    observations,
    observations_sql,
    rides,
    rides_sql,
    scoring,
    scoring_sql,
    stations,
    status,
    status_sql,
    training,
    weather,
)
from dockcast.sources.archives import unpack
from dockcast.sources.inputs import read_input
from dockcast.sources.schemas import MODEL_MEASURES
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "job",
    [
        observations.weather_observations,
        observations.observation_losses,
        status.daily_availability,
        status.empty_full_spells,
        status.availability_by_conditions,
        stations.station_changes,
        rides.trips_with_daily_weather,
        rides.lost_ride_estimate,
        rides.bike_relocations,
        weather.missing_weather_days,
        monitoring.prediction_flips,
        board.latest_predictions,
    ],
)
def test_report_plans_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, tiny_dir, no_broadcast, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir)).partition("===== Subqueries")[0]
    assert not re.findall(
        "Python|InArrow|InPandas|Broadcast|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [board.board_stations_by_city, board.board_slot_headers, board.board_weather_strip],
)
def test_board_plans_do_not_join_hours_to_stations(spark, tiny_dir, plan_of, job):
    plan = plan_of(job(spark, tiny_dir))
    assert not re.findall(
        r"keys \[1\]: \[city#\d+\]\nJoin type: Inner|station_weights", plan
    )


def test_preview_applies_limit_before_weather_join(spark, tiny_dir, plan_of):
    plan_tree = plan_of(rides.trip_weather_preview(spark, tiny_dir)).partition("\n\n")[
        0
    ]
    assert re.search("LeftOuter.*LeftSemi.*TakeOrdered", plan_tree, re.DOTALL)


def test_ingest_unpacks_each_archive_once(spark, tiny_dir, monkeypatch):
    unpacked_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            unpacked_count.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        releases,
        "unpack",
        lambda df, names: unpack(df.mapInArrow(count_rows, df.schema), names),
    )
    ingest.ingest_release_archives(spark, tiny_dir)
    assert (
        unpacked_count.value == read_input(spark, tiny_dir, "release_archives").count()
    )


def test_ingest_does_not_materialize_raw_text_of_valid_status_lines(
    spark, tiny_dir, out_dir, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(releases, "materialize", materialize_spy)
    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    hourly_count = ingest.ingest_release_archives(spark, tiny_dir, out_dir).count()
    other_count = sum(
        spark.read.parquet(f"{out_dir}/{table}").count()
        for table in ["stations", "rejects/release_archives"]
    )
    (lines_df,) = materialized_dfs
    assert (
        lines_df.count(),
        lines_df.where("line_text IS NULL AND reason IS NULL").count(),
    ) == (hourly_count + other_count, hourly_count)


def test_archives_to_predictions_joins_readings_and_weather_once(
    spark, tiny_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(training, "observe", Mock(wraps=training.observe))
    published_df = scoring.archives_to_predictions(spark, tiny_dir, out_dir)
    assert training.observe.call_count == 1
    warehouse = Warehouse.at(spark, out_dir)
    observations_df = training.read_curated_observations(
        warehouse, ingest.read_imported_stations(warehouse)
    )
    expected = dict(to_sorted_rows(observations_df.groupBy("station_id").count()))
    counts = to_sorted_rows(
        published_df.select("station_id", "observation_count").distinct()
    )
    assert counts and counts == [
        (station_id, expected.get(station_id, 0)) for station_id, _ in counts
    ]


@pytest.mark.parametrize("weather_hours", [10**3, 10**9])
def test_deduplication_and_weather_join_share_one_shuffle_of_readings(
    spark, plan_of, weather_hours
):
    hour_exprs = [
        "date_from_unix_date(int(id % 1000)) AS local_date",
        "string(id % 24) AS local_time",
    ]
    availability_exprs = [
        "int(id % 7) AS bikes_available",
        "int(id % 9) AS docks_available",
    ]
    measure_exprs = [f"id / 3 AS {name}" for name in MODEL_MEASURES]
    readings_df = spark.range(10**10).selectExpr(
        "id % 101 AS station_id", *availability_exprs, *hour_exprs
    )
    stations_df = spark.range(101).selectExpr(
        "id AS station_id", "string(id % 11) AS city"
    )
    weather_df = spark.range(weather_hours).selectExpr(
        "string(id % 11) AS city", *hour_exprs, *measure_exprs
    )
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#\d+, (\w+)#\d+, (\w+)#",
        plan_of(observe(readings_df, stations_df, weather_df)),
    )
    assert shuffle_keys == [("city", "local_date", "local_time")] * 2


def test_large_csv_written_by_one_task_is_read_in_multiple_partitions(
    spark, out_dir, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1m")
    df = spark.range(0, 600_000, numPartitions=1).withColumn("note", lit("two\nlines"))
    stored_df = Warehouse.at(spark, out_dir).overwrite("long", df, "csv", header=True)
    partition_counts = to_sorted_rows(
        stored_df.where(col("note") == "two\nlines")
        .groupBy(spark_partition_id())
        .count()
    )
    assert sorted(count for _, count in partition_counts) == [100_000, 250_000, 250_000]


def test_training_export_is_complete_and_compressed(spark, small_dir, out_dir):
    exported_df = observations.export_training_set(spark, small_dir, out_dir)
    compressed_parts = [
        path.read_bytes()
        for path in Path(out_dir, "exports/training_set").glob("part-*")
    ]
    csv_texts = [gzip.decompress(part).decode() for part in compressed_parts]
    assert {text.partition("\n")[0] for text in csv_texts} == {
        ",".join(exported_df.columns)
    }
    expected = run_sql(small_dir, observations_sql.WEATHER_OBSERVATIONS)
    assert sum(text.count("\n") - 1 for text in csv_texts) == expected.num_rows
    assert 6 * sum(map(len, compressed_parts)) < sum(map(len, csv_texts))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    trip_stats_plan = plan_of(rides.daily_trip_stats(spark, tiny_dir))
    assert (
        "ReadSchema: struct<duration_seconds:int,start_text:string>" in trip_stats_plan
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(batch_id,",
        plan_of(scoring.forecast_by_station(spark, tiny_dir)),
    )


def test_readings_are_partially_deduplicated_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        status.station_week_profile(spark, tiny_dir)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, settings, hot_key
):
    settings("spark.sql.adaptive.enabled", "false")
    skewed_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    facts_df = spark.range(0, 60_000, numPartitions=60).select(skewed_key.alias("key"))
    lookup_df = spark.range(900).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert (
        max(
            count
            for _, count in to_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 20_000
    )
    single_partition_df = spark.range(0, 60_000, numPartitions=1).select(
        skewed_key.alias("key")
    )
    joined_df = skew_join(
        single_partition_df, lookup_df, ["key"], "left", in_file_order=True
    )
    assert (
        max(
            count
            for _, count in to_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 20_000
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (observations.weather_observations, observations_sql.WEATHER_OBSERVATIONS),
        (status.status_with_release_station, status_sql.STATUS_WITH_RELEASE_STATION),
        (status.availability_by_conditions, status_sql.AVAILABILITY_BY_CONDITIONS),
        (rides.trips_with_daily_weather, rides_sql.TRIPS_WITH_DAILY_WEATHER),
        (rides.city_hourly_rides_weather, rides_sql.CITY_HOURLY_RIDES_WEATHER),
        (scoring.forecast_by_station, scoring_sql.FORECAST_BY_STATION),
        (board.availability_board, board_sql.AVAILABILITY_BOARD),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, no_broadcast, job, sql
):
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, sql))


@pytest.mark.parametrize(
    ("keys", "partitions", "join"),
    [
        (10**3, 8, "BroadcastHashJoin"),
        (5 * 10**6, 64, "ShuffledHashJoin"),
        (5 * 10**6, 8, "SortMergeJoin"),
        (10**9, 64, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_size(
    spark, settings, plan_of, keys, partitions, join
):
    settings("spark.sql.shuffle.partitions", str(partitions))
    assert join in plan_of(
        spark.range(10**10).join(sizing.prepare_lookup(spark.range(keys)), "id")
    )


def test_large_tables_are_not_repartitioned(spark, plan_of):
    assert "Exchange" not in plan_of(
        sizing.repartition_if_small(spark.range(10**10), "id", 1000)
    )


@pytest.fixture
def busy_dir(inputs):
    """Generate synthetic data with more rides and ZIP codes than the sketches can represent exactly."""
    rng = random.Random(5)
    durations_and_zips = [
        (int(rng.paretovariate(1) * 60), str(rng.randrange(10**5)))
        for _ in range(60_000)
    ]
    trips = [
        (n, duration, "10/1/2013 5:00", "", n % 3, "", "", 0, 0, "", zip_text, "1")
        for n, (duration, zip_text) in enumerate(durations_and_zips)
    ]
    listings = [
        (n, "", 0.0, 0.0, 9, city, "", "1")
        for n, city in enumerate(["Cove", "Cove", "Dune"])
    ]
    return inputs(trips=trips, station_listings=listings)


@pytest.mark.parametrize("folder", ["busy_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_durations_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    valid_rides_sql = f"FROM ({rides_sql.RIDES}) WHERE local_date IS NOT NULL AND duration_seconds IS NOT NULL"
    durations_by_day = dict(
        to_sorted_rows(
            run_sql(
                data_dir,
                f"SELECT local_date, list(duration_seconds) {valid_rides_sql} GROUP BY ALL",
            )
        )
    )
    estimates = to_sorted_rows(rides.approx_trip_duration_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == {
        day: len(durations) for day, durations in durations_by_day.items()
    }
    for day, count, *quantiles in estimates:
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in durations_by_day[day]
            assert (
                sum(duration < estimate for duration in durations_by_day[day])
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(duration <= estimate for duration in durations_by_day[day])
                >= (probability - 0.002) * count - 1
            )


@pytest.mark.parametrize("folder", ["busy_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_zip_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_sql = "count(*), count(*) - count(zip_code), count(DISTINCT zip_code)"
    sql = f"SELECT city, {counts_sql} FROM ({rides_sql.CITY_RIDES}) GROUP BY ROLLUP (city) HAVING count(*) > 0"
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03))
        for row in to_sorted_rows(run_sql(data_dir, sql))
    ]
    assert to_sorted_rows(rides.approx_distinct_zips(spark, data_dir)) == expected
