"""What jobs leave on storage: rejects, exports and snapshots, also after reruns and made-up crashes."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from dockcast.plans import (
    ingest,
    scoring,
    scoring_sql,
    status,
    status_sql,
    weather,
    weather_sql,
)
from dockcast.sources.inputs import read_input
from dockcast.sources.schemas import HOURLY_WEATHER, PUBLICATION
from dockcast.sources.scratch import materialize, scratch_scope
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows, run_sql

EVENING_EPOCH_SECONDS = 1383440400


def read_csv_rows(directory: str) -> list[list[str]]:
    return [
        row
        for part in Path(directory).glob("part-*")
        for row in csv.reader(part.read_text("utf-8").splitlines())
    ]


def forecast(batch_id: str, **overrides) -> tuple:
    return (
        batch_id,
        "Cove",
        samples.make_weather_document(
            [samples.make_hourly_entry(EVENING_EPOCH_SECONDS, **overrides)]
        ),
    )


def crash_on_call(monkeypatch, method_name: str, call_number: int) -> None:
    """Patch a Warehouse method so that its nth call fails before writing anything."""
    original_write = getattr(Warehouse, method_name)
    calls = []

    def write_or_crash(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise OSError("made-up crash")
        return original_write(*args)

    monkeypatch.setattr(Warehouse, method_name, write_or_crash)


def test_stored_and_quarantined_counts_sum_to_input_count(spark, awkward_dir, out_dir):
    stored_df = status.status_history(spark, awkward_dir, out_dir)
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/status_readings")
    assert (
        stored_df.count() + rejects_df.count()
        == read_input(spark, awkward_dir, "status_readings").count()
    )
    reasons_df = rejects_df.select(isnull("station_id"), "reason").distinct()
    assert_same_rows(reasons_df, [(True, "no_station"), (False, "bad_time")])


def test_invalid_documents_are_quarantined_with_reason(spark, awkward_dir, out_dir):
    weather.ingest_weather_history(spark, awkward_dir, out_dir)
    invalid_docs_sql = f"SELECT file_path, verdict FROM ({weather_sql.WEATHER_DOC_CHECKS}) WHERE verdict <> 'valid'"
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/weather_docs")
    assert_same_rows(
        rejects_df.select("file_path", "reason"), run_sql(awkward_dir, invalid_docs_sql)
    )


def test_weather_csv_lines_are_kept_dropped_rejected_or_ignored(spark, inputs, out_dir):
    valid_line = "2013-10-01,Cove,37,-122,05:00,Clear,0,0,60,60,0.5,2,10,1013"
    lines = [
        valid_line,
        valid_line.replace("1013", ""),
        valid_line.replace("1013", "None"),
        valid_line.replace("Clear", "Rain, fog"),
        "x",
    ]
    stored_df = weather.transform_weather_csv(
        spark, inputs(weather_lines=list(enumerate(lines))), out_dir
    )
    assert to_sorted_rows(stored_df.select("line_no")) == [(0,)]
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/weather_lines")
    assert_same_rows(
        rejects_df, [(2, lines[2], "bad_value"), (3, lines[3], "field_count")]
    )
    ranges_df = spark.read.parquet(f"{out_dir}/reports/exported_weather_range")
    assert_same_rows(
        ranges_df, [(date(2013, 10, 1), "Cove", 60.0, 60.0, 1013.0, 1013.0, 1)]
    )


def test_flattened_history_is_readable_by_standard_csv_reader(
    spark, awkward_dir, out_dir
):
    entries = weather.flatten_weather_history(spark, awkward_dir, out_dir).collect()
    csv_rows = read_csv_rows(f"{out_dir}/exports/weather_history")
    records = [
        dict(zip(HOURLY_WEATHER.names, fields, strict=True)) for fields in csv_rows
    ]
    assert_same_rows(
        [
            (
                record["city"],
                record["summary"],
                float(record["humidity"]) if record["humidity"] else None,
            )
            for record in records
        ],
        [(entry.city, entry.summary or "", entry.humidity) for entry in entries],
    )


@pytest.mark.parametrize(
    ("budget", "days"), [(1, []), (2, [1]), (3, [1]), (4, [1, 2]), (5, [1, 2, 3])]
)
def test_backfill_stops_at_first_day_exceeding_request_budget(
    spark, inputs, out_dir, budget, days
):
    data_dir = inputs(
        weather_sites=[("Cove", 37.0, -122.0), ("Dune", 38.0, -121.0)],
        weather_docs=[
            ("2013-10-03/weather_Cove.json", samples.make_weather_document([]))
        ],
    )
    weather.weather_backfill_plan(
        spark,
        data_dir,
        out_dir,
        first_date=date(2013, 10, 1),
        last_date=date(2013, 10, 3),
        budget=budget,
    )
    requests_df = (
        spark.read.parquet(f"{out_dir}/weather_requests")
        .where("city = 'Dune'")
        .drop("reason")
    )
    assert_same_rows(
        requests_df, [(date(2013, 10, day), "Dune", 38.0, -121.0) for day in days]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.ingest_hourly_status, status_sql.HOURLY_STATUS),
        (weather.ingest_weather_history, weather_sql.CURATED_WEATHER),
        (weather.upsert_weather_history, weather_sql.MERGED_WEATHER),
        (scoring.score_forecast_batches, scoring_sql.BATCH_PREDICTIONS),
        (scoring.predict_and_publish, scoring_sql.PUBLISHED_PREDICTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_are_idempotent(spark, awkward_dir, out_dir, job, sql):
    job(spark, awkward_dir, out_dir)
    assert_same_rows(job(spark, awkward_dir, out_dir), run_sql(awkward_dir, sql))


def test_release_merge_is_order_independent_and_idempotent(spark, awkward_dir, out_dir):
    for tag in ["201508", "201402", "201408", "201402"]:
        merged_df = status.merge_status_releases(
            spark, awkward_dir, out_dir, release_tag=tag
        )
    assert_same_rows(merged_df, run_sql(awkward_dir, status_sql.MERGED_STATUS))


def test_merge_recovers_partition_lost_during_overwrite(
    spark, inputs, out_dir, monkeypatch
):
    readings = [
        (1, 1, 1, "2013-10-01 05:00:00", "201402"),
        (2, 2, 2, "2013-10-01 05:00:00", "201408"),
    ]
    data_dir = inputs(status_readings=readings)
    crash_on_call(monkeypatch, "replace_partitions", 2)
    with pytest.raises(OSError, match="made-up crash"):
        status.merge_status_releases(spark, data_dir, out_dir)
    for part in Path(out_dir, "merged_status").glob("*/part-*"):
        part.unlink()
    merged_df = status.merge_status_releases(
        spark, data_dir, out_dir, release_tag="201408"
    )
    assert_same_rows(merged_df, run_sql(data_dir, status_sql.MERGED_STATUS))


def test_snapshot_has_nine_fields_and_overwrites_only_its_batch_partition(
    spark, inputs, out_dir
):
    scoring.store_forecast_batches(
        spark,
        inputs(forecast_docs=[forecast("a"), forecast("b"), forecast("c")]),
        out_dir,
    )
    updated_dir = inputs(
        forecast_docs=[
            forecast("a", humidity=0),
            forecast("b", humidity=1),
            forecast("c", humidity=None),
        ]
    )
    for batch_id in "bc":
        scoring.store_forecast_batches(spark, updated_dir, out_dir, batch_id=batch_id)

    def make_expected_row(humidity):
        return [
            "Cove",
            "2013-11-02",
            "18:00",
            "60.5",
            humidity,
            "10.0",
            "1013.4",
            "0.0",
            "2.5",
        ]

    snapshots = [
        read_csv_rows(f"{out_dir}/forecasts/batch_id={batch_id}") for batch_id in "abc"
    ]
    assert snapshots == [[make_expected_row("0.75")], [make_expected_row("1.0")], []]
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/forecast_docs")
    assert_same_rows(
        rejects_df.select("batch_id", "entry_no", "reason"),
        [("c", 1, "incomplete_hour")],
    )


def test_requested_batch_is_published_with_all_fields(spark, inputs, out_dir):
    data_dir = inputs(
        forecast_docs=[forecast("a"), forecast("b")],
        station_listings=[samples.make_station_listing(1, name=None)],
    )
    scoring.predict_and_publish(spark, data_dir, out_dir, batch_id="a")
    (record,) = [
        json.loads(part.read_text())
        for part in Path(out_dir, "published").glob("*/part-*")
    ]
    assert list(record) == PUBLICATION.names
    assert (
        record["batch_id"],
        record["station_name"],
        record["margin"],
        record["prediction"],
    ) == ("a", None, 0, 0)
    with pytest.raises(ValueError, match="no forecast batch"):
        scoring.predict_and_publish(spark, data_dir, out_dir, batch_id="z")


def test_partial_write_failure_keeps_previous_version_current(spark, out_dir):
    warehouse = Warehouse.at(spark, out_dir)
    old_df = spark.range(3)
    new_df = spark.range(100)
    warehouse.add_edition("numbers", old_df)
    with pytest.raises(Exception, match="made-up crash"):
        warehouse.add_edition(
            "numbers", new_df.where("assert_true(id < 99, 'made-up crash') IS NULL")
        )
    assert_same_rows(warehouse.read_edition("numbers", old_df.schema), old_df)
    warehouse.add_edition("numbers", new_df)
    assert_same_rows(warehouse.read_edition("numbers", new_df.schema), new_df)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert run_concurrently(spark, lambda: materialize(outer_df).count()) == [3]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3
