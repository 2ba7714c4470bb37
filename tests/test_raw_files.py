"""Tests for loading raw files into input tables. All file contents are synthetic."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from dockcast.plans import landing, weather
from dockcast.sources import files
from dockcast.sources.inputs import read_input
from tests import samples
from tests.compare import assert_same_rows

TRIP_HEADER = "Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #"

RAW_FILE_CONTENTS = {
    "weather/2013-09-01/weather_Alder Bay+%41.json": samples.make_weather_document(
        []
    ).replace(",", ",\n"),
    "weather/2013-09-02/weather_Cove.json": "",
    "weather/2013-09-02/partial.tmp": "{",
    "forecasts/2013-11-02-17-00/Cove.json": "{}",
    "forecasts/notes.txt": "not a forecast",
    "archives/one.zip": samples.make_zip_archive({"README.txt": "hello"}),
    "archives/blank.zip": b"",
    "archives/_two.zip": samples.make_zip_archive({"README.txt": "hidden from Spark"}),
    "archives/inner/THREE.ZIP": samples.make_zip_archive({"README.txt": "upper case"}),
    "archives/notes.txt": "not an archive",
    "weather.csv": "first\n\nthird,line\n",
    "sites.csv": "city,lat,long\nCove,37.5,-122\n",
    "releases/201402_station_data.csv": 'a,b,c,d,e,f,g\r\n2,"Mill, ""Old"" ",37.25,-122,15,Alder Bay,8/6/2013\r\n',
    "releases/201408_station_data.csv": "other,names\n2,Mill,37.25,-122,tbd,Cove,8/6/2013\n\n3,closed\n",
    "releases/201402_status_data.csv": '"id","b","d","t"\n"2","0","15","2013/08/29 12:00:01"\n'
    * 2,
    "releases/201402_trip_data.csv": (
        f"{TRIP_HEADER},Rider Class,Zip Code\n1,NA,8/29/2013 9:08,A,2,,B,3,7,Customer,94107"
    ),
    "releases/201508_trip_data.csv": f"{TRIP_HEADER},Subscriber Type,Postal,Pass\n2,60,,A,2,,B,3,7,Subscriber,nil,day",
    "releases/201402_weather_data.csv": "Date,Mean_Temperature_F,zip\n8/29/2013,68,94107\n",
    "releases/201408_weather_data.csv": "PDT, Mean TemperatureF,Zip\n3/1/2014,NA,94107\n",
    "releases/201508_weather_data.csv": "PDT,Max Gust,Mean TemperatureF,Events,Zip\n9/1/2014,21,70,Fog,95113\n",
}


def write_raw_files(base_dir, contents: dict) -> str:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_raw_files(tmp_path_factory.mktemp("raw files"), RAW_FILE_CONTENTS)


def test_landing_populates_every_input_table(spark, raw_dir, out_dir):
    expected = {
        "weather_docs": [
            (path.removeprefix("weather/"), text)
            for path, text in RAW_FILE_CONTENTS.items()
            if "weather/" in path
        ],
        "forecast_docs": [("2013-11-02-17-00", "Cove", "{}")],
        "release_archives": [
            (name, RAW_FILE_CONTENTS[f"archives/{name}"])
            for name in ["one.zip", "blank.zip", "_two.zip", "inner/THREE.ZIP"]
        ],
        "weather_lines": [(1, "first"), (2, ""), (3, "third,line")],
        "weather_sites": [("Cove", 37.5, -122.0)],
        "station_listings": [
            (2, 'Mill, "Old" ', 37.25, -122.0, 15, "Alder Bay", "8/6/2013", "201402")
        ],
        "status_readings": [(2, 0, 15, "2013/08/29 12:00:01", "201402")] * 2,
        "trips": [
            (
                1,
                None,
                "8/29/2013 9:08",
                "A",
                2,
                None,
                "B",
                3,
                7,
                "Customer",
                "94107",
                "201402",
            ),
            (2, 60, None, "A", 2, None, "B", 3, 7, "Subscriber", "nil", "201508"),
        ],
        "daily_weather": [
            ("94107", "8/29/2013", None, 68, None, None, None, "201402"),
            ("94107", "3/1/2014", None, None, None, None, None, "201408"),
            ("95113", "9/1/2014", None, 70, None, None, "Fog", "201508"),
        ],
    }
    counts_df = landing.land_raw_files(spark, raw_dir, out_dir)
    for table, rows in expected.items():
        assert_same_rows(read_input(spark, out_dir, table), rows)
    assert_same_rows(
        counts_df, [(table, len(rows)) for table, rows in expected.items()]
    )
    reasons_df = spark.read.parquet(f"{out_dir}/rejects/station_files").select("reason")
    assert_same_rows(reasons_df, [("bad_value",), ("field_count",)])
    validation_df = weather.weather_doc_checks(spark, out_dir).select("city", "verdict")
    assert_same_rows(validation_df, [("Alder Bay+%41", "valid"), ("Cove", "empty")])


def test_loads_missing_values_as_nulls_and_rejects_only_malformed_lines(
    spark, tmp_path, out_dir
):
    reordered_header = (
        TRIP_HEADER.replace("Trip ID,Duration", "Duration,Trip ID")
        + ",Zip Code,Subscriber Type"
    )
    lines_by_kind = {
        "station": ["header", "2,,,,,,", ",No id,37,-122,15,Cove,"],
        "status": ["header", ",,3,2013-10-01 08:00:00", "2,many,3,2013-10-01 08:00:00"],
        "trip": [
            reordered_header,
            "600,1,,A,2,,B,3,,94107,Customer",
            "garbage",
            "60,2,,A,,2,,B,3,7,1,Customer",
            "60,,,,,,,,,,",
        ],
        "weather": [
            "PDT,Mean TemperatureF,Zip",
            "9/1/2014,,95113",
            "9/2/2014,warm,95113",
            "9/3/2014,70",
        ],
    }
    raw_files = {
        f"releases/201408_{kind}_data.csv": "\n".join(file_lines)
        for kind, file_lines in lines_by_kind.items()
    }
    landing.land_raw_files(spark, write_raw_files(tmp_path / "raw", raw_files), out_dir)
    expected_rows = {
        "station_listings": (2, None, None, None, None, None, None),
        "status_readings": (None, None, 3, "2013-10-01 08:00:00"),
        "trips": (1, 600, None, "A", 2, None, "B", 3, None, "Customer", "94107"),
        "daily_weather": ("95113", "9/1/2014", None, None, None, None, None),
    }
    expected_reasons = {
        "station": ["bad_value"],
        "status": ["bad_value"],
        "trip": ["field_count", "field_count", "bad_value"],
        "weather": ["bad_value", "field_count"],
    }
    for (table, row), kind in zip(expected_rows.items(), lines_by_kind):
        assert_same_rows(read_input(spark, out_dir, table), [(*row, "201408")])
        rejects_df = spark.read.parquet(f"{out_dir}/rejects/{kind}_files").select(
            "line_text", "reason"
        )
        assert_same_rows(
            rejects_df,
            list(zip(lines_by_kind[kind][2:], expected_reasons[kind], strict=True)),
        )


def test_tables_round_trip_through_release_files(spark, small_dir, tmp_path, out_dir):
    kind_by_table = {"station_listings": "station", "status_readings": "status"}
    (tmp_path / "releases").mkdir()
    for table, kind in kind_by_table.items():
        rows = pq.read_table(f"{small_dir}/{table}.parquet")
        for tag in samples.RELEASES:
            release_rows = rows.filter(pc.field("release_tag") == tag).drop_columns(
                "release_tag"
            )
            csv.write_csv(release_rows, tmp_path / f"releases/{tag}_{kind}_data.csv")
    landing.land_raw_files(spark, str(tmp_path), out_dir)
    for table in kind_by_table:
        actual_df = read_input(spark, out_dir, table)
        expected_df = read_input(spark, small_dir, table).replace("", None)
        assert (
            actual_df.count() == expected_df.count()
            and actual_df.exceptAll(expected_df).isEmpty()
        )


def test_empty_raw_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.land_raw_files(spark, str(tmp_path))


def test_combined_rides_keep_unknown_columns_and_infer_types(spark, raw_dir):
    rides_df = landing.combine_release_files(spark, raw_dir)
    rides_df = rides_df.select(
        "release_tag", "Duration", "Subscriber_Type", "Zip", "Pass"
    )
    assert_same_rows(
        rides_df,
        [
            ("201402", None, "Customer", "94107", None),
            ("201508", 60, "Subscriber", "nil", "day"),
        ],
    )


def test_combined_weather_normalizes_oldest_header(spark, raw_dir):
    weather_df = landing.combine_release_files(spark, raw_dir, kind="weather")
    assert weather_df.columns == [
        "release_tag",
        "Date",
        "Mean_TemperatureF",
        "Zip",
        "Max_Gust",
        "Events",
    ]
    assert_same_rows(
        weather_df,
        [
            ("201402", "8/29/2013", 68, 94107, None, None),
            ("201408", "3/1/2014", None, 94107, None, None),
            ("201508", "9/1/2014", 70, 95113, 21, "Fog"),
        ],
    )


@pytest.mark.parametrize(
    "lines", [[f"line {index}" for index in range(500)], [""] * 700 + ["last"]]
)
def test_preserves_line_order_across_partitions(spark, settings, tmp_path, lines):
    (tmp_path / "weather.csv").write_text("\n".join(lines))
    settings("spark.sql.files.maxPartitionBytes", "300")
    numbered_rows = (
        files.read_numbered_lines(spark, str(tmp_path / "weather.csv"))
        .orderBy("line_no")
        .collect()
    )
    assert [row.csv_line for row in numbered_rows] == lines
    assert len({row.line_no for row in numbered_rows}) == len(lines)
