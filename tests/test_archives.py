"""Test the archive jobs against a reference implementation built on the Python standard library."""

import csv
import io
import re
import zipfile
import zlib
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dockcast.operators.releases import split_lines
from dockcast.plans import ingest, releases, status_sql, weather_sql
from dockcast.sources.archives import unpack
from dockcast.sources.inputs import read_input
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def extract_archives(data_dir):
    """Return each non-empty member's lines keyed by (archive, path), and the names of corrupt archives."""
    members, corrupt_archives = {}, []
    for row in pq.read_table(f"{data_dir}/release_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
            contents = {
                path: archive.read(path).decode() for path in archive.namelist()
            }
        except (zipfile.BadZipFile, zlib.error):
            corrupt_archives.append(row["archive_name"])
            continue
        for path, text in contents.items():
            lines = re.split(r"\r?\n", text)
            if text:
                members[row["archive_name"], path] = lines if lines[-1] else lines[:-1]
    return members, corrupt_archives


def fields_of(line):
    return next(csv.reader([line]))


def read_records(data_dir, kind):
    """Yield (archive, path, release, header, line number, line) for each data line in files of the given kind."""
    for (archive, path), lines in extract_archives(data_dir)[0].items():
        if match := re.fullmatch(rf"(\d{{6}})_{kind}_data\.csv", path.split("/")[-1]):
            for line_no, line in enumerate(lines[1:], 2):
                if line:
                    yield archive, path, match[1], fields_of(lines[0]), line_no, line


def parse_integer(text, bits=32):
    is_valid = re.fullmatch("-?[0-9]+", text or "") and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def parse_decimal(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parse_timestamp(text, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def parse_us_date(text):
    parsed = parse_timestamp((text or "").split(" ")[0], "%m/%d/%Y")
    return parsed and parsed.date()


def parse_zip_code(text):
    return int(text) if re.fullmatch(" *[0-9]{1,9} *", text or "") else None


def station(line):
    fields = fields_of(line)
    if len(fields) != 7:
        return "field_count"
    numeric_values = [
        parse_integer(fields[0], 64),
        parse_decimal(fields[2]),
        parse_decimal(fields[3]),
        parse_integer(fields[4]),
    ]
    if None in numeric_values:
        return "bad_value"
    return (
        numeric_values[0],
        fields[1] or None,
        *numeric_values[1:],
        fields[5].replace(" ", "_") or None,
        parse_us_date(fields[6]),
    )


def reading(line):
    fields = fields_of(line)
    if len(fields) != 4:
        return "field_count"
    timestamp = parse_timestamp(fields[3], "%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S")
    numeric_values = [
        parse_integer(fields[0], 64),
        parse_integer(fields[1]),
        parse_integer(fields[2]),
    ]
    return (
        "bad_value"
        if None in [timestamp, *numeric_values]
        else (*numeric_values, timestamp.date(), f"{timestamp:%H:%M}")
    )


PARSERS = {"station": station, "status": reading}


def get_accepted_records(data_dir, kind):
    parsed = [
        (archive, release, PARSERS[kind](line))
        for archive, _, release, _, _, line in read_records(data_dir, kind)
    ]
    return [
        (archive, release, *row)
        for archive, release, row in parsed
        if isinstance(row, tuple)
    ]


def get_rejected_records(data_dir, *kinds):
    parsed = [
        (archive, path, line_no, line, PARSERS[kind](line))
        for kind in kinds
        for archive, path, _, _, line_no, line in read_records(data_dir, kind)
    ]
    archive_rejects = [
        (archive, None, None, None, "bad_archive")
        for archive in extract_archives(data_dir)[1]
    ]
    return [row for row in parsed if isinstance(row[-1], str)] + archive_rejects


def read_all_lines(data_dir):
    return [
        (archive, path, path.split("/")[-1], line_no, line)
        for (archive, path), lines in extract_archives(data_dir)[0].items()
        for line_no, line in enumerate(lines, 1)
    ]


def get_hourly_readings(data_dir):
    return [
        row[2:]
        for row in get_accepted_records(data_dir, "status")
        if row[-1].endswith(":00")
    ]


def test_numbers_lines_and_reports_corrupt_archives(spark, data_dir, out_dir):
    assert_same_rows(
        releases.archive_lines(spark, data_dir, out_dir), read_all_lines(data_dir)
    )
    rejects_df = spark.read.parquet(f"{out_dir}/rejects/damaged_archives")
    assert_same_rows(
        rejects_df, [(name, "bad_archive") for name in extract_archives(data_dir)[1]]
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 64])
def test_split_lines_is_independent_of_block_size(spark, awkward_dir, block_bytes):
    lines_df = split_lines(
        unpack(
            read_input(spark, awkward_dir, "release_archives"), block_bytes=block_bytes
        )
    )
    valid_df = lines_df.dropna().select(
        "archive_name", "member_path", "member_name", "line_no", "line_text"
    )
    assert_same_rows(valid_df, read_all_lines(awkward_dir))


@pytest.mark.parametrize(
    ("job", "kind"),
    [(releases.archive_stations, "station"), (releases.archive_status, "status")],
)
def test_every_line_is_accepted_or_quarantined(spark, data_dir, out_dir, job, kind):
    assert_same_rows(
        job(spark, data_dir, out_dir), get_accepted_records(data_dir, kind)
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/rejects/{job.__name__}"),
        get_rejected_records(data_dir, kind),
    )


def test_rejects_list_each_corrupt_archive_once(spark, data_dir):
    assert_same_rows(
        releases.archive_rejects(spark, data_dir),
        get_rejected_records(data_dir, "station", "status"),
    )


def test_trip_columns_are_resolved_by_name_and_position(spark, data_dir):
    expected = []
    for archive, _, release, header, _, line in read_records(data_dir, "trip"):
        by_name = dict(zip(header, fields_of(line)))
        by_position = dict(enumerate(fields_of(line)))
        trip_fields = (
            parse_integer(by_name.get("Trip ID"), 64),
            parse_integer(by_name.get("Duration")),
            parse_us_date(by_name.get("Start Date")),
        )
        rider_fields = (
            by_position.get(9) or None,
            parse_zip_code(by_position.get(10)),
            by_name.get("Pass Kind") or None,
        )
        expected.append(
            (
                archive,
                release,
                *trip_fields,
                by_name.get("Start Station") or None,
                *rider_fields,
            )
        )
    assert_same_rows(releases.archive_trips(spark, data_dir), expected)


def test_oldest_weather_file_uses_newer_header_from_same_archive(spark, data_dir):
    members = extract_archives(data_dir)[0].items()
    replacement_headers = {
        archive: lines[0]
        for (archive, path), lines in members
        if path.endswith("201408_weather_data.csv")
    }
    expected = []
    for archive, _, release, header, _, line in read_records(data_dir, "weather"):
        header = (
            fields_of(replacement_headers[archive])
            if release == "201402" and archive in replacement_headers
            else header
        )
        by_name = dict(zip(header, fields_of(line)))
        measures = parse_integer(by_name.get("Mean TemperatureF")), parse_integer(
            by_name.get("Max Gust")
        )
        expected.append(
            (
                archive,
                release,
                parse_us_date(fields_of(line)[0]),
                parse_zip_code(by_name.get("Zip")),
                *measures,
            )
        )
    assert_same_rows(releases.archive_daily_weather(spark, data_dir), expected)


def test_column_types_are_inferred_from_all_rows(spark, data_dir):
    def infer_type(values):
        if not values:
            return "empty"
        if all(parse_integer(value, 64) is not None for value in values):
            return "integer"
        return (
            "decimal"
            if all(parse_decimal(value) is not None for value in values)
            else "text"
        )

    expected = []
    for (archive, path), lines in extract_archives(data_dir)[0].items():
        if path.endswith(".csv"):
            header = fields_of(lines[0])
            rows = [row for row in map(fields_of, lines[1:]) if len(row) == len(header)]
            for index, name in enumerate(header):
                values = [row[index] for row in rows if row[index] not in ("", "NA")]
                column_info = (
                    index + 1,
                    re.sub("[^A-Za-z0-9_]", ".", name),
                    infer_type(values),
                )
                expected.append(
                    (archive, path, *column_info, len(values), len(rows) - len(values))
                )
    assert_same_rows(releases.archive_column_types(spark, data_dir), expected)


def test_archive_ingestion_is_idempotent(spark, data_dir, out_dir):
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_release_archives(spark, data_dir, out_dir),
            get_hourly_readings(data_dir),
        )
    stations_df = spark.read.parquet(f"{out_dir}/stations").drop(
        "landmark", "installed_text", "release_tag"
    )
    assert_same_rows(
        stations_df, [row[2:] for row in get_accepted_records(data_dir, "station")]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/rejects/release_archives"),
        get_rejected_records(data_dir, "station", "status"),
    )


def test_full_ingestion_combines_archives_and_input_tables(spark, data_dir, out_dir):
    def query_dates(sql):
        return [row[0] for row in to_sorted_rows(run_sql(data_dir, sql))]

    backfill_dates_sql = (
        f"SELECT local_date FROM ({weather_sql.WEATHER_BACKFILL_PLAN}) WHERE selected"
    )
    dates_by_table = {
        "weather_requests": query_dates(
            f"FROM ({weather_sql.MISSING_WEATHER_DAYS}) WHERE local_date IN ({backfill_dates_sql})"
        ),
        "hourly_weather": query_dates(weather_sql.CURATED_WEATHER),
        "stations": [
            parse_us_date(text)
            for text in query_dates("SELECT installed_text FROM station_listings")
        ]
        + [row[-1] for row in get_accepted_records(data_dir, "station")],
        "hourly_status": query_dates(
            f"SELECT local_date FROM ({status_sql.HOURLY_STATUS})"
        )
        + [row[3] for row in get_hourly_readings(data_dir)],
    }
    expected = [
        (
            table,
            len(dates),
            min(filter(None, dates), default=None),
            max(filter(None, dates), default=None),
        )
        for table, dates in dates_by_table.items()
    ]
    for _ in range(2):
        assert_same_rows(ingest.ingest_all_sources(spark, data_dir, out_dir), expected)
