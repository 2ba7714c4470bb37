"""Test data builders for the input tables. All values, including the malformed ones, are synthetic."""

import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockcast.defaults import TIME_ZONE
from dockcast.model.linear import SHARED_TERMS
from dockcast.sources.schemas import INPUT_TABLES

RELEASES = ["201402", "201408", "201508"]
CITIES = ["Alder Bay", 'St. Béa, "North"', "Cove", "alder bay", "Dune "]
STATION_IDS = [0, 2, 3, 7, 99, 100, -5, 2**40, 11, 12, 13, 14]

# Daylight saving time (DST) transition dates and adjacent days.
DAYS = [
    datetime(2013, 11, 2),
    datetime(2013, 11, 3),
    datetime(2013, 11, 4),
    datetime(2014, 3, 9),
]

BAD_STATUS_TIMES = [
    None,
    "",
    "2013-11-02 05:00",
    "2013-11/02 05:00:00",
    "2013-11-02T05:00:00",
    "2013-11-02 05:00:00\n",
    " 2013-11-02 05:00:00",
    "2013-11-02 05:00:0Z",
    "2013-11-02 24:00:00",
    "2013-11-02 05:00:60",
    "2013-02-29 05:00:00",
    "0000-01-01 05:00:00",
    "２０１３-11-02 05:00:00",
]

BAD_DOCUMENTS = [
    "",
    " \n",
    "null",
    "{ }",
    "[]",
    "5",
    '"{}"',
    "<html>",
    '{"code":403}',
    '{"hourly":null}',
    '{"hourly":{}}',
    '{"hourly":{"data":{}}}',
    '{"hourly":{"data":"none"}}',
    '{"hourly":[{"data":[]}]}',
    '{"Hourly":{"data":[]}}',
    '[{"hourly":{"data":[]}}]',
    '{"hourly":{"data":[]}} trailing',
    '{"hourly":{"data":[]}}}',
    '{"hourly":{"data":[]}},{"hourly":{"data":[]}}',
    '{"hourly":{"data":[{"time":1},]}}',
    '{"hourly":{"data":[{"time":1,"humidity":NaN}]}}',
    "{'hourly':{'data':[]}}",
    '{"hourly":{"data":[{"time":1}',
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_epoch_seconds(local_time: datetime) -> int:
    """Convert a naive datetime in `TIME_ZONE` to Unix epoch seconds."""
    return int(local_time.replace(tzinfo=ZoneInfo(TIME_ZONE)).timestamp())


def make_hourly_entry(time: object, **overrides: object) -> dict:
    """Build a fully populated hourly entry for a weather document."""
    return {
        "time": time,
        "summary": "Clear",
        "precipIntensity": 0,
        "precipProbability": 0,
        "temperature": 60.5,
        "apparentTemperature": 60,
        "humidity": 0.75,
        "windSpeed": 2.5,
        "visibility": 10,
        "pressure": 1013.4,
        **overrides,
    }


def make_weather_document(entries: list, **overrides: object) -> str:
    """Build a JSON weather document from hourly entries."""
    return json.dumps(
        {"latitude": 37.25, "longitude": -122, "hourly": {"data": entries}, **overrides}
    )


def make_station_listing(
    station_id: int,
    city: str | None = "Cove",
    release: str = "201402",
    **overrides: object,
) -> tuple:
    """Build a `station_listings` row."""
    fields = {
        "name": f"Stop {station_id}",
        "latitude": 37.0,
        "longitude": -122.0,
        "docks": 15,
    } | overrides
    return (
        station_id,
        fields["name"],
        fields["latitude"],
        fields["longitude"],
        fields["docks"],
        city,
        "8/6/2013",
        release,
    )


def make_zip_archive(members: dict[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive from a mapping of paths to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for station_id in [*STATION_IDS, 404]:
        for day in DAYS:
            bikes, timestamp = 0, day
            while timestamp < day + timedelta(days=1):
                bikes = _maybe_edge_case(rng, bikes, [0, 0, 1, 4, 9], 0.3)
                for _ in range(_maybe_edge_case(rng, 1, [2, 3])):
                    timestamp_text = timestamp.strftime(
                        rng.choice(["%Y-%m-%d %H:%M:%S", "%Y/%m/%d %H:%M:%S"])
                    )
                    rows.append(
                        (
                            _maybe_edge_case(rng, station_id, [None], 0.02),
                            _maybe_edge_case(rng, bikes, [None, -1, 0, 2**31 - 1]),
                            _maybe_edge_case(rng, 9 - bikes, [None, -1, 0, 2**31 - 1]),
                            _maybe_edge_case(
                                rng, timestamp_text, BAD_STATUS_TIMES, 0.04
                            ),
                            rng.choice(RELEASES),
                        )
                    )
                seconds_to_next_hour = 3600 - 60 * timestamp.minute - timestamp.second
                timestamp += timedelta(
                    seconds=_maybe_edge_case(
                        rng,
                        seconds_to_next_hour,
                        [1, 59, 60, 900, 3600, 3601, 11000],
                        0.45,
                    )
                )
    return rows + rng.choices(rows, k=100)


def _generate_listings(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        "Pier",
        "pier",
        "Pier ",
        "Étoile",
        'The "Old", Mill',
        "\U0001f6b2",
        "～",
    ]
    dates = [
        None,
        "08/06/2013",
        "8/6/13",
        "2/30/2013",
        "2013-08-06",
        "8/6/2013 noon",
        " 8/6/2013",
    ]
    return [
        (
            station_id,
            _maybe_edge_case(rng, names[index % len(names)], names, 0.2),
            _maybe_edge_case(rng, 37 + index / 8, [None, 91.0, -37.0]),
            _maybe_edge_case(rng, -122 + index / 16, [None, 179.9, -181.0]),
            _maybe_edge_case(rng, 9, [None, 11], 0.3),
            _maybe_edge_case(rng, CITIES[index % 3], [None, "Alder_Bay", *CITIES], 0.2),
            _maybe_edge_case(rng, "8/6/2013", dates, 0.4),
            release,
        )
        for index, station_id in enumerate(STATION_IDS)
        for release in RELEASES
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]


def _generate_us_timestamp(rng: random.Random) -> str | None:
    timestamp = rng.choice(DAYS) + timedelta(
        days=_maybe_edge_case(rng, 0, [5, 9, 16], 0.3), minutes=rng.randrange(1440)
    )
    edge_cases = [None, "", "11/2/2013", "11/2/2013 24:00", "11/02/2013 05:07"]
    edge_cases += ["11/2/2013 5:7", "13/1/2013 1:00", "11/2/2013x"]
    return _maybe_edge_case(
        rng,
        f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:{timestamp.minute:02d}",
        edge_cases,
    )


def _generate_zip_code(rng: random.Random) -> str | None:
    edge_cases = [
        None,
        "",
        "nil",
        " 94107 ",
        "094107",
        "94107-1",
        "\t94107",
        "1234567890",
        "+94107",
        "0",
    ]
    return _maybe_edge_case(
        rng, rng.choice(["94107", "95113", "10001"]), edge_cases, 0.3
    )


def _generate_trips(rng: random.Random) -> list[tuple]:
    rider_types = [
        "Subscriber",
        "Customer",
        " customer ",
        "SUBSCRIBER",
        "ſubscriber",
        "Customer\t",
        "",
        None,
    ]
    rows = [
        (
            rng.randrange(400),
            _maybe_edge_case(rng, rng.randrange(60, 90), [None, -4, 2**31 - 1], 0.3),
            _generate_us_timestamp(rng),
            rng.choice([None, "", "Pier", "pier", "Étoile"]),
            rng.choice([None, 404, *STATION_IDS]),
            _generate_us_timestamp(rng),
            "Pier",
            rng.choice([None, 404, *STATION_IDS]),
            rng.randrange(3),
            rng.choice(rider_types),
            _generate_zip_code(rng),
            rng.choice(RELEASES),
        )
        for _ in range(600)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_weather_document(rng: random.Random, start: datetime, hours: int) -> str:
    entries = []
    for hour in range(hours):
        epoch_seconds = (
            to_epoch_seconds(start)
            + 3600 * hour
            + _maybe_edge_case(rng, 0, [-3600, 30, 1800])
        )
        entry = make_hourly_entry(
            _maybe_edge_case(
                rng,
                epoch_seconds,
                [None, str(epoch_seconds), float(epoch_seconds), 10**15, True],
                0.04,
            ),
            summary=rng.choice(["Clear", 'Rain, "heavy"', " Fog ", "", None]),
            temperature=rng.choice(
                [
                    -0.4,
                    -2.5,
                    round(rng.uniform(40, 90), 2),
                    round(rng.uniform(40, 90), 2),
                ]
            ),
            humidity=rng.randrange(100) / 100,
            precipIntensity=rng.choice([0, 0, 0.0001, 0.5]),
            windSpeed=rng.randrange(40) / 2,
            pressure=1000 + rng.randrange(300) / 10,
        )
        if rng.random() < 0.15:
            entry[rng.choice(list(entry)[2:])] = rng.choice(
                [None, "7.5", "NaN", "", True, [1], {"value": 1}]
            )
        entries.append(
            _maybe_edge_case(rng, entry, [None, 5, "noon", [entry], {}], 0.02)
        )
    rng.shuffle(entries)
    return make_weather_document(
        entries,
        latitude=_maybe_edge_case(rng, 37.25, [None, "37.25"], 0.05),
        flags={"units": ["us"]},
    )


def _generate_weather_doc_rows(rng: random.Random, city_keys: list[str]) -> list[tuple]:
    rows = [
        (f"{day:%Y-%m-%d}/weather_{key}.json", _generate_weather_document(rng, day, 26))
        for day in DAYS
        for key in city_keys
    ]
    rows += [
        (f"2013-10-{day:02d}/weather_Cove.json", text)
        for day, text in enumerate(BAD_DOCUMENTS, 1)
    ]
    invalid_paths = [
        "2013-09-31/weather_Cove.json",
        "2013-09-01/Weather_Cove.json",
        "2013-09-01/weather_Cove.json.tmp",
        "old/2013-09-01/weather_Cove.json",
        "2013-9-1/weather_Cove.json",
    ]
    rows += [
        (
            path,
            make_weather_document(
                [make_hourly_entry(to_epoch_seconds(datetime(2013, 9, 1)))]
            ),
        )
        for path in invalid_paths
    ]
    return rows + [
        ("2013-09-02/weather_Cove.json", make_weather_document([])),
        ("2016-01-01/weather_Cove.json", ""),
    ]


def _generate_weather_lines(rng: random.Random) -> list[tuple]:
    lines = ["", "lone", ",", ",,,,,,,,,,,,,"]
    for _ in range(200):
        fields = [
            f"2013-11-0{rng.choice('12')}",
            "Cove",
            "37.25",
            "-122",
            f"{rng.randrange(24):02d}:00",
            "Clear",
        ]
        fields += [str(rng.randrange(400) / 4) for _ in range(8)]
        if rng.random() < 0.5:
            edge_cases = [
                "",
                "",
                "None",
                " 1",
                "1e3",
                ".5",
                "5.",
                "a,b",
                '"',
                "24:00",
                "7:00",
                "2013-02-30",
                "-0",
            ]
            fields[rng.randrange(14)] = rng.choice(edge_cases)
        lines.append(",".join(fields))
    return [(3 * index, line) for index, line in enumerate(lines)]


def make_edge_case_archives() -> list[tuple]:
    """Build release archives covering malformed lines, unexpected members and ZIP corruption."""
    stations_csv = (
        "id,name,lat,long,docks,landmark,installed\r\n"
        '1,"Mill, ""Old""",37.5,-122,15,Alder Bay ,8/6/2013\r\n'
        "\r\n"
        '2,Étoile 12" Pier,37,-122.25,-3,,never\r\n'
        '3,"",37,-122,15,Cove,08/06/2013 noon\r\n'
        "4,Big,37,-122,2147483648,Cove,8/6/2013\r\n"
        "5,Spaced, 37,-122,15,Cove,8/6/2013\r\n"
        '6,"Open,37,-122,15,Cove,8/6/2013\r\n'
        "7,Long,37,-122,15,Cove,8/6/2013,\r\n"
        ",,,,,,"
    )
    status_csv = (
        '"station_id","bikes_available","docks_available","time"\n'
        '"1","0","15","2013/08/29 12:00:59"\n'
        '"1","0","15","2013/08/29 12:00:59"\n'
        "1,-1,15,2014-03-09 02:00:00\n"
        '"1","3","12","2013-08-29 12:01:02\n'
        '"1","3","12","2013-08-29\n'
        '"1","","12","2013-08-29 13:00:00"\n'
        '"1","3","12","2013-08-29 13:00:00","retry"\n'
        "offline\n\n"
    )
    trips_csv = (
        "Duration,Trip ID,Start Date,Start Station,a,b,c,d,e,Rider Class,Postal\n"
        '60,9223372036854775807,8/29/2013 14:13,"Mill, ""Old""",,,,,,Subscriber, 094107 ,surplus\n'
        "NA,9223372036854775808,soon,,,,,,,,nil\n"
        "1.5,2\n"
    )
    newer_trips_csv = "Trip ID,Duration,Start Date,Start Station,a,b,c,d,e,Type,Zip,Pass Kind\n1,2,1/2/2015,P,,,,,,C,1,day"
    legacy_weather_csv = "Day,Mean_Temp,zip\n8/29/2013,68,94107\n8/30/2013,NA\n"
    intact_zip = make_zip_archive(
        {
            "inner/": "",
            "inner/201402_station_data.csv": stations_csv,
            "inner/deeper/201402_status_data.csv": status_csv,
            "201402_trip_data.csv": trips_csv,
            "201508_trip_data.csv": newer_trips_csv,
            "201402_weather_data.csv": legacy_weather_csv,
            "201408_weather_data.csv": 'PDT,"Mean TemperatureF",Zip\n',
            "201508_weather_data.csv": "PDT,Max Gust,Mean TemperatureF,Zip\n9/1/2014,21,-4,95113\n",
            "x201402_status_data.csv": status_csv,
            "201408_status_data.csv": "",
            "types.csv": 'höhe m,"a,b",,n\n1,1.5,NA,"7"\n2,-3,,x\n3\n',
            "long.csv": f'a1,b2,c3\n{2**63 - 1},{2**63},"{10**10}"{10**10}\n',
            "README.txt": "one\r\n\r\nlone\rreturn\n\n",
        }
    )
    corrupt_zip = bytearray(
        make_zip_archive(
            {"201402_status_data.csv": status_csv, "notes.txt": "words " * 50}
        )
    )
    corrupt_zip[corrupt_zip.index(b"notes.txt") + len("notes.txt") + 2] ^= 0xFF
    return [
        ("whole.zip", intact_zip),
        (
            "alone.zip",
            make_zip_archive(
                {
                    "201402_weather_data.csv": legacy_weather_csv,
                    "201402_station_data.csv": stations_csv,
                }
            ),
        ),
        ("bare.zip", make_zip_archive({})),
        ("cut.zip", intact_zip[: len(intact_zip) // 2]),
        ("flipped.zip", bytes(corrupt_zip)),
        ("nothing.zip", b""),
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small input tables with frequent ties, nulls, duplicates, DST transitions and malformed text."""
    rng = random.Random(seed)
    city_keys = [city.replace(" ", "_") for city in [*CITIES[:3], "Empty Town"]]
    forecast_runs = {
        "2013-11-02-17-00": (datetime(2013, 11, 2, 17), 30),
        "2013-11-02-17-42": (datetime(2013, 11, 2, 17), 30),
        "2013-11-02-25-00": (datetime(2013, 11, 2, 20), 20),
        "2013-11-02/a=b %": (datetime(2014, 3, 9), 6),
        "2013-11-03-22-05": (datetime(2013, 11, 3, 22), 18),
    }
    forecasts = [
        (run, key, _generate_weather_document(rng, *span))
        for run, span in forecast_runs.items()
        for key in city_keys
    ]
    forecasts += [
        ("2013-11-02-17-00", f"Town_{index}", text)
        for index, text in enumerate(BAD_DOCUMENTS)
    ]
    model_params = {
        "avg_temperature": 60.0,
        "avg_pressure": 1015.0,
        "sd_temperature": 9.0,
        "sd_humidity": 0.3,
    }
    model_params |= {
        "sd_visibility": 0.0,
        "sd_pressure": 8.0,
        "sd_precipitation": -1.0,
        "Intercept": 50.0,
    }
    return {
        "status_readings": _generate_readings(rng),
        "station_listings": _generate_listings(rng),
        "trips": _generate_trips(rng),
        "daily_weather": [
            (
                _generate_zip_code(rng),
                _generate_us_timestamp(rng),
                70,
                rng.choice([None, 55, 60]),
                50,
                "T",
                None,
                "201402",
            )
            for _ in range(60)
        ],
        "weather_sites": [
            (key, 37 + index / 2, -122.0) for index, key in enumerate(city_keys)
        ],
        "weather_docs": _generate_weather_doc_rows(rng, city_keys),
        "forecast_docs": forecasts + forecasts[::5],
        "weather_lines": _generate_weather_lines(rng),
        "release_archives": make_edge_case_archives(),
        "saved_model": [
            *model_params.items(),
            *[(term, rng.uniform(-0.3, 0.3)) for term in SHARED_TERMS[:-1]],
        ],
        "station_weights": [
            (station_id, rng.uniform(-1, 1)) for station_id in [*STATION_IDS[:8], 404]
        ],
    }
