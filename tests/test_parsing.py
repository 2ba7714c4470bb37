"""Test the text parsers against the Python standard library, using synthetic valid and malformed inputs."""

import csv
import itertools
import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from dockcast.functions import clock, labels, parsing
from dockcast.functions.csv_text import csv_fields
from dockcast.operators.frames import create_local_dataframe
from dockcast.sources.schemas import DOUBLE, LONG, TEXT, schema_of

EDGE_CASE_CHARACTERS = "0369-+/:., TZe\t\n\x00\x7fé٣"


def evaluate(spark, column_fn, values, data_type=TEXT) -> dict:
    df = create_local_dataframe(
        spark, [(value,) for value in values], schema_of(value=data_type)
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def generate_mutations(*texts: str) -> set[str]:
    """Return the inputs and variants with one character deleted, inserted or replaced, or two adjacent ones replaced."""
    edits = [("", 1), *itertools.product(EDGE_CASE_CHARACTERS, [0, 1])]
    edits += [
        (first + second, 2) for first, second in itertools.product("1-+:. Z", repeat=2)
    ]
    return {
        text[:pos] + replacement + text[pos + length :]
        for text in texts
        for pos in range(len(text) + 1)
        for replacement, length in edits
    }


def parse_expected_timestamp(text: str, pattern: str, fmt: str) -> datetime | None:
    try:
        return (
            datetime.strptime(text.replace("/", "-"), fmt)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def test_parses_status_timestamps(spark):
    texts = generate_mutations(
        "2014-03-09 02:30:59", "2012/02/29 23:00:00", "0001-01-01 00:00:00"
    ) | {"2013-1-1 1:1:1+1:00"}
    pattern = r"\d{4}([-/])\d\d\1\d\d \d\d:\d\d:[0-5]\d"
    expected = {
        text: parse_expected_timestamp(text, pattern, "%Y-%m-%d %H:%M:%S")
        for text in texts
    }
    assert evaluate(spark, parsing.status_time, texts) == expected


def test_parses_us_dates_and_timestamps(spark):
    texts = generate_mutations("3/9/2014 2:30", "12/31/2013 23:59", "2/29/2012")
    expected_timestamps = {
        text: parse_expected_timestamp(
            text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m-%d-%Y %H:%M"
        )
        for text in texts
    }
    expected_dates = {
        text: parse_expected_timestamp(
            text.partition(" ")[0], r"\d\d?/\d\d?/\d{4}", "%m-%d-%Y"
        )
        for text in texts
    }
    assert evaluate(spark, parsing.us_time, texts) == expected_timestamps
    assert evaluate(spark, parsing.us_date, texts) == {
        text: parsed and parsed.date() for text, parsed in expected_dates.items()
    }


@pytest.mark.parametrize(
    ("reader", "pattern", "convert"),
    [
        (
            parsing.integer,
            r"-?\d+",
            lambda text: int(text) if -(2**31) <= int(text) < 2**31 else None,
        ),
        (parsing.decimal, r"-?\d+(\.\d+)?", float),
        (parsing.zip_code, r" *\d{1,9} *", int),
    ],
)
def test_parses_numbers(spark, reader, pattern, convert):
    texts = generate_mutations("7", "-12.5", "094107", "2147483647", "-2147483648") | {
        "NaN",
        "Infinity",
        "0" * 30 + "1",
    }
    expected = {
        text: convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
        for text in texts
    }
    assert evaluate(spark, reader, texts) == expected


def test_csv_fields_matches_stdlib_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in itertools.product('",é', repeat=length)
    ]
    lines += ['$1,"\\G",\r']
    expected = {line: next(csv.reader([line])) for line in lines[:-1]} | {
        lines[-1]: ["$1", "\\G", "\r"]
    }
    assert evaluate(spark, csv_fields, lines) == expected


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_converts_epoch_to_local_timestamp_across_dst_transitions(spark, zone):
    dst_dates = [
        datetime(2013, 11, 3, tzinfo=timezone.utc),
        datetime(2014, 3, 9, tzinfo=timezone.utc),
    ]
    epochs = [
        int(day.timestamp()) + 1800 * step
        for day in dst_dates
        for step in range(-20, 30)
    ]
    expected = {
        epoch: datetime.fromtimestamp(epoch, ZoneInfo(zone)).replace(tzinfo=None)
        for epoch in epochs
    }
    actual = evaluate(
        spark,
        lambda epoch_col: clock.epoch_to_local_timestamp(epoch_col, zone),
        [*epochs, 2**62],
        LONG,
    )
    assert actual == expected | {2**62: None}


def test_formats_dashboard_labels(spark):
    time_labels = {
        "00:00": "12:00 AM",
        "11:59": "11:59 AM",
        "12:00": "12:00 PM",
        "19:05": "07:05 PM",
    }
    wind_labels = {
        2.5: "3 mph",
        -2.5: "-3 mph",
        -0.4: "0 mph",
        1013.4: "1013 mph",
        1e10: "10000000000 mph",
    }
    assert evaluate(spark, labels.time_label, time_labels) == time_labels
    assert (
        evaluate(
            spark,
            lambda speed: labels.format_measure_label("wind_speed", speed),
            wind_labels,
            DOUBLE,
        )
        == wind_labels
    )
