"""Schema alignment for trip and daily weather files across releases.

For exploration, whole tables are aligned: unknown columns pass through and are null for releases
that lack them. For the input tables, a `Layout` maps each known column to its source field index.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from dockcast.sources.schemas import INPUT_TABLES, STATION_CSV, STATUS_CSV

# Releases whose daily weather header is replaced, by position, with that of another release.
WEATHER_HEADER_OVERRIDES = {"201402": "201408"}

# Zero-based indices of the two trip fields whose headers differ between releases.
RIDER_TYPE_FIELD = 9
ZIP_FIELD = 10

# The aligned weather columns that make up the `daily_weather` input table, in schema order.
DAILY_WEATHER_HEADERS = [
    "Zip",
    "Date",
    "Max_TemperatureF",
    "Mean_TemperatureF",
    "Min_TemperatureF",
    "PrecipitationIn",
    "Events",
]

# Accepted source headers for each column of the `trips` input table, in schema order.
TRIP_HEADERS = [
    ["Trip_ID"],
    ["Duration"],
    ["Start_Date"],
    ["Start_Station"],
    ["Start_Terminal"],
    ["End_Date"],
    ["End_Station"],
    ["End_Terminal"],
    ["Bike__", "Bike_No"],
    ["Subscriber_Type", "Subscription_Type", "Rider_Class"],
    ["Zip_Code", "Zip"],
]

_MISSING_INDEX = -1


class Layout(NamedTuple):
    """Maps records of `width` fields to `schema`. `places` holds each column's zero-based index, or -1 if missing."""

    schema: StructType
    places: Sequence[int]
    width: int
    required: Sequence[str] = ()


def _resolve_trip_column_indices(header: list[str]) -> list[int]:
    """Resolve columns by name, falling back to the default index unless another column matched it."""
    matched = [
        next((header.index(name) for name in names if name in header), _MISSING_INDEX)
        for names in TRIP_HEADERS
    ]
    return [
        default if idx == _MISSING_INDEX and default not in matched else idx
        for default, idx in enumerate(matched)
    ]


def _resolve_weather_header(headers: Mapping[str, list[str]], tag: str) -> list[str]:
    original = headers[tag]
    override = headers.get(WEATHER_HEADER_OVERRIDES.get(tag), original)[: len(original)]
    return ["Date", *override[1:], *original[len(override) :]]


def resolve_layout(
    file_type: str, headers: Mapping[str, list[str]], tag: str
) -> Layout:
    """Resolve the layout of one release's file, given every release's header for that file type."""
    if file_type == "trip":
        return Layout(
            INPUT_TABLES["trips"][:-1],
            _resolve_trip_column_indices(headers[tag]),
            len(headers[tag]),
            ["trip_id"],
        )
    if file_type == "weather":
        header = _resolve_weather_header(headers, tag)
        indices = [
            header.index(name) if name in header else _MISSING_INDEX
            for name in DAILY_WEATHER_HEADERS
        ]
        return Layout(INPUT_TABLES["daily_weather"][:-1], indices, len(header))
    schema, required = {
        "station": (STATION_CSV, ["station_id"]),
        "status": (STATUS_CSV, []),
    }[file_type]
    return Layout(schema, range(len(schema)), len(schema), required)


def rename_by_position(df: DataFrame, new_names: Mapping[int, str]) -> DataFrame:
    """Rename the columns at the given zero-based indices."""
    return df.toDF(*[new_names.get(idx, name) for idx, name in enumerate(df.columns)])


def union_releases(by_release: Mapping[str, DataFrame]) -> DataFrame:
    """Union the releases by column name, keeping duplicates, and add `release_tag`.

    A column that is a string in any release is cast to string in all; Spark would coerce the other way.
    """
    string_columns = {
        name
        for df in by_release.values()
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    tagged = [
        df.select(
            lit(tag).alias("release_tag"),
            *[
                col(name).cast("string") if name in string_columns else name
                for name in df.columns
            ],
        )
        for tag, df in by_release.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return unioned.withColumns(
        {
            name: col(name).cast("string")
            for name, dtype in unioned.dtypes
            if dtype == "void"
        }
    )


def align_trips(by_release: Mapping[str, DataFrame]) -> DataFrame:
    """Union all trips, renaming the rider type and home zip columns to `Subscriber_Type` and `Zip`."""
    new_names = {RIDER_TYPE_FIELD: "Subscriber_Type", ZIP_FIELD: "Zip"}
    return union_releases(
        {tag: rename_by_position(df, new_names) for tag, df in by_release.items()}
    )


def align_daily_weather(by_release: Mapping[str, DataFrame]) -> DataFrame:
    """Union all daily weather, applying header overrides and renaming the first column to `Date`."""
    headers = {tag: df.columns for tag, df in by_release.items()}
    return union_releases(
        {
            tag: df.toDF(*_resolve_weather_header(headers, tag))
            for tag, df in by_release.items()
        }
    )
