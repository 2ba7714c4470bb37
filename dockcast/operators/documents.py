"""Parse weather API responses: JSON documents whose `hourly.data` lists one entry per hour."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from dockcast.functions import clock
from dockcast.operators.frames import with_computed_columns
from dockcast.operators.sizing import repartition_if_small
from dockcast.sources.schemas import WEATHER_MEASURES

VALID = "valid"

# Target amount of stored JSON per task.
_BYTES_PER_TASK = 128 << 10

# Maps each available entry column to its JSON field name and data type.
_ENTRY_FIELDS = {
    "epoch_seconds": ("time", "bigint"),
    "summary": ("summary", "string"),
    **{
        measure: (json_name, "double")
        for measure, json_name in WEATHER_MEASURES.items()
    },
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_VERDICT_SQL = rf"""CASE
    WHEN document.hourly.data IS NOT NULL THEN '{VALID}'
    WHEN json_text IS NULL OR json_text RLIKE r'\A\s*+(?:null|\{{\s*+\}})?\s*+\z' THEN 'empty'
    WHEN is_json THEN 'no_hourly_data'
    ELSE 'not_json'
END"""


def _document_type(entry_type: str) -> str:
    return f"struct<latitude: double, longitude: double, hourly: struct<data: array<{entry_type}>>>"


def _sentinel_hash() -> Column:
    """Return a 52-bit hash of `json_text`, which is exactly representable as a double."""
    return shiftrightunsigned(xxhash64("json_text"), 12)


def _sentinel_json() -> Column:
    return concat(lit('{"latitude":'), _sentinel_hash(), lit("}"))


def _parse_with_sentinels(value_type: str) -> Column:
    """Parse `json_text` in an array between two sentinels, since `from_json` ignores trailing content.

    The sentinels contain a hash of the input, so the input cannot forge one and close the array early.
    """
    wrapped = concat(
        lit('{"items":['),
        concat_ws(",", _sentinel_json(), "json_text", _sentinel_json()),
        lit("]}"),
    )
    return from_json(
        wrapped, f"items array<{value_type}>, damage string", _STRICT_JSON_OPTIONS
    )


def _extract_single_value(
    envelope: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the value between the sentinels, or null unless there is exactly one and it matches the schema."""
    items = col(f"{envelope}.items")
    has_single_value = (
        (size(items) == 3) & is_sentinel(get(items, 0)) & is_sentinel(get(items, 2))
    )
    return when(isnull(f"{envelope}.damage") & has_single_value, get(items, 1))


def _parse_entries_individually(entry_type: str) -> Column:
    document = from_json("json_text", _document_type("string"), _STRICT_JSON_OPTIONS)
    entries = transform(
        document["hourly"]["data"],
        lambda entry: from_json(entry, entry_type, _STRICT_JSON_OPTIONS),
    )
    return document.withField("hourly.data", entries)


def parse(documents: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Replace `json_text` with the parsed `verdict`, `latitude`, `longitude` and `entries` columns.

    Entries contain `epoch_seconds` and the requested `fields`. The verdict is `empty`, `not_json`,
    `no_hourly_data` or `valid`, and only valid documents have entries. Documents that match the
    declared schema are parsed once. The rest are re-parsed entry by entry, so a type mismatch
    nulls only the affected value.
    """
    selected = {column: _ENTRY_FIELDS[column] for column in ["epoch_seconds", *fields]}
    json_entry_type = "struct<{}>".format(
        ", ".join(f"{name}: {dtype}" for name, dtype in selected.values())
    )
    output_entry_type = "struct<{}>".format(
        ", ".join(f"{column}: {dtype}" for column, (_, dtype) in selected.items())
    )
    needs_fallback = isnull("fitting")

    df = repartition_if_small(documents, "json_text", _BYTES_PER_TASK)
    return (
        with_computed_columns(
            df, typed=_parse_with_sentinels(_document_type(json_entry_type))
        )
        .withColumn(
            "fitting",
            _extract_single_value(
                "typed", lambda item: item["latitude"] == _sentinel_hash()
            ),
        )
        .withColumn("untyped", when(needs_fallback, _parse_with_sentinels("string")))
        .withColumn(
            "is_json",
            ~needs_fallback
            | isnotnull(
                _extract_single_value("untyped", lambda item: item == _sentinel_json())
            ),
        )
        .withColumn(
            "document",
            coalesce(
                "fitting",
                when(col("is_json"), _parse_entries_individually(json_entry_type)),
            ),
        )
        .selectExpr(
            *[column for column in documents.columns if column != "json_text"],
            f"{_VERDICT_SQL} AS verdict",
            "document.latitude",
            "document.longitude",
            f"cast(document.hourly.data AS array<{output_entry_type}>) AS entries",
        )
    )


def flatten(parsed: DataFrame, time_zone: str) -> DataFrame:
    """Explode to one row per entry, with `entry_no`, the entry's fields, `local_date` and `local_time`.

    A document without entries keeps one row with a null `entry_no`, so its verdict is not lost.
    """
    entries = parsed.selectExpr(
        "* EXCEPT (entries)", "posexplode_outer(entries) AS (place, entry)"
    )
    entries = entries.selectExpr(
        "* EXCEPT (place, entry)", "place + 1 AS entry_no", "entry.*"
    )
    with_timestamp = with_computed_columns(
        entries, moment=clock.epoch_to_local_timestamp(col("epoch_seconds"), time_zone)
    )
    timestamp = col("moment")
    local_columns = {
        "local_date": timestamp.cast("date"),
        "local_time": clock.format_hour_minute(timestamp),
    }
    return with_timestamp.withColumns(local_columns).drop("moment")
