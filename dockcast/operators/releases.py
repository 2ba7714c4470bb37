"""Parse the `RELEASE_KIND_data.csv` files in zipped releases into typed DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructType

from dockcast.functions import parsing
from dockcast.functions.aggregates import weighted_count
from dockcast.functions.csv_text import csv_fields, get_field_by_name, cast_fields
from dockcast.operators import stations, status
from dockcast.operators.alignment import (
    WEATHER_HEADER_OVERRIDES,
    RIDER_TYPE_FIELD,
    ZIP_FIELD,
    Layout,
)
from dockcast.operators.frames import ValidationResult, with_computed_columns
from dockcast.operators.sizing import task_count
from dockcast.sources.archives import unpack
from dockcast.sources.schemas import HOURLY_STATUS, STATION_CSV, STATIONS, STATUS_CSV
from dockcast.sources.scratch import materialize

# Inferred column types, ordered from narrowest to widest.
_COLUMN_TYPES = ["empty", "integer", "decimal", "text"]
_MISSING_VALUES = ["", "NA"]

# Matches a digit sequence that is guaranteed to fit in a 64-bit integer.
_SHORT_NUMBER = r'(?<!\d"?)\d{1,18}+(?!"?\d)'

# This many bytes of a zip file decompress to about a million lines.
_BYTES_PER_TASK = 8 << 20

_REJECT_COLUMNS = ["archive_name", "member_path", "line_no", "line_text", "reason"]

# Sentinel `reason` value for station lines that pass through the status parser to be parsed later.
_REJECT_DETAILS_COLUMN = "set_aside"


def _member_name() -> Column:
    return substring_index("member_path", "/", -1)


def is_damaged() -> Column:
    """Return whether an unpacked row is a placeholder for a corrupt archive."""
    return col("member_path").isNull()


def split_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into lines with `member_name`, `line_no` and `line_text`, keeping a row per corrupt archive.

    Blocks are repartitioned first so that a large archive is not parsed by a single task.
    """
    repartitioned = blocks.repartition(
        task_count(blocks, _BYTES_PER_TASK),
        "archive_name",
        "member_path",
        "first_line_no",
    )
    lines = repartitioned.withColumn("member_name", _member_name()).select(
        "*", posexplode_outer(split("text", "\n")).alias("place", "line_text")
    )
    return lines.withColumn("line_no", col("first_line_no") + col("place")).drop(
        "text", "place", "first_line_no"
    )


def extract_release_blocks(archives: DataFrame, *kinds: str) -> DataFrame:
    """Extract blocks of lines for the given file kinds in a single pass over the archives.

    Each parser below filters for its own kind, so materialize the result if several will read it.
    """
    blocks = unpack(archives, rf"\d{{6}}_(?:{'|'.join(kinds)})_data\.csv")
    return blocks.withColumn("release_tag", substring(_member_name(), 1, 6))


def _is_kind(kind: str) -> Column:
    return col("member_path").endswith(f"_{kind}_data.csv")


def _filter_by_kind(blocks: DataFrame, kind: str) -> DataFrame:
    return blocks.where(is_damaged() | _is_kind(kind))


def _extract_data_lines(blocks: DataFrame) -> DataFrame:
    """Split blocks into lines, dropping headers and empty lines."""
    return split_lines(blocks).where(
        is_damaged() | ((col("line_no") > 1) & (col("line_text") != ""))
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_computed_columns(lines, fields=csv_fields(col("line_text")))


def _parse_records(blocks: DataFrame) -> DataFrame:
    """Parse data lines into `fields` and their header into `names`, skipping corrupt archives."""
    return _with_fields(
        _extract_data_lines(
            blocks.where(~is_damaged()).withColumn("names", csv_fields(col("header")))
        )
    )


def _with_typed_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    return with_computed_columns(
        _with_fields(lines), **cast_fields(col("fields"), schema)
    )


def _reject_reason(schema: StructType, *extra_required: str) -> Column:
    """Return a line's reject reason, or null if the field count matches and all numeric and required values parse."""
    required = [
        column.name for column in schema if not isinstance(column.dataType, StringType)
    ]
    has_invalid_value = greatest(
        *[isnull(column) for column in [*required, *extra_required]]
    )
    return when(size("fields") != len(schema), "field_count").when(
        has_invalid_value, "bad_value"
    )


def _with_reject_reason(typed: DataFrame, line_reason: Column) -> DataFrame:
    """Add `reason`, keeping the source location and raw text only for lines that have one."""
    reason = when(is_damaged(), "bad_archive").otherwise(line_reason)
    reject_details = {
        name: when(isnotnull("reason"), col(name))
        for name in ["member_path", "line_no", "line_text"]
    }
    return typed.withColumn("reason", reason).withColumns(reject_details)


def _parse_station_lines(lines: DataFrame) -> DataFrame:
    typed = stations.parse_listings(_with_typed_fields(lines, STATION_CSV))
    return _with_reject_reason(typed, _reject_reason(STATION_CSV)).select(
        *_REJECT_COLUMNS, *STATIONS.names
    )


def _parse_status_lines(lines: DataFrame) -> DataFrame:
    reason = when(_is_kind("station"), _REJECT_DETAILS_COLUMN).otherwise(
        _reject_reason(STATUS_CSV, "reported_at")
    )
    validated = _with_reject_reason(
        status.with_times(_with_typed_fields(lines, STATUS_CSV)), reason
    )
    return validated.select(*_REJECT_COLUMNS, "release_tag", *HOURLY_STATUS.names)


def station_lines(blocks: DataFrame) -> DataFrame:
    """Parse and validate all station lines. Split the result with `filter_valid_rows` and `rejected`."""
    return _parse_station_lines(_extract_data_lines(_filter_by_kind(blocks, "station")))


def status_lines(blocks: DataFrame) -> DataFrame:
    """Parse and validate all status lines. Split the result with `filter_valid_rows` and `rejected`."""
    return _parse_status_lines(_extract_data_lines(_filter_by_kind(blocks, "status")))


def parse_status_and_station_lines(
    archives: DataFrame, wanted: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the `status_lines` that are rejected or match `wanted`, and all `station_lines`, in one archive scan.

    Status lines are validated as they are decompressed, so their raw text, which makes up most of a
    release, is never materialized. Corrupt archives are reported with the status lines.
    """
    validated = _parse_status_lines(
        _extract_data_lines(extract_release_blocks(archives, "station", "status"))
    )
    filtered = materialize(validated.where(isnotnull("reason") | wanted))
    is_station = col("reason").eqNullSafe(_REJECT_DETAILS_COLUMN)
    return filtered.where(~is_station), _parse_station_lines(
        filtered.where(is_station).drop("reason", *HOURLY_STATUS.names)
    )


def parse_release_lines(lines: DataFrame, layout: Layout) -> ValidationResult:
    """Parse and validate the lines of an already extracted release file, keeping `release_tag`.

    Empty fields and `NA` in numeric columns become null. A line is rejected only if it has the wrong
    field count, has any other non-numeric value in a numeric column, or is missing a required value.
    """
    raw_values = {
        name: get("fields", index)
        for name, index in zip(layout.schema.names, layout.places)
    }
    typed = with_computed_columns(
        _with_fields(lines), **cast_fields(array(*raw_values.values()), layout.schema)
    )
    numeric_columns = [
        column.name
        for column in layout.schema
        if not isinstance(column.dataType, StringType)
    ]
    invalid_flags = [
        isnull(c) & (lit(c in layout.required) | ~raw_values[c].isin(_MISSING_VALUES))
        for c in numeric_columns
    ]
    reason = when(size("fields") != layout.width, "field_count").when(
        greatest(*invalid_flags), "bad_value"
    )
    validated = typed.withColumn("reason", reason)
    return ValidationResult(
        validated.where(isnull("reason")).select(*layout.schema.names, "release_tag"),
        validated.where(isnotnull("reason")).select(
            "member_path", "line_text", "reason"
        ),
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated.where(col("reason").isNull()).drop(*_REJECT_COLUMNS[1:])


def rejected(validated: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the rejected lines of one or more file kinds, reporting each corrupt archive once."""
    rejects = validated.where(col("reason").isNotNull()).select(*_REJECT_COLUMNS)
    for other in others:
        rejects = rejects.unionByName(rejected(other).where(~is_damaged()))
    return rejects


def _field_by_name(name: str) -> Column:
    return get_field_by_name(col("fields"), col("names"), name)


def trips(blocks: DataFrame) -> DataFrame:
    """Parse trips from all releases into a common schema. Unparseable values become null."""
    return _parse_records(_filter_by_kind(blocks, "trip")).select(
        "archive_name",
        "release_tag",
        parsing.integer(_field_by_name("Trip ID"), "bigint").alias("trip_id"),
        parsing.integer(_field_by_name("Duration")).alias("duration_seconds"),
        parsing.us_date(_field_by_name("Start Date")).alias("local_date"),
        parsing.null_if_empty(_field_by_name("Start Station")).alias("start_station"),
        parsing.null_if_empty(get("fields", RIDER_TYPE_FIELD)).alias("subscriber_type"),
        parsing.zip_code(get("fields", ZIP_FIELD)).alias("zip_code"),
        parsing.null_if_empty(_field_by_name("Pass Kind")).alias("pass_kind"),
    )


def _fill_missing_headers(blocks: DataFrame) -> DataFrame:
    for target_tag, source_tag in WEATHER_HEADER_OVERRIDES.items():
        sources = blocks.where(col("release_tag") == source_tag).groupBy("archive_name")
        headers = sources.agg(
            lit(target_tag).alias("release_tag"),
            min_by("header", "member_path").alias("lent"),
        )
        joined = blocks.join(headers, ["archive_name", "release_tag"], "left")
        blocks = joined.withColumn("header", coalesce("lent", "header")).drop("lent")
    return blocks


def daily_weather(blocks: DataFrame) -> DataFrame:
    """Parse daily weather from all releases into a common schema. Unparseable values become null."""
    return _parse_records(
        _fill_missing_headers(_filter_by_kind(blocks, "weather"))
    ).select(
        "archive_name",
        "release_tag",
        parsing.us_date(get("fields", 0)).alias("local_date"),
        parsing.zip_code(_field_by_name("Zip")).alias("zip_code"),
        parsing.integer(_field_by_name("Mean TemperatureF")).alias(
            "mean_temperature_f"
        ),
        parsing.integer(_field_by_name("Max Gust")).alias("max_gust"),
    )


def _count_line_patterns(blocks: DataFrame) -> DataFrame:
    """Count each member's line patterns. Normalizing numbers to 0 preserves types while reducing cardinality."""
    is_header = col("line_no") == 1
    pattern = regexp_replace("line_text", _SHORT_NUMBER, "0").alias("line_text")
    lines = split_lines(blocks).where(is_header | (col("line_text") != ""))
    return lines.groupBy(
        "archive_name", "member_path", "header", is_header.alias("is_header"), pattern
    ).count()


def infer_column_types(archives: DataFrame) -> DataFrame:
    """Infer the name and narrowest compatible type of each column in every CSV member, using all its lines."""
    patterns = _with_fields(
        _count_line_patterns(unpack(archives, r".*\.csv").where(~is_damaged()))
    )
    well_formed = patterns.where(size("fields") == size(csv_fields(col("header"))))
    fields = well_formed.select("*", posexplode("fields").alias("place", "field"))

    is_header = col("is_header")
    field = col("field")
    is_missing = field.isin(_MISSING_VALUES)
    type_rank = (
        when(is_header | is_missing, _COLUMN_TYPES.index("empty"))
        .when(
            parsing.integer(field, "bigint").isNotNull(), _COLUMN_TYPES.index("integer")
        )
        .when(parsing.decimal(field).isNotNull(), _COLUMN_TYPES.index("decimal"))
        .otherwise(_COLUMN_TYPES.index("text"))
    )
    column_stats = fields.groupBy("archive_name", "member_path", "header", "place").agg(
        F.max(type_rank).alias("type_rank"),
        weighted_count(~is_header & ~is_missing, "count").alias("value_count"),
        weighted_count(~is_header & is_missing, "count").alias("missing_count"),
    )
    return column_stats.select(
        "archive_name",
        "member_path",
        (col("place") + 1).alias("column_no"),
        regexp_replace(get(csv_fields(col("header")), col("place")), r"\W", ".").alias(
            "column_name"
        ),
        get(lit(_COLUMN_TYPES), col("type_rank")).alias("inferred_type"),
        "value_count",
        "missing_count",
    )
