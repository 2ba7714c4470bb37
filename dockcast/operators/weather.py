"""Historical hourly weather from stored JSON documents and the legacy CSV export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    desc,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from dockcast.functions import parsing
from dockcast.functions.csv_text import format_decimal, cast_fields
from dockcast.operators import documents
from dockcast.operators.frames import (
    ValidationResult,
    keep_first_per_key,
    with_computed_columns,
)
from dockcast.operators.sizing import repartition_if_small
from dockcast.sources.schemas import HOURLY_WEATHER, WEATHER_MEASURES

HOUR_KEY = ["city", "local_date", "local_time"]

# Deduplication keeps the first entry per hour in this order. When daylight saving time ends, two
# instants share a local time, and the earlier one is kept.
ENTRY_ORDER = ["epoch_seconds", "file_path", "entry_no"]

_NUMERIC_COLUMNS = ["latitude", "longitude", *WEATHER_MEASURES]
_DOCUMENT_PATH_PATTERN = r"\A([^/]{10})/weather_([^/]+)\.json\z"

# Target input size per task when parsing the stored CSV export.
_BYTES_PER_TASK = 256 << 10


def _filter_history_files(files: DataFrame) -> DataFrame:
    """Keep files matching `yyyy-MM-dd/weather_CITY.json` and extract `folder_date` and `city` from the path."""
    with_path_fields = files.select(
        "file_path",
        parsing.parse_iso_date(
            regexp_extract("file_path", _DOCUMENT_PATH_PATTERN, 1)
        ).alias("folder_date"),
        regexp_extract("file_path", _DOCUMENT_PATH_PATTERN, 2).alias("city"),
        "json_text",
    )
    return with_path_fields.where(col("folder_date").isNotNull())


def validate_documents(files: DataFrame) -> DataFrame:
    """Return one row per history document with its validation status (`verdict`) and, if valid, its `entry_count`."""
    return documents.parse(_filter_history_files(files)).select(
        "file_path",
        "folder_date",
        "city",
        "verdict",
        array_size("entries").alias("entry_count"),
    )


def get_invalid_documents(validated: DataFrame) -> DataFrame:
    """Return the path and reason for each invalid document from `validate_documents` or `explode_history_entries`."""
    invalid = validated.where(col("verdict") != documents.VALID)
    return invalid.select(
        "file_path", "folder_date", "city", col("verdict").alias("reason")
    )


def explode_history_entries(files: DataFrame, time_zone: str) -> DataFrame:
    """Explode history documents into one row per entry, with a placeholder row for each document without entries."""
    parsed = documents.parse(
        _filter_history_files(files), ["summary", *WEATHER_MEASURES]
    )
    return documents.flatten(parsed, time_zone)


def get_document_statuses(entries: DataFrame) -> DataFrame:
    """Return the path and validation status of each source document in `explode_history_entries` output."""
    first_entries = entries.where(isnull("entry_no") | (col("entry_no") == 1))
    return first_entries.select("file_path", "folder_date", "city", "verdict")


def filter_timestamped_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null `epoch_seconds`."""
    timestamped = entries.where(col("epoch_seconds").isNotNull())
    return timestamped.select(
        "file_path", "entry_no", "epoch_seconds", *HOURLY_WEATHER.names
    )


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Keep timestamped entries that have both coordinates and all measures, including measures no model uses."""
    return filter_timestamped_entries(entries).dropna(
        subset=["local_date", *_NUMERIC_COLUMNS]
    )


def build_hourly_weather(entries: DataFrame) -> DataFrame:
    """Build the hourly weather table, with one complete row per city, local date and local time."""
    return keep_first_per_key(
        filter_complete_entries(entries), HOUR_KEY, ENTRY_ORDER
    ).select(*HOURLY_WEATHER.names)


def format_export(entries: DataFrame) -> DataFrame:
    """Format the 14 CSV export fields as strings, with numbers in plain decimal notation."""
    fields = [
        format_decimal(col(name)) if name in _NUMERIC_COLUMNS else col(name)
        for name in HOURLY_WEATHER.names
    ]
    return entries.select(*[field.cast("string") for field in fields]).toDF(
        *HOURLY_WEATHER.names
    )


def cast_export_fields(export_rows: DataFrame) -> DataFrame:
    """Cast `format_export` rows to the weather schema and add an `outcome`: `complete`, `incomplete` or `rejected`."""
    cast_columns = cast_fields(array(*HOURLY_WEATHER.names), HOURLY_WEATHER)
    is_malformed = greatest(
        *[
            isnull(cast_columns[name]) & (col(name) != "")
            for name in ["local_date", *_NUMERIC_COLUMNS]
        ]
    )
    is_incomplete = greatest(
        *[isnull(parsing.null_if_empty(col(name))) for name in _NUMERIC_COLUMNS]
    )
    outcome = (
        when(is_malformed, "rejected")
        .when(is_incomplete, "incomplete")
        .otherwise("complete")
    )
    return export_rows.withColumns({**cast_columns, "outcome": outcome})


def parse_export(lines: DataFrame) -> ValidationResult:
    """Parse the unquoted 14-field lines of the CSV export into complete rows and rejected lines.

    Lines without a comma are ignored. Otherwise valid lines with an empty numeric field are dropped
    rather than rejected, since that is how the export represents a missing measure.
    """
    lines = repartition_if_small(
        lines.where(col("csv_line").contains(",")), "line_no", _BYTES_PER_TASK
    )
    cast_columns = cast_fields(col("fields"), HOURLY_WEATHER)
    numeric_columns = {name: cast_columns.pop(name) for name in _NUMERIC_COLUMNS}
    cast_columns["local_time"] = parsing.validate_clock_time(cast_columns["local_time"])
    # Casting all fields in one step would generate a method too large for the JVM to compile.
    parsed = with_computed_columns(
        with_computed_columns(
            lines.withColumn("fields", split("csv_line", ",")), **cast_columns
        ),
        **numeric_columns
    )

    error_conditions = [col(key).isNull() for key in HOUR_KEY] + [
        col(name).isNull() & (get("fields", HOURLY_WEATHER.names.index(name)) != "")
        for name in _NUMERIC_COLUMNS
    ]
    has_wrong_field_count = size("fields") != len(HOURLY_WEATHER)
    validated = parsed.withColumn(
        "reason",
        when(has_wrong_field_count, "field_count").when(
            greatest(*error_conditions), "bad_value"
        ),
    )
    accepted = validated.where(col("reason").isNull()).dropna(subset=_NUMERIC_COLUMNS)
    return ValidationResult(
        accepted.select("line_no", *HOURLY_WEATHER.names),
        validated.where(col("reason").isNotNull()).select(
            "line_no", "csv_line", "reason"
        ),
    )


def preliminary_hours(export_rows: DataFrame) -> DataFrame:
    """Keep the last export row per city and hour, with `outcome` initialized to `kept` (no matching document)."""
    latest = keep_first_per_key(export_rows, HOUR_KEY, [desc("line_no")])
    return latest.drop("line_no").withColumn("outcome", lit("kept"))


def fetched_hours(weather: DataFrame) -> DataFrame:
    """Initialize `outcome` to `inserted` (no matching export row) for hourly rows from documents."""
    return weather.withColumn("outcome", lit("inserted"))


def reconcile(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `preliminary_hours` or `fetched_hours` output into previously reconciled rows.

    Document rows take precedence over export rows; otherwise the newer row is kept. An hour present
    in both sources is marked `updated`, regardless of arrival order.
    """
    from_document = col("outcome") != "kept"
    in_export = col("outcome") != "inserted"
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        changes.withColumn("is_new", lit(True))
    )
    outcome = (
        when(~bool_or(from_document), "kept")
        .when(bool_or(in_export), "updated")
        .otherwise("inserted")
    )
    values = struct(
        *[column for column in HOURLY_WEATHER.names if column not in HOUR_KEY]
    )
    preferred_values = max_by(values, struct(from_document, "is_new")).alias("winner")
    merged = combined.groupBy(*HOUR_KEY).agg(preferred_values, outcome.alias("outcome"))
    return merged.select(*HOUR_KEY, "winner.*", "outcome").select(*changes.columns)


def daily_range(weather: DataFrame) -> DataFrame:
    """Compute the minimum and maximum temperature and pressure per city and day."""
    return weather.groupBy("local_date", "city").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("pressure").alias("min_pressure"),
        F.max("pressure").alias("max_pressure"),
        count("*").alias("hour_count"),
    )
