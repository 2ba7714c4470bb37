"""Parse hourly forecasts per batch (one forecast run) and evaluate them against observed weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from dockcast.functions import clock
from dockcast.functions.parsing import parse_batch_time
from dockcast.operators import documents
from dockcast.operators.frames import keep_first_per_key
from dockcast.operators.joins import skew_join
from dockcast.operators.stations import parse_listings
from dockcast.operators.weather import HOUR_KEY
from dockcast.sources.schemas import FORECAST, MODEL_MEASURES


def newest_batch(df: DataFrame) -> str | None:
    """Return the maximum `batch_id`, or None if the DataFrame is empty."""
    return df.agg(F.max("batch_id")).first()[0]


def forecast_entries(forecast_docs: DataFrame, time_zone: str) -> DataFrame:
    """Flatten forecast documents to one row per entry, with a placeholder row for each document without entries."""
    parsed = documents.parse(forecast_docs, MODEL_MEASURES).drop(
        "latitude", "longitude"
    )
    return documents.flatten(parsed, time_zone)


def _is_incomplete() -> Column:
    return greatest(*[isnull(column) for column in ["local_date", *MODEL_MEASURES]])


def get_complete_hours(entries: DataFrame) -> DataFrame:
    """Return the earliest entry with all six measures for each batch, city and local hour."""
    complete = entries.where(~_is_incomplete())
    return keep_first_per_key(
        complete, [*HOUR_KEY, "batch_id"], ["epoch_seconds", "entry_no"]
    ).select(*FORECAST.names)


def rejects(entries: DataFrame) -> DataFrame:
    """Return invalid documents (null `entry_no`) and incomplete hours, deduplicated across deliveries."""
    reason = when(col("verdict") != documents.VALID, col("verdict")).when(
        col("entry_no").isNotNull() & _is_incomplete(), "incomplete_hour"
    )
    validated = entries.select(
        "batch_id", "city", "entry_no", "epoch_seconds", reason.alias("reason")
    )
    return validated.where(col("reason").isNotNull()).distinct()


def join_listings(forecast: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each forecast hour to every station listing in its city, across all releases."""
    parsed_listings = parse_listings(listings).select(
        "station_id", "station_name", "city", "dock_count", "release_tag"
    )
    return skew_join(parsed_listings, forecast, ["city"]).select(
        "batch_id",
        *parsed_listings.columns,
        "local_date",
        "local_time",
        *MODEL_MEASURES,
    )


def compute_station_coverage(
    entries: DataFrame, current_stations: DataFrame, sites: DataFrame, max_slots: int
) -> DataFrame:
    """Return the forecast hour count, missing dashboard slots and first matching outcome per batch and station.

    A batch's slots are its earliest forecast hours across cities that have stations. Coverage is
    computed per city, and only the result is joined to the stations.
    """
    city_key = ["batch_id", "city"]
    slot_key = ["batch_id", "local_date", "local_time"]
    cities = current_stations.select("city").distinct()
    hours = (
        entries.where(~_is_incomplete())
        .select("city", *slot_key)
        .distinct()
        .join(cities, "city", "left_semi")
    )
    slot_no = row_number().over(Window.partitionBy("batch_id").orderBy(*slot_key))
    slots = (
        hours.select(*slot_key)
        .distinct()
        .withColumn("slot_no", slot_no)
        .where(col("slot_no") <= max_slots)
    )
    counts = hours.join(slots, slot_key, "left").groupBy(*city_key)
    counts = counts.agg(
        count("*").alias("hour_count"), count("slot_no").alias("slot_count")
    )
    doc_validity = entries.groupBy(*city_key).agg(
        bool_or(col("verdict") == documents.VALID).alias("is_valid")
    )
    batches = (
        entries.select("batch_id")
        .distinct()
        .join(slots, "batch_id", "left")
        .groupBy("batch_id")
    )
    batch_list = (
        batches.agg(count("slot_no").alias("batch_slots"))
        .agg(collect_list(struct("*")))
        .scalar()
    )
    outcome = (
        when(isnull("city"), "no_city")
        .when(isnull("is_valid") & isnull("has_site"), "not_requested")
        .when(isnull("is_valid"), "no_document")
        .when(~col("is_valid"), "bad_document")
        .when(col("hour_count") == 0, "no_hours")
        .when(col("missing_slots") > 0, "gaps")
        .otherwise("covered")
    )
    null_safe_key = struct("city").alias("place")
    by_city = (
        cities.join(sites.select("city", lit(True).alias("has_site")), "city", "left")
        .withColumn("batches", batch_list)
        .select("city", "has_site", inline("batches"))
        .join(doc_validity.join(counts, city_key, "left"), city_key, "left")
        .fillna(0, ["hour_count", "slot_count"])
        .withColumn(
            "missing_slots", (col("batch_slots") - col("slot_count")).cast("int")
        )
        .select(
            null_safe_key,
            "batch_id",
            outcome.alias("outcome"),
            "hour_count",
            "missing_slots",
        )
    )
    coverage = skew_join(
        current_stations.select(null_safe_key, "station_id", "city"), by_city, ["place"]
    )
    return coverage.select(
        "batch_id", "station_id", "city", "outcome", "hour_count", "missing_slots"
    )


def error_by_lead(forecast: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each measure's forecast error against observed weather, by lead time in hours."""
    recorded = weather.select(
        *HOUR_KEY, *[col(m).alias(f"recorded_{m}") for m in MODEL_MEASURES]
    )
    run_hour = clock.hour_index(
        clock.to_local_seconds(parse_batch_time(col("batch_id")))
    )
    hour = clock.hour_index(
        clock.to_local_seconds(
            clock.combine_date_time(col("local_date"), col("local_time"))
        )
    )

    def build_error_metrics(measure: str) -> Column:
        error = col(measure) - col(f"recorded_{measure}")
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("pair_count"),
            avg(measure).alias("mean_forecast"),
            avg(f"recorded_{measure}").alias("mean_recorded"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("rms_error"),
        )

    return (
        forecast.where(run_hour.isNotNull())
        .join(recorded, HOUR_KEY)
        .groupBy((hour - run_hour).cast("int").alias("lead_hours"))
        .agg(array(*map(build_error_metrics, MODEL_MEASURES)).alias("measures"))
        .select("lead_hours", inline("measures"))
    )
