"""Jobs that validate, curate and backfill the weather history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from dockcast.defaults import HISTORY_END, HISTORY_START, REQUEST_BUDGET, TIME_ZONE
from dockcast.operators import coverage, releases, sites, stations, weather
from dockcast.plans.dataset import Dataset
from dockcast.sources import tables
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently


def audit_documents(documents_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the verdict on every history document and list the bad ones in `rejects/weather_docs`."""
    validated_df = materialize(weather.validate_documents(documents_df))
    warehouse.quarantine("weather_docs", weather.get_invalid_documents(validated_df))
    return validated_df


def weather_doc_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each weather document as valid, empty, malformed JSON or an error response."""
    return audit_documents(
        Dataset(spark, data_dir)["weather_docs"], Warehouse.at(spark, out_dir)
    )


def flatten_weather_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Return all timestamped hourly entries, including incomplete ones, and export them as headerless CSV."""
    warehouse = Warehouse.at(spark, out_dir)
    entries_df = materialize(
        weather.filter_timestamped_entries(
            Dataset(spark, data_dir, time_zone).weather_entries()
        )
    )
    warehouse.overwrite(tables.WEATHER_EXPORT, weather.format_export(entries_df), "csv")
    return entries_df


def write_hourly_weather(entries_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the hourly weather table and its rejects, and return the stored table."""
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite_by_month(
            tables.HOURLY_WEATHER, weather.build_hourly_weather(entries_df)
        ),
        lambda: warehouse.quarantine(
            "weather_docs", weather.get_invalid_documents(entries_df)
        ),
    )
    return stored_df


def ingest_weather_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Ingest the weather documents into a table with one complete row per city and hour."""
    entries_df = materialize(Dataset(spark, data_dir, time_zone).weather_entries())
    return write_hourly_weather(entries_df, Warehouse.at(spark, out_dir))


def transform_weather_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the weather CSV export and write its complete rows, rejects and daily ranges."""
    warehouse = Warehouse.at(spark, out_dir)
    valid_df, rejects_df = weather.parse_export(
        Dataset(spark, data_dir)["weather_lines"]
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: warehouse.overwrite_by_month(tables.EXPORTED_WEATHER, valid_df),
        lambda: warehouse.quarantine("weather_lines", rejects_df),
    )
    warehouse.overwrite(
        "reports/exported_weather_range", weather.daily_range(stored_df)
    )
    return stored_df


def export_and_transform_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Export the weather documents as flat CSV, then build the typed weather table from that export alone.

    Quoted fields are supported, so a summary may contain commas. `reports/weather_export` records the
    exported, incomplete, rejected and stored row counts.
    """
    warehouse = Warehouse.at(spark, out_dir)
    entries_df = materialize(Dataset(spark, data_dir, time_zone).weather_entries())
    exported_df, _ = run_concurrently(
        spark,
        lambda: warehouse.overwrite(
            tables.WEATHER_EXPORT,
            weather.format_export(weather.filter_timestamped_entries(entries_df)),
            "csv",
        ),
        lambda: warehouse.quarantine(
            "weather_docs", weather.get_invalid_documents(entries_df)
        ),
    )
    typed_df = materialize(weather.cast_export_fields(exported_df))
    outcome = col("outcome")
    stored_df = warehouse.overwrite_by_month(
        tables.EXPORTED_WEATHER, typed_df.where(outcome == "complete").drop("outcome")
    )
    dropped_counts = [
        count_if(outcome == name).alias(name) for name in ["incomplete", "rejected"]
    ]
    counts_df = typed_df.agg(count("*").alias("exported"), *dropped_counts).withColumn(
        "stored", stored_df.agg(count("*")).scalar()
    )
    run_concurrently(
        spark,
        lambda: warehouse.overwrite("reports/weather_export", counts_df),
        lambda: warehouse.overwrite(
            "reports/exported_weather_range", weather.daily_range(stored_df)
        ),
    )
    return stored_df


def upsert_weather_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Seed a weather table from the CSV export, then upsert the hourly rows from the weather documents.

    `outcome` indicates whether a row was `kept` from the export, `updated` or `inserted`.
    """
    dataset = Dataset(spark, data_dir, time_zone)
    warehouse = Warehouse.at(spark, out_dir)
    table_name = "merged_weather"
    preliminary_df = materialize(
        weather.preliminary_hours(weather.parse_export(dataset["weather_lines"]).rows)
    )
    _, fetched_df = run_concurrently(
        spark,
        lambda: warehouse.upsert(
            table_name, preliminary_df, "local_date", weather.reconcile
        ),
        lambda: materialize(weather.fetched_hours(dataset.weather())),
    )
    warehouse.upsert(table_name, fetched_df, "local_date", weather.reconcile)
    return warehouse.read_or_empty(table_name, fetched_df.schema)


def daily_weather_range(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return the daily minimum and maximum temperature and pressure for each city."""
    return weather.daily_range(Dataset(spark, data_dir, time_zone).weather())


def missing_weather_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = HISTORY_START,
    last_date: date = HISTORY_END,
) -> DataFrame:
    """Find the days and cities whose weather still has to be requested."""
    return Dataset(spark, data_dir).missing_weather(first_date, last_date)


def register_weather_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_date: date = HISTORY_START,
    last_date: date = HISTORY_END,
) -> DataFrame:
    """Register a weather site for each city in the station listings or release archives, and list missing days.

    Manually configured sites are preserved. The output `weather_sites.parquet` can replace the input
    table of the same name. Pending requests are written to `missing_weather`.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    archive_listings_df = releases.filter_valid_rows(
        releases.station_lines(
            releases.extract_release_blocks(dataset["release_archives"], "station")
        )
    )
    listings_df = stations.parse_listings(dataset["station_listings"]).unionByName(
        archive_listings_df.drop("archive_name")
    )
    sites_df = materialize(
        sites.add_missing_city_sites(dataset["weather_sites"], listings_df)
    )
    missing_df = coverage.find_missing_days(
        sites_df,
        weather.validate_documents(dataset["weather_docs"]),
        first_date,
        last_date,
    )
    missing_counts_df = (
        warehouse.overwrite("missing_weather", missing_df)
        .groupBy("city")
        .agg(count("*").alias("missing_days"))
    )
    sites_with_counts_df = sites_df.join(missing_counts_df, "city", "left").fillna(
        0, ["missing_days"]
    )
    return warehouse.overwrite("weather_sites.parquet", sites_with_counts_df)


def write_weather_requests(
    missing_df: DataFrame, budget: int, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the requests for the next import, and return the backfill plan and the stored requests."""
    missing_df = materialize(missing_df)
    plan_df = materialize(coverage.plan_within_budget(missing_df, budget))
    return plan_df, warehouse.overwrite(
        tables.WEATHER_REQUESTS, coverage.get_selected_requests(missing_df, plan_df)
    )


def weather_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_date: date = HISTORY_START,
    last_date: date = HISTORY_END,
    budget: int = REQUEST_BUDGET,
) -> DataFrame:
    """Select the oldest missing days that fit the request budget and write their requests."""
    missing_df = Dataset(spark, data_dir).missing_weather(first_date, last_date)
    return write_weather_requests(missing_df, budget, Warehouse.at(spark, out_dir))[0]


def weather_backfill_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = HISTORY_START,
    last_date: date = HISTORY_END,
    budget: int = REQUEST_BUDGET,
) -> DataFrame:
    """Assign each missing day to a backfill run.

    The budget is raised to the number of sites if necessary, since a day is never split across runs.
    """
    dataset = Dataset(spark, data_dir)
    budget = max(budget, dataset["weather_sites"].count())
    return coverage.schedule_runs(
        dataset.missing_weather(first_date, last_date), budget
    )
