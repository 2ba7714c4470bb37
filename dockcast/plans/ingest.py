"""Ingestion jobs that write the curated station, status and weather tables used for training.

Every table is fully overwritten, so a job that fails partway through can safely be rerun.
"""

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dockcast.defaults import HISTORY_END, HISTORY_START, REQUEST_BUDGET, TIME_ZONE
from dockcast.operators import coverage, releases, stations, status, weather
from dockcast.plans.dataset import Dataset
from dockcast.plans.weather import write_weather_requests, write_hourly_weather
from dockcast.sources import tables
from dockcast.sources.schemas import HOURLY_STATUS, STATIONS
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently


class _SourceTables(NamedTuple):
    """Station, hourly status and rejected rows from a single source."""

    source: str
    stations: DataFrame
    hourly_status: DataFrame
    rejects: DataFrame


def _load_unpacked_source(data: Dataset) -> _SourceTables:
    readings = data["status_readings"]
    listings = stations.parse_listings(data["station_listings"])
    return _SourceTables(
        "status_readings",
        listings,
        status.sample_hourly_readings(readings),
        status.get_rejected_readings(readings),
    )


def _load_archive_source(data: Dataset) -> _SourceTables:
    hourly_status, listings = releases.parse_status_and_station_lines(
        data["release_archives"], col("local_time").endswith(":00")
    )
    rejects = releases.rejected(hourly_status, listings)
    return _SourceTables(
        "release_archives",
        releases.filter_valid_rows(listings),
        releases.filter_valid_rows(hourly_status),
        rejects,
    )


def _write_source_tables(
    warehouse: Warehouse, *sources: _SourceTables
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the station, hourly status and reject tables; return the first two as stored."""
    listings = reduce(
        DataFrame.unionByName, [src.stations.select(*STATIONS.names) for src in sources]
    )
    hourly_status = reduce(
        DataFrame.unionByName,
        [src.hourly_status.select(*HOURLY_STATUS.names) for src in sources],
    )
    stored_stations, stored_status, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(tables.STATIONS, listings),
        lambda: warehouse.overwrite_by_month(tables.HOURLY_STATUS, hourly_status),
        lambda: [warehouse.quarantine(src.source, src.rejects) for src in sources],
    )
    return stored_stations, stored_status


def ingest_hourly_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest stations and on-the-hour readings from the unpacked inputs."""
    return _write_source_tables(
        Warehouse.at(spark, out_dir), _load_unpacked_source(Dataset(spark, data_dir))
    )[1]


def ingest_release_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest stations and on-the-hour readings from the release archives."""
    return _write_source_tables(
        Warehouse.at(spark, out_dir), _load_archive_source(Dataset(spark, data_dir))
    )[1]


def curate_for_training(data: Dataset, warehouse: Warehouse) -> None:
    """Rebuild the station, status and weather tables used for training from the unpacked inputs."""
    run_concurrently(
        data.spark,
        lambda: write_hourly_weather(materialize(data.weather_entries()), warehouse),
        lambda: _write_source_tables(warehouse, _load_unpacked_source(data)),
    )


def read_imported_stations(warehouse: Warehouse) -> DataFrame:
    """Return the latest ingested listing for each station, across archived and unpacked sources."""
    return stations.get_latest_imported_listings(
        warehouse.read(tables.STATIONS, STATIONS)
    )


def _summarize_table(
    name: str, df: DataFrame, date_column: str = "local_date"
) -> DataFrame:
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_date: date = HISTORY_START,
    last_date: date = HISTORY_END,
    budget: int = REQUEST_BUDGET,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Run the full ingestion and return the row count and date range of each output table.

    Plans the next weather requests and curates weather, station and status data from archived and unpacked sources.
    """
    data = Dataset(spark, data_dir, time_zone)
    warehouse = Warehouse.at(spark, out_dir)

    def ingest_weather() -> list[DataFrame]:
        entries = materialize(data.weather_entries())
        missing_days = coverage.find_missing_days(
            data["weather_sites"],
            weather.get_document_statuses(entries),
            first_date,
            last_date,
        )
        return run_concurrently(
            spark,
            lambda: write_weather_requests(missing_days, budget, warehouse)[1],
            lambda: write_hourly_weather(entries, warehouse),
        )

    (requests, hourly_weather), (listings, hourly_status) = run_concurrently(
        spark,
        ingest_weather,
        lambda: _write_source_tables(
            warehouse, _load_unpacked_source(data), _load_archive_source(data)
        ),
    )
    return (
        _summarize_table(tables.WEATHER_REQUESTS, requests)
        .unionByName(_summarize_table(tables.HOURLY_WEATHER, hourly_weather))
        .unionByName(_summarize_table(tables.STATIONS, listings, "installed_date"))
        .unionByName(_summarize_table(tables.HOURLY_STATUS, hourly_status))
    )
