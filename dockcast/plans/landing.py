"""Jobs that load raw source files.

The raw directory may contain any of the following:

    weather/yyyy-MM-dd/weather_CITY.json    historical weather API responses
    forecasts/BATCH/CITY.json               forecast API responses, one directory per batch
    archives/NAME.zip                       release archives
    releases/RELEASE_KIND_data.csv          unpacked releases: station, status, trip and weather
    weather.csv                             the flat hourly weather export
    sites.csv                               city, latitude and longitude of each weather site
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockcast.operators import alignment, releases
from dockcast.operators.frames import ValidationResult
from dockcast.sources import files, filesystem
from dockcast.sources.schemas import INPUT_TABLES
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently

# Input table name -> (relative path, reader), for tables with a dedicated raw file or directory.
_RAW_SOURCE_READERS = {
    "weather_docs": ("weather", files.read_document_tree),
    "forecast_docs": ("forecasts", files.read_forecast_tree),
    "release_archives": ("archives", files.read_archive_folder),
    "weather_lines": ("weather.csv", files.read_numbered_lines),
    "weather_sites": (
        "sites.csv",
        partial(files.read_declared_csv, schema=INPUT_TABLES["weather_sites"]),
    ),
}

# Input table name -> file kind, for tables built from release files.
_RELEASE_KINDS = {
    "station_listings": "station",
    "status_readings": "status",
    "trips": "trip",
    "daily_weather": "weather",
}


def _parse_release_files(
    spark: SparkSession, kind: str, paths: dict[str, str]
) -> ValidationResult:
    headers = {
        tag: files.read_csv_with_header(spark, path).columns
        for tag, path in paths.items()
    }
    results = [
        releases.parse_release_lines(
            files.read_release_lines(spark, path),
            alignment.resolve_layout(kind, headers, tag),
        )
        for tag, path in paths.items()
    ]
    return ValidationResult(
        *[reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)]
    )


def land_raw_files(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact raw files into the input tables for downstream jobs and return their row counts.

    Small files are slow to list and open, so compaction incurs that cost only once. Tables without raw files
    are left unchanged, and `out_dir` can then be used as a `data_dir`. Missing values become nulls; release
    lines with the wrong field count or an unparseable number are quarantined in `rejects/KIND_files`.
    """
    warehouse = Warehouse.at(spark, out_dir)

    def write_input_table(table_name: str, df: DataFrame) -> DataFrame:
        stored_df = warehouse.overwrite(
            f"{table_name}.parquet", df.select(*INPUT_TABLES[table_name].names)
        )
        return stored_df.agg(
            lit(table_name).alias("table_name"), count("*").alias("row_count")
        )

    def ingest_release_files(
        table_name: str, kind: str, paths: dict[str, str]
    ) -> DataFrame:
        valid_df, rejected_df = _parse_release_files(spark, kind, paths)
        return run_concurrently(
            spark,
            lambda: write_input_table(table_name, valid_df),
            lambda: warehouse.quarantine(f"{kind}_files", rejected_df),
        )[0]

    tasks = [
        partial(write_input_table, table_name, reader(spark, f"{raw_dir}/{path}"))
        for table_name, (path, reader) in _RAW_SOURCE_READERS.items()
        if filesystem.exists(spark, f"{raw_dir}/{path}")
    ] + [
        partial(ingest_release_files, table_name, kind, paths)
        for table_name, kind in _RELEASE_KINDS.items()
        if (paths := files.list_release_files(spark, f"{raw_dir}/releases", kind))
    ]
    if not tasks:
        raise FileNotFoundError(f"{raw_dir} holds no raw files.")
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))


def combine_release_files(
    spark: SparkSession, raw_dir: str, *, kind: str = "trip"
) -> DataFrame:
    """Union all release files of one kind for exploration, keeping every column and inferring types."""
    paths = files.list_release_files(spark, f"{raw_dir}/releases", kind)
    dfs_by_release = {
        tag: files.read_csv_with_header(spark, path, infer_types=True)
        for tag, path in paths.items()
    }
    if not dfs_by_release:
        raise FileNotFoundError(f"{raw_dir}/releases holds no {kind} files.")
    schema_aligners = {
        "trip": alignment.align_trips,
        "weather": alignment.align_daily_weather,
    }
    return schema_aligners.get(kind, alignment.union_releases)(dfs_by_release)
