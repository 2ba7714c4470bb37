"""Jobs that extract and parse the release archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockcast.operators import releases
from dockcast.sources.archives import unpack
from dockcast.sources.inputs import read_input
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "release_archives")


def _read_release_blocks(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return releases.extract_release_blocks(_read_archives(spark, data_dir), *kinds)


def unpack_lines(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return every line of every whole archive and list the others in `rejects/damaged_archives`."""
    blocks = materialize(unpack(archives))
    corrupt_archives = blocks.where(releases.is_damaged()).select(
        "archive_name", lit("bad_archive").alias("reason")
    )
    warehouse.quarantine("damaged_archives", corrupt_archives)
    lines = releases.split_lines(blocks.where(~releases.is_damaged()))
    return lines.select(
        "archive_name", "member_path", "member_name", "line_no", "line_text"
    )


def archive_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all archives into numbered lines and quarantine corrupt archives."""
    return unpack_lines(_read_archives(spark, data_dir), Warehouse.at(spark, out_dir))


def _quarantine_rejects(
    validated_df: DataFrame, warehouse: Warehouse, source: str
) -> DataFrame:
    validated_df = materialize(validated_df)
    warehouse.quarantine(source, releases.rejected(validated_df))
    return releases.filter_valid_rows(validated_df)


def archive_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the station files in all archives, quarantining invalid lines in `rejects/archive_stations`."""
    validated_df = releases.station_lines(
        _read_release_blocks(spark, data_dir, "station")
    )
    listings = _quarantine_rejects(
        validated_df, Warehouse.at(spark, out_dir), "archive_stations"
    )
    station_columns = [
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "dock_count",
        "city",
        "installed_date",
    ]
    return listings.select("archive_name", "release_tag", *station_columns)


def archive_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the status files in all archives, quarantining invalid lines in `rejects/archive_status`."""
    validated_df = releases.status_lines(
        _read_release_blocks(spark, data_dir, "status")
    )
    return _quarantine_rejects(
        validated_df, Warehouse.at(spark, out_dir), "archive_status"
    )


def archive_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the station lines, status lines and archives that ingestion rejects."""
    rejects = releases.rejected(
        *releases.parse_status_and_station_lines(
            _read_archives(spark, data_dir), wanted=lit(False)
        )
    )
    return Warehouse.at(spark, out_dir).quarantine("release_archives", rejects)


def archive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trip files in all archives, aligning headers that differ between releases."""
    return releases.trips(_read_release_blocks(spark, data_dir, "trip"))


def archive_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily weather files in all archives, aligning columns that differ between releases."""
    return releases.daily_weather(
        materialize(_read_release_blocks(spark, data_dir, "weather"))
    )


def archive_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each release file's columns and types to detect schema drift."""
    return releases.infer_column_types(_read_archives(spark, data_dir))
