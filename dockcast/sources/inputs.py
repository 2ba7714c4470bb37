"""Readers for the raw input tables, each stored as a `NAME.parquet` file or folder under a data folder."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources import filesystem
from dockcast.sources.schemas import INPUT_TABLES


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name])
    path = f"{data_dir}/{table_name}.parquet"
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if filesystem.is_file(spark, path):
        # The streaming file source rejects a direct path to a single file but accepts a glob that matches it.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return reader.parquet(path)
