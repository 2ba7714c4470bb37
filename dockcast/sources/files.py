"""Readers for raw source files: JSON folder trees, zip archives and CSV."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
)
from pyspark.sql.types import StructType

from dockcast.sources import filesystem
from dockcast.sources.schemas import TEXT, schema_of
from dockcast.sources.trees import read_whole_files

_RELEASE_FILE_PATTERN = r"/(\d{6})_[a-z]+_data\.csv(?:/[^/]*)?$"
_CSV_READ_OPTIONS = {"header": True, "escape": '"'}


def read_document_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree with one JSON value per file as rows of `file_path` and `json_text`."""
    json_text = make_valid_utf8(col("content").cast("string"))
    return read_whole_files(spark, root).select(
        col("path").alias("file_path"), json_text.alias("json_text")
    )


def read_forecast_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read `BATCH/CITY.json` files as rows of `batch_id`, `city` and `json_text`."""
    batch_id, city = (
        regexp_extract("file_path", r"\A([^/]+)/([^/]+)\.json\z", group)
        for group in (1, 2)
    )
    documents_df = read_document_tree(spark, root).where(city != "")
    return documents_df.select(
        batch_id.alias("batch_id"), city.alias("city"), "json_text"
    )


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the zip files under a folder as rows of `archive_name` and `zip_bytes`."""
    return read_whole_files(spark, root, r"(?i).*\.zip").toDF(
        "archive_name", "zip_bytes"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file as rows of `line_no` and `csv_line`. Line numbers are increasing but not consecutive.

    Numbering starts from the byte offset of each input split, so no task depends on another's line count.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
        "value",
    )
    line_no = col("split") + row_number().over(
        Window.partitionBy("split").orderBy("id")
    )
    # A split includes the line that starts at its end offset, so only the first split can have more lines than bytes.
    return lines_df.select(
        (line_no + (col("split") > 0).cast("int")).alias("line_no"),
        col("value").alias("csv_line"),
    )


def list_release_files(spark: SparkSession, folder: str, kind: str) -> dict[str, str]:
    """Map each release tag to the path of its `RELEASE_KIND_data.csv` in a folder, oldest first."""
    paths = filesystem.glob_paths(spark, f"{folder}/{'[0-9]' * 6}_{kind}_data.csv")
    return {re.search(_RELEASE_FILE_PATTERN, path)[1]: path for path in sorted(paths)}


def read_release_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines after a release file's header, adding `member_path` and `release_tag`."""
    whole_line_options = {
        "header": True,
        "sep": "\x1e",
        "quote": "",
        "mode": "FAILFAST",
    }
    file_path = col("_metadata.file_path")
    return (
        spark.read.schema(schema_of(line_text=TEXT))
        .options(**whole_line_options)
        .csv(path)
        .select(
            file_path.alias("member_path"),
            regexp_extract(file_path, _RELEASE_FILE_PATTERN, 1).alias("release_tag"),
            "line_text",
        )
    )


def read_declared_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file with a header, applying `schema` by position. A malformed row fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_READ_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def _cast_blank_columns_to_null_type(df: DataFrame) -> DataFrame:
    """Cast all-null columns to NullType, since the inferred string type would override other releases' numeric types."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    non_null_counts = (
        df.agg(*map(F.count, string_columns)).first() if string_columns else []
    )
    return df.withColumns(
        {
            name: lit(None)
            for name, count in zip(string_columns, non_null_counts)
            if count == 0
        }
    )


def read_csv_with_header(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read a CSV file using its header for column names, as strings or inferred types; `NA` is read as null.

    Characters other than ASCII letters and digits become underscores in column names.
    """
    df = spark.read.options(
        **_CSV_READ_OPTIONS, inferSchema=infer_types, nullValue="NA"
    ).csv(path)
    df = df.toDF(
        *[re.sub(r"\W", "_", name.strip(), flags=re.ASCII) for name in df.columns]
    )
    return _cast_blank_columns_to_null_type(df) if infer_types else df
