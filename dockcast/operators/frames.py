"""DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class ValidationResult(NamedTuple):
    """The valid and rejected rows from a validation. `rejects` has a `reason` column."""

    rows: DataFrame
    rejects: DataFrame


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown copies a `withColumn` expression into every downstream filter on that column.
    Generator output is not copied, and a single-element `inline` still supports whole-stage codegen.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(record)))


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order_by` order.

    Spark applies the window group limit both before and after the shuffle, so even a skewed key
    shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[str], n: int, row_number_column: str
) -> DataFrame:
    """Return the first `n` rows in `order_by` order, numbered from 1 in `row_number_column`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        row_number_column, F.row_number().over(Window.orderBy(*order_by))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
