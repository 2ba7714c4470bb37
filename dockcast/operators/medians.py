"""Exact medians of integer columns, computed without collecting a group's rows in memory.

Rows are first counted per group and value with map-side aggregation. A cumulative sum over that
histogram then locates the median. Each group needs one row per distinct value regardless of its size,
and unlike the aggregation buffer of Spark's `median`, those rows can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

ROW_COUNT_COLUMN = "row_count"


def histogram_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: Column | None = None,
) -> GroupedData:
    """Build a histogram of `columns`, grouped by `keys`, to aggregate with `median` and `lower_median`.

    `ROW_COUNT_COLUMN` holds each histogram row's input row count, or the sum of `weight` if given.
    """
    histogram = df.groupBy(*keys, *columns).agg(
        (count("*") if weight is None else F.sum(weight)).alias(ROW_COUNT_COLUMN)
    )
    for column in columns:
        window = Window.partitionBy(*keys).orderBy(column)
        non_null_count = F.sum(when(col(column).isNotNull(), col(ROW_COUNT_COLUMN)))
        running_total = non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total = non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        histogram = histogram.withColumn(
            f"_{column}_past_half", 2 * running_total - total
        )
    return histogram.groupBy(*keys)


def lower_median(column: str) -> Column:
    """Return the median, using the lower middle value for even counts, or null if there are no values."""
    return F.min(when(col(f"_{column}_past_half") >= 0, col(column)))


def median(column: str) -> Column:
    """Return the median, averaging the two middle values for even counts, or null if there are no values."""
    upper_median = F.min(when(col(f"_{column}_past_half") > 0, col(column)))
    return (lower_median(column).cast("double") + upper_median) / 2
