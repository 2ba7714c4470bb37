"""Class counts, negative downsampling and the date-based train/test split."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, try_divide, xxhash64

from dockcast.operators.observations import OBSERVATION_KEY

_HASH_RANGE = 1 << 53


def compute_class_balance(observations: DataFrame) -> DataFrame:
    """Return one row with the positive (no bikes), negative and total counts, and the class ratios."""
    bikes = col("bikes_available")
    counts = observations.agg(
        count_if(bikes == 0).alias("positive_count"),
        count_if(bikes > 0).alias("negative_count"),
        count("*").alias("total_count"),
    )
    return counts.withColumns(
        {
            "positive_ratio": try_divide("positive_count", "total_count"),
            "sample_ratio": try_divide("positive_count", "negative_count"),
        }
    )


def class_counts(labelled: DataFrame) -> tuple[int, int]:
    """Return the number of negative (label 0) and positive (label 1) rows."""
    return tuple(
        labelled.agg(count_if(col("label") == 0), count_if(col("label") == 1)).first()
    )


def downsample_negatives(
    labelled: DataFrame, seed: int, counts: tuple[int, int] | None = None
) -> DataFrame:
    """Downsample negatives to roughly match the positives. Pass precomputed `class_counts` to skip a scan.

    Sampling uses a hash of the row key, so the result is deterministic regardless of row order,
    partitioning or task retries.
    """
    negatives, positives = counts or class_counts(labelled)
    if positives >= negatives:
        return labelled
    key_hash = pmod(xxhash64(lit(seed), *OBSERVATION_KEY), lit(_HASH_RANGE))
    return labelled.where(
        (col("label") == 1) | (key_hash < _HASH_RANGE * positives // negatives)
    )


def split_by_date(
    labelled: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, holding out the last `holdout_days` calendar days."""
    max_date = labelled.agg(F.max("local_date")).first()[0]
    if max_date is None:
        return labelled, labelled
    is_train = col("local_date") <= max_date - timedelta(holdout_days)
    return labelled.where(is_train), labelled.where(~is_train)
