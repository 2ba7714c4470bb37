"""Size-based join and partition tuning. Estimates come from file sizes, so no Spark job is triggered."""

from pyspark.sql import DataFrame

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20

# Rows take up to this many times their compressed size in a hash table.
_DECOMPRESSION_FACTOR = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which Spark uses to choose a join strategy."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, num_partitions: float = 1) -> bool:
    """Whether `rows`, or each of its equal `pieces`, is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(df)
        <= num_partitions * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table with about one row per key for a join with a large fact table.

    If the table is too large to broadcast but each decompressed partition is within the threshold,
    hint a shuffle hash join to avoid sorting the fact table.
    """
    use_shuffle_hash = not fits_broadcast(df) and fits_broadcast(
        df, shuffle_partitions(df) / _DECOMPRESSION_FACTOR
    )
    return df.hint("shuffle_hash") if use_shuffle_hash else df


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to roughly `bytes_per_task`."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // bytes_per_task,
    )


def repartition_if_small(
    df: DataFrame, partition_key: str, bytes_per_task: int
) -> DataFrame:
    """Repartition a small table to increase parallelism before an expensive per-row operation.

    Tables large enough to be read by many tasks already are not shuffled.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    return (
        df.repartition(num_partitions, partition_key)
        if num_partitions >= 2 * (size_bytes // _SPLIT_BYTES + 1)
        else df
    )
