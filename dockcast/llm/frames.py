"""Spark helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    create_map,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.llm.ragged import iter_chunk_slices, run_start_mask
from dockcast.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREAGGREGATE_ROWS = 1 << 22
_MAX_BROADCAST_KEYS = 1 << 21


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Spark's default is 64 MB, and both the JVM and each worker keep several off-heap buffers of that size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files on the executors."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def aggregate_for_skew_join(
    skewed_df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per integer `key`, for joining back to data that may be skewed on that key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    Recomputing the key hides from the optimizer that the aggregates are already partitioned by it.
    """
    aggregated_df = skewed_df.groupBy(key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return aggregated_df.withColumn(key, col(key).bitwiseXOR(0))


def semi_join_on_key(df: DataFrame, materialized_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose integer `key` occurs in `materialized_df`.

    The keys are broadcast to avoid a shuffle, unless there are millions of them.
    """
    keys = materialized_df.select(key)
    return df.join(
        broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys,
        key,
        "left_semi",
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str | StructType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to a text column, and any extra columns, in chunks of rows."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*[column[chunk] for column in columns])
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def with_text_columns(
    docs: DataFrame, func: Callable[..., list], schema_ddl: str, *extra_columns: Column
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` with the arrays that `func` returns for each chunk of texts."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names
    result = make_text_udf(
        lambda *arrays: pa.StructArray.from_arrays(func(*arrays), names), schema
    )("text", *extra_columns)
    return docs.withColumns({name: result[name] for name in names})


def preaggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine duplicate rows into one with a `count` inside the Python worker, a few million rows at a time."""

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns({"count_all": "count"}).to_batches()

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _PREAGGREGATE_ROWS:
            yield from aggregate_buffer(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield from aggregate_buffer(buffer)
    buffer.clear()
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup a sorted partition into one batch per integer key, splitting batches that exceed `max_rows`."""
    buffer, current_key = None, None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys)).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] == current_key:
                buffer = pa.concat_batches([buffer, batch[start:end]])
            else:
                if buffer is not None:
                    yield buffer
                buffer = batch[start:end]
                current_key = keys[start]
            while max_rows and buffer.num_rows > max_rows:
                yield buffer[:max_rows]
                buffer = buffer[max_rows:]
    if buffer is not None:
        yield buffer


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_balanced(
    df: DataFrame, label_col: str, sample_hash: Column, n_rows: int
) -> DataFrame:
    """Sample about `n_rows` rows, split evenly across labels. A label below its quota keeps all of its rows.

    Rows with a null label are dropped. `sample_hash` is a `uniform_hash` of the row.
    """
    counts = (
        df.dropna(subset=label_col)
        .groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .take(n_rows)
    )
    if not counts:
        return df.limit(0)
    fractions = create_map(
        *[
            lit(item)
            for label, count in counts
            for item in (label, n_rows / len(counts) / count)
        ]
    )
    return df.where(sample_hash < fractions[col(label_col)])
