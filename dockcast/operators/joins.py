"""A salted join for skewed fact tables, where one key, such as a busy station, may hold a large share of the rows.

Facts already aggregated or deduplicated per day or hour do not need it: the time range bounds the
number of rows per station, regardless of how often it reports.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from dockcast.operators.sizing import fits_broadcast, shuffle_partitions


def _find_skewed_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each skewed key's hash to its load: its row count in units of half an average shuffle partition.

    A key is skewed if its load exceeds 1, so the result size is less than twice the shuffle partition count.
    """
    counts = facts.groupBy(xxhash64(*keys).alias("key_hash")).count()
    load = (
        col("count")
        * 2
        * shuffle_partitions(facts)
        / counts.agg(F.sum("count")).scalar()
    )
    return dict(
        counts.select("key_hash", load.alias("load")).where("load > 1").collect()
    )


def _salt_count(keys: Sequence[str], skewed_loads: dict[int, float]) -> Column:
    """Return the number of salt buckets for a row's key: scaled by load for skewed keys, otherwise 1."""
    key_hash = xxhash64(*keys)
    sorted_hashes = sorted(skewed_loads, key=skewed_loads.get, reverse=True)
    counts = map_from_arrays(
        lit(sorted_hashes), lit([4 * math.ceil(skewed_loads[h]) for h in sorted_hashes])
    )
    return when(key_hash.isin(sorted_hashes), counts[key_hash]).otherwise(1)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    in_file_order: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join that spreads skewed keys across multiple tasks.

    If Spark can broadcast one side, the facts are not shuffled. Otherwise, facts with skewed keys
    are salted and only those keys' lookup rows are replicated. The salt is derived from a row's
    values and input partition, so it is deterministic across task retries. Facts that are still
    `in_file_order` also have stable positions across retries and are salted by position instead,
    which distributes even identical rows.

    Detecting skewed keys requires a scan of the key columns. If the facts are expensive to compute,
    pass their source table as `origin` to count its keys instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup) or (how == "inner" and fits_broadcast(facts)):
        return facts.join(lookup, keys, how)
    skewed_loads = _find_skewed_keys(facts if origin is None else origin, keys)
    if not skewed_loads:
        return facts.join(lookup, keys, how)
    salt_count = _salt_count(keys, skewed_loads)
    salt_inputs = (
        [monotonically_increasing_id()]
        if in_file_order
        else [spark_partition_id(), *facts.columns]
    )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*salt_inputs), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
