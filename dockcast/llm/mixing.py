"""Mix sources to target weights by systematic sampling, using only Spark SQL functions.

A document's size is its word count. Within a source, documents are sorted by size and assigned
consecutive intervals whose lengths equal their expected copy counts. The intervals are shifted by one
random offset, and a document is sampled once per integer in its interval. Its copy count is thus the
expected value rounded up or down, and a source deviates from its target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dockcast.llm.frames import checkpoint
from dockcast.llm.words import WORD_PATTERN
from dockcast.operators.sizing import shuffle_partitions

# Expected copy counts are fixed-point integers in units of 1 / _ONE_COPY, so sums are exact in any order.
_ONE_COPY = 1 << 22
_MIN_STRIPE_BITS = 8


def _exclusive_prefix_sum(
    value: Column, partition_keys: Sequence[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value).over(window))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` by cycling through `weights`, in code point order with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .select("source", lit(list(weights))[index % len(weights)].alias("weight"))
    )


def allocate_budget(
    sources: DataFrame, budget_share: float, max_copies: float
) -> DataFrame:
    """Add a `target` size to `sources`, which has one row per source with `source_size` and `weight`.

    The budget, `budget_share` of the total size, is allocated by weight. Each target is capped at
    `max_copies` times its source size, and the excess is redistributed by weight (water-filling). With sources
    in saturation order, the final size per unit weight is the maximum of remaining budget / remaining weight.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    all_rows = Window.partitionBy()
    cap_order = try_divide(cap, weight).asc_nulls_last()
    budget_left = budget_share * F.sum("source_size").over(
        all_rows
    ) - _exclusive_prefix_sum(cap, [], cap_order, weight)
    weight_left = F.sum(weight).over(all_rows) - _exclusive_prefix_sum(
        weight, [], cap_order, weight
    )
    levels = sources.withColumn("target", when(weight > 0, budget_left / weight_left))
    return levels.withColumn(
        "target", least(cap, weight * zeroifnull(F.max("target").over(all_rows)))
    )


def _compute_stripe_offsets(
    stripes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute the start of each stripe's sampling interval within its source, ordered by size, then stripe."""
    expected = F.round(
        zeroifnull(try_divide("target", "source_size")) * _ONE_COPY
    ).cast("long")
    offset = pmod(xxhash64(lit(seed), "origin"), lit(_ONE_COPY))
    length = col("n_docs") * col("expected")
    size_offsets = (
        stripes.groupBy("origin", "size")
        .agg(F.sum("n_docs").alias("n_docs"))
        .join(sources.withColumn("expected", expected), "origin")
        .withColumn("start", offset + _exclusive_prefix_sum(length, ["origin"], "size"))
    )
    starts = stripes.join(size_offsets.drop("n_docs"), ["origin", "size"])
    return starts.withColumn(
        "start",
        col("start") + _exclusive_prefix_sum(length, ["origin", "size"], "stripe"),
    )


def _count_copies(
    docs: DataFrame, weights: DataFrame, budget_share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return each row as a `doc` struct with its `size`, `source_size`, `target` and `copies`.

    No task processes a whole source: the prefix sum runs over a source's distinct sizes, then over hashed
    stripes of one size, and finally over the documents of one stripe. There are more stripes than
    shuffle partitions, so a large group of duplicates is spread across the cluster. Each stripe is a range
    of the sort key, so the stripe count does not affect the result.
    """
    # Wrap the source in a struct for a null-safe join key: structs with null fields compare equal.
    source_key = struct("source").alias("origin")
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    stripe_bits = max(_MIN_STRIPE_BITS, shuffle_partitions(docs).bit_length())
    stripe = shiftright(sort_key, 64 - stripe_bits)
    stripe_keys = ["origin", "size", "stripe"]
    keys = struct(
        source_key, size.alias("size"), stripe.alias("stripe"), sort_key.alias("order")
    )
    # Emit the size from a generator so Spark does not recompute it for the join's null check.
    keyed = docs.select(struct("*").alias("doc"), inline(array(keys)))
    stripes = checkpoint(keyed.groupBy(*stripe_keys).agg(count("*").alias("n_docs")))
    sources = (
        stripes.groupBy("origin")
        .agg(F.sum(col("size") * col("n_docs")).alias("source_size"))
        .join(
            weights.groupBy(source_key).agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    offsets = _compute_stripe_offsets(
        stripes, allocate_budget(sources, budget_share, max_copies), seed
    )
    start = col("start") + _exclusive_prefix_sum(col("expected"), stripe_keys, "order")
    n_copies = floor((start % _ONE_COPY + col("expected")) / _ONE_COPY)
    return keyed.join(offsets, stripe_keys).select(
        "doc", "size", "source_size", "target", n_copies.alias("copies")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add or replace `size`, `source_size`, `target` (per source) and `copies` on every row of `docs`.

    `weights` has `source` and `weight` columns; see `allocate_budget`. Null is treated as a regular source,
    a source with no weight or no words gets no copies, and null text has size 0. Duplicate rows
    count as separate documents. The result is deterministic for the same rows and seed.
    """
    added_cols = ["size", "source_size", "target", "copies"]
    return _count_copies(
        docs.drop(*added_cols), weights, budget_share, max_copies, seed
    ).select("doc.*", *added_cols)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated by the copy count that `plan_mix` assigns it."""
    copy_counts = _count_copies(docs, weights, budget_share, max_copies, seed)
    return copy_counts.select(inline(array_repeat("doc", col("copies").cast("int"))))
