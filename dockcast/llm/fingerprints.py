"""FracMinHash sketches, which keep every shingle whose hash is below a fixed fraction of the hash range.

All documents use the same threshold, so a sketch grows with its text and the combined sketch of two
texts is the union of their sketches. The fraction of one sketch found in another estimates
containment, even for texts of very different lengths (Irber et al., 2022).

A sketch is a struct of the sorted sampled `hashes` and a `digest` of all shingles. The digest
distinguishes texts that are too short to have any sampled hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    least,
    lit,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from dockcast.llm.frames import make_text_udf
from dockcast.llm.words import hash_shingles


def compute_sketch(text: Column | str, scale: int = 8, width: int = 5) -> Column:
    """Sketch the full text by sampling about one in `scale` of its distinct lower-cased `width`-word shingles.

    A shorter text is a single shingle. A null text, or one without words, has no hashes and digest 0.
    """
    max_hash = np.uint64((1 << 64) // scale - 1)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes = hash_shingles(texts, width)
        sampled = hashes.where(hashes.values.view(np.uint64) <= max_hash).distinct()
        return pa.StructArray.from_arrays(
            [sampled.to_arrow(), hashes.sums(hashes.values)], ["hashes", "digest"]
        )

    return make_text_udf(sketch_batch, "hashes array<long>, digest long")(text)


def fingerprint_documents(docs: DataFrame, scale: int = 8, width: int = 5) -> DataFrame:
    """Add or replace the column `sketch` on every row of `docs`, without a shuffle."""
    return docs.withColumn("sketch", compute_sketch("text", scale, width))


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches, taking the union of their hashes and the smaller nonzero digest (0 if neither has one).

    Merging is associative, commutative and idempotent.
    """
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    digest = zeroifnull(least(nullifzero(left["digest"]), nullifzero(right["digest"])))
    return struct(hashes.alias("hashes"), digest.alias("digest"))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query text's shingles that also occur in the reference text.

    If the `query` sketch has no hashes, the result is 1 when the digests match and 0 otherwise.
    """
    n_shared = size(array_intersect(query["hashes"], reference["hashes"]))
    return coalesce(
        try_divide(n_shared, size(query["hashes"])),
        (query["digest"] == reference["digest"]).cast("double"),
    )


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as comma-separated hex hashes, or as `=` followed by its digest if it has no hashes."""
    hex_hashes = array_join(
        transform(sketch["hashes"], lambda value: F.hex(value)), ","
    )
    hex_digest = concat(lit("="), F.hex(sketch["digest"]))
    return when(size(sketch["hashes"]) > 0, hex_hashes).otherwise(hex_digest)
