"""Prefix filtering: select a few shingles per text such that similar texts always share several.

Fix a global shingle order. A set of n shingles shares at least ceil(t * n) with any set whose
Jaccard similarity to it is at least t, so the first k shared shingles are among its first
n - ceil(t * n) + k (Wang, Li and Feng, 2012). This holds for any order. Rare shingles sort first only
to reduce false-positive candidates, so approximate counts from fixed-size hashed counters suffice.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.llm.frames import with_text_columns
from dockcast.llm.ragged import Ragged, rechunk_batches, concat_ranges
from dockcast.llm.words import Words, pad_to_width, mix64, hash_windows

_NUM_COUNTERS = 1 << 20
_NUM_SLICES = 512
_HASH_BITS = 46
_RARITY_BITS = 11


def _padded_word_hashes(texts: pa.Array, width: int) -> Ragged:
    return pad_to_width(Words.of(texts, lower=True).hashes(), width)


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _required_prefix_matches(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return k for each set size. It grows with the prefix length, as does the number of chance matches."""
    return np.minimum(2 + (sizes - _min_overlap(sizes, threshold)) // 3, sizes)


def _count_hashed(docs: DataFrame, width: int) -> np.ndarray:
    """Return corpus-wide hashed counts of words (row 0) and shingles (row 1). Tasks merge them by slice."""

    def to_slice_batch(counters: np.ndarray) -> pa.RecordBatch:
        slices = counters.reshape(_NUM_SLICES, -1)
        nonzero_ids = np.flatnonzero(slices.any(axis=1))
        counts = Ragged.of_lengths(
            slices[nonzero_ids].ravel(), np.full(len(nonzero_ids), slices.shape[1])
        )
        return pa.record_batch({"slice": nonzero_ids, "counts": counts.to_arrow()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((2, _NUM_COUNTERS), np.int64)
        for batch in rechunk_batches(batches):
            words = _padded_word_hashes(batch["text"], width)
            np.add.at(counters[0], words.values % _NUM_COUNTERS, 1)
            np.add.at(counters[1], hash_windows(words, width).values % _NUM_COUNTERS, 1)
        yield to_slice_batch(counters)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros((_NUM_SLICES, 2 * _NUM_COUNTERS // _NUM_SLICES), np.int64)
        for batch in batches:
            for slice_id, counts in zip(
                batch["slice"].to_pylist(), Ragged.from_arrow(batch["counts"]).rows()
            ):
                counters[slice_id] += counts
        return counters

    schema = "slice long, counts array<long>"
    partial_counts = (
        docs.select("text").mapInArrow(count_partition, schema).repartition("slice")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: iter([to_slice_batch(merge_counts(batches))]), schema
    )
    return merge_counts(totals.toArrow().to_batches()).reshape(2, _NUM_COUNTERS)


def with_prefixes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Add each text's shingle set hash (`set_id`), set size (`n_shingles`) and `prefix` of ranked shingles.

    Shingles are ranked by their count relative to the hash collision noise, which sorts boilerplate
    last, then by word frequency, then by hash. The prefix shares at least `n_witnesses` shingles
    with the prefix of any similar set.
    """
    word_counts, shingle_counts = _count_hashed(docs, width)
    noise_floor = np.median(shingle_counts)
    word_levels = np.log2(word_counts + 1).astype(np.uint8)
    shingle_levels = np.log2(
        shingle_counts // (noise_floor + 6 * np.sqrt(noise_floor) + 2) + 1
    ).astype(np.uint8)

    def build_prefixes(texts: pa.Array) -> list:
        words = _padded_word_hashes(texts, width)
        shingles = hash_windows(words, width)
        level_cumsum = np.concatenate(
            [[0], np.cumsum(word_levels[words.values % _NUM_COUNTERS], dtype=np.int64)]
        )
        shingle_starts = concat_ranges(words.offsets[:-1], shingles.lengths)
        ranks = (
            shingle_levels[shingles.values % _NUM_COUNTERS].astype(np.int64)
            << _RARITY_BITS
        )
        ranks += level_cumsum[shingle_starts + width] - level_cumsum[shingle_starts]
        ranked = shingles._replace(
            values=(ranks << _HASH_BITS) + shingles.values % (1 << _HASH_BITS)
        ).distinct()
        sets = shingles.distinct()
        min_overlap = _min_overlap(sets.lengths, threshold)
        lengths = np.minimum(
            sets.lengths
            - min_overlap
            + _required_prefix_matches(sets.lengths, threshold),
            ranked.lengths,
        )
        prefixes = Ragged.of_lengths(
            ranked.values[concat_ranges(ranked.offsets[:-1], lengths)], lengths
        )
        set_ids = sets.sums(mix64(sets.values))
        return [
            set_ids,
            sets.lengths,
            _required_prefix_matches(min_overlap, threshold),
            prefixes.to_arrow(),
        ]

    return with_text_columns(
        docs,
        build_prefixes,
        "set_id long, n_shingles long, n_witnesses long, prefix array<long>",
    )
