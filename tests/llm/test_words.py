"""Tests that word and shingle hashes are equal if and only if the underlying words are equal."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm.frames import rebatch_by_key
from dockcast.llm.ragged import iter_chunk_slices
from dockcast.llm.words import Words, hash_shingles
from tests.llm.corpus import build_shingles, split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b" * 7,
    "c" * 16,
    "É",
    "é",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\u00a0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS, st.booleans())
def test_words_and_hashes_correspond_one_to_one(texts, lowercase):
    hashes = Words.of(pa.array(["before", *texts], pa.string())[1:], lowercase).hashes()
    words_per_text = [split_words(text, lowercase) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in words_per_text]
    pairs = set(zip(sum(words_per_text, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 7))
def test_hashing_preserves_shingle_set_overlap(texts, width):
    hashed_sets = [
        set(row.tolist())
        for row in hash_shingles(pa.array(texts, pa.string()), width).distinct().rows()
    ]
    reference_sets = [build_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_chunks_cover_every_row_once_within_row_limit():
    texts = pa.array([None] * 3000 + ["x" * 3_000_000] + ["y" * 1000] * 3000)
    chunks = list(iter_chunk_slices(texts))
    assert np.concatenate(
        [np.arange(len(texts))[chunk] for chunk in chunks]
    ).tolist() == list(range(len(texts)))
    assert max(chunk.stop - chunk.start for chunk in chunks) <= 1024


def test_rebatch_by_key_merges_across_batches_and_splits_at_max_rows():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3])]
    assert [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(iter(batches), "key", max_rows=3)
    ] == [[1], [2, 2, 2], [2], [3]]
