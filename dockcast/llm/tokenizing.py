"""Encode text as token ids using a `tokenizers` definition, with a per-worker cache of tokenized words."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockcast.llm.ragged import Ragged, concat_ranges
from dockcast.llm.words import Words

_PROBE_TEXT = "It's 12 o'clock,\tisn't  it?\r\n\nÉté \u0301a (b) - c.\v\f"


class Encoder:
    """A batch tokenizer for Arrow string columns.

    Tokenizing a word is much slower than a cache lookup. If a probe text shows that the tokenizer
    discards whitespace and encodes words independently, token ids are cached per word in a
    fixed-size hash table that evicts on collision. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: str, cache_slots: int = 1 << 22):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._tokenize([_PROBE_TEXT]).values,
            self._tokenize(_PROBE_TEXT.split()).values,
        )
        self._slots = np.zeros(
            cache_slots, [("word", np.int64), ("start", np.int32), ("length", np.int32)]
        )
        self._ids = np.zeros(2 * cache_slots, np.uint32)
        self._n_ids = 0

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens. Null text is treated as empty."""
        if not self._by_word:
            return self._tokenize(texts.fill_null("").to_pylist())
        if self._n_ids > 2 * len(self._slots):
            self._slots[:], self._n_ids = 0, 0
        words = Words.of(texts)
        hashes = words.hashes()
        entries = self._slots.take(hashes.values % len(self._slots))
        misses = np.flatnonzero(entries["word"] != hashes.values)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes.values[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(new_hashes, words.spelled(misses[first_idx]))[
            inverse_idx
        ]
        ids = self._ids[concat_ranges(entries["start"], entries["length"])]
        return Ragged.of_lengths(ids, hashes.sums(entries["length"]))

    def _tokenize(self, texts: list[str]) -> Ragged:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            np.fromiter(map(len, ids), np.int64),
        )

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids = self._tokenize([word.decode(errors="replace") for word in words])
        start, self._n_ids = self._n_ids, self._n_ids + len(ids.values)
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._n_ids - len(self._ids)))
        self._ids[start : self._n_ids] = ids.values
        entries = np.rec.fromarrays(
            [hashes, start + ids.offsets[:-1], ids.lengths], dtype=self._slots.dtype
        )
        self._slots[hashes % len(self._slots)] = entries
        return entries
