"""Vectorized word splitting and 64-bit hashing of words and word n-grams.

A word is a maximal run of characters other than space and U+0009 to U+000D. Null text is treated
as empty. Words and n-grams are compared by hash only.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockcast.llm.ragged import Ragged, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# SplitMix64 multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values.view(np.uint64) + _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def text_bytes(texts: pa.Array, lower: bool = False) -> Ragged:
    """Return the UTF-8 bytes of each text with a space appended. `lower` affects ASCII letters only."""
    texts = texts.cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts) if lower else texts, "", " "
    )
    lengths = pc.binary_length(terminated).to_numpy()
    return Ragged.of_lengths(
        np.frombuffer(terminated.buffers()[2], np.uint8, lengths.sum()), lengths
    )


class Words(NamedTuple):
    """The words in a batch of texts. Word `i` is `data[starts[i]:ends[i]]`, and `offsets` marks text boundaries."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, separators: bytes = WHITE_SPACE
    ) -> "Words":
        data, text_offsets = text_bytes(texts, lower)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            np.concatenate([data, np.zeros(8, np.uint8)]),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def _load(self, byte_offsets: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return (
            unaligned_view[byte_offsets] & _BYTE_MASKS[np.minimum(byte_counts, 8)]
        ).view(np.int64)

    def hashes(self) -> Ragged:
        """Return the word hashes of each text, in order."""
        lengths = self.ends - self.starts
        hashes = mix64(self._load(self.starts, lengths)) + lengths
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = self._load(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        hashes.view(np.uint64)[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return Ragged(hashes, self.offsets)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hash the first `n_bytes` bytes (at most eight) of each word."""
        return mix64(
            self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes))
        )

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash the last `n_bytes` bytes (at most eight) of each word."""
        byte_counts = np.minimum(self.ends - self.starts, n_bytes)
        return mix64(self._load(self.ends - byte_counts, byte_counts))

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at `indices`."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly combining two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        current_width += step
    return hashes


def hash_windows(words: Ragged, width: int) -> Ragged:
    """Hash every sliding window of `width` words in each text, in order. Shorter texts produce no hashes."""
    counts = np.maximum(words.lengths - width + 1, 0)
    return Ragged.of_lengths(
        _rolling_hashes(words.values, width)[concat_ranges(words.offsets[:-1], counts)],
        counts,
    )


def pad_to_width(words: Ragged, width: int) -> Ragged:
    """Right-pad each non-empty text with zeros to at least `width` words."""
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    if not padding.any():
        return words
    return Ragged.of_lengths(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.lengths + padding,
    )


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's lowercased `width`-word shingles, in order. A shorter, non-empty text produces one shingle."""
    return hash_windows(
        pad_to_width(Words.of(texts, lower=True).hashes(), width), width
    )
