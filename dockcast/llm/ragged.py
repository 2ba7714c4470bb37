"""Arrow columns as flat NumPy arrays, for vectorized processing of many documents per task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are about 20x the size of the input text, and are fastest when they fit in the CPU cache.
_CHUNK_BYTES = 1 << 20
_MIN_ROW_BYTES = 1 << 10


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(pc.list_flatten(lists).to_numpy(), lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which has one entry per value."""
        totals = np.zeros((self.n_rows, *weights.shape[1:]), weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return totals

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def distinct(self) -> "Ragged":
        return self.counted()[0]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that split a text column into chunks of about 1 MB, keeping each text whole."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each holds one chunk of `text`."""
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            yield batch[row_slice]
