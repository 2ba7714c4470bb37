"""Exchange clustering: find the classes that maximize a corpus's likelihood under a class bigram model.

The clustered items are integer-indexed *units*, each a word or a group of words. Up to a constant,
the log likelihood is the sum of n log n over class pair counts, minus twice that sum over class
counts (Brown et al., 1992). An exchange reassigns a unit to the class that increases this objective
the most. Tasks reassign half of the units in parallel, using the counts from the previous step
(Uszkoreit and Brants, 2008). Only class assignments and class pair counts are collected to the driver.

Bigram counts are stored in compressed *blocks*, each holding all neighbours of a range of units. Each
count's key packs, from the highest bits down, a unit, its neighbour and the neighbour's side.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockcast.llm.frames import checkpoint
from dockcast.llm.ragged import rechunk_batches, run_start_mask
from dockcast.llm.words import mix64
from dockcast.operators.sizing import shuffle_partitions
from dockcast.sources.scratch import delete_materialized

_UNITS_PER_BATCH = 2048
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_BLOCK = 1 << 18
_UNIT_SHIFT = 32
_BLOCK_SCHEMA = "block long, size long, data binary"


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _gain(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return float(
        _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()
    )


def _side_gains(
    pair_counts: np.ndarray,
    current_class: np.ndarray,
    side_counts: np.ndarray,
    opposite_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return, per unit and class, the gain from adding the unit's `side_counts` to that row of `pair_counts`.

    Gains are computed after removing the unit from its current class.
    """
    units = np.arange(len(current_class))
    gains = _gain(
        pair_counts.T[current_class] - opposite_counts,
        side_counts[units, current_class, None],
    )
    for column, increments in enumerate(side_counts.T):
        rows = np.flatnonzero((increments > 0) & (current_class != column))
        unique_increments, inverse = np.unique(increments[rows], return_inverse=True)
        gains[rows] += _gain(pair_counts[:, column], unique_increments[:, None])[
            inverse
        ]
    remaining_counts = pair_counts[current_class] - side_counts
    remaining_counts[units, current_class] -= (
        opposite_counts[units, current_class] + self_counts
    )
    gains[units, current_class] = _gain(remaining_counts, side_counts).sum(axis=1)
    return gains


def find_best_class(
    pair_counts: np.ndarray,
    current_class: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the best class for a unit, holding all other assignments fixed.

    Accepts a single unit or a batch with one row per unit. `next_counts` and `prev_counts` count, by
    class, the other units that follow and precede it. `self_counts` is how often it follows itself.
    """
    shape = np.shape(current_class)
    (current_class, self_counts), (next_counts, prev_counts) = np.atleast_1d(
        current_class, self_counts
    ), np.atleast_2d(next_counts, prev_counts)
    gains = _side_gains(
        pair_counts, current_class, next_counts, prev_counts, self_counts
    )
    gains += _side_gains(
        pair_counts.T, current_class, prev_counts, next_counts, self_counts
    )
    is_current = current_class[:, None] == np.arange(len(pair_counts))
    self_counts = self_counts[:, None]
    # Diagonal cells receive the counts of both sides at once, so their gains are not additive.
    diagonal = pair_counts.diagonal() - is_current * (
        next_counts + prev_counts + self_counts
    )
    gains += _gain(diagonal + next_counts, prev_counts + self_counts) - _gain(
        diagonal, prev_counts
    )
    token_counts = next_counts.sum(axis=1, keepdims=True) + self_counts
    gains -= 2 * _gain(
        pair_counts.sum(axis=1) - is_current * token_counts, token_counts
    )
    return gains.argmax(axis=1).reshape(shape)


def _serialize_block(block_id: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    data = np.concatenate([np.diff(keys, prepend=0), counts]).tobytes()
    return {
        "block": block_id,
        "size": len(data),
        "data": pa.compress(data, "zstd", asbytes=True),
    }


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, sorted keys and counts."""
    for batch in batches:
        for row in batch.to_pylist():
            key_deltas, counts = np.frombuffer(
                pa.decompress(row["data"], row["size"], "zstd"), np.int64
            ).reshape(2, -1)
            yield row["block"], key_deltas.cumsum(), counts


def _sum_counts_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _build_neighbour_blocks(
    texts: DataFrame,
    encode_units: Callable[[pa.Array], np.ndarray],
    unit_counts: np.ndarray,
) -> DataFrame:
    """Count bigrams into one row per block. A very frequent unit gets its own block, with at most two keys per neighbour."""
    first_units = np.flatnonzero(
        run_start_mask((unit_counts.cumsum() - unit_counts) // _TOKENS_PER_BLOCK)
    )
    key_bounds = np.append(first_units, len(unit_counts)) << _UNIT_SHIFT

    def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        right = np.concatenate(buffer).astype(np.int64)
        left = np.roll(right, 1)
        packed_keys = np.concatenate(
            [left << _UNIT_SHIFT | right << 1, right << _UNIT_SHIFT | left << 1 | 1]
        )
        keys, counts = np.unique(packed_keys, return_counts=True)
        ranges = enumerate(pairwise(keys.searchsorted(key_bounds)))
        return pa.RecordBatch.from_pylist(
            [
                _serialize_block(block_id, keys[a:b], counts[a:b])
                for block_id, (a, b) in ranges
                if a < b
            ]
        )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rechunk_batches(batches):
            buffer.append(encode_units(batch["text"]))
            if sum(map(len, buffer)) >= _TOKENS_PER_BATCH:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, group in groupby(
            _deserialize_blocks(batches), key=lambda block: block[0]
        ):
            partials, n_unmerged = [], 0
            for _, keys, counts in group:
                partials.append((keys, counts))
                n_unmerged += len(keys)
                if n_unmerged >= _TOKENS_PER_BATCH:
                    partials = [_sum_counts_by_key(partials)]
                    n_unmerged = 0
            yield pa.RecordBatch.from_pylist(
                [_serialize_block(block_id, *_sum_counts_by_key(partials))]
            )

    partial_blocks = texts.mapInArrow(count_bigrams, _BLOCK_SCHEMA).repartition(
        shuffle_partitions(texts), "block"
    )
    return partial_blocks.sortWithinPartitions("block").mapInArrow(
        merge_blocks, _BLOCK_SCHEMA
    )


def _iter_context_counts(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple]:
    """Yield batches of units with their `next_counts`, `prev_counts` and `self_counts` for `find_best_class`."""
    for _, keys, counts in _deserialize_blocks(batches):
        starts = np.flatnonzero(run_start_mask(keys >> _UNIT_SHIFT))
        for start, end in pairwise([*starts[::_UNITS_PER_BATCH], len(keys)]):
            batch_keys = keys[start:end]
            unit = batch_keys >> _UNIT_SHIFT
            neighbour = (batch_keys & ((1 << _UNIT_SHIFT) - 1)) >> 1
            side = batch_keys & 1
            is_unit_start = run_start_mask(unit)
            units = unit[is_unit_start]
            row = is_unit_start.cumsum() - 1
            column = np.where(neighbour == unit, n_classes, classes[neighbour])
            shape = (len(units), 2, n_classes + 1)
            sums = np.bincount(
                (2 * row + side) * shape[2] + column, counts[start:end], np.prod(shape)
            ).reshape(shape)
            yield units, sums[:, 0, :-1], sums[:, 1, :-1], sums[:, 0, -1]


def _count_class_pairs(
    blocks: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((n_classes, n_classes))
        for units, next_counts, _, self_counts in _iter_context_counts(
            batches, classes, n_classes
        ):
            np.add.at(pair_counts, classes[units], next_counts)
            pair_counts += np.diag(np.bincount(classes[units], self_counts, n_classes))
        cells = np.flatnonzero(pair_counts)
        yield pa.record_batch({"cell": cells, "count": pair_counts.ravel()[cells]})

    partials = blocks.mapInArrow(count_partition, "cell long, count double").toArrow()
    totals = np.bincount(
        partials["cell"].to_numpy(), partials["count"].to_numpy(), n_classes * n_classes
    )
    return totals.reshape(n_classes, n_classes)


def _run_exchange_step(
    blocks: DataFrame,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    active_mask: np.ndarray,
) -> np.ndarray:
    def reassign_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_classes = classes.copy()
        for units, *context in _iter_context_counts(batches, classes, len(pair_counts)):
            is_active = active_mask[units]
            new_classes[units[is_active]] = find_best_class(
                pair_counts,
                classes[units[is_active]],
                *[counts[is_active] for counts in context]
            )
        changed_units = np.flatnonzero(new_classes != classes)
        yield pa.record_batch(
            {
                "unit": changed_units,
                "destination": new_classes[changed_units].astype(np.int64),
            }
        )

    updates = blocks.mapInArrow(reassign_units, "unit long, destination long").toArrow()
    updated_classes = classes.copy()
    updated_classes[updates["unit"].to_numpy()] = updates["destination"].to_numpy()
    return updated_classes


def cluster_units(
    texts: DataFrame,
    encode_units: Callable[[pa.Array], np.ndarray],
    unit_counts: np.ndarray,
    n_classes: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units using every bigram in `texts`, and return the class assignments and class pair counts.

    `encode_units` maps a batch of texts to a sequence of units, ending each text with the same
    terminator. `unit_counts` holds each unit's frequency. A sweep considers every unit for reassignment
    once. Parallel updates can lower the likelihood, so the best result from any step is returned.
    """
    blocks = checkpoint(_build_neighbour_blocks(texts, encode_units, unit_counts))
    n_units = len(unit_counts)
    classes = (np.arange(n_units) % n_classes).astype(np.min_scalar_type(n_classes))
    pair_counts = _count_class_pairs(blocks, classes, n_classes)
    best = classes, pair_counts
    for sweep in range(sweeps):
        split_mask = mix64(np.arange(n_units) + sweep * n_units) < 0
        previous_classes = classes
        for active_mask in (split_mask, ~split_mask):
            classes = _run_exchange_step(blocks, classes, pair_counts, active_mask)
            pair_counts = _count_class_pairs(blocks, classes, n_classes)
            if log_likelihood(pair_counts) > log_likelihood(best[1]):
                best = classes, pair_counts
        if np.array_equal(classes, previous_classes):
            break
    delete_materialized(blocks)
    return best
