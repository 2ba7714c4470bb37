"""Pack tokenized documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence of a few long documents costs more than
one of many short documents, and a training step waits for its most expensive sequence.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from dockcast.llm.frames import rebatch_by_key
from dockcast.llm.ragged import Ragged, rechunk_batches, concat_ranges
from dockcast.llm.tokenizing import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


class Placement(NamedTuple):
    """Assignment of `length` tokens of an item, starting at token `skip`, to `sequence` at `offset`."""

    item: int
    skip: int
    length: int
    sequence: int
    offset: int


def attention_cost(length, model_width: int):
    """Estimate a transformer layer's FLOPs on n tokens, 24 n d^2 + 4 n^2 d, relative to one token's linear cost."""
    return length + length * length / (6 * model_width)


def pack_balanced(
    lengths: list[int], capacity: int, cost_fn: Callable[[int], float]
) -> list[Placement]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences. An item that fits in none is split: it fills the sequence with
    the most free space, and the remainder is requeued. Ties go to the lower item and sequence index.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    space_heap = [
        (-capacity, 0.0, sequence)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    cost_heap, placements = [], []
    while pending:
        neg_length, item, skip = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, total_cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (total_cost, sequence, -neg_free_space))
        total_cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(-neg_length, free_space)
        placements.append(
            Placement(item, skip, length, sequence, capacity - free_space)
        )
        if length < free_space:
            heapq.heappush(
                space_heap,
                (length - free_space, total_cost + cost_fn(length), sequence),
            )
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, item, skip + length))
    return placements


def _to_binary_array(ids: Ragged) -> pa.Array:
    offsets = (ids.offsets * ids.values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), ids.n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)]
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, eos_id: int, capacity: int, dtype: str
) -> DataFrame:
    """Tokenize each document and split its ids into pieces of `capacity`; the last may be shorter."""
    # A worker deserializes a broadcast only once, so an encoder stored in it keeps its word cache across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in rechunk_batches(batches):
            encoded = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(encoded.values.astype(dtype), encoded.offsets[1:], eos_id)
            doc_tokens = encoded.lengths + 1
            n_pieces = (doc_tokens - 1) // capacity + 1
            row_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
            start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            length = np.minimum(doc_tokens[row_indices] - start, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_indices],
                    "token_ids": _to_binary_array(Ragged.of_lengths(ids, length)),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def _pack_pool(
    pool: pa.RecordBatch, first_id: int, capacity: int, model_width: int, dtype: str
) -> pa.RecordBatch:
    ids = Ragged.of_lengths(
        np.frombuffer(b"".join(pool["token_ids"].to_pylist()), dtype),
        pool["length"].to_numpy(),
    )
    placements = pack_balanced(
        ids.lengths.tolist(),
        capacity,
        lambda length: attention_cost(length, model_width),
    )
    item, skip, length, sequence, offset = np.array(placements).T
    packed_ids = ids.values[concat_ranges(ids.offsets[item] + skip, length)].astype(
        "<u4"
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(item),
            "start": pool["start"].to_numpy()[item] + skip,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(item),
            "token_ids": _to_binary_array(Ragged.of_lengths(packed_ids, length)),
            "sequence_id": first_id + sequence,
            "offset": offset,
            "cost": attention_cost(length, model_width),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    model_width: int = 1024,
    docs_per_pool: int = 1000,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack the token ids into sequences of `capacity`.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`
    ids, `token_ids` as little-endian unsigned 32-bit integers, `sequence_id`, the `offset` in that
    sequence, and the piece's estimated `cost`. Sequence ids are unique but not consecutive.

    Pieces are hash-partitioned into pools of about `docs_per_pool` documents. Each pool is packed
    independently and leaves less than one sequence of padding. The result does not depend on
    how `docs` is partitioned. Null or empty text yields only `eos_id`, rows with a null or
    duplicate `doc_id` are still packed, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pool in rebatch_by_key(batches, "pool", max_rows=4 * docs_per_pool):
            next_id = max(next_id, pool["pool"][0].as_py() << 32)
            packed = _pack_pool(pool, next_id, capacity, model_width, dtype)
            next_id = int(packed["sequence_id"].to_numpy().max()) + 1
            yield packed

    n_pools = docs.count() // docs_per_pool + 1
    return (
        _tokenize_and_split(docs, tokenizer_json, eos_id, capacity, dtype)
        .withColumn(
            "pool", pmod(xxhash64("doc_id", "start", "token_ids"), lit(n_pools))
        )
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "start", "doc_tokens", "token_ids")
        .mapInArrow(
            pack_partition,
            f"{_PIECE_SCHEMA}, sequence_id long, offset long, cost double",
        )
    )
