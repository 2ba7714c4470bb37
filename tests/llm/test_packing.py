"""Tests that sequence packing preserves every document's token IDs, fills sequences and balances their cost."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockcast.llm.inputs import resolve_tokenizer_path
from dockcast.llm.packing import Placement, pack_balanced, pack_documents
from dockcast.llm.tokenizing import Encoder
from tests.compare import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def square(length):
    return length * length


def test_assigns_longest_item_to_lowest_cost_sequence_with_capacity():
    assert pack_balanced([3, 6, 3, 3, 4, 1], 10, square) == [
        Placement(1, 0, 6, 0, 0),
        Placement(4, 0, 4, 1, 0),
        Placement(0, 0, 3, 1, 4),
        Placement(2, 0, 3, 1, 7),
        Placement(3, 0, 3, 0, 6),
        Placement(5, 0, 1, 0, 9),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_every_token_is_placed_once_in_the_fewest_sequences(lengths):
    tokens_per_item = Counter()
    tokens_per_sequence = Counter()
    for item, item_offset, length, sequence, offset in pack_balanced(
        lengths, 16, square
    ):
        assert (item_offset, offset) == (
            tokens_per_item[item],
            tokens_per_sequence[sequence],
        ) and 0 < length <= 16 - offset
        tokens_per_item[item] += length
        tokens_per_sequence[sequence] += length
    assert (
        tokens_per_item == dict(enumerate(lengths))
        and 16 * len(tokens_per_sequence) - sum(lengths) < 16
    )


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    lengths = np.random.default_rng(0).integers(20, 900, 2000)
    placements = np.array(pack_balanced(lengths.tolist(), 2048, square))
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    sequential_costs = np.bincount(boundaries[:-1] // 2048, square(np.diff(boundaries)))
    assert (
        np.bincount(placements[:, 3], square(placements[:, 2])).std()
        < sequential_costs.std() / 3
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, cache_slots=64)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <|ENDOFTEXT|> e \u0301 it 's \u00a0 ΣΣ",
        generate_text(random.Random(1), 500),
    ]
    for batch in (texts, texts[3:6], texts[3:6], texts[::-1], [None]):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(batch, pa.string())).rows()
        ] == expected


def test_packed_segments_round_trip_regardless_of_partitioning(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        generate_text(rng, 20_000),
        *[generate_text(rng, rng.randrange(60)) for _ in range(100)],
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "one")] * 200]

    def run_packing(n_partitions):
        return pack_documents(
            make_documents_df(spark, rows, n_partitions),
            resolve_tokenizer_path(),
            1,
            capacity=64,
            docs_per_pool=40,
        )

    segments = to_sorted_rows(run_packing(1))
    assert segments == to_sorted_rows(run_packing(3))
    token_counts = Counter()
    sequence_positions = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        doc_tokens,
        token_ids,
        sequence_id,
        offset,
        _,
    ) in segments:
        ids = np.frombuffer(token_ids, "<u4").tolist()
        token_counts.update(
            (doc_id, doc_tokens, *token) for token in enumerate(ids, start)
        )
        sequence_positions[sequence_id] += range(offset, offset + length)
    tokenized_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 64
        for positions in sequence_positions.values()
    )
    assert token_counts.total() > 0.99 * 64 * len(sequence_positions)


def test_empty_input_returns_no_segments(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(), 1
        ).count()
        == 0
    )
