"""Tests for repeated passage removal against a reference that indexes every n-gram in a dictionary."""

import random

import pyarrow as pa
import pytest

from dockcast.llm import substrings
from dockcast.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_substring_dedup(rows, width):
    def iter_ngrams(text):
        words = split_words(text)
        return enumerate(
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in iter_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in iter_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(width)
        }, split_words(text)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def test_removes_repeated_passages_of_at_least_fifty_words(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 120).split()
    original = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, 30)} {' '.join(part)}\n{generate_text(rng, 30)}"
        for part in (passage[:60], passage[40:])
    ]
    texts += [
        "\t".join(passage),
        " ".join(passage[:49]),
        " ".join(passage[:50]),
        " ".join(passage).upper(),
    ]
    texts += [replace_random_words(rng, original, rng.randrange(4)) for _ in range(20)]
    texts += [
        "la " * 200,
        "la " * 51 + "lo " + "la " * 49,
        "do re mi " * 70,
        "re mi do " * 30,
    ]
    texts += [f"{generate_text(rng, 70)} " * 2]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, original),
        (99, make_edge_case_rows()[10][1][-2000:]),
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS n_words")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        list(reference_substring_dedup(rows, 50)),
    )
    assert deduplicated_df.where("doc_id = 104").first().removed == [
        (0, 50)
    ] and preserves_extra_columns(deduplicated_df)


@pytest.mark.parametrize("width", [1, 9])
def test_matches_reference_on_graph_with_branches_and_cycles(spark, width):
    rng = random.Random(width)
    rows = [
        (
            rng.randrange(-20, 20),
            " ".join(rng.choices("ab", [3, 1], k=rng.randrange(40))),
        )
        for _ in range(80)
    ]
    rows += rows[:5]
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows), width)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        list(reference_substring_dedup(rows, width)),
    )


def test_duplicate_document_is_compacted_to_one_span(spark):
    text = generate_text(random.Random(2), 1000)
    repeats_df = substrings._find_repeats(
        make_documents_df(spark, [(doc_id, text) for doc_id in range(3)]), 50
    )
    assert_same_rows(
        repeats_df.select("doc_id", "repeats.start", "repeats.n_words"),
        [(1, [0], [1000]), (2, [0], [1000])],
    )


def test_span_with_mismatched_digest_is_not_removed():
    candidate_spans = [
        {"start": start, "n_words": 2, "digest": substrings._digest([b"c", b"d"])}
        for start in (0, 2)
    ]
    assert (
        substrings._verify_and_remove(
            pa.array(["a b c d"]), pa.array([candidate_spans])
        )[0]["kept_text"].as_py()
        == "a b"
    )
