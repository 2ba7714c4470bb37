"""Tests for quality metrics against a pure-Python reference, and for likelihood-ratio scoring on unseen text."""

import random
from collections import Counter

from dockcast.llm.quality import fit_log_ratios, score_quality, sample_trusted_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_metrics_and_rules_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "<#> $5 & 10%|*"]
    texts += [" ".join(distinct_words), " ".join(distinct_words[1:])]
    texts += [" ".join(["r"] * count + distinct_words[count:]) for count in (25, 26)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    scored_df = score_quality(
        make_documents_df(spark, rows).selectExpr(
            "*", "'old' AS n_words", "'old' AS kept"
        ),
        [0.0],
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    assert_same_rows(
        scored_df.select("doc_id", *columns),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )
    assert preserves_extra_columns(scored_df)


def test_partial_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 300,000 distinct trigrams, about ten pairs collide on 32 bits of the hash.
    words = [f"w{i}" for i in range(300_000)]
    scored_df = score_quality(
        make_documents_df(spark, [(1, " ".join(words + words[:4]))]), [0.0]
    )
    assert scored_df.select("n_repeat_words").first()[0] == 8


def test_likelihood_ratio_rejects_noisy_text_that_passes_base_rules(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(200)]
    # Deliberately corrupted for the test.
    noisy_texts = [
        generate_text(rng, 150).replace(" ", noise)
        for noise in ["### ", " | ", "!! "] * 10
    ]
    docs_df = make_documents_df(spark, enumerate(clean_texts + noisy_texts))
    trusted_df = sample_trusted_documents(
        docs_df, spark.range(100).toDF("doc_id"), max_ids=80
    )
    scored_df = score_quality(docs_df, fit_log_ratios(trusted_df, docs_df))
    assert trusted_df.count() == 80
    assert_same_rows(
        scored_df.select("doc_id", "base_failed", "kept"),
        [(n, False, n < 200) for n in range(230)],
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_log_ratios(empty_df, make_documents_df(spark, [(1, "a b"), (2, None)]), 8)
        == [0.0] * 8
    )
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df, 8)).count() == 0
