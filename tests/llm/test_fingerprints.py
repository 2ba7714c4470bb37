"""Tests for scaled sketches, comparing their estimates with exact containment."""

import random

import pytest
from pyspark.sql.functions import col, lit

from dockcast.llm.fingerprints import (
    format_sketch,
    estimate_containment,
    fingerprint_documents,
    merge,
    compute_sketch,
)
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    build_shingles,
    split_words,
)


def make_sketch_pairs(spark, rows, scale):
    texts_df = spark.createDataFrame(rows, "first string, second string")
    return texts_df.select(
        compute_sketch("first", scale).alias("first"),
        compute_sketch("second", scale).alias("second"),
    )


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 0), (8, 0.1)])
def test_estimates_containment_for_texts_of_very_different_lengths(
    spark, scale, tolerance
):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    excerpts = [
        " ".join(long_text.split()[-n_shared:])
        + " "
        + generate_text(rng, 2000 - n_shared)
        for n_shared in (1, 600, 2000)
    ]
    rows = [(excerpt, long_text) for excerpt in excerpts] + [(long_text, excerpts[-1])]
    expected = [
        len(build_shingles(query, 5) & build_shingles(target, 5))
        / len(build_shingles(query, 5))
        for query, target in rows
    ]
    estimates = (
        make_sketch_pairs(spark, rows, scale)
        .select(estimate_containment(col("first"), col("second")))
        .collect()
    )
    assert [row[0] for row in estimates] == pytest.approx(expected, abs=tolerance)


def test_merged_sketch_hashes_match_full_text_sketch(spark):
    words = generate_text(random.Random(2), 3000).split()
    halves_df = make_sketch_pairs(
        spark, [(" ".join(words[:1504]), " ".join(words[1500:]))], 8
    )
    merged_sketch, full_sketch = halves_df.select(
        merge(col("first"), col("second")), compute_sketch(lit(" ".join(words)))
    ).first()
    assert (
        merged_sketch.hashes == full_sketch.hashes
        and 0 <= min(full_sketch.hashes)
        and max(full_sketch.hashes) < 2**61
    )


def test_merge_is_commutative_and_idempotent_and_ignores_empty_texts(spark):
    first = col("first")
    second = col("second")
    empty = compute_sketch(lit(""))
    merged = merge(first, second)
    variants = [
        merged,
        merge(second, first),
        merge(merged, second),
        merge(first, merged),
        merge(merged, empty),
    ]
    for baseline, *others in (
        make_sketch_pairs(spark, [("a b", "c d"), ("e", "f"), ("g", None)], 8)
        .select(*variants)
        .collect()
    ):
        assert baseline.digest != 0 and all(other == baseline for other in others)


def test_containment_falls_back_to_equality_for_sketches_without_hashes(spark):
    rows = [("a b", "A  b"), ("a b", "b a"), (None, ""), (None, "a b")]
    estimates = (
        make_sketch_pairs(spark, rows, 1 << 40)
        .select(estimate_containment(col("first"), col("second")))
        .collect()
    )
    assert [row[0] for row in estimates] == [1, 0, 1, 0]


def test_edge_case_fingerprints_match_iff_tokens_match(spark):
    sketches_df = fingerprint_documents(make_documents_df(spark, make_edge_case_rows()))
    results = sketches_df.select("text", format_sketch(col("sketch"))).collect()
    distinct_pairs = {
        (tuple(split_words(text, lower=True)), fingerprint)
        for text, fingerprint in results
    }
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len({fingerprint for _, fingerprint in distinct_pairs})
    )
    assert len(results) == len(make_edge_case_rows()) and preserves_extra_columns(
        sketches_df
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
