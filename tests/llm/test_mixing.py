"""Tests for source mixing: budget allocation against hand-computed targets, and systematic sampling guarantees."""

import random

import pytest

from dockcast.llm import mixing
from dockcast.llm.frames import checkpoint
from dockcast.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    allocate_budget,
)
from tests.compare import assert_same_rows, to_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    split_words,
)


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["b", None, "B", "\U0001f6b2", "\uffee", "b"]
    weights_df = assign_cyclic_weights(
        make_documents_df(spark, [(1, "", "en", source) for source in sources]),
        [1, 2, 3],
    )
    assert_same_rows(
        weights_df, [("B", 1), ("b", 2), ("\uffee", 3), ("\U0001f6b2", 1), (None, 2)]
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 3.0),
        ("b", 100, 2.0),
        ("c", 390, 1.0),
        ("d", 500, 2.0),
        ("e", 0, 3.0),
        ("f", 200, 0.0),
    ]
    allocation_df = allocate_budget(
        spark.createDataFrame(
            sources, "source string, source_size long, weight double"
        ),
        1.0,
        3,
    )
    assert_same_rows(
        allocation_df.select("source", "target"),
        list(zip("abcdef", [30.0, 300.0, 290.0, 580.0, 0.0, 0.0])),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "warm", "rare", None], [60, 30, 1, 9], k=900)
    regular_rows = [
        (100 + i, "w " * rng.randrange(12), "en", source)
        for i, source in enumerate(sources)
    ]
    return (
        regular_rows
        + regular_rows[:1] * 50
        + [(*row, None, "odd") for row in make_edge_case_rows()]
        + [(99, None, None, "silent")]
    )


def test_plan_rounds_expected_copies_and_approximates_source_targets(spark, rows):
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS size")
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]), budget_share=0.02
    )
    plan_pdf = plan_df.toPandas()
    assert plan_pdf["size"].tolist() == [
        len(split_words(text)) for text in plan_pdf.text
    ] and len(plan_pdf) == len(rows)
    assert (
        (plan_pdf.copies - (plan_pdf.target / plan_pdf.source_size).fillna(0)).abs() < 1
    ).all() and plan_pdf.copies.max() == 3
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        assert (source_pdf.source_size == source_pdf["size"].sum()).all()
        assert (
            abs(
                (source_pdf["size"] * source_pdf.copies).sum()
                - source_pdf.target.iloc[0]
            )
            <= source_pdf["size"].max()
        )
    assert preserves_extra_columns(plan_df)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    weights_df = spark.createDataFrame(
        [("hot", 1), ("warm", 1), (None, 1)], "source string, weight int"
    )

    def run_mix(n_partitions, seed):
        docs_df = make_documents_df(spark, rows[:950], n_partitions)
        mixed_df = mix_sources(docs_df, weights_df, seed=seed)
        assert mixed_df.columns == docs_df.columns
        return to_sorted_rows(mixed_df.select("doc_id", "source"))

    baseline = run_mix(1, 0)
    assert baseline == run_mix(3, 0) != run_mix(1, 1)
    assert {source for _, source in baseline} == {"hot", "warm", None}


def test_more_shuffle_partitions_split_duplicates_into_more_stripes_without_changing_mix(
    spark, settings, monkeypatch
):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "one text", "en", "hot" if doc_id % 7 else "rare")
            for doc_id in range(4000)
        ],
    )
    weights_df = spark.createDataFrame(
        [("hot", 2), ("rare", 1)], "source string, weight int"
    )
    stripe_counts = []

    def checkpoint_spy(stripes_df):
        checkpointed_df = checkpoint(stripes_df)
        stripe_counts.append(checkpointed_df.where("origin.source = 'hot'").count())
        return checkpointed_df

    def run_mix(shuffle_partitions):
        settings("spark.sql.shuffle.partitions", str(shuffle_partitions))
        return to_sorted_rows(mix_sources(docs_df, weights_df).select("doc_id"))

    monkeypatch.setattr(mixing, "checkpoint", checkpoint_spy)
    assert run_mix(8) == run_mix(600)
    assert stripe_counts[0] < 600 < stripe_counts[1]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).count() == 0
