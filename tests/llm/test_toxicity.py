"""Tests that the factorization machine learns pairwise term interactions. All insults and groups are fictional."""

import random

import numpy as np
import pytest

from dockcast.llm.factorization import FactorizationMachine, fit_factorization_machine
from dockcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LONG_TOXIC_TEXT = " ".join(f"w{i}" for i in range(2500)) + " grub zorn"


def test_log_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    features = rng.random((20, 4))
    labels = rng.integers(0, 2, 20)
    shapes = [(), (4,), (4, 2)]
    model, direction = (
        FactorizationMachine(*[rng.normal(size=shape) for shape in shapes])
        for _ in range(2)
    )

    def compute_loss(step):
        perturbed_model = FactorizationMachine(
            *[param + step * delta for param, delta in zip(model, direction)]
        )
        return -np.log(
            np.abs(1 - labels - perturbed_model.probabilities(features))
        ).mean()

    directional_derivative = sum(
        np.sum(grad * delta)
        for grad, delta in zip(model.gradient(features, labels, 0.0), direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_latent_factors_learn_xor_but_linear_model_does_not():
    features = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    labels = np.array([0, 1, 1, 0])

    def count_errors(rank):
        return np.sum(
            (
                fit_factorization_machine(
                    features.__getitem__, labels, rank, 1e-4
                ).probabilities(features)
                >= 0.5
            )
            != labels
        )

    assert count_errors(2) == 0 < count_errors(0)


@pytest.fixture(scope="module")
def remarks():
    """Return (doc_id, text, label) rows that are toxic only when an insult co-occurs with its target group."""
    rng = random.Random(1)
    label_by_suffix = {
        "grub zorn": 1,
        "sluk vell": 1,
        "grub vell": 0,
        "sluk zorn": 0,
        "grub": 0,
        "zorn": 0,
        "": 0,
    }
    suffixes = rng.choices(list(label_by_suffix), k=1500)
    return [
        (
            doc_id,
            f"{generate_text(rng, rng.randrange(5, 200))} {suffix}",
            label_by_suffix[suffix],
        )
        for doc_id, suffix in enumerate(suffixes)
    ]


@pytest.fixture(scope="module")
def model(spark, remarks):
    labels = [(doc_id, label) for doc_id, _, label in remarks[:1300]] + [
        (0, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, [row[:2] for row in remarks] * 2),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_text_by_term_interactions(spark, remarks, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, [row[:2] for row in remarks[1300:]]), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == remarks[row.doc_id][2] for row in scored_rows])
        >= 0.95
    )


def test_flags_toxic_suffix_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(random.Random(2), 50_000) + " Grub, ZORN!" * 10),
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS score"), model
    )
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [99]
    assert dict(scores)[0] == dict(scores)[1] and preserves_extra_columns(scored_df)


def fit_with_extra_toxic_texts(spark, remarks, toxic_texts, **kwargs):
    rows = remarks[:1300] + [(2000 + i, text, 1) for i, text in enumerate(toxic_texts)]
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        make_documents_df(spark, [row[:2] for row in rows]), labels_df, **kwargs
    )


def compute_accuracy(spark, remarks, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, [row[:2] for row in remarks[1300:]]), model
    ).collect()
    return np.mean(
        [(row.score >= 0.5) == remarks[row.doc_id][2] for row in scored_rows]
    )


def test_duplicate_toxic_texts_count_once_in_training_sample(spark, remarks):
    baseline_model, duplicates_model = (
        fit_with_extra_toxic_texts(
            spark, remarks, [LONG_TOXIC_TEXT] * n_copies, max_rows=1200
        )
        for n_copies in (1, 600)
    )
    assert duplicates_model.terms.hashes.equals(baseline_model.terms.hashes)
    assert duplicates_model.machine.weights == pytest.approx(
        baseline_model.machine.weights
    )
    assert compute_accuracy(spark, remarks, duplicates_model) >= 0.95


def test_feature_selection_keeps_rare_insults_despite_many_stronger_terms(spark):
    rng = random.Random(3)
    insults = [f" grub{i // 5 % 10}" * 3 if i % 5 == 0 else "" for i in range(1500)]
    remarks = [
        (doc_id, generate_text(rng, 150) + insult, int(bool(insult)))
        for doc_id, insult in enumerate(insults)
    ]
    model = fit_with_extra_toxic_texts(
        spark, remarks, [f"{LONG_TOXIC_TEXT} {i}" for i in range(200)]
    )
    assert compute_accuracy(spark, remarks, model) >= 0.95
    assert len(model.terms.hashes) > 2500


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
    assert (
        score_toxicity(make_documents_df(spark, [(1, "grub zorn")]), model)
        .first()
        .score
        < 0.5
    )
