"""Tests for language identification on synthetic languages, some of them closely related."""

import random

import numpy as np

from dockcast.llm.language import fit_language_model, fit_svm, identify_languages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)

SYLLABLES = {
    "es": "la de co ra mi ción",
    "pt": "la de co ra mi ção",
    "it": "la de co ra mi zione",
    "de": "der ung sch ei keit",
    "xx": "жа ко ту",
}


def texts(seed, n_docs):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 1, 1, 1, 1], k=n_docs)
    return [
        (doc_id, generate_text(rng, 25, SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages)
    ]


def test_svm_finds_maximum_margin():
    features = np.array([[1.0, 5], [-1, 5], [1, -5], [-1, -5], [9, 0], [-70, 0]])
    labels = np.array([1, -1, 1, -1, 1, 0])
    assert np.allclose(fit_svm(features, labels, max_epochs=500), [1, 0, 0], atol=0.1)


def test_distinguishes_related_languages_on_held_out_text(spark):
    model = fit_language_model(
        make_documents_df(
            spark, [*texts(1, 600), (1, "no label", None), (2, None, "zz")]
        ),
        max_rows=200,
    )
    model_structure = [(family.languages, len(family.duels)) for family in model]
    assert model_structure == [(["de"], 0), (["es", "it", "pt"], 3), (["xx"], 0)]
    misleading_prefix_row = (
        999,
        "de " * 20 + generate_text(random.Random(3), 50_000, SYLLABLES["xx"]),
        "xx",
    )
    predictions = identify_languages(
        make_documents_df(spark, [*texts(2, 200), misleading_prefix_row]), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark):
    model = fit_language_model(
        make_documents_df(spark, [(1, "the only language", "en")])
    )
    predictions_df = identify_languages(
        make_documents_df(spark, make_edge_case_rows()).selectExpr(
            "*", "'old' AS score"
        ),
        model,
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, "en" if has_letter else "und", has_letter)
        for doc_id, has_letter in letter_flags
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )
    assert preserves_extra_columns(predictions_df)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )
