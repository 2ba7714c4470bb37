"""Tests for rule-based detection, format inference and redaction. All credentials here are fake."""

import itertools
import math
import random
import string

import pytest

from dockcast.llm.automata import infer_automaton
from dockcast.llm.credentials import (
    extract_credentials_by_rule,
    find_secrets,
    fit_credential_formats,
    redact_secrets,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)

HEX = "0123456789abcdef" * 2


def generate_fake_key(rng):
    return "zz_" + "".join(rng.choices(string.ascii_letters + string.digits, k=24))


def test_state_merging_generalises_to_unseen_lengths_but_not_to_other_formats():
    rng = random.Random(0)
    automaton = infer_automaton(
        "K-" + "7" * (1 + int(rng.expovariate(0.3))) for _ in range(500)
    )
    assert len(automaton.steps) == 4
    assert automaton.log_likelihood("K-" + "12" * 100) > -math.inf
    assert {automaton.log_likelihood(value) for value in ["K-", "K77", "K-7x", ""]} == {
        -math.inf
    }


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(["1-", "a"] * 100)
    values = [
        "".join(chars)
        for length in range(3)
        for chars in itertools.product(string.printable, repeat=length)
    ]
    assert sum(
        2 ** automaton.log_likelihood(value) for value in values
    ) == pytest.approx(1)
    assert infer_automaton([]).log_likelihood("") == -math.inf


@pytest.fixture(scope="module")
def formats(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(rng, 300)} api_key: {generate_fake_key(rng)}")
            for doc_id in range(200)
        ],
    )
    return fit_credential_formats(extract_credentials_by_rule(docs_df), docs_df)


def test_rules_return_leftmost_spans_with_code_point_offsets(spark, formats):
    cases = {
        f'\U0001f6b2 "ToKeN" = "{HEX}"': [("assign", 3, 45), ("hex", 13, 45)],
        "password=1234567 passwd: 12345678": [("assign", 17, 33)],
        "secret=token=12345678": [("assign", 0, 21)],
        "token=secret :12345678 to\u212aen=12345678 token\t=12345678": [],
        f"AKIA{'Z' * 11} xAKIA{'Z' * 12}": [("access", 17, 33)],
        f"{HEX[1:]} {HEX.upper()}": [],
    }
    results = find_secrets(
        make_documents_df(spark, enumerate(cases)), formats
    ).collect()
    assert {row.text: [tuple(span) for span in row.spans] for row in results} == cases


def test_detects_learned_format_without_keyword_and_ignores_prose(spark, formats):
    rng = random.Random(2)
    secret_texts = [f"see {generate_fake_key(rng)}. Thanks" for _ in range(50)]
    benign_texts = [
        generate_text(rng, 30).replace(" ", "", 12),
        "so_badekilomunarisotuve",
        "4111111111111111",
        "a/path/of/a.file",
    ]
    result_df = find_secrets(
        make_documents_df(spark, enumerate(secret_texts + benign_texts)), formats
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(spans)"),
        [(doc_id, "inferred", 4, 31) for doc_id in range(50)],
    )


@pytest.mark.parametrize(("length", "padding"), [(8, ""), (15, ""), (10, "==")])
def test_detects_and_redacts_short_learned_format_but_not_similar_length_words(
    spark, length, padding
):
    rng = random.Random(3)

    def generate_short_key():
        # A format made up for the test.
        return "Q_" + "".join(rng.choices(string.digits, k=length - 4)) + "-Z" + padding

    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(rng, 300)) for doc_id in range(200)]
    )
    labelled_df = make_documents_df(
        spark, [(doc_id, f"token={generate_short_key()}") for doc_id in range(200)]
    )
    formats = fit_credential_formats(extract_credentials_by_rule(labelled_df), docs_df)
    benign_text = "badekilo munarisotuve understandingly 20240131"
    unlabelled_df = make_documents_df(
        spark,
        [
            (doc_id, f"see {generate_short_key()}. {benign_text}")
            for doc_id in range(20)
        ],
    )
    spans_df = find_secrets(unlabelled_df, formats).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(
        spans_df,
        [(doc_id, "inferred", 4, 4 + length + len(padding)) for doc_id in range(20)],
    )
    assert {row.text for row in redact_secrets(unlabelled_df, formats).collect()} == {
        f"see [SECRET]. {benign_text}"
    }


def test_redacts_secrets_at_end_of_long_text_and_preserves_other_content(
    spark, formats
):
    long_text = "word " * 300_000
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (99, f"{long_text}token='{HEX}x' and {HEX}")]
    )
    redacted_df = redact_secrets(docs_df, formats)
    expected = [
        *make_edge_case_rows(),
        (99, f"{long_text}token='[SECRET]' and [SECRET]"),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert preserves_extra_columns(redacted_df)
    assert (
        find_secrets(redacted_df, formats).where("size(spans) = 0").count()
        == len(make_edge_case_rows()) + 1
    )


def test_falls_back_to_rules_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    formats = fit_credential_formats(extract_credentials_by_rule(empty_df), empty_df)
    assert find_secrets(empty_df, formats).count() == 0
    assert find_secrets(
        make_documents_df(spark, [(1, HEX)]), formats
    ).first().spans == [("hex", 0, 32)]
