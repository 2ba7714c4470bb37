"""Tests for the class bigram model against a count-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm.class_model import fit_class_model, score_documents
from dockcast.llm.exchange import find_best_class, log_likelihood
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

END_TOKEN = " "


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def get_token_classes(model, text):
    return model.classes[model.lexicon.read(pa.array([text], pa.string()))[2]].tolist()


@pytest.mark.parametrize("seed", range(20))
def test_exchange_step_picks_maximum_likelihood_class(seed):
    rng = np.random.default_rng(seed)
    units = rng.integers(0, 12, 200)
    classes = rng.integers(0, 4, 12)
    prev_units = np.roll(units, 1)

    def count_class_bigrams(assignments):
        return (
            np.bincount(4 * assignments[prev_units] + assignments[units], minlength=16)
            .reshape(4, 4)
            .astype(float)
        )

    successor_counts = np.bincount(
        classes[units[(prev_units == 0) & (units != 0)]], minlength=4
    )
    predecessor_counts = np.bincount(
        classes[prev_units[(prev_units != 0) & (units == 0)]], minlength=4
    )
    best_class = find_best_class(
        count_class_bigrams(classes),
        classes[0],
        successor_counts,
        predecessor_counts,
        np.sum((prev_units == 0) & (units == 0)),
    )
    likelihoods = [
        log_likelihood(count_class_bigrams(np.r_[candidate, classes[1:]]))
        for candidate in range(4)
    ]
    assert likelihoods[best_class] == pytest.approx(max(likelihoods))


def test_scores_match_count_based_reference(spark):
    rng = random.Random(1)
    train_rows = make_edge_case_rows()
    unseen_rows = [(100, generate_text(rng, 50) + " never seen"), (100, "ONE")]
    model = fit_class_model(
        make_documents_df(spark, train_rows),
        5,
        clustered_words=8,
        n_pools=7,
        sweeps=1,
        frequent_share=0.01,
    )

    token_counts = Counter()
    bigram_counts = Counter()
    token_to_class = {}
    for _, text in train_rows:
        classes = get_token_classes(model, text)
        token_counts.update(tokenize(text))
        bigram_counts.update(zip(classes[-1:] + classes, classes))
        token_to_class.update(zip(tokenize(text), classes))
    class_counts = Counter(map(token_to_class.get, token_counts.elements()))
    class_vocab_sizes = Counter(token_to_class.values())
    assert (model.n_tokens, model.n_distinct) == (
        token_counts.total(),
        len(token_counts),
    )
    assert len(model.lexicon.words) < len(token_counts)

    def compute_expected_row(doc_id, text):
        tokens = tokenize(text)
        classes = get_token_classes(model, text)
        unigram_score = math.fsum(
            math.log10(
                (token_counts[token] + 1) / (model.n_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        score = math.fsum(
            math.log10(
                (bigram_counts[a, b] + 1)
                / (class_counts[a] + 5)
                * (token_counts[token] + 1)
                / (class_counts[b] + class_vocab_sizes[b] + 1)
            )
            for token, a, b in zip(tokens, classes[-1:] + classes, classes)
        )
        n_known = sum(token in token_counts for token in tokens)
        return (
            doc_id,
            len(tokens),
            n_known,
            unigram_score,
            score,
            10 ** (-score / len(tokens)),
        )

    scored_df = score_documents(
        make_documents_df(spark, train_rows + unseen_rows), model
    )
    assert_same_rows(
        scored_df, [compute_expected_row(*row) for row in train_rows + unseen_rows]
    )


def test_clustering_finds_parts_of_speech_and_beats_unigrams_on_unseen_text(spark):
    rng = random.Random(2)
    word_groups = [
        [f"{kind}{i}" for i in range(10)] for kind in ("subject", "verb", "object")
    ]
    texts = [
        " ".join(rng.choice(group) for _ in range(5) for group in word_groups)
        for _ in range(120)
    ]
    model = fit_class_model(
        make_documents_df(spark, enumerate(texts[:100])), n_classes=8, n_pools=4
    )
    class_sets = [
        set(get_token_classes(model, " ".join(group))[:-1]) for group in word_groups
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))
    reversed_text = " ".join(reversed(texts[0].split()))
    unseen_df = make_documents_df(spark, enumerate([*texts[100:], reversed_text]))
    *grammatical_rows, reversed_row = sorted(
        score_documents(unseen_df, model).collect()
    )
    assert (
        all(row.score > row.unigram_score + 5 for row in grammatical_rows)
        and reversed_row.score < reversed_row.unigram_score
    )


def test_large_vocabulary_clusters_words_individually_and_pools_only_rare_words(spark):
    rng = random.Random(3)
    # All words share a suffix, so pooling cannot distinguish the two parts of speech.
    nouns, verbs = ([f"{kind}{i}ing" for i in range(4500)] for kind in ("noun", "verb"))
    texts = [
        f"the {noun} is {verb}"
        for _ in range(15)
        for noun, verb in zip(nouns, rng.sample(verbs, len(verbs)))
    ]
    model = fit_class_model(
        make_documents_df(spark, enumerate([*texts, "the thing is singing"]))
    )

    def get_unit_ids(words):
        return set(model.lexicon.read(pa.array([" ".join(words)]))[2][:-1])

    assert len(get_unit_ids(nouns + verbs)) == 9000
    assert len(get_unit_ids(["thing", "singing", "missing"])) == 1
    assert set(get_token_classes(model, " ".join(nouns))[:-1]).isdisjoint(
        get_token_classes(model, " ".join(verbs))[:-1]
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_class_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    (row,) = score_documents(make_documents_df(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0) and row.score < 0
