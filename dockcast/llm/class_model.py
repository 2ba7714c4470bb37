"""Perplexity scoring with a Brown class-based bigram model.

Text is tokenized into words, with A to Z lowercased, followed by an end token. A token's probability
is P(class | previous class) * P(token | class), both with add-one smoothing. Each class reserves one
pseudocount for unknown words, and the first token is conditioned on the end token.

Exact word counts are stored in a table that grows with the corpus. By default, all words that reach
a minimum count are clustered individually, with no cap on their number. These frequent words are
shipped to the tasks; the rest are looked up with a join, where none can be a hot key. Rare and unknown
words have too little context to cluster individually, so they are pooled by suffix and clustered by pool.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from dockcast.llm import exchange
from dockcast.llm.frames import checkpoint, preaggregate_counts
from dockcast.llm.ragged import Ragged, rechunk_batches
from dockcast.llm.words import Words

_END_TOKEN = 0
_SUFFIX_BYTES = 3


def _tokenize(texts: pa.Array, n_pools: int) -> tuple[Ragged, np.ndarray]:
    """Return the token hashes of each text and the suffix pool id of each token."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    end_offsets = words.offsets[1:]
    pool_ids = (words.endings(_SUFFIX_BYTES) % n_pools).astype(np.int32)
    return Ragged.of_lengths(
        np.insert(hashes.values, end_offsets, _END_TOKEN), hashes.lengths + 1
    ), np.insert(pool_ids, end_offsets, 0)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by descending count. The clustering units are the first `n_clustered` words, then the suffix pools."""

    words: pd.Index
    counts: np.ndarray
    n_clustered: int
    n_pools: int

    def read(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the tokens of each text, their frequent-word indices (-1 if absent) and their clustering unit ids."""
        tokens, pool_ids = _tokenize(texts, self.n_pools)
        word_indices = self.words.get_indexer(tokens.values)
        return (
            tokens,
            word_indices,
            np.where(
                (word_indices >= 0) & (word_indices < self.n_clustered),
                word_indices,
                self.n_clustered + pool_ids,
            ),
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class bigram model. `log_steps[a, b]` is log10 of P(class b | class a) * P(unknown word | class b)."""

    vocabulary: DataFrame
    lexicon: Vocabulary
    classes: np.ndarray
    log_steps: np.ndarray
    n_tokens: int
    n_distinct: int


def _count_words(texts: DataFrame, n_pools: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            tokens, pool_ids = _tokenize(batch["text"], n_pools)
            yield pa.record_batch({"word": tokens.values, "pool": pool_ids})

    partial_counts = texts.mapInArrow(
        lambda batches: preaggregate_counts(tokenize_batches(batches)),
        "word long, pool int, count long",
    )
    return partial_counts.groupBy("word", "pool").agg(F.sum("count").alias("count"))


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    clustered_words: int | None = None,
    n_pools: int = 2048,
    sweeps: int = 3,
    frequent_share: float = 2.0**-22,
    min_count: int = 5,
) -> ClassBigramModel:
    """Fit word classes and counts on all tokens in `docs`.

    Words occurring at least `min_count` times are clustered individually, capped at the
    `clustered_words` most frequent if set. The rest are grouped into `n_pools` suffix pools. Words that
    reach `min_count` or make up at least `frequent_share` of all tokens are shipped to the tasks, so
    they must fit in task memory. Null text is treated as empty, and rows are not deduplicated. Empty
    input produces an empty vocabulary.
    """
    texts = docs.select("text")
    vocabulary = checkpoint(_count_words(texts, n_pools))
    pool_counts = (
        vocabulary.groupBy("pool")
        .agg(count("*").alias("words"), F.sum("count").alias("tokens"))
        .toArrow()
    )
    n_tokens = int(pool_counts["tokens"].to_numpy().sum())
    frequent_words = vocabulary.where(
        col("count") >= min(min_count, frequent_share * n_tokens)
    ).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent_words["count"].to_numpy()
    n_clustered = int(np.count_nonzero(counts[:clustered_words] >= min_count))
    lexicon = Vocabulary(
        pd.Index(frequent_words["word"].to_numpy()), counts, n_clustered, n_pools
    )

    pool_token_counts = np.bincount(
        pool_counts["pool"].to_numpy(), pool_counts["tokens"].to_numpy(), n_pools
    )
    pool_token_counts -= np.bincount(
        frequent_words["pool"].to_numpy()[:n_clustered], counts[:n_clustered], n_pools
    )
    unit_token_counts = np.concatenate([counts[:n_clustered], pool_token_counts])
    classes, class_bigram_counts = exchange.cluster_units(
        texts,
        lambda chunk: lexicon.read(chunk)[2],
        unit_token_counts,
        n_classes,
        sweeps,
    )

    pool_word_counts = np.bincount(
        pool_counts["pool"].to_numpy(), pool_counts["words"].to_numpy(), n_pools
    )
    pool_word_counts -= np.bincount(
        frequent_words["pool"].to_numpy()[:n_clustered], minlength=n_pools
    )
    class_word_counts = np.bincount(
        classes, np.concatenate([np.ones(n_clustered), pool_word_counts]), n_classes
    )
    class_token_counts = class_bigram_counts.sum(axis=1)
    transition_probs = (class_bigram_counts + 1) / (
        class_token_counts[:, None] + n_classes
    )
    step_log_probs = np.log10(
        transition_probs / (class_token_counts + class_word_counts + 1)
    )
    return ClassBigramModel(
        vocabulary,
        lexicon,
        classes,
        step_log_probs,
        n_tokens,
        int(class_word_counts.sum()),
    )


def _score_frequent_words(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Compute each document's partial scores without a join, and list the rare tokens that still need a count lookup."""
    lexicon = model.lexicon
    classes = model.classes
    step_log_probs = model.log_steps

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1.0)
        for batch in rechunk_batches(batches):
            tokens, word_indices, unit_ids = lexicon.read(batch["text"])
            token_classes = classes[unit_ids]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths,
                    "n_frequent": tokens.sums((word_indices >= 0).astype(np.int64)),
                    "log_steps": tokens.sums(
                        step_log_probs[np.roll(token_classes, 1), token_classes]
                    ),
                    "log_frequent": tokens.sums(log_counts[word_indices]),
                    "rare": tokens.where(word_indices < 0).to_arrow(),
                }
            )

    schema = "doc_id long, n_tokens long, n_frequent long, log_steps double, log_frequent double, rare array<long>"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, schema
    )


def score_documents(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score every row of `docs`, including rows with a null or duplicate `doc_id`. Extra columns are ignored.

    `score` is the log10 probability of the full text and `perplexity` is the per-token perplexity.
    `unigram_score` is an add-one unigram baseline, and `n_known` counts the tokens seen in
    training. Null or empty text consists of only the end token.
    """
    partial_scores = checkpoint(
        _score_frequent_words(docs, model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_word_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_counts = col("log_frequent") + zeroifnull("log_rare")
    score = log_counts + col("log_steps")
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
