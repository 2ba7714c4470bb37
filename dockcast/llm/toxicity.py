"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words without punctuation, plus the six-byte prefixes of longer words as
approximate stems. The vocabulary contains all terms that are significantly more frequent in toxic
texts, and the most frequent terms overall, which may matter only through pairwise interactions:
for example, an insult may be toxic only when it co-occurs with the mention of a group.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, when, xxhash64

from dockcast.llm.factorization import (
    FactorizationMachine,
    SparseMatrix,
    fit_factorization_machine,
)
from dockcast.llm.frames import (
    checkpoint,
    make_text_udf,
    preaggregate_counts,
    sample_balanced,
    uniform_hash,
    with_text_columns,
)
from dockcast.llm.ragged import Ragged, rechunk_batches, concat_ranges
from dockcast.llm.words import WHITE_SPACE, Words
from dockcast.sources.scratch import delete_materialized

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_STEM_BYTES = 6
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
# Length normalization: each block of this many words adds 1 to the count at which a term reaches half its scale.
_DILUTION_WORDS = 300
_MIN_SCALE = 0.25


@dataclass(frozen=True)
class TermVocabulary:
    """A model's term hashes, and the scale at which each feature saturates as its term frequency grows."""

    hashes: pd.Index
    scales: np.ndarray

    def points(self, words: Words) -> SparseMatrix:
        """Build a feature matrix with one row per text and one column per term. Entries are sorted by row."""
        terms = _extract_terms(words)
        vocab_idx = self.hashes.get_indexer(terms.values)
        matched_terms, counts = (
            terms._replace(values=vocab_idx).where(vocab_idx >= 0).counted()
        )
        rows = matched_terms.owners
        columns = matched_terms.values
        values = (
            self.scales[columns]
            * counts
            / (counts + 1 + np.diff(words.offsets)[rows] / _DILUTION_WORDS)
        )
        return SparseMatrix(
            rows, columns, values, (matched_terms.n_rows, len(self.hashes))
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: TermVocabulary
    machine: FactorizationMachine


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, lower=True, separators=_SEPARATORS)


def _extract_terms(words: Words) -> Ragged:
    words_and_stems = np.stack(
        [words.hashes().values, words.beginnings(_STEM_BYTES)], axis=1
    )
    is_term = (words.ends - words.starts)[:, None] >= [0, _STEM_BYTES]
    return Ragged(words_and_stems.ravel(), 2 * words.offsets).where(is_term.ravel())


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, deduplicating first so that duplicates neither add weight nor displace other texts."""
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    labelled = texts.drop("text").join(labels.groupBy("doc_id").agg(toxic), "doc_id")
    text_labels = checkpoint(
        labelled.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), toxic)
    )
    sample_key = uniform_hash("text_hash")
    sampled_labels = (
        sample_balanced(text_labels, "toxic", sample_key, max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    sampled_texts = texts.join(broadcast(sampled_labels), ["doc_id", "text_hash"])
    sample = checkpoint(
        sampled_texts.groupBy("text_hash", "toxic").agg(F.max("text").alias("text"))
    )
    delete_materialized(text_labels)
    return sample


def _count_texts_by_term(sample: DataFrame) -> DataFrame:
    def explode_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = _extract_terms(_tokenize(batch["text"])).distinct()
        return pa.record_batch(
            {"term": terms.values, "toxic": batch["toxic"].take(terms.owners)}
        )

    partial_counts = sample.mapInArrow(
        lambda batches: preaggregate_counts(
            map(explode_terms, rechunk_batches(batches))
        ),
        "term long, toxic boolean, count long",
    )
    in_toxic = F.sum(col("count") * col("toxic").cast("int"))
    return partial_counts.groupBy("term").agg(
        in_toxic.alias("in_toxic"), (F.sum("count") - in_toxic).alias("in_clean")
    )


def _select_terms(sample: DataFrame, common_terms: int) -> TermVocabulary:
    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    class_sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic = class_sizes.get(True, 0) + 1
    n_clean = class_sizes.get(False, 0) + 1
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    n_texts = n_toxic + n_clean
    doc_freq = (in_toxic + in_clean) / n_texts
    g_statistic = sum(
        g_contribution(observed, size * doc_freq)
        + g_contribution(size - observed, size * (1 - doc_freq))
        for observed, size in [(in_toxic, n_toxic), (in_clean, n_clean)]
    )
    log_ratio = log(
        (in_toxic / n_toxic + 1 / n_texts) / (in_clean / n_clean + 1 / n_texts)
    )
    counts = _count_texts_by_term(sample)
    significant_terms = counts.where(
        (log_ratio > 0) & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    selected_terms = significant_terms.union(
        counts.orderBy(doc_freq.desc(), "term").limit(common_terms)
    )
    scales = dict(
        sorted(
            selected_terms.select(
                "term", greatest(log_ratio, lit(_MIN_SCALE))
            ).collect()
        )
    )
    return TermVocabulary(
        pd.Index(scales, dtype=np.int64), np.array(list(scales.values()))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    common_terms: int = 128,
    rank: int = 4,
    penalty: float = 1e-4,
) -> ToxicityModel:
    """Train on at most `max_rows` distinct, untruncated texts whose `doc_id` has a `toxic` value in `labels`.

    Sampling is hash-based and roughly class-balanced when each class has enough rows. Duplicate
    texts count once and are toxic if any duplicate is labelled toxic. Null labels are skipped, and
    texts with the same id share its label. If there are no toxic examples, the model classifies
    every text as clean.
    """
    sample = _sample_training_texts(docs, labels, max_rows)
    vocab = _select_terms(sample, common_terms)

    def vectorize(texts: pa.Array) -> list:
        features = vocab.points(_tokenize(texts))
        lengths = np.bincount(features.rows, minlength=len(texts))
        arrays = features.columns.astype(np.int32), features.values.astype(np.float32)
        return [Ragged.of_lengths(values, lengths).to_arrow() for values in arrays]

    vectorized = with_text_columns(
        sample, vectorize, "columns array<int>, values array<float>"
    )
    table = vectorized.drop("text").toArrow().sort_by("text_hash")
    delete_materialized(sample)
    columns = Ragged.from_arrow(table["columns"])
    values = Ragged.from_arrow(table["values"]).values

    def get_features(rows: np.ndarray) -> SparseMatrix:
        lengths = columns.lengths[rows]
        shape = (len(rows), len(vocab.hashes))
        entry_idx = concat_ranges(columns.offsets[rows], lengths)
        row_idx = np.repeat(np.arange(len(rows)), lengths)
        return SparseMatrix(
            row_idx,
            columns.values[entry_idx].astype(np.intp),
            values[entry_idx].astype(float),
            shape,
        )

    return ToxicityModel(
        vocab,
        fit_factorization_machine(
            get_features, table["toxic"].to_numpy().astype(float), rank, penalty
        ),
    )


def toxicity_probability(
    model: ToxicityModel, text: Column | str = "text", passage_words: int = 1000
) -> Column:
    """Return the probability that a text is toxic. Null text is treated as empty.

    Long texts are split evenly into passages of at most `passage_words` words and get the maximum
    passage score, so that toxic content is not diluted by document length.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        n_words = np.diff(words.offsets)
        n_passages = np.maximum(-(-n_words // passage_words), 1)
        passages = Ragged.of_lengths(
            concat_ranges(np.zeros_like(n_passages), n_passages), n_passages
        )
        row_idx = passages.owners
        starts = (
            words.offsets[row_idx]
            + passages.values * n_words[row_idx] // n_passages[row_idx]
        )
        features = model.terms.points(
            words._replace(offsets=np.append(starts, words.offsets[-1]))
        )
        return pa.array(
            np.maximum.reduceat(
                model.machine.probabilities(features), passages.offsets[:-1]
            )
        )

    return make_text_udf(score_batch, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with each text's `toxicity_probability`, without a shuffle."""
    return docs.withColumn("score", toxicity_probability(model))
