"""Queries that apply the text operators with production settings to the tables in a data directory.

Jobs that train a model hold out a fraction of the documents, so their results show how they perform
on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from dockcast.llm import (
    class_model,
    credentials,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    substrings,
    toxicity,
)
from dockcast.llm.fingerprints import fingerprint_documents
from dockcast.llm.inputs import read_documents, read_labels, resolve_tokenizer_path

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.5


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold`; null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a class bigram model and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = class_model.fit_class_model(docs.where(~held_out))
    return class_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model trained on the labels of 80% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, for a corpus-sized mix."""
    docs = read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule matches, plus all rule-based and inferred spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    formats = credentials.fit_credential_formats(
        credentials.extract_credentials_by_rule(docs), docs
    )
    return credentials.find_secrets(docs, formats).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.DETECTION_RULES
        ],
        sha2(serialize_spans(filter_spans(*credentials.DETECTION_RULES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.find_similar_groups(
        read_documents(spark, data_dir), width=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules and resembles those labelled high quality."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted = quality.sample_trusted_documents(
        docs, read_labels(spark, data_dir).where("quality = 1")
    )
    scored = quality.score_quality(docs, quality.fit_log_ratios(trusted, docs))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sketch per document that can be stored, then compared or merged without rereading the text."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "sketch"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on the `lang` of 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
