"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next one
starts, so losing an executor only recomputes part of one stage. All stages except the last preserve
the input columns. See the operators in `dockcast.llm` for how nulls, duplicate rows and empty inputs
are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dockcast.llm import (
    credentials,
    inputs,
    jaccard,
    mixing,
    packing,
    queries,
    toxicity,
)
from dockcast.llm.frames import checkpoint
from dockcast.sources.scratch import delete_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    model = toxicity.fit_toxicity_model(
        inputs.read_documents(spark, sf_dir), inputs.read_labels(spark, sf_dir)
    )
    return docs.where(toxicity.toxicity_probability(model) < queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No documents are dropped."""
    formats = credentials.fit_credential_formats(
        credentials.extract_credentials_by_rule(docs), docs
    )
    return credentials.redact_secrets(docs, formats).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, preserving document ids."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return packing.pack_documents(
        docs, inputs.resolve_tokenizer_path(), queries.END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = inputs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
