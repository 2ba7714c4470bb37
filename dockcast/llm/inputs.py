"""Read the tables in a corpus directory and locate the matching tokenizer.

`documents.parquet` has `doc_id`, `text`, `lang`, `source` and `n_chars`. `labels.parquet` has binary
(0 or 1) `quality` and `toxic` labels for a subset of `doc_id`s.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from dockcast.llm.frames import use_small_arrow_batches
from dockcast.operators.sizing import repartition_if_small

TOKENIZER_FILE = "word_bpe_49k.json"

# On-disk text size that justifies a separate task.
_BYTES_PER_TASK = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across cores if it is a single small file.

    Also configures the session to use small Arrow batches.
    """
    use_small_arrow_batches(spark)
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", _BYTES_PER_TASK
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the human-annotated labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file's path in `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
