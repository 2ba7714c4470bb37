"""Small corpora and pure-Python reference implementations of the text rules. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One ONE one",
    "one one",
    "Été été a\u00a0b c\u2028d \U0001f6b2 \x00 \x1c\x85",
    "12 34 - 56",
    "x" * 5000 + " y " + "x" * 4999 + "z",
    "line a\nline a\n \n \nline a\r\n",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "count",
    "start",
    "place",
    "base",
    "row_key",
    "set_id",
    "pool",
    "origin",
    "result",
    "a.b",
]

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba de ki lo mu na ri so tu ve wy zo",
) -> str:
    """Generate a text of synthetic words in which the short words repeat most often."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering nulls, a very long text, duplicate rows and an id with two texts."""
    long_text = generate_text(random.Random(0), 250_000)
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, "one"),
        (4, "another text"),
        (None, "no id"),
        (None, None),
    ]


def _make_documents_table(rows: list[tuple]) -> pa.Table:
    records = [
        dict(zip(_DOCUMENTS_SCHEMA.names, row)) | {"n_chars": len(row[1] or "")}
        for row in rows
    ]
    return pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA)


def make_documents_df(spark: SparkSession, rows, n_partitions: int = 2) -> DataFrame:
    """Build a DataFrame from (id, text[, lang, source]) rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(_make_documents_table(list(rows))).repartition(
        n_partitions
    )
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def preserves_extra_columns(df: DataFrame) -> bool:
    return all(
        set(row) == {"extra"}
        for row in df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()
    )


def write_corpus(data_dir: Path, rows: list[tuple], labels: list[tuple] = ()) -> str:
    """Write the documents and labels to `data_dir` as Parquet and return its path."""
    pq.write_table(_make_documents_table(rows), data_dir / "documents.parquet")
    labels_table = pa.Table.from_pylist(
        [dict(zip(_LABELS_SCHEMA.names, row)) for row in labels], _LABELS_SCHEMA
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)
