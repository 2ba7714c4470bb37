"""Exact substring deduplication across documents, using a compacted word-level de Bruijn graph.

Each window of k words is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix. The graph
keeps only edges that occur in multiple documents, each with its *source*: its location in the
document with the lowest id. A passage that always repeats in full forms a non-branching path. Each
such path is compacted to one row, matched to later documents by its first edge, and removed from
them after its words are verified against the source.

Edges are counted by aggregation and paths are read from their source document, so the occurrences
of a passage are never collected together, no matter how many documents contain it.

A location is a `doc_id` and a `place`: the word position plus the `base` of its text, a multiple
of 2^31 that distinguishes different texts with the same id.
"""

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    collect_list,
    count,
    expr,
    inline,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from dockcast.llm.frames import (
    checkpoint,
    make_text_udf,
    aggregate_for_skew_join,
    with_text_columns,
)
from dockcast.llm.ragged import Ragged, rechunk_batches, concat_ranges, run_start_mask
from dockcast.llm.words import Words, hash_windows
from dockcast.sources.scratch import delete_materialized

_POSITIONS_PER_TEXT = 1 << 31
_TEXT_KEY = ["doc_id", "base"]


def _text_key() -> list[Column]:
    return [
        col("doc_id").cast("long"),
        (F.hash("text").cast("long") * _POSITIONS_PER_TEXT).alias("base"),
    ]


def _collect_per_text(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Collect rows into one array per text, based on their location. An array has at most one entry per word."""
    start = pmod("place", lit(_POSITIONS_PER_TEXT))
    entries = collect_list(struct(start.alias("start"), *fields)).alias(output_col)
    return df.groupBy("doc_id", (col("place") - start).alias("base")).agg(entries)


def _split_words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.split() for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    )


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _minimizer_runs(texts: pa.Array, width: int) -> list[pa.Array]:
    """Split each text's windows into runs that share a minimizer (the minimum n-gram hash within a window)."""
    word_hashes = Words.of(texts).hashes()
    ngram_width = max(1, 2 * width // 5)
    ngrams = hash_windows(word_hashes, ngram_width)
    covered = 1
    ngrams_per_window = width - ngram_width + 1
    rolling_min = ngrams.values
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    counts = np.maximum(word_hashes.lengths - width + 1, 0)
    minimizers = rolling_min[concat_ranges(ngrams.offsets[:-1], counts)]
    starts = concat_ranges(np.zeros_like(counts), counts)
    is_run_start = run_start_mask(minimizers) | (starts == 0)
    runs = Ragged.of_lengths(minimizers, counts).where(is_run_start)
    columns = (
        runs.values,
        starts[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)),
    )
    return [runs._replace(values=values).to_arrow() for values in columns]


def _find_candidate_texts(texts: DataFrame, width: int) -> DataFrame:
    """Return texts that may share a window with another document, with the candidate ranges in `stretches`.

    Equal windows have equal minimizers, so this prefilter has no false negatives and keeps most text out of the graph.
    """
    schema = "minimizer array<long>, start array<long>, n_edges array<long>"
    runs_per_text = checkpoint(
        with_text_columns(
            texts, lambda chunk: _minimizer_runs(chunk, width), schema
        ).drop("text")
    )
    runs = runs_per_text.select(
        *_TEXT_KEY, inline(arrays_zip("minimizer", "start", "n_edges"))
    )
    minimizer_stats = aggregate_for_skew_join(
        runs, "minimizer", is_shared=F.min("doc_id") < F.max("doc_id")
    )
    shared_runs = runs.join(minimizer_stats.where("is_shared"), "minimizer").withColumn(
        "place", expr("base + start")
    )
    candidates = checkpoint(_collect_per_text(shared_runs, "stretches", "n_edges"))
    delete_materialized(runs_per_text)
    candidate_texts = checkpoint(
        texts.dropDuplicates(_TEXT_KEY).join(candidates, _TEXT_KEY)
    )
    delete_materialized(candidates)
    return candidate_texts


def _extract_window_occurrences(candidates: DataFrame, width: int) -> DataFrame:
    """Return each candidate window's location, `edge` hash and preceding edge (`before`, 0 at the start of a text)."""

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            edges = hash_windows(Words.of(batch["text"]).hashes(), width)
            run_starts, n_edges = (
                field.to_numpy() for field in batch["stretches"].flatten().flatten()
            )
            row_idx = (
                np.arange(batch.num_rows)
                .repeat(batch["stretches"].value_lengths().to_numpy())
                .repeat(n_edges)
            )
            starts = concat_ranges(run_starts, n_edges)
            edge_idx = edges.offsets[row_idx] + starts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "place": batch["base"].to_numpy()[row_idx] + starts,
                    "edge": edges.values[edge_idx],
                    "before": np.where(starts > 0, edges.values[edge_idx - 1], 0),
                }
            )

    return candidates.mapInArrow(
        extract_edges, "doc_id long, place long, edge long, before long"
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each shared edge's source location and `count`, and whether it always has the same predecessor."""
    edges = occurrences.groupBy("edge").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        min_by("place", "doc_id").alias("place"),
        count("*").alias("count"),
        (F.min("before") == F.max("before")).alias("has_one_entry"),
    )
    return edges.where("doc_id < last_doc_id").drop("edge", "last_doc_id")


def _compact(edges: DataFrame) -> DataFrame:
    """Return the source location and `n_edges` of each maximal non-branching path.

    A node is non-branching if its outgoing edge has a single predecessor with the same count.
    The two edges are then adjacent in their source, so one join on nodes merges paths of any length.
    The unmatched rows are the paths' start and end nodes, which alternate within the source.
    """
    incoming = edges.select(
        "doc_id", (col("place") + 1).alias("place"), "count", lit(True).alias("enters")
    )
    count_key = when(col("has_one_entry"), col("count")).otherwise(0)
    outgoing = edges.select(
        "doc_id", "place", count_key.alias("count"), lit(True).alias("leaves")
    )
    endpoints = incoming.join(outgoing, ["doc_id", "place", "count"], "full").where(
        "enters IS NULL OR leaves IS NULL"
    )
    end_node = lead("place").over(
        Window.partitionBy("doc_id").orderBy("place", asc_nulls_first("leaves"))
    )
    return (
        endpoints.withColumn("n_edges", end_node - col("place"))
        .where("leaves")
        .select("doc_id", "place", "n_edges")
    )


def _resolve_paths(paths: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Look up each path in its source text and return its first `edge`, `n_words` and content `digest`."""

    def fingerprint_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            edges, words = hash_windows(Words.of(batch["text"]).hashes(), width), list(
                _split_words(batch["text"])
            )
            starts, n_edges = (
                field.to_numpy() for field in batch["paths"].flatten().flatten()
            )
            row_idx = np.arange(batch.num_rows).repeat(batch["paths"].value_lengths())
            n_words = n_edges + width - 1
            spans = zip(row_idx.tolist(), starts.tolist(), (starts + n_words).tolist())
            yield pa.record_batch(
                {
                    "source_doc_id": batch["doc_id"].take(row_idx),
                    "edge": edges.values[edges.offsets[row_idx] + starts],
                    "n_words": n_words,
                    "digest": [
                        _digest(words[row][start:end]) for row, start, end in spans
                    ],
                }
            )

    sources = candidates.drop("stretches").join(
        _collect_per_text(paths, "paths", "n_edges"), _TEXT_KEY
    )
    return sources.mapInArrow(
        fingerprint_paths, "source_doc_id long, edge long, n_words long, digest binary"
    )


def _find_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Return each text's `repeats`: unverified matches of paths whose source is an earlier document."""
    candidates = _find_candidate_texts(
        docs.select(*_text_key(), "text").dropna(), width
    )
    edges = checkpoint(
        _find_repeated_edges(_extract_window_occurrences(candidates, width))
    )
    paths = checkpoint(_resolve_paths(_compact(edges), candidates, width))
    matches = (
        _extract_window_occurrences(candidates, width)
        .join(paths, "edge")
        .where("doc_id > source_doc_id")
    )
    repeats = checkpoint(_collect_per_text(matches, "repeats", "n_words", "digest"))
    delete_materialized(candidates, edges, paths)
    return repeats


def _verify_and_remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    spans = zip(
        *[
            repeats.flatten().field(name).to_pylist()
            for name in ["start", "n_words", "digest"]
        ]
    )
    counts, removed_spans, kept_texts = [], [], []
    for words, n_spans in zip(
        _split_words(texts), repeats.value_lengths().fill_null(0).to_pylist()
    ):
        keep_mask = np.ones(len(words), bool)
        for _, (start, n_words, digest) in zip(range(n_spans), spans):
            if _digest(words[start : start + n_words]) == digest:
                keep_mask[start : start + n_words] = False
        kept_words = list(compress(words, keep_mask.tolist())) if n_spans else words
        boundaries = (
            np.flatnonzero(np.diff(keep_mask, prepend=True, append=True)).tolist()
            if n_spans
            else []
        )
        counts.append((len(words), len(words) - len(kept_words)))
        removed_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        kept_texts.append(b" ".join(kept_words))
    span_lists = pa.array(
        removed_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    )
    columns = [
        *np.array(counts).T,
        span_lists,
        pa.array(kept_texts, pa.binary()).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed", "kept_text"]
    )


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a lower `doc_id`.

    Adds or replaces `n_words`, `n_removed`, `removed` (spans of word positions from `start` to `end`,
    exclusive) and `kept_text` (the remaining words joined by single spaces). Windows are matched
    against the original input, without normalizing words. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and rows with a null id are never matched.
    """
    result_schema = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"
    inputs = docs.drop("n_words", "n_removed", "removed", "kept_text")
    with_repeats = inputs.select(struct("*").alias("doc"), *_text_key()).join(
        _find_repeats(docs, width), _TEXT_KEY, "left"
    )
    deduplicated = with_repeats.withColumn(
        "result",
        make_text_udf(_verify_and_remove, result_schema)("doc.text", "repeats"),
    )
    return deduplicated.select("doc.*", "result.*")
