"""Secret detection and redaction using regex rules and formats inferred from labelled credentials.

The rules detect secrets with a known keyword or pattern. Automata trained on those matches, or on any
other labelled credentials, then detect the same formats where no rule matches. A candidate is flagged
if it is far more likely under one of the formats than under a byte-bigram background model of the corpus.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, length, lit

from dockcast.llm.automata import Automaton, infer_automaton
from dockcast.llm.frames import checkpoint, make_text_udf, sample_balanced, uniform_hash
from dockcast.llm.ragged import rechunk_batches
from dockcast.llm.words import text_bytes
from dockcast.sources.scratch import delete_materialized

# Maps each credential kind to (regex, minimum secret length). The last capture group is the secret.
DETECTION_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
INFERRED_KIND = "inferred"

# Formats generalise to unseen lengths, so a run this long is a candidate even if every example is longer.
_LONG_RUN_LENGTH = 16
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Span(NamedTuple):
    """Code point offsets of a match, with `end` exclusive. The secret begins at `value_start`, after any keyword."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential kind, plus a background model of the corpus.

    `background[a, b]` is log2 P(byte b | byte a). `shortest` is the minimum length for a run of
    credential characters to be a candidate.
    """

    automata: dict[str, Automaton]
    background: np.ndarray
    shortest: int

    @property
    def candidates(self) -> re.Pattern:
        """Regex matching candidate secrets, including `=` padding but not leading or trailing dots."""
        return re.compile(
            rf"(?<![A-Za-z0-9+/_-])(?!\.)[A-Za-z0-9+/_.-]{{{self.shortest - 1},}}[A-Za-z0-9+/_-]=*"
        )

    def evidence(self, candidate: str) -> float:
        """Return the log-likelihood ratio, in bits, of the best-matching format against the background model."""
        max_log_likelihood = max(
            (
                automaton.log_likelihood(candidate)
                for automaton in self.automata.values()
            ),
            default=-np.inf,
        )
        if max_log_likelihood == -np.inf:
            return max_log_likelihood
        byte_values = np.frombuffer(f" {candidate} ".encode(), np.uint8)
        return (
            max_log_likelihood
            - self.background[byte_values[:-1], byte_values[1:]].sum()
        )


def _find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in DETECTION_RULES.items():
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow, which finds matching rows much faster than `re` but does not return offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matched_spans = (
                Span(kind, *match.span(), match.start(regex.groups))
                for match in regex.finditer(texts[row].as_py())
            )
            spans[row] += [
                span
                for span in matched_spans
                if span.end - span.value_start >= min_length
            ]
    return spans


def _find_all_spans(
    texts: pa.Array, formats: CredentialFormats, min_bits: float
) -> Iterator[tuple[str | None, list[Span]]]:
    candidate_regex = formats.candidates
    score_candidate = cache(formats.evidence)
    for text, spans in zip(texts.to_pylist(), _find_rule_spans(texts)):
        rule_end_by_start = {
            span.value_start: span.end
            for span in sorted(spans, key=lambda span: span.end)
        }
        for match in candidate_regex.finditer(text or ""):
            if (
                match.end() > rule_end_by_start.get(match.start(), 0)
                and score_candidate(match[0]) >= min_bits
            ):
                spans.append(Span(INFERRED_KIND, *match.span(), match.start()))
        yield text, sorted(spans, key=lambda span: span.start)


def extract_credentials_by_rule(docs: DataFrame) -> DataFrame:
    """Extract the `kind` and `value` of every rule match, for use as labelled training data."""

    def extract_credentials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            texts = batch["text"]
            spans_and_texts = [
                (spans, texts[row].as_py())
                for row, spans in enumerate(_find_rule_spans(texts))
                if spans
            ]
            credentials = [
                (kind, text[start:end])
                for spans, text in spans_and_texts
                for kind, _, end, start in spans
            ]
            if credentials:
                yield pa.record_batch(list(zip(*credentials)), names=["kind", "value"])

    return docs.select("text").mapInArrow(
        extract_credentials, "kind string, value string"
    )


def _fit_background(docs: DataFrame) -> np.ndarray:
    def count_byte_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in rechunk_batches(batches):
            byte_values = text_bytes(batch["text"]).values
            counts += np.bincount(
                np.ndarray(len(byte_values) - 1, ">u2", byte_values, strides=1),
                minlength=1 << 16,
            )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bigram_counts = (
        docs.select("text")
        .mapInArrow(count_byte_bigrams, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    counts = (
        np.bincount(
            bigram_counts[0].to_numpy(), bigram_counts[1].to_numpy(), 1 << 16
        ).reshape(256, 256)
        + 0.5
    )
    return np.log2(counts / counts.sum(axis=1, keepdims=True))


def fit_credential_formats(
    credentials: DataFrame,
    docs: DataFrame,
    max_examples: int = 2000,
    max_length: int = 512,
) -> CredentialFormats:
    """Infer one format per `kind` from the `value`s in `credentials`, and fit the background model on all of `docs`.

    Formats are trained on at most `max_examples` distinct values of up to `max_length` characters,
    sampled by hash and roughly balanced across kinds. The minimum candidate length is computed from
    all eligible values, not just the sample. Nulls are skipped.
    """
    eligible_credentials = checkpoint(
        credentials.select("kind", "value")
        .where(length("value") <= max_length)
        .distinct()
    )
    sample_key = uniform_hash("kind", "value")
    examples: dict[str, list[str]] = {}
    for kind, value in (
        sample_balanced(eligible_credentials, "kind", sample_key, max_examples)
        .orderBy(sample_key)
        .take(max_examples)
    ):
        examples.setdefault(kind, []).append(value)
    trimmed_length = length(btrim("value", lit(".=")))
    (min_length,) = (
        eligible_credentials.dropna()
        .where(trimmed_length.between(1, _LONG_RUN_LENGTH))
        .agg(F.min(trimmed_length))
        .first()
    )
    delete_materialized(eligible_credentials)
    automata = {kind: infer_automaton(values) for kind, values in examples.items()}
    return CredentialFormats(
        automata, _fit_background(docs), min_length or _LONG_RUN_LENGTH
    )


def find_secrets(
    docs: DataFrame, formats: CredentialFormats, min_bits: float = 24.0
) -> DataFrame:
    """Add or replace a `spans` column with the `kind`, `start` and `end` of each secret in the full text.

    Each rule yields its leftmost non-overlapping matches. Spans cover the full match, so an
    assignment's span starts at its keyword. Any other run of at least `formats.shortest` credential
    characters is reported as `inferred` if its log-likelihood ratio is at least `min_bits`. Spans are
    sorted by start offset, then in `DETECTION_RULES` order. Null or empty text has no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        texts_and_spans = _find_all_spans(texts, formats, min_bits)
        return pa.array(
            [
                [(span.kind, span.start, span.end) for span in spans]
                for _, spans in texts_and_spans
            ],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn(
        "spans",
        make_text_udf(
            find_spans, "array<struct<kind: string, start: long, end: long>>"
        )("text"),
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_secrets(
    docs: DataFrame,
    formats: CredentialFormats,
    min_bits: float = 24.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with `placeholder`.

    Overlapping secrets share a single placeholder. Assignment keywords and nulls are preserved.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        texts_and_spans = _find_all_spans(texts, formats, min_bits)
        return pa.array(
            [
                _redact_spans(text, spans, placeholder) if spans else text
                for text, spans in texts_and_spans
            ],
            pa.string(),
        )

    return docs.withColumn("text", make_text_udf(redact_texts, "string")("text"))
