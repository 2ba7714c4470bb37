"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, using only Spark SQL functions.

Each word contributes three n-grams: its unigram, its bigram with the next word, and its two-character
suffix, which captures markup and all-caps text. These are hashed into buckets, and one multinomial over
the buckets is fitted on trusted documents and another on the raw corpus. A document's score is the
mean log ratio of the two over its n-grams: near or above 0 if it resembles trusted text, and well
below 0 if its n-grams occur only in the raw corpus.
"""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dockcast.llm.words import WORD_PATTERN

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 32


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once; Spark would otherwise recompute it per array element."""
    return transform(array(value), fn)[0]


def _array_sum(values: Column, dtype: str) -> Column:
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _hash_to_buckets(word: Column, next_word: Column, n_buckets: int) -> list[Column]:
    hashes = [
        F.hash(word),
        F.hash(lit(2), word, next_word),
        F.hash(lit(3), substring(word, -2, 2)),
    ]
    return [pmod(value, lit(n_buckets)) for value in hashes]


def _count_buckets(docs: DataFrame, n_buckets: int) -> list[int]:
    words = docs.select(_extract_words(col("text")).alias("words")).select(
        "words", posexplode_outer("words")
    )
    buckets = array(
        _hash_to_buckets(col("col"), get("words", col("pos") + 1), n_buckets)
    )
    counts = (
        words.where("pos IS NOT NULL")
        .select(explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts_by_bucket = dict(counts.collect())
    return [counts_by_bucket.get(bucket, 0) for bucket in range(n_buckets)]


def sample_trusted_documents(
    docs: DataFrame, trusted_ids: DataFrame, max_ids: int = 50_000
) -> DataFrame:
    """Return the documents for up to `max_ids` trusted `doc_id`s, sampled by hash; the cap avoids shuffling text."""
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_ids)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, n_buckets: int = 1 << 14, prior: float = 10.0
) -> list[float]:
    """Return the natural log of each bucket's probability in all of `trusted` divided by that in all of `raw`.

    Raw counts use add-one smoothing. The trusted multinomial is shrunk towards the raw one by adding `prior`
    to both a bucket's trusted count and its expected count under the raw distribution. This keeps a small
    trusted sample from penalizing underrepresented languages. With no trusted text, every ratio is 1.
    """
    trusted_counts = _count_buckets(trusted, n_buckets)
    raw_counts = _count_buckets(raw, n_buckets)
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts) + n_buckets
    raw_probs = [(count + 1) / raw_total for count in raw_counts]
    ratios = [
        (count + prior) / (prob * trusted_total + prior)
        for count, prob in zip(trusted_counts, raw_probs)
    ]
    normalizer = math.fsum(ratio * prob for ratio, prob in zip(ratios, raw_probs))
    return [round(math.log(ratio / normalizer), 4) for ratio in ratios]


def _mean_log_ratio(words: Column, log_ratios: list[float]) -> Column:
    def score_document(lookup: Column) -> Column:
        def score_word(word: Column, pos: Column) -> Column:
            first, *rest = [
                lookup[bucket]
                for bucket in _hash_to_buckets(
                    word, get(words, pos + 1), len(log_ratios)
                )
            ]
            return sum(rest, first) / (len(rest) + 1)

        return zeroifnull(
            try_divide(_array_sum(transform(words, score_word), "double"), size(words))
        )

    # Spark constant-folds this into one array literal; `lit` would make one JVM call per element.
    return _evaluate_once(
        from_json(lit(json.dumps(log_ratios)), "array<double>"), score_document
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of `_WINDOW_WORDS` words, reading each word only once."""

    def combine_hashes(hashes: Column) -> Column:
        n_windows = greatest(size(hashes) - (_WINDOW_WORDS - 1), lit(0))
        windows, *shifted_slices = [
            F.slice(hashes, offset + 1, n_windows) for offset in range(_WINDOW_WORDS)
        ]
        for shifted in shifted_slices:
            windows = zip_with(
                windows, shifted, lambda acc, word_hash: xxhash64(acc, word_hash)
            )
        return windows

    return _evaluate_once(transform(words, lambda word: xxhash64(word)), combine_hashes)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` is not unique. Sorting the items must make equal keys adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _evaluate_once(sort_array(items), filter_duplicates)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the sorted positions of hashes that occur more than once, in O(n log n) time.

    Integers sort much faster than structs, so half of each hash is first packed with its position into
    one integer. Only hashes that collide on that half are compared in full.
    """
    packed = transform(
        hashes, lambda value, pos: shiftleft(value, _POSITION_BITS).bitwiseOR(pos)
    )
    candidates = _find_duplicates_by_key(
        packed, lambda value: shiftright(value, _POSITION_BITS)
    )
    positions = transform(
        candidates,
        lambda value: value.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )
    full_hashes = transform(
        positions, lambda pos: struct(hashes[pos].alias("hash"), pos.alias("place"))
    )
    return sort_array(
        _find_duplicates_by_key(full_hashes, lambda entry: entry["hash"])["place"]
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    def count_covered(positions: Column) -> Column:
        word_counts = transform(
            positions,
            lambda pos, i: least(lit(_WINDOW_WORDS), get(positions, i + 1) - pos),
        )
        return _array_sum(word_counts, "long")

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            _evaluate_once(_find_duplicate_positions(hashes), count_covered),
        ).otherwise(0)

    return _evaluate_once(_window_hashes(words), count_from_hashes)


def score_quality(
    docs: DataFrame,
    log_ratios: list[float],
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add or replace the following columns on every row of `docs`, without a shuffle.

    - `n_words`: word count.
    - `word_chars`: total code points in those words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated three-word window.
    - `log_ratio`: mean of the `fit_log_ratios` values over the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `kept`: whether the text passes those rules and reaches `min_log_ratio`.

    Null text is treated as empty, so all its metrics are 0.
    """
    text = coalesce("text", lit(""))
    metrics = {
        "n_words": lambda words: size(words).cast("long"),
        "word_chars": lambda words: length(concat_ws("", words)).cast("long"),
        "n_symbols": lambda _: regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long"),
        "n_dup_lines": lambda _: _count_duplicate_lines(text).cast("long"),
        "n_repeat_words": _count_words_in_repeated_windows,
        "log_ratio": lambda words: _mean_log_ratio(words, log_ratios),
    }

    def compute_metrics(words: Column) -> Column:
        return struct(
            *[metric_fn(words).alias(name) for name, metric_fn in metrics.items()]
        )

    scored = docs.drop(*metrics).select(
        "*", inline(transform(array(_extract_words(text)), compute_metrics))
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )
