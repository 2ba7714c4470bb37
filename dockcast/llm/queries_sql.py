"""DuckDB SQL for the parts of the corpus queries that do not depend on a fitted model."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) END AS shingles
    FROM split
),
listed AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM listed a JOIN listed b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
listed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
    FROM split
),
repeats AS (SELECT doc_id, start FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM listed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
