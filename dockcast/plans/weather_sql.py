"""DuckDB SQL equivalents of the weather jobs."""

from dockcast.defaults import HISTORY_END, HISTORY_START, REQUEST_BUDGET, TIME_ZONE
from dockcast.functions.parsing_sql import parse_iso_date
from dockcast.sources.schemas import HOURLY_WEATHER, WEATHER_MEASURES

_NUMERIC_COLUMNS = ["latitude", "longitude", *WEATHER_MEASURES]
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC_COLUMNS)
_COLUMNS = ", ".join(HOURLY_WEATHER.names)


def _json_number(json_expr: str, field: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({json_expr}, '$.{field}')::DOUBLE END"""


# DuckDB also accepts NaN, Infinity and trailing commas, which are not valid JSON.
DOCUMENT = r"""CASE WHEN json_valid(json_text)
    AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN json_text::JSON END"""


def timestamped_entries_query(documents_query: str) -> str:
    """Build SQL that extracts hourly entries with an integer timestamp from a query's `document` JSON column."""
    measures = ", ".join(
        f"{_json_number('entry', field)} AS {name}"
        for name, field in WEATHER_MEASURES.items()
    )
    return f"""
SELECT * EXCLUDE (entry), try_cast(entry ->> '$.time' AS BIGINT) AS epoch_seconds,
    CASE WHEN abs(epoch_seconds) < 1e11 THEN timezone('{TIME_ZONE}', to_timestamp(epoch_seconds)) END AS moment,
    moment::DATE AS local_date, strftime(moment, '%H:%M') AS local_time, entry ->> '$.summary' AS summary, {measures}
FROM (
    SELECT * EXCLUDE (document),
        {_json_number("document", "latitude")} AS latitude, {_json_number("document", "longitude")} AS longitude,
        unnest(json_extract(document, '$.hourly.data[*]')) AS entry,
        generate_subscripts(json_extract(document, '$.hourly.data[*]'), 1)::INTEGER AS entry_no
    FROM ({documents_query})
)
WHERE json_type(entry, '$.time') IN ('BIGINT', 'UBIGINT') AND epoch_seconds IS NOT NULL
"""


_HISTORY_FILES = rf"""
SELECT file_path, {parse_iso_date("file_path[:10]")} AS folder_date, file_path[20:-6] AS city, {DOCUMENT} AS document,
    regexp_full_match(json_text, '\s*') AS is_blank
FROM weather_docs
WHERE regexp_full_match(file_path, '.{{10}}/weather_[^/]+\.json') AND folder_date IS NOT NULL
"""

WEATHER_DOC_CHECKS = f"""
SELECT file_path, folder_date, city,
    CASE WHEN is_blank OR json(document)::VARCHAR IN ('null', '{{}}') THEN 'empty'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document, '$.hourly.data') = 'ARRAY' THEN 'valid'
        ELSE 'no_hourly_data' END AS verdict,
    CASE WHEN verdict = 'valid' THEN json_array_length(document, '$.hourly.data')::INTEGER END AS entry_count
FROM ({_HISTORY_FILES})
"""

WEATHER_ENTRIES = f"SELECT file_path, entry_no, epoch_seconds, {_COLUMNS} FROM ({timestamped_entries_query(_HISTORY_FILES)})"

COMPLETE_ENTRIES = f"""
SELECT * REPLACE (nullif(summary, '') AS summary) FROM (SELECT {_COLUMNS} FROM ({WEATHER_ENTRIES}) WHERE {_IS_COMPLETE})
"""

CURATED_WEATHER = f"""
SELECT {_COLUMNS}
FROM ({WEATHER_ENTRIES})
WHERE local_date IS NOT NULL AND {_IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY city, local_date, local_time ORDER BY epoch_seconds, file_path, entry_no) = 1
"""


def _exported_number(name: str) -> str:
    field = f"fields[{HOURLY_WEATHER.names.index(name) + 1}]"
    return rf"CASE WHEN regexp_full_match({field}, '-?\d+(\.\d+)?') THEN {field}::DOUBLE END AS {name}"


EXPORTED_WEATHER = rf"""
SELECT line_no, {_COLUMNS}
FROM (
    SELECT line_no, string_split(csv_line, ',') AS fields, {parse_iso_date("fields[1]")} AS local_date, fields[2] AS city,
        fields[5] AS local_time, nullif(fields[6], '') AS summary, {", ".join(map(_exported_number, _NUMERIC_COLUMNS))}
    FROM weather_lines
)
WHERE len(fields) = 14 AND local_date IS NOT NULL AND city <> ''
    AND regexp_full_match(local_time, '([01]\d|2[0-3]):[0-5]\d') AND {_IS_COMPLETE}
"""

MERGED_WEATHER = f"""
WITH preliminary AS (
    SELECT {_COLUMNS} FROM ({EXPORTED_WEATHER})
    QUALIFY row_number() OVER (PARTITION BY city, local_date, local_time ORDER BY line_no DESC) = 1
), fetched AS ({CURATED_WEATHER})
SELECT *, 'kept' AS outcome FROM preliminary ANTI JOIN fetched USING (city, local_date, local_time)
UNION ALL SELECT *, 'updated' FROM fetched SEMI JOIN preliminary USING (city, local_date, local_time)
UNION ALL SELECT *, 'inserted' FROM fetched ANTI JOIN preliminary USING (city, local_date, local_time)
"""

DAILY_WEATHER_RANGE = f"""
SELECT local_date, city, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    min(pressure) AS min_pressure, max(pressure) AS max_pressure, count(*) AS hour_count
FROM ({CURATED_WEATHER})
GROUP BY ALL
"""

MISSING_WEATHER_DAYS = f"""
SELECT local_date, expected.city, latitude, longitude, if(verdict IS NULL, 'absent', 'invalid') AS reason
FROM (
    SELECT *, unnest(generate_series(DATE '{HISTORY_START}', DATE '{HISTORY_END}', INTERVAL 1 DAY))::DATE AS local_date
    FROM weather_sites
) AS expected
LEFT JOIN ({WEATHER_DOC_CHECKS}) ON file_path = local_date || '/weather_' || expected.city || '.json'
WHERE verdict IS DISTINCT FROM 'valid'
"""

WEATHER_BACKFILL_PLAN = f"""
SELECT local_date, count(*) AS request_count, (sum(count(*)) OVER (ORDER BY local_date))::BIGINT AS running_requests,
    running_requests <= {REQUEST_BUDGET} AS selected
FROM ({MISSING_WEATHER_DAYS})
GROUP BY local_date
"""

WEATHER_BACKFILL_RUNS = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT local_date, count(*) AS request_count, row_number() OVER (ORDER BY local_date) AS day_no,
        greatest({REQUEST_BUDGET}, (SELECT count(*) FROM weather_sites)) AS budget
    FROM ({MISSING_WEATHER_DAYS})
    GROUP BY local_date
), runs AS (
    SELECT day_no, 1 AS run_no, request_count AS run_requests FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.day_no, run_no + (run_requests + request_count > budget)::INTEGER,
        if(run_requests + request_count > budget, request_count, run_requests + request_count)
    FROM runs JOIN days ON days.day_no = runs.day_no + 1
)
SELECT local_date, request_count, run_no, run_requests FROM days JOIN runs USING (day_no)
"""
