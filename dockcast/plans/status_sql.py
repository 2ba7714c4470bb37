"""DuckDB SQL equivalents of the status jobs."""

from dockcast.functions.parsing_sql import parse_status_time
from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.weather_sql import CURATED_WEATHER

SHORTAGE_SHARES = """avg((bikes_available = 0)::INTEGER) AS no_bikes_share,
    avg((docks_available = 0)::INTEGER) AS no_docks_share"""

TIMED_READINGS = f"""
SELECT *, reported_at::DATE AS local_date, strftime(reported_at, '%H:%M') AS local_time
FROM (SELECT *, {parse_status_time("time_text")} AS reported_at FROM status_readings)
"""

STATUS_HISTORY = f"""
SELECT station_id, bikes_available, docks_available, local_date, local_time, reported_at, release_tag
FROM ({TIMED_READINGS})
WHERE station_id IS NOT NULL AND reported_at IS NOT NULL
"""

HOURLY_STATUS = f"""
SELECT station_id, bikes_available, docks_available, local_date, local_time
FROM ({STATUS_HISTORY})
WHERE minute(reported_at) = 0
"""

MERGED_STATUS = f"""
SELECT station_id, reported_at, bikes_available, docks_available, release_tag
FROM ({STATUS_HISTORY})
QUALIFY row_number() OVER (
    PARTITION BY station_id, reported_at
    ORDER BY release_tag DESC, bikes_available DESC NULLS LAST, docks_available DESC NULLS LAST
) = 1
"""

TRUSTED_READINGS = f"SELECT * FROM ({MERGED_STATUS}) WHERE bikes_available >= 0 AND docks_available >= 0"

STATUS_WITH_STATION = f"""
SELECT DISTINCT station_id, bikes_available, docks_available, local_date, local_time, dock_count,
    replace(landmark, ' ', '_') AS city
FROM ({HOURLY_STATUS}) JOIN station_listings USING (station_id)
"""

STATUS_WITH_RELEASE_STATION = f"""
SELECT release_tag, station_id, bikes_available, docks_available, time_text, local_date,
    station_name, dock_count, landmark
FROM ({TIMED_READINGS}) LEFT JOIN station_listings USING (release_tag, station_id)
"""

DAILY_AVAILABILITY = f"""
SELECT local_date, station_name, median(bikes_available) AS median_bikes, median(docks_available) AS median_docks,
    {SHORTAGE_SHARES}, count(*) AS reading_count
FROM ({STATUS_WITH_RELEASE_STATION})
GROUP BY ALL
"""

DAILY_CITY_MEDIANS = f"""
SELECT city, local_date, count(*) AS reading_count,
    quantile_disc(bikes_available, 0.5) AS median_bikes, quantile_disc(docks_available, 0.5) AS median_docks
FROM ({STATUS_HISTORY}) JOIN ({CURRENT_STATIONS}) USING (station_id)
WHERE city IS NOT NULL AND bikes_available >= 0 AND docks_available >= 0
GROUP BY ALL
"""

STATION_WEEK_PROFILE = f"""
SELECT station_id, (isodow(reported_at) - 1)::INTEGER AS day_of_week, hour(reported_at)::INTEGER AS hour_of_day,
    count(*) AS reading_count, avg(bikes_available) AS mean_bikes, {SHORTAGE_SHARES}
FROM ({TRUSTED_READINGS})
GROUP BY ALL
"""

EMPTY_FULL_SPELLS = f"""
WITH kinds AS (
    SELECT station_id, reported_at,
        CASE WHEN bikes_available = 0 THEN 'empty' WHEN docks_available = 0 THEN 'full' END AS spell_kind
    FROM ({TRUSTED_READINGS})
), breaks AS (
    SELECT *, (lag(spell_kind) OVER feed = spell_kind
        AND date_diff('second', lag(reported_at) OVER feed, reported_at) <= 3600) IS NOT TRUE AS is_break
    FROM kinds
    WINDOW feed AS (PARTITION BY station_id ORDER BY reported_at)
), numbered AS (
    SELECT *, sum(is_break::INTEGER) OVER (PARTITION BY station_id ORDER BY reported_at) AS spell_no FROM breaks
)
SELECT station_id, spell_kind, min(reported_at) AS started_at, max(reported_at) AS last_seen_at,
    date_diff('second', started_at, last_seen_at) AS duration_seconds, count(*) AS reading_count
FROM numbered
WHERE spell_kind IS NOT NULL
GROUP BY station_id, spell_kind, spell_no
"""

STATUS_FEED_GAPS = f"""
SELECT *, date_diff('second', last_seen_at, next_seen_at) AS gap_seconds,
    len([
        mark FOR mark IN generate_series(date_trunc('hour', last_seen_at), next_seen_at, INTERVAL 1 HOUR)
        IF mark > last_seen_at AND mark + INTERVAL 59 SECOND < next_seen_at
    ]) AS lost_hours
FROM (
    SELECT station_id, lag(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at) AS last_seen_at,
        reported_at AS next_seen_at
    FROM (SELECT DISTINCT station_id, reported_at FROM ({STATUS_HISTORY}))
)
WHERE gap_seconds > 3600
"""

DOCK_CAPACITY_AUDIT = """
SELECT station_id, release_tag, dock_count, count(*) AS reading_count, count(*) - count(reported) AS invalid_count,
    CASE WHEN dock_count IS NOT NULL THEN count(*) FILTER (reported < dock_count) END AS under_count,
    CASE WHEN dock_count IS NOT NULL THEN count(*) FILTER (reported = dock_count) END AS matching_count,
    CASE WHEN dock_count IS NOT NULL THEN count(*) FILTER (reported > dock_count) END AS over_count
FROM (
    SELECT *, CASE WHEN bikes_available >= 0 AND docks_available >= 0
        THEN bikes_available::BIGINT + docks_available END AS reported
    FROM status_readings
    WHERE station_id IS NOT NULL
)
LEFT JOIN (
    SELECT station_id, release_tag, max(dock_count) AS dock_count FROM station_listings GROUP BY ALL
) USING (station_id, release_tag)
GROUP BY station_id, release_tag, dock_count
"""

AVAILABILITY_BY_CONDITIONS = f"""
WITH located AS (
    SELECT city, reported_at, bikes_available, docks_available
    FROM ({TRUSTED_READINGS}) JOIN ({CURRENT_STATIONS}) USING (station_id)
    WHERE city IS NOT NULL
), weather AS (
    SELECT city, local_date + local_time::TIME AS known_at, summary FROM ({CURATED_WEATHER})
), matched AS (
    SELECT located.*, coalesce(date_diff('second', known_at, reported_at) <= 10800, false) AS has_weather,
        CASE WHEN has_weather THEN weather.summary END AS summary
    FROM located ASOF LEFT JOIN weather ON located.city = weather.city AND reported_at >= known_at
)
SELECT city, has_weather, summary, count(*) AS reading_count, {SHORTAGE_SHARES} FROM matched GROUP BY ALL
"""

TIME_WEIGHTED_HOURLY_STATUS = f"""
WITH spans AS (
    SELECT *, least(lead(reported_at) OVER feed, reported_at + INTERVAL 1 HOUR) AS stands_until
    FROM ({TRUSTED_READINGS})
    WINDOW feed AS (PARTITION BY station_id ORDER BY reported_at)
)
SELECT station_id, bikes_available, docks_available,
    date_trunc('hour', reported_at) + to_hours(later) AS hour_start,
    date_diff('second', greatest(reported_at, hour_start), least(stands_until, hour_start + INTERVAL 1 HOUR)) AS held
FROM spans, range(2) AS hours(later)
WHERE held > 0
"""

DAILY_SHORTAGE_TIME = f"""
SELECT station_id, hour_start::DATE AS local_date, sum(held)::BIGINT AS known_seconds,
    sum(if(bikes_available = 0, held, 0))::BIGINT AS no_bikes_seconds,
    sum(if(docks_available = 0, held, 0))::BIGINT AS no_docks_seconds,
    sum(bikes_available * held) / sum(held) AS mean_bikes
FROM ({TIME_WEIGHTED_HOURLY_STATUS})
GROUP BY ALL
"""
