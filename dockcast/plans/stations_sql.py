"""DuckDB SQL equivalents of the station jobs."""

from dockcast.functions.parsing_sql import parse_us_date

_LISTING_TIE_BREAK_ORDER = """dock_count DESC NULLS LAST, station_name DESC NULLS LAST, landmark DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, installed_text DESC NULLS LAST"""

CURRENT_STATIONS = f"""
SELECT station_id, station_name, latitude, longitude, dock_count, replace(landmark, ' ', '_') AS city,
    {parse_us_date("installed_text")} AS installed_date, release_tag
FROM station_listings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY release_tag DESC, {_LISTING_TIE_BREAK_ORDER}) = 1
"""

DISTINCT_STATIONS = f"""
SELECT DISTINCT station_id, station_name, latitude, longitude, dock_count, landmark,
    {parse_us_date("installed_text")} AS installed_date
FROM station_listings
"""

CITY_CENTROIDS = f"""
SELECT landmark, avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS version_count
FROM ({DISTINCT_STATIONS})
GROUP BY landmark
"""

STATION_CHANGES = f"""
WITH releases AS (
    SELECT release_tag, row_number() OVER (ORDER BY release_tag) AS step
    FROM (SELECT DISTINCT release_tag FROM station_listings)
), listed AS (
    SELECT * FROM station_listings JOIN releases USING (release_tag)
    QUALIFY row_number() OVER (PARTITION BY station_id, release_tag ORDER BY {_LISTING_TIE_BREAK_ORDER}) = 1
), compared AS (
    SELECT coalesce(later.station_id, earlier.station_id) AS station_id,
        coalesce(later.step, earlier.step + 1) AS step,
        CASE WHEN earlier.step IS NULL THEN 'added' WHEN later.step IS NULL THEN 'removed' ELSE 'changed' END AS kind,
        CASE WHEN kind = 'changed' THEN earlier.station_name IS DISTINCT FROM later.station_name END AS renamed,
        CASE WHEN kind = 'changed' THEN earlier.latitude IS DISTINCT FROM later.latitude
            OR earlier.longitude IS DISTINCT FROM later.longitude END AS moved,
        CASE WHEN kind = 'changed' THEN earlier.dock_count IS DISTINCT FROM later.dock_count END AS resized,
        CASE WHEN kind = 'changed' THEN earlier.landmark IS DISTINCT FROM later.landmark END AS city_changed
    FROM listed AS earlier
    FULL JOIN listed AS later ON later.station_id = earlier.station_id AND later.step = earlier.step + 1
)
SELECT station_id, release_tag, kind AS change_kind, renamed, moved, resized, city_changed
FROM compared JOIN releases USING (step)
WHERE step > 1 AND (kind <> 'changed' OR renamed OR moved OR resized OR city_changed)
"""
