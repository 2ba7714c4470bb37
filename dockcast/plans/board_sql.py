"""DuckDB SQL queries for the dashboard tables."""

from dockcast.defaults import BOARD_SLOTS
from dockcast.plans.observations_sql import MEASURES
from dockcast.plans.scoring_sql import BATCH_PREDICTIONS, PUBLISHED_PREDICTIONS
from dockcast.plans.stations_sql import CURRENT_STATIONS

_WITH_SLOTS = f"""
WITH published AS MATERIALIZED ({PUBLISHED_PREDICTIONS}), slots AS (
    SELECT (row_number() OVER (ORDER BY local_date, local_time))::INTEGER AS slot_no, local_date, local_time
    FROM (SELECT DISTINCT local_date, local_time FROM published)
    QUALIFY slot_no <= {BOARD_SLOTS}
)"""

_CELLS = ", ".join(
    f"""first(if(prediction = 0, 'available', 'unavailable') ORDER BY station_id DESC)
        FILTER (slot_no = {slot_no}) AS slot_{slot_no:02d}"""
    for slot_no in range(1, BOARD_SLOTS + 1)
)

AVAILABILITY_BOARD = f"""{_WITH_SLOTS}
SELECT city, replace(city, '_', ' ') AS city_label, station_name, {_CELLS}
FROM published LEFT JOIN slots USING (local_date, local_time)
WHERE station_name IS NOT NULL
GROUP BY city, station_name
"""

BOARD_STATIONS_BY_CITY = f"""
SELECT city, replace(city, '_', ' ') AS city_label, list_sort(list_distinct(list(station_name))) AS station_names,
    count(DISTINCT station_name)::INTEGER AS name_count
FROM ({PUBLISHED_PREDICTIONS})
GROUP BY city
"""

BOARD_SLOT_HEADERS = f"""{_WITH_SLOTS}
SELECT *,
    CASE WHEN local_date IS DISTINCT FROM lag(local_date) OVER (ORDER BY slot_no)
        THEN strftime(local_date, '%m/%d') END AS date_label,
    strftime(local_date + local_time::TIME, '%I:%M %p') AS time_label
FROM slots
"""

BOARD_WEATHER_STRIP = f"""{_WITH_SLOTS}, cells AS (
    SELECT city, slot_no, {MEASURES}
    FROM (SELECT city, unnest((SELECT list(slot_no) FROM slots)) AS slot_no FROM (SELECT DISTINCT city FROM published))
    JOIN slots USING (slot_no)
    LEFT JOIN (
        SELECT DISTINCT city, local_date, local_time, {MEASURES} FROM published
    ) USING (city, local_date, local_time)
)
SELECT city, slot_no, measure, measure_value,
    round(measure_value * if(measure = 'humidity', 100, 1))::BIGINT || CASE measure
        WHEN 'temperature' THEN '°F' WHEN 'humidity' THEN '%' WHEN 'precip_intensity' THEN ' in'
        WHEN 'pressure' THEN ' mb' WHEN 'visibility' THEN ' mi' ELSE ' mph' END AS value_label
FROM cells UNPIVOT INCLUDE NULLS (measure_value FOR measure IN ({MEASURES}))
"""

LATEST_PREDICTIONS = f"""
SELECT city, local_date, local_time, station_name, batch_id, station_id, prediction
FROM ({BATCH_PREDICTIONS})
WHERE station_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, local_date, local_time, station_name ORDER BY batch_id DESC, station_id DESC
) = 1
"""

NEAREST_AVAILABLE_STATION = f"""{_WITH_SLOTS}, shown AS MATERIALIZED (
    SELECT station_id, slot_no, local_date, local_time, prediction, latitude, longitude,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_placed
    FROM published JOIN slots USING (local_date, local_time) JOIN ({CURRENT_STATIONS}) USING (station_id)
), nearest AS (
    SELECT here.station_id, slot_no, there.station_id AS alternative_id,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(there.latitude - here.latitude) / 2) ** 2
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
                * sin(radians(there.longitude - here.longitude) / 2) ** 2
        ))) AS distance_km
    FROM shown AS here JOIN shown AS there USING (slot_no)
    WHERE here.is_placed AND there.is_placed AND there.prediction = 0
    QUALIFY row_number() OVER (PARTITION BY here.station_id, slot_no ORDER BY distance_km, alternative_id) = 1
)
SELECT station_id, slot_no, local_date, local_time, alternative_id, distance_km
FROM shown LEFT JOIN nearest USING (station_id, slot_no)
WHERE prediction = 1
"""
