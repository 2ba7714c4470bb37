"""DuckDB reference SQL for the output of the status streams once they have caught up."""

from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.status_sql import (
    EMPTY_FULL_SPELLS,
    HOURLY_STATUS,
    SHORTAGE_SHARES,
    STATUS_HISTORY,
    TRUSTED_READINGS,
)

DISTINCT_HOURLY_STATUS = f"SELECT DISTINCT * FROM ({HOURLY_STATUS})"

DAILY_STATION_AVAILABILITY = f"""
SELECT station_id, local_date, count(*) AS reading_count, {SHORTAGE_SHARES}, avg(bikes_available) AS mean_bikes
FROM ({STATUS_HISTORY})
GROUP BY ALL
"""

STATION_STATE = f"""
SELECT station_id, station_name, city, reported_at, bikes_available, docks_available,
    CASE WHEN bikes_available = 0 THEN 'empty' WHEN docks_available = 0 THEN 'full' ELSE 'available' END
        AS station_state
FROM (
    SELECT * FROM ({STATUS_HISTORY})
    WHERE bikes_available >= 0 AND docks_available >= 0
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY reported_at DESC, release_tag DESC, bikes_available DESC, docks_available DESC
    ) = 1
)
LEFT JOIN ({CURRENT_STATIONS}) USING (station_id)
"""

EMPTY_ALERTS = f"""
SELECT station_id, started_at, last_seen_at, reading_count, last_seen_at = last_reading_at AS is_open
FROM ({EMPTY_FULL_SPELLS})
JOIN (SELECT station_id, max(reported_at) AS last_reading_at FROM ({TRUSTED_READINGS}) GROUP BY ALL) USING (station_id)
WHERE spell_kind = 'empty' AND duration_seconds >= 3600
"""
