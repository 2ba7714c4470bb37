"""DuckDB SQL equivalents of the observation jobs."""

from collections.abc import Callable

from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.status_sql import HOURLY_STATUS, TIMED_READINGS
from dockcast.plans.weather_sql import CURATED_WEATHER

MEASURES = "temperature, humidity, visibility, pressure, precip_intensity, wind_speed"
SCORES = (
    "z_temperature, z_humidity, z_visibility, z_pressure, z_precipitation, z_wind_speed"
)
_KEY = "station_id, bikes_available, docks_available, local_date, local_time"


def scaled_columns_sql(stat_sql: Callable[[str], str]) -> str:
    """Build the SELECT list of scaled features; `stat_sql` maps a statistic's name to its SQL expression."""

    def z_score_sql(measure: str, center: str, feature: str) -> str:
        stddev = stat_sql(f"sd_{feature}")
        return (
            f"if({stddev} > 0, abs({measure} - {center}) / {stddev}, 0) AS z_{feature}"
        )

    return f"""{z_score_sql("temperature", stat_sql("avg_temperature"), "temperature")},
    {z_score_sql("humidity", stat_sql("avg_humidity"), "humidity")},
    {z_score_sql("visibility", "10", "visibility")},
    {z_score_sql("pressure", stat_sql("avg_pressure"), "pressure")},
    {z_score_sql("precip_intensity", "0", "precipitation")},
    {z_score_sql("wind_speed", "0", "wind_speed")},
    (isodow(local_date) - 1)::INTEGER AS day_of_week"""


WEATHER_OBSERVATIONS = f"""
SELECT {_KEY}, city, {MEASURES}
FROM (SELECT DISTINCT * FROM ({HOURLY_STATUS}))
JOIN ({CURRENT_STATIONS}) USING (station_id)
JOIN ({CURATED_WEATHER}) USING (city, local_date, local_time)
"""

LABELLED_OBSERVATIONS = f"""
SELECT *, (bikes_available = 0)::INTEGER AS label FROM ({WEATHER_OBSERVATIONS}) WHERE bikes_available >= 0
"""

OBSERVATION_LOSSES = f"""
SELECT release_tag, outcome, count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY release_tag) AS release_share
FROM (
    SELECT readings.release_tag,
        CASE WHEN readings.station_id IS NULL OR reported_at IS NULL THEN 'unreadable'
            WHEN minute(reported_at) <> 0 THEN 'off_hour'
            WHEN stations.station_id IS NULL THEN 'unknown_station'
            WHEN temperature IS NULL THEN 'no_weather'
            WHEN bikes_available IS NULL OR bikes_available < 0 THEN 'no_label'
            ELSE 'usable' END AS outcome
    FROM ({TIMED_READINGS}) AS readings
    LEFT JOIN ({CURRENT_STATIONS}) AS stations USING (station_id)
    LEFT JOIN ({CURATED_WEATHER}) USING (city, local_date, local_time)
)
GROUP BY release_tag, outcome
"""

EMPTY_SHARE_WET_DRY = f"""
SELECT city, precip_intensity > 0 AS is_wet, count(*) AS observation_count, sum(label)::BIGINT AS empty_count,
    avg(label) AS empty_share, count(DISTINCT station_id) AS station_count
FROM ({LABELLED_OBSERVATIONS})
GROUP BY ALL
"""

WEATHER_EMPTY_CORRELATION = f"""
SELECT city, measure, count(*) AS observation_count,
    avg(amount) FILTER (label = 1) AS mean_when_empty, avg(amount) FILTER (label = 0) AS mean_when_stocked,
    CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT label) > 1 THEN corr(amount, label) END AS correlation
FROM ({LABELLED_OBSERVATIONS}) UNPIVOT (amount FOR measure IN ({MEASURES}))
GROUP BY city, measure
"""

WEATHER_SCALING_STATS = f"""
SELECT count(*) AS observation_count,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
    stddev_samp(temperature) AS sd_temperature, stddev_samp(humidity) AS sd_humidity,
    stddev_samp(visibility) AS sd_visibility, stddev_samp(pressure) AS sd_pressure,
    stddev_samp(precip_intensity) AS sd_precipitation, stddev_samp(wind_speed) AS sd_wind_speed
FROM ({WEATHER_OBSERVATIONS})
"""

SCALED_OBSERVATIONS = f"""
WITH stats AS MATERIALIZED ({WEATHER_SCALING_STATS})
SELECT {_KEY}, {MEASURES}, {scaled_columns_sql(lambda stat_name: f"(SELECT {stat_name} FROM stats)")}
FROM ({WEATHER_OBSERVATIONS})
"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (bikes_available = 0) AS positive_count, count(*) FILTER (bikes_available > 0) AS negative_count,
    count(*) AS total_count, positive_count / nullif(total_count, 0) AS positive_ratio,
    positive_count / nullif(negative_count, 0) AS sample_ratio
FROM ({WEATHER_OBSERVATIONS})
"""

FEATURE_VECTORS = f"""
SELECT {_KEY}, (bikes_available = 0)::INTEGER AS label,
    list_where(range(113), [cell <> 0 FOR cell IN cells])::INTEGER[] AS feature_indices,
    [cell FOR cell IN cells IF cell <> 0] AS feature_values
FROM (
    SELECT *, [(slot = station_id)::DOUBLE FOR slot IN range(100)] || [{SCORES}]
        || [(slot = day_of_week)::DOUBLE FOR slot IN range(7)] AS cells
    FROM ({SCALED_OBSERVATIONS})
    WHERE bikes_available >= 0
)
"""
