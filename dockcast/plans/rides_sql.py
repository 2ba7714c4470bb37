"""DuckDB SQL equivalents of the ride reports."""

from dockcast.functions.parsing_sql import (
    parse_us_date,
    parse_us_timestamp,
    parse_zip_code,
)
from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.status_sql import (
    DAILY_AVAILABILITY,
    TIME_WEIGHTED_HOURLY_STATUS,
    STATUS_HISTORY,
    TRUSTED_READINGS,
)
from dockcast.plans.weather_sql import CURATED_WEATHER

RIDES = f"SELECT *, {parse_us_date('start_text')} AS local_date, {parse_zip_code('zip_text')} AS zip_code FROM trips"

CITY_RIDES = f"""
SELECT rides.*, city
FROM ({RIDES}) AS rides JOIN ({CURRENT_STATIONS}) ON station_id = start_station_id
WHERE city IS NOT NULL
"""

_WEATHER_DAYS = f"""
SELECT {parse_us_date("date_text")} AS weather_date, {parse_zip_code("zip_text")} AS weather_zip, true AS matched,
    mean_temperature_f, precipitation_text, weather_events
FROM daily_weather
"""

DAILY_TRIP_STATS = f"""
SELECT local_date, count(*) AS ride_count, median(duration_seconds) AS median_duration FROM ({RIDES}) GROUP BY ALL
"""

TRIPS_WITH_DAILY_WEATHER = f"""
SELECT trip_id, release_tag, duration_seconds, local_date, start_station, subscriber_type, zip_code,
    matched IS NOT NULL AS has_weather, mean_temperature_f, precipitation_text, weather_events
FROM ({RIDES})
LEFT JOIN ({_WEATHER_DAYS}) ON zip_code IS NOT DISTINCT FROM weather_zip
    AND local_date IS NOT DISTINCT FROM weather_date
"""

TRIP_WEATHER_PREVIEW = f"""
SELECT (row_number() OVER (
        ORDER BY release_tag, trip_id, local_date NULLS FIRST, start_station NULLS FIRST, zip_code NULLS FIRST,
            mean_temperature_f NULLS FIRST
    ))::INTEGER AS row_no, local_date, start_station, zip_code, mean_temperature_f
FROM ({TRIPS_WITH_DAILY_WEATHER})
QUALIFY row_no <= 40
"""

ZIP_WEATHER_COVERAGE = f"""
SELECT zip_code, count(*) AS ride_count, count(matched) AS covered_count, covered_count / ride_count AS covered_share,
    ride_count / (SELECT count(*) FROM trips) AS ride_share
FROM ({RIDES})
LEFT JOIN (
    SELECT DISTINCT weather_zip, weather_date, matched FROM ({_WEATHER_DAYS})
) ON zip_code = weather_zip AND local_date = weather_date
GROUP BY zip_code
"""

WEEKDAY_RIDE_PATTERN = f"""
WITH rides AS (
    SELECT local_date, duration_seconds, (isodow(local_date) - 1)::INTEGER AS day_of_week,
        translate(trim(subscriber_type, ' '), 'BCEIMORSTU', 'bceimorstu') AS word,
        if(word IN ('subscriber', 'customer'), word, 'other') AS rider_type
    FROM ({RIDES})
    WHERE local_date IS NOT NULL
)
SELECT day_of_week, rider_type, count(*) AS ride_count, ride_count / any_value(day_count) AS rides_per_day,
    median(duration_seconds) AS median_duration
FROM rides
JOIN (SELECT day_of_week, count(DISTINCT local_date) AS day_count FROM rides GROUP BY ALL) USING (day_of_week)
GROUP BY day_of_week, rider_type
"""

RIDE_TREND = f"""
WITH rides AS (
    SELECT city, local_date, trip_id FROM ({CITY_RIDES}) WHERE local_date IS NOT NULL
), calendar AS (
    SELECT city, unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY))::DATE AS local_date
    FROM rides
    GROUP BY city
), smoothed AS (
    SELECT *, CASE WHEN count(*) OVER seven_days = 7 THEN avg(ride_count) OVER seven_days END AS week_mean
    FROM (
        SELECT city, local_date, count(trip_id) AS ride_count
        FROM calendar LEFT JOIN rides USING (city, local_date)
        GROUP BY ALL
    )
    WINDOW seven_days AS (PARTITION BY city ORDER BY local_date ROWS 6 PRECEDING)
)
SELECT *, week_mean / nullif(lag(week_mean, 7) OVER (PARTITION BY city ORDER BY local_date), 0) AS week_ratio
FROM smoothed
"""

CITY_HOURLY_RIDES_WEATHER = f"""
SELECT weather.city, local_date, local_time, summary, temperature, precip_intensity, wind_speed,
    count(trip_id) AS ride_count, median(duration_seconds) AS median_duration
FROM ({CURATED_WEATHER}) AS weather
LEFT JOIN (
    SELECT city, trip_id, duration_seconds, date_trunc('hour', {parse_us_timestamp("start_text")}) AS hour_start
    FROM ({CITY_RIDES})
) AS rides ON rides.city = weather.city AND hour_start = local_date + local_time::TIME
GROUP BY ALL
"""

STATION_HOURLY_FLOW = f"""
WITH rides AS (
    SELECT DISTINCT * FROM trips
), sides AS (
    SELECT start_station_id AS station_id, {parse_us_timestamp("start_text")} AS moment, false AS arrives FROM rides
    UNION ALL SELECT end_station_id, {parse_us_timestamp("end_text")}, true FROM rides
), flow AS (
    SELECT station_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM sides
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
), stock AS (
    SELECT station_id, date_trunc('minute', reported_at) AS hour_start, min(bikes_available) AS bikes_at_start
    FROM ({STATUS_HISTORY})
    WHERE bikes_available >= 0
    GROUP BY ALL
)
SELECT flow.*, arrivals - departures AS net_arrivals, bikes_at_start
FROM flow LEFT JOIN stock USING (station_id, hour_start)
"""

BIKE_RELOCATIONS = f"""
WITH rides AS (
    SELECT DISTINCT bike_id, trip_id, start_station_id, end_station_id, {parse_us_timestamp("end_text")} AS ended_at,
        coalesce({parse_us_timestamp("start_text")}, ended_at) AS moment
    FROM trips
    WHERE bike_id IS NOT NULL AND moment IS NOT NULL
), moves AS (
    SELECT moment::DATE AS local_date, start_station_id, lag(end_station_id) OVER (
        PARTITION BY bike_id
        ORDER BY moment, ended_at NULLS FIRST, trip_id, start_station_id NULLS FIRST, end_station_id NULLS FIRST
    ) AS left_at
    FROM rides
    QUALIFY left_at <> start_station_id
), sides AS (
    SELECT start_station_id AS station_id, local_date, 1 AS change FROM moves
    UNION ALL SELECT left_at, local_date, -1 FROM moves
)
SELECT station_id, local_date, count(*) FILTER (change > 0) AS delivered, count(*) FILTER (change < 0) AS removed,
    sum(change)::BIGINT AS net_delivered
FROM sides
GROUP BY ALL
"""

LOST_RIDES = f"""
WITH events AS (
    SELECT station_id, hour_start AS moment, bikes_available > 0 AS has_bikes, held, 0 AS begun
    FROM ({TIME_WEIGHTED_HOURLY_STATUS})
    UNION ALL
    SELECT start_station_id, started_at, if(started_at < reported_at + INTERVAL 1 HOUR, bikes_available > 0, NULL), 0, 1
    FROM (SELECT DISTINCT *, {parse_us_timestamp("start_text")} AS started_at FROM trips)
    ASOF LEFT JOIN ({TRUSTED_READINGS}) ON start_station_id = station_id AND started_at >= reported_at
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
), periods AS (
    SELECT station_id, sum(begun) AS all_begun, sum(if(has_bikes, begun, 0)) AS served,
        sum(if(has_bikes, held, 0)) AS stocked, sum(if(NOT has_bikes, held, 0)) AS dry
    FROM events
    GROUP BY station_id, isodow(moment) > 5, hour(moment)
), rated AS (
    SELECT *, if(stocked >= 3600, served / stocked, sum(served) OVER own / nullif(sum(stocked) OVER own, 0)) AS rate
    FROM periods
    WINDOW own AS (PARTITION BY station_id)
)
SELECT station_id, sum(all_begun)::BIGINT AS departures, sum(dry) / 3600 AS empty_hours,
    sum(if(rate IS NULL, dry, 0)) / 3600 AS unrated_hours, sum(dry * coalesce(rate, 0)) AS lost_rides
FROM rated
GROUP BY station_id
"""

DAILY_OVERVIEW = f"""
WITH rides AS (
    SELECT stats.*, rows_with_weather
    FROM ({DAILY_TRIP_STATS}) AS stats
    JOIN (
        SELECT local_date, count(*) FILTER (has_weather) AS rows_with_weather
        FROM ({TRIPS_WITH_DAILY_WEATHER})
        GROUP BY ALL
    ) AS joined ON stats.local_date IS NOT DISTINCT FROM joined.local_date
), shortages AS (
    SELECT local_date, count(*) AS names, sum(reading_count)::BIGINT AS readings,
        max(no_bikes_share) AS worst_no_bikes_share, max(no_docks_share) AS worst_no_docks_share
    FROM ({DAILY_AVAILABILITY})
    GROUP BY ALL
)
SELECT coalesce(rides.local_date, shortages.local_date) AS local_date, coalesce(ride_count, 0) AS ride_count,
    median_duration, coalesce(rows_with_weather, 0) AS rows_with_weather, coalesce(names, 0) AS name_count,
    coalesce(readings, 0) AS reading_count, worst_no_bikes_share, worst_no_docks_share
FROM rides FULL JOIN shortages ON rides.local_date IS NOT DISTINCT FROM shortages.local_date
"""
