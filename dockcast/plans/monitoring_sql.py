"""DuckDB SQL equivalents of the monitoring jobs."""

from dockcast.plans.observations_sql import LABELLED_OBSERVATIONS, MEASURES, SCORES
from dockcast.plans.scoring_sql import (
    BATCH_PREDICTIONS,
    FORECAST_HOURS,
    SCALED_FORECAST,
    scoring_query,
)
from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.status_sql import STATUS_HISTORY
from dockcast.plans.weather_sql import CURATED_WEATHER, DOCUMENT

_CONFUSION_MATRIX = """count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives"""
_ERROR_RATE = (
    "(false_positives + false_negatives) / nullif(count(label), 0) AS error_rate"
)

SAVED_MODEL_ERROR = f"""
SELECT {_CONFUSION_MATRIX}, {_ERROR_RATE},
    (false_negatives / nullif(true_positives + false_negatives, 0)
        + false_positives / nullif(true_negatives + false_positives, 0)) / 2 AS balanced_error
FROM ({scoring_query(LABELLED_OBSERVATIONS)})
"""

PREDICTION_BACKTEST = f"""
SELECT batch_id, city, {_CONFUSION_MATRIX}, count(*) - count(label) AS unverified_count, {_ERROR_RATE}
FROM ({BATCH_PREDICTIONS})
LEFT JOIN (
    SELECT station_id, local_date, local_time, bool_or(bikes_available = 0)::INTEGER AS label
    FROM ({STATUS_HISTORY})
    WHERE bikes_available >= 0
    GROUP BY ALL
) USING (station_id, local_date, local_time)
GROUP BY batch_id, city
"""

PREDICTION_FLIPS = f"""
SELECT station_id, local_date, local_time, count(*) AS batch_count, count(*) FILTER (is_flip) AS flip_count,
    first(prediction ORDER BY batch_id) AS first_prediction, last(prediction ORDER BY batch_id) AS last_prediction,
    max(batch_id) FILTER (is_flip) AS last_flip_batch
FROM (
    SELECT *,
        prediction <> lag(prediction) OVER (PARTITION BY station_id, local_date, local_time ORDER BY batch_id)
            AS is_flip
    FROM ({BATCH_PREDICTIONS})
)
GROUP BY station_id, local_date, local_time
HAVING flip_count > 0
"""

FORECAST_DRIFT = f"""
SELECT batch_id, score_name[3:] AS feature, count(*) AS hour_count, avg(score) AS mean_score, max(score) AS max_score,
    avg((score > 3)::INTEGER) AS extreme_share, count(DISTINCT city) FILTER (score > 3) AS extreme_cities
FROM ({SCALED_FORECAST}) UNPIVOT (score FOR score_name IN ({SCORES}))
GROUP BY ALL
"""

FORECAST_ERROR_BY_LEAD = rf"""
SELECT date_diff('hour', date_trunc('hour', run_start), date_trunc('hour', local_date + local_time::TIME))::INTEGER
        AS lead_hours,
    measure, count(*) AS pair_count, avg(forecast) AS mean_forecast, avg(recorded) AS mean_recorded,
    avg(abs(forecast - recorded)) AS mean_abs_error, sqrt(avg((forecast - recorded) ** 2)) AS rms_error
FROM (
    SELECT *, try_strptime(batch_id, '%Y-%m-%d-%H-%M') AS run_start
    FROM ({FORECAST_HOURS}) UNPIVOT (forecast FOR measure IN ({MEASURES}))
    WHERE regexp_full_match(batch_id, '\d{{4}}(-\d\d){{4}}') AND run_start IS NOT NULL
)
JOIN (
    SELECT * FROM ({CURATED_WEATHER}) UNPIVOT (recorded FOR measure IN ({MEASURES}))
) USING (city, local_date, local_time, measure)
GROUP BY ALL
"""

PREDICTION_COVERAGE = f"""
WITH hours AS MATERIALIZED (
    SELECT batch_id, station_id, dense_rank() OVER (PARTITION BY batch_id ORDER BY local_date, local_time) AS slot_no
    FROM ({FORECAST_HOURS}) JOIN ({CURRENT_STATIONS}) USING (city)
), documents AS (
    SELECT DISTINCT batch_id, city, coalesce(json_type({DOCUMENT}, '$.hourly.data') = 'ARRAY', false) AS is_valid
    FROM forecast_docs
), counted AS (
    SELECT batch_id, station_id, city, count(slot_no) AS hour_count,
        (count(*) FILTER (slot_no <= 12))::INTEGER AS own_slots,
        least(coalesce(max(max(slot_no)) OVER (PARTITION BY batch_id), 0), 12)::INTEGER AS batch_slots
    FROM (SELECT *, unnest((SELECT list(DISTINCT batch_id) FROM forecast_docs)) AS batch_id FROM ({CURRENT_STATIONS}))
    LEFT JOIN hours USING (batch_id, station_id)
    GROUP BY batch_id, station_id, city
)
SELECT batch_id, station_id, city,
    CASE WHEN city IS NULL THEN 'no_city'
        WHEN is_valid IS NULL AND city NOT IN (SELECT city FROM weather_sites) THEN 'not_requested'
        WHEN is_valid IS NULL THEN 'no_document'
        WHEN NOT is_valid THEN 'bad_document'
        WHEN hour_count = 0 THEN 'no_hours'
        WHEN own_slots < batch_slots THEN 'gaps'
        ELSE 'covered' END AS outcome,
    hour_count, batch_slots - own_slots AS missing_slots
FROM counted LEFT JOIN documents USING (batch_id, city)
"""
