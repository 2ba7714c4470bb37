"""DuckDB SQL equivalents of the scoring jobs."""

from dockcast.plans.observations_sql import MEASURES, SCORES, scaled_columns_sql
from dockcast.plans.stations_sql import CURRENT_STATIONS
from dockcast.plans.weather_sql import DOCUMENT, timestamped_entries_query
from dockcast.sources.schemas import MODEL_MEASURES

_IS_LATEST_BATCH = "batch_id = (SELECT max(batch_id) FROM forecast_docs)"


def _model_term_sql(name: str) -> str:
    return f"coalesce((SELECT term_value FROM saved_model WHERE term = '{name}'), 0)"


def scoring_query(source_query: str) -> str:
    """Build a query that adds scaled features, `margin` and `prediction` to `source_query` using the saved model."""
    weather_terms_sql = " + ".join(
        f"{_model_term_sql('weight_' + feature)} * z_{feature}"
        for feature in MODEL_MEASURES.values()
    )
    return f"""
SELECT *, (margin > 0)::INTEGER AS prediction
FROM (
    SELECT scaled.*, {_model_term_sql("intercept")} + coalesce(term_value, 0) + {weather_terms_sql} + coalesce(weight, 0) AS margin
    FROM (SELECT *, {scaled_columns_sql(_model_term_sql)} FROM ({source_query})) AS scaled
    LEFT JOIN saved_model ON term = 'weekday_' || day_of_week
    LEFT JOIN station_weights USING (station_id)
)
"""


FORECAST_HOURS = f"""
SELECT batch_id, city, local_date, local_time, {MEASURES}
FROM ({timestamped_entries_query(f"SELECT batch_id, city, {DOCUMENT} AS document FROM forecast_docs")})
WHERE local_date IS NOT NULL AND {" AND ".join(f"{measure} IS NOT NULL" for measure in MODEL_MEASURES)}
QUALIFY row_number() OVER (PARTITION BY batch_id, city, local_date, local_time ORDER BY epoch_seconds, entry_no) = 1
"""

SCALED_FORECAST = f"""
SELECT batch_id, city, local_date, local_time, {scaled_columns_sql(_model_term_sql)} FROM ({FORECAST_HOURS})
"""

FORECAST_BY_STATION = f"""
SELECT batch_id, station_id, station_name, city, dock_count, release_tag, local_date, local_time, {MEASURES}
FROM ({FORECAST_HOURS}) JOIN station_listings ON replace(landmark, ' ', '_') = city
WHERE {_IS_LATEST_BATCH}
"""

_ALL_PREDICTIONS = scoring_query(
    f"SELECT * FROM ({FORECAST_HOURS}) JOIN ({CURRENT_STATIONS}) USING (city)"
)

BATCH_PREDICTIONS = f"""
SELECT batch_id, station_id, station_name, city, local_date, local_time, margin, prediction FROM ({_ALL_PREDICTIONS})
"""

PUBLISHED_PREDICTIONS = f"""
SELECT batch_id, station_id, station_name, city, dock_count, local_date, local_time, {MEASURES}, {SCORES},
    day_of_week, prediction
FROM ({_ALL_PREDICTIONS})
WHERE {_IS_LATEST_BATCH}
"""
