"""Paths of the tables shared between jobs, relative to the output folder."""

STATIONS = "stations"
HOURLY_STATUS = "hourly_status"
HOURLY_WEATHER = "hourly_weather"
WEATHER_REQUESTS = "weather_requests"
WEATHER_EXPORT = "exports/weather_history"
EXPORTED_WEATHER = "exported_weather"
TRAINING_EXPORT = "exports/training_set"
OBSERVATION_COUNTS = "reports/observation_counts"
FORECASTS = "forecasts"
PREDICTIONS = "predictions"
PUBLISHED_PREDICTIONS = "published"
NO_BIKES_MODEL = "models/no_bikes"
