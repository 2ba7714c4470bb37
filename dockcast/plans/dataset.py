"""Lazy access to a data directory's input tables and the derived tables shared across jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.defaults import TIME_ZONE
from dockcast.model.linear import LinearModel
from dockcast.operators import (
    coverage,
    forecasts,
    observations,
    stations,
    status,
    weather,
)
from dockcast.sources.inputs import read_input
from dockcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Raw data for one bike-share system, with local times in `time_zone`."""

    spark: SparkSession
    data_dir: str
    time_zone: str = TIME_ZONE

    def __getitem__(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table_name)

    def stations(self) -> DataFrame:
        """Return the latest listing for each station."""
        return stations.get_latest_listings(self["station_listings"])

    def station_cities(self) -> DataFrame:
        """Return each station's current city, excluding stations without one."""
        return stations.get_station_cities(self["station_listings"])

    def trusted_readings(self) -> DataFrame:
        """Return valid readings, deduplicated by station and second, with corrections applied."""
        return status.clean_readings(self["status_readings"])

    def weather_entries(self) -> DataFrame:
        """Explode the stored weather documents into one row per entry."""
        return weather.explode_history_entries(self["weather_docs"], self.time_zone)

    def weather(self) -> DataFrame:
        """Return one complete weather row per city and hour."""
        return weather.build_hourly_weather(self.weather_entries())

    def missing_weather(self, first_date: date, last_date: date) -> DataFrame:
        """Return the date and city pairs that have no valid weather document."""
        return coverage.find_missing_days(
            self["weather_sites"],
            weather.validate_documents(self["weather_docs"]),
            first_date,
            last_date,
        )

    def observations(self) -> DataFrame:
        """Return deduplicated hourly readings joined with weather."""
        return observations.observe(
            status.sample_hourly_readings(self["status_readings"]),
            self.station_cities(),
            self.weather(),
        )

    def newest_batch(self) -> str | None:
        """Return the ID of the latest forecast batch."""
        return forecasts.newest_batch(self["forecast_docs"])

    def forecast_entries(self, batch_id: str | None = None) -> DataFrame:
        """Return the forecast document entries for `batch_id`, or for all batches if it is None."""
        documents = self["forecast_docs"]
        if batch_id is not None:
            documents = documents.where(col("batch_id") == batch_id)
        return forecasts.forecast_entries(documents, self.time_zone)

    def forecast(self, batch_id: str | None = None) -> DataFrame:
        """Return the complete hourly forecast rows for `batch_id`, or for all batches if it is None."""
        return forecasts.get_complete_hours(self.forecast_entries(batch_id))

    def model(self, model_dir: str | None = None) -> LinearModel:
        """Load the trained model from `model_dir`, or from the input tables if it is None."""
        if model_dir is None:
            return LinearModel.from_inputs(self["saved_model"], self["station_weights"])
        parent_dir, _, model_name = str(model_dir).rstrip("/").rpartition("/")
        return LinearModel.load(Warehouse(self.spark, parent_dir or "."), model_name)

    def predictions(
        self, model_dir: str | None = None, batch_id: str | None = None
    ) -> DataFrame:
        """Return predictions per station and hour for `batch_id`, or for all batches if it is None."""
        return self.model(model_dir).score_forecast(
            self.forecast(batch_id), self.stations()
        )
