"""Jobs that monitor the deployed model and its input forecasts."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import BOARD_SLOTS, TIME_ZONE
from dockcast.model import evaluation
from dockcast.operators import forecasts
from dockcast.operators.observations import labelled
from dockcast.plans.dataset import Dataset
from dockcast.plans.scoring import scaled_forecast
from dockcast.sources.scratch import materialize


def saved_model_error(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute the model's error metrics on labelled observations, using actual weather."""
    data = Dataset(spark, data_dir, time_zone)
    return evaluation.compute_error_metrics(
        data.model(model_dir).score(labelled(data.observations()))
    )


def prediction_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Backtest each forecast batch's predictions against actual station readings."""
    data = Dataset(spark, data_dir, time_zone)
    forecast = materialize(data.forecast())
    predictions = data.model(model_dir).score_forecast(forecast, data.stations())
    return evaluation.backtest(
        predictions, evaluation.derive_outcome_labels(data["status_readings"], forecast)
    )


def prediction_flips(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Find station-hours whose prediction changed between consecutive forecast batches."""
    return evaluation.find_prediction_changes(
        Dataset(spark, data_dir, time_zone).predictions(model_dir)
    )


def forecast_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Measure each forecast batch's weather feature drift relative to the training data."""
    return evaluation.compute_feature_drift(
        scaled_forecast(spark, data_dir, model_dir=model_dir, time_zone=time_zone)
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute weather forecast error by lead time in hours."""
    data = Dataset(spark, data_dir, time_zone)
    return forecasts.error_by_lead(data.forecast(), data.weather())


def prediction_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: int = BOARD_SLOTS,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Report dashboard slot coverage per station and forecast batch, with the reason for any gaps."""
    data = Dataset(spark, data_dir, time_zone)
    entries = materialize(data.forecast_entries())
    stations = materialize(data.stations())
    return forecasts.compute_station_coverage(
        entries, stations, data["weather_sites"], slots
    )
