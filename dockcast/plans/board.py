"""Jobs that prepare the dashboard's tables."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import BOARD_SLOTS, TIME_ZONE
from dockcast.operators import board, sites
from dockcast.plans.dataset import Dataset
from dockcast.plans.scoring import predict_and_publish
from dockcast.sources.scratch import materialize


def _compute_latest_predictions(data: Dataset, model_dir: str | None) -> DataFrame:
    """Compute the same predictions as the hourly run without publishing them."""
    return data.model(model_dir).score_forecast(
        materialize(data.forecast(data.newest_batch())), data.stations()
    )


def _latest_forecast_for_station_cities(data: Dataset) -> DataFrame:
    """Return the latest forecast for cities with stations, using a semi join to avoid per-station fan-out."""
    return data.forecast(data.newest_batch()).join(
        data.station_cities().select("city").distinct(), "city", "left_semi"
    )


def availability_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    slots: int = BOARD_SLOTS,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Publish the latest predictions and build a grid of stations by time slot from the published JSON."""
    published = predict_and_publish(
        spark, data_dir, out_dir, model_dir=model_dir, time_zone=time_zone
    )
    return board.build_availability_grid(published, slots)


def board_stations_by_city(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """List the dashboard's cities, each with its sorted station names."""
    data = Dataset(spark, data_dir, time_zone)
    forecast_cities = data.forecast(data.newest_batch()).select("city").distinct()
    return board.collect_stations_by_city(data.stations()).join(
        forecast_cities, "city", "left_semi"
    )


def board_slot_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: int = BOARD_SLOTS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Select and label the dashboard's time slots."""
    return board.build_slot_headers(
        _latest_forecast_for_station_cities(Dataset(spark, data_dir, time_zone)), slots
    )


def board_weather_strip(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: int = BOARD_SLOTS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Build the weather labels that the dashboard shows above each city's stations."""
    return board.build_weather_strip(
        materialize(
            _latest_forecast_for_station_cities(Dataset(spark, data_dir, time_zone))
        ),
        slots,
    )


def nearest_available_station(
    spark: SparkSession,
    data_dir: str,
    *,
    slots: int = BOARD_SLOTS,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Find the nearest station predicted to have bikes for each station and dashboard slot predicted empty."""
    data = Dataset(spark, data_dir, time_zone)
    return sites.find_nearest_available(
        board.filter_to_horizon(_compute_latest_predictions(data, model_dir), slots),
        data.stations(),
    )


def latest_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Return the latest prediction for each city, time slot and station name across all forecast runs."""
    return board.get_latest_by_station_name(
        Dataset(spark, data_dir, time_zone).predictions(model_dir)
    )
