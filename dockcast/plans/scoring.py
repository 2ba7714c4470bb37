"""Jobs that score forecasts, then store and publish the predictions.

They use the model from the input tables unless `model_dir` points to one saved by a training job.
"""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import SAMPLE_SEED, TIME_ZONE
from dockcast.model.linear import LinearModel
from dockcast.model.scaling import scale_features
from dockcast.operators import forecasts
from dockcast.plans.dataset import Dataset
from dockcast.plans.ingest import read_imported_stations, ingest_all_sources
from dockcast.plans.training import train_empty_model, train_from_curated
from dockcast.sources import tables
from dockcast.sources.schemas import (
    FORECAST,
    MODEL_MEASURES,
    OBSERVATION_COUNTS,
    PUBLICATION,
    SCORE_COLUMNS,
)
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse, get_partition_values
from dockcast.tasks import run_concurrently

_BATCH_COLUMN = "batch_id"


def _resolve_batch_ids(data: Dataset, batch_id: str | None) -> list[str]:
    """Return all forecast batch IDs, or only `batch_id` if given. Raise ValueError if it does not exist."""
    available_ids = get_partition_values(data["forecast_docs"], _BATCH_COLUMN)
    if batch_id is None:
        return available_ids
    if batch_id not in available_ids:
        raise ValueError(f"There is no forecast batch named {batch_id!r}.")
    return [batch_id]


def _write_snapshots(
    data: Dataset, warehouse: Warehouse, batch_ids: list[str]
) -> DataFrame:
    """Overwrite the CSV snapshots and rejected records for one or all batches, and return the stored snapshots."""
    entries_df = materialize(
        data.forecast_entries(batch_ids[0] if len(batch_ids) == 1 else None)
    )
    run_concurrently(
        data.spark,
        lambda: warehouse.rewrite_partitions(
            tables.FORECASTS,
            forecasts.get_complete_hours(entries_df).hint("rebalance", _BATCH_COLUMN),
            _BATCH_COLUMN,
            batch_ids,
            "csv",
        ),
        lambda: warehouse.rewrite_partitions(
            "rejects/forecast_docs",
            forecasts.rejects(entries_df),
            _BATCH_COLUMN,
            batch_ids,
        ),
    )
    return warehouse.read_partitions(
        tables.FORECASTS, FORECAST, _BATCH_COLUMN, batch_ids, "csv"
    ).fillna("")


def _write_predictions(
    data: Dataset,
    warehouse: Warehouse,
    batch_ids: list[str],
    model: LinearModel,
    stations: DataFrame,
) -> DataFrame:
    """Snapshot and score one or all batches, overwrite their prediction partitions and read them back."""
    predictions_df = model.score_forecast(
        _write_snapshots(data, warehouse, batch_ids), stations
    )
    warehouse.rewrite_partitions(
        tables.PREDICTIONS, predictions_df, _BATCH_COLUMN, batch_ids
    )
    return warehouse.read_partitions(
        tables.PREDICTIONS, PUBLICATION, _BATCH_COLUMN, batch_ids
    ).fillna("", [_BATCH_COLUMN])


def read_published_predictions(warehouse: Warehouse) -> DataFrame:
    """Read the currently published predictions."""
    return warehouse.read_edition(tables.PUBLISHED_PREDICTIONS, PUBLICATION, "json")


def _publish(
    data: Dataset,
    warehouse: Warehouse,
    batch_id: str | None,
    model: LinearModel,
    stations: DataFrame,
) -> DataFrame:
    predictions_df = _write_predictions(
        data, warehouse, _resolve_batch_ids(data, batch_id)[-1:], model, stations
    )
    warehouse.add_edition(tables.PUBLISHED_PREDICTIONS, predictions_df, "json")
    return read_published_predictions(warehouse)


def store_forecast_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Write each forecast batch, or only `batch_id`, as a separate headerless CSV snapshot."""
    data = Dataset(spark, data_dir, time_zone)
    return _write_snapshots(
        data, Warehouse.at(spark, out_dir), _resolve_batch_ids(data, batch_id)
    )


def scaled_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Scale all forecasts using the statistics saved with the model."""
    data = Dataset(spark, data_dir, time_zone)
    return scale_features(data.forecast(), data.model(model_dir).terms).drop(
        *MODEL_MEASURES
    )


def forecast_by_station(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Join the latest forecast batch to the station listings on city."""
    data = Dataset(spark, data_dir, time_zone)
    return forecasts.join_listings(
        data.forecast(data.newest_batch()), data["station_listings"]
    )


def score_forecast_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: str | None = None,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Score each forecast batch, or only `batch_id`, and write one partition per batch without publishing."""
    data = Dataset(spark, data_dir, time_zone)
    warehouse = Warehouse.at(spark, out_dir)
    predictions_df = _write_predictions(
        data,
        warehouse,
        _resolve_batch_ids(data, batch_id),
        data.model(model_dir),
        data.stations(),
    )
    return predictions_df.drop(
        "dock_count", *MODEL_MEASURES, *SCORE_COLUMNS, "day_of_week"
    )


def predict_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_id: str | None = None,
    model_dir: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Run the hourly job: score the latest forecast batch, or `batch_id`, and publish the predictions as JSON.

    Other batches' partitions are not modified, and a failed run leaves the previously published version intact.
    """
    data = Dataset(spark, data_dir, time_zone)
    return _publish(
        data,
        Warehouse.at(spark, out_dir),
        batch_id,
        data.model(model_dir),
        data.stations(),
    ).drop("margin")


def predict_from_curated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    batch_id: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Run the hourly job with the model in `out_dir` for all ingested stations, including those from ZIP archives."""
    warehouse = Warehouse.at(spark, out_dir)
    model = LinearModel.load(warehouse, tables.NO_BIKES_MODEL)
    return _publish(
        Dataset(spark, data_dir, time_zone),
        warehouse,
        batch_id,
        model,
        read_imported_stations(warehouse),
    )


def retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SAMPLE_SEED,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Ingest the raw tables, train a new model and publish its predictions for the latest forecast batch."""
    data = Dataset(spark, data_dir, time_zone)
    warehouse = Warehouse.at(spark, out_dir)
    train_empty_model(spark, data_dir, warehouse.root, seed=seed, time_zone=time_zone)
    model = LinearModel.load(warehouse, tables.NO_BIKES_MODEL)
    published_df = _publish(data, warehouse, None, model, data.stations())
    return published_df.select(
        _BATCH_COLUMN,
        "station_id",
        "city",
        "local_date",
        "local_time",
        *SCORE_COLUMNS,
        "day_of_week",
        "margin",
        "prediction",
    )


def archives_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SAMPLE_SEED,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Ingest all sources, train on the curated tables and publish predictions for every ingested station.

    `observation_count` is the number of observations of a station available for training. Use
    `train_from_curated` or `predict_from_curated` to rerun only the training or prediction step.
    """
    warehouse = Warehouse.at(spark, out_dir)
    ingest_all_sources(spark, data_dir, warehouse.root, time_zone=time_zone)
    train_from_curated(spark, warehouse.root, seed=seed)
    published_df = predict_from_curated(
        spark, data_dir, warehouse.root, time_zone=time_zone
    )
    observation_counts_df = warehouse.read(
        tables.OBSERVATION_COUNTS, OBSERVATION_COUNTS
    )
    station_columns = [
        "station_id",
        "station_name",
        "city",
        "dock_count",
        "observation_count",
    ]
    return (
        published_df.join(observation_counts_df, "station_id", "left")
        .fillna(0, ["observation_count"])
        .select(
            _BATCH_COLUMN,
            *station_columns,
            "local_date",
            "local_time",
            *SCORE_COLUMNS,
            "day_of_week",
            "margin",
            "prediction",
        )
    )
