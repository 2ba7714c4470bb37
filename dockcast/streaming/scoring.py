"""Streaming job that scores forecasts as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from dockcast.defaults import TIME_ZONE
from dockcast.operators import forecasts
from dockcast.plans.dataset import Dataset
from dockcast.plans.scoring import read_published_predictions
from dockcast.sources import filesystem, tables
from dockcast.sources.inputs import stream_input
from dockcast.sources.schemas import LONG, PUBLICATION
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse, get_partition_values
from dockcast.streaming.runner import MicroBatch, run_stream
from dockcast.tasks import run_concurrently

_BATCH_ID_COLUMN = "batch_id"

# A forecast run can span several micro-batches, so each micro-batch gets its own subpartition.
_STORED_PREDICTIONS_SCHEMA = StructType(
    [*PUBLICATION, StructField("micro_batch", LONG)]
)


def _get_published_batch_id(warehouse: Warehouse) -> str | None:
    if not warehouse.has_edition(tables.PUBLISHED_PREDICTIONS):
        return None
    return read_published_predictions(warehouse).select(_BATCH_ID_COLUMN).first()[0]


def _read_stored_predictions(warehouse: Warehouse, names: list[str]) -> DataFrame:
    return warehouse.read_partitions(
        tables.PREDICTIONS, _STORED_PREDICTIONS_SCHEMA, _BATCH_ID_COLUMN, names
    ).fillna("", [_BATCH_ID_COLUMN])


def _score_micro_batch(
    batch: MicroBatch, entries_df: DataFrame, data: Dataset, model_dir: str | None
) -> None:
    existing_df = _read_stored_predictions(
        batch.warehouse, get_partition_values(entries_df, _BATCH_ID_COLUMN)
    )
    scored_keys_df = (
        existing_df.where(col("micro_batch") < batch.number)
        .select(_BATCH_ID_COLUMN, "city")
        .distinct()
    )
    hourly_df = forecasts.get_complete_hours(
        entries_df.join(scored_keys_df, [_BATCH_ID_COLUMN, "city"], "left_anti")
    )
    predictions_df = data.model(model_dir).score_forecast(hourly_df, data.stations())
    output_df = predictions_df.withColumn("micro_batch", lit(batch.number))
    batch.warehouse.replace_partitions(
        tables.PREDICTIONS, output_df, [_BATCH_ID_COLUMN, "micro_batch"]
    )


def _publish_latest_run(warehouse: Warehouse) -> None:
    """Publish the latest run that has predictions, unless its last micro-batch is marked as published."""
    run_dirs = warehouse.partition_folders(tables.PREDICTIONS, _BATCH_ID_COLUMN)
    if not run_dirs:
        return
    latest_run = max(run_dirs)
    micro_batch_dirs = warehouse.partition_folders(run_dirs[latest_run], "micro_batch")
    marker = warehouse.path(
        f"{micro_batch_dirs[max(micro_batch_dirs, key=int)]}/_PUBLISHED"
    )
    if not filesystem.exists(warehouse.spark, marker):
        warehouse.add_edition(
            tables.PUBLISHED_PREDICTIONS,
            _read_stored_predictions(warehouse, [latest_run]).drop("micro_batch"),
            "json",
        )
        filesystem.touch(warehouse.spark, marker)


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Score forecast documents as they arrive, store all predictions and publish the latest run.

    Duplicate documents are scored once, and a late-arriving document from an older run is stored
    without replacing the published run. A backlog is published once, when the stream has caught up;
    with `every`, each micro-batch that adds to the latest run is published immediately.
    """
    data = Dataset(spark, data_dir, time_zone)
    warehouse = Warehouse.at(spark, out_dir).within("streams/scoring")

    def process_batch(batch: MicroBatch) -> None:
        entries_df = materialize(forecasts.forecast_entries(batch.rows, time_zone))
        run_concurrently(
            spark,
            lambda: _score_micro_batch(batch, entries_df, data, model_dir),
            lambda: batch.quarantine("forecast_docs", forecasts.rejects(entries_df)),
        )
        if every:
            _publish_latest_run(warehouse)

    if every:
        # A previous job may have stopped after catching up but before publishing.
        _publish_latest_run(warehouse)
    run_stream(
        stream_input(spark, data_dir, "forecast_docs", files_per_batch),
        warehouse,
        process_batch,
        every,
    )
    _publish_latest_run(warehouse)
    is_published = (
        col(_BATCH_ID_COLUMN)
        .eqNullSafe(_get_published_batch_id(warehouse))
        .alias("published")
    )
    predictions_df = warehouse.read_or_empty(
        tables.PREDICTIONS, _STORED_PREDICTIONS_SCHEMA
    ).fillna("", [_BATCH_ID_COLUMN])
    return predictions_df.select(
        _BATCH_ID_COLUMN,
        "station_id",
        "city",
        "local_date",
        "local_time",
        "prediction",
        is_published,
    )
