"""Jobs that build and analyze observations (hourly readings joined with weather) and prepare the training set."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.defaults import SAMPLE_SEED, TIME_ZONE
from dockcast.model import sampling, scaling, vectors
from dockcast.operators import observations
from dockcast.operators.observations import OBSERVATION_KEY, labelled
from dockcast.plans.dataset import Dataset
from dockcast.sources import tables
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse


def weather_observations(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Join deduplicated hourly readings with weather on the station's city and the hour."""
    return Dataset(spark, data_dir, time_zone).observations()


def observation_losses(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Count raw readings by outcome: usable for training, or the reason they were dropped."""
    data = Dataset(spark, data_dir, time_zone)
    return observations.count_readings_by_outcome(
        data["status_readings"], data.stations(), data.weather()
    )


def empty_share_wet_dry(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compare each city's empty-station rate in hours with and without precipitation."""
    return observations.empty_share_by_precipitation(
        Dataset(spark, data_dir, time_zone).observations()
    )


def weather_empty_correlation(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Compute the correlation between each weather measure and the empty-station label, per city."""
    return observations.empty_correlation(
        Dataset(spark, data_dir, time_zone).observations()
    )


def weather_scaling_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Write the means and standard deviations used to scale weather features."""
    stats = scaling.compute_weather_stats(
        Dataset(spark, data_dir, time_zone).observations()
    )
    return Warehouse.at(spark, out_dir).overwrite("reports/weather_stats", stats)


def class_balance(
    spark: SparkSession, data_dir: str, *, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Count positive (empty) and negative (non-empty) observations and compute the negative sampling ratio."""
    return sampling.compute_class_balance(
        Dataset(spark, data_dir, time_zone).observations()
    )


def fit_and_scale(observations_df: DataFrame) -> tuple[DataFrame, scaling.Stats]:
    """Materialize the observations, fit scaling statistics, and return the scaled rows and the statistics."""
    observations_df = materialize(observations_df)
    stats = scaling.collect_stats(scaling.compute_weather_stats(observations_df))
    return scaling.scale_features(observations_df, stats), stats


def export_scaled(scaled_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the CSV export of scaled observations for analysts and return it as stored.

    The files are gzipped because each hour's twelve high-precision values repeat for every station in a city.
    """
    return warehouse.overwrite(
        tables.TRAINING_EXPORT,
        scaled_df.drop("city"),
        "csv",
        header=True,
        compression="gzip",
    )


def export_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Export all scaled observations, without class balancing, as gzipped CSV with a header."""
    scaled_df, _ = fit_and_scale(Dataset(spark, data_dir, time_zone).observations())
    return export_scaled(scaled_df, Warehouse.at(spark, out_dir))


def balanced_training_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SAMPLE_SEED,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Keep all positive (empty) observations and deterministically downsample negatives to a similar count."""
    observations_df = (
        Dataset(spark, data_dir, time_zone)
        .observations()
        .select(*OBSERVATION_KEY, "city")
    )
    return sampling.downsample_negatives(materialize(labelled(observations_df)), seed)


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    station_slots: int = vectors.STATION_SLOTS,
    time_zone: str = TIME_ZONE
) -> DataFrame:
    """Encode each labelled observation as a sparse vector of station, weather and weekday features."""
    scaled_df, _ = fit_and_scale(Dataset(spark, data_dir, time_zone).observations())
    encoded_df = vectors.with_sparse_features(labelled(scaled_df), station_slots)
    return encoded_df.select(
        *OBSERVATION_KEY, "label", "feature_indices", "feature_values"
    )
