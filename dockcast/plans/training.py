"""Jobs that fit, evaluate and save models.

A model is saved as one table of weights and scaling statistics under `models/`. It replaces the
previous version only after the write completes.
"""

import logging
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import BooleanType

from dockcast.defaults import SAMPLE_SEED, TIME_ZONE
from dockcast.model import (
    evaluation,
    fitting,
    groups,
    probability,
    sampling,
    scaling,
    vectors,
)
from dockcast.model.blocks import MissingClassError, training_set
from dockcast.model.linear import LinearModel
from dockcast.operators import stations
from dockcast.operators.frames import create_local_dataframe
from dockcast.operators.observations import OBSERVATION_KEY, labelled, observe
from dockcast.plans.dataset import Dataset
from dockcast.plans.ingest import curate_for_training, read_imported_stations
from dockcast.plans.observations import export_scaled, fit_and_scale
from dockcast.sources import schemas, tables
from dockcast.sources.schemas import DOUBLE, INT, LONG, MODEL_TERMS, schema_of
from dockcast.sources.scratch import materialize
from dockcast.sources.warehouse import Warehouse
from dockcast.tasks import run_concurrently

_log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7
PENALTY_EXPONENTS = (-1, -2, -3, -4)

# Ranking hours requires weaker regularization of the station weights than binary classification can tolerate.
_RANKING_PENALTY_SHARE = 0.1

_PENALTY_TRIALS_SCHEMA = schema_of(
    penalty_exponent=INT,
    training_rows=LONG,
    holdout_rows=LONG,
    training_cost=DOUBLE,
    holdout_error=DOUBLE,
    chosen=BooleanType(),
)


def read_curated_observations(
    warehouse: Warehouse,
    stations_df: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Build observations for the given stations from the curated hourly status and weather tables."""
    return observe(
        warehouse.read_dates(
            tables.HOURLY_STATUS, schemas.HOURLY_STATUS, first_date, last_date
        ),
        stations_df.select("station_id", "city"),
        warehouse.read_dates(
            tables.HOURLY_WEATHER, schemas.HOURLY_WEATHER, first_date, last_date
        ),
    )


def _train_and_save(
    observations_df: DataFrame,
    warehouse: Warehouse,
    seed: int,
    station_slots: int,
    solver: str,
) -> DataFrame:
    spark, (scaled_df, stats) = warehouse.spark, fit_and_scale(observations_df)

    def fit_and_report() -> LinearModel:
        class_balance_df = sampling.compute_class_balance(scaled_df)
        counts = class_balance_df.first()
        sample_df = materialize(
            sampling.downsample_negatives(
                labelled(scaled_df),
                seed,
                (counts.negative_count, counts.positive_count),
            )
        )
        fitted_model = vectors.train_svm(sample_df, station_slots, solver).with_terms(
            stats
        )
        class_balance_metrics = [
            lit(counts[field.name]).cast(field.dataType).alias(field.name)
            for field in class_balance_df.schema
        ]
        training_metrics = [
            count("*").alias("training_rows"),
            evaluation.error_rate().alias("training_error"),
        ]
        warehouse.overwrite(
            "reports/training",
            fitted_model.score(sample_df).agg(
                *class_balance_metrics, *training_metrics
            ),
        )
        return fitted_model

    def write_observation_counts() -> None:
        counts_df = scaled_df.groupBy("station_id").agg(
            count("*").alias("observation_count")
        )
        warehouse.overwrite(tables.OBSERVATION_COUNTS, counts_df)

    model, *_ = run_concurrently(
        spark,
        fit_and_report,
        lambda: export_scaled(scaled_df, warehouse),
        write_observation_counts,
    )
    return vectors.build_weight_table(
        spark,
        vectors.to_vector(model.save(warehouse, tables.NO_BIKES_MODEL), station_slots),
    )


def train_from_curated(
    spark: SparkSession,
    out_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    seed: int = SAMPLE_SEED,
    station_slots: int = vectors.STATION_SLOTS,
    solver: str = "newton",
) -> DataFrame:
    """Train the no-bikes classifier on previously ingested tables and return its saved weights.

    Exports the scaled observations as CSV, writes the class counts and the error on the balanced sample
    to `reports/training`, and writes per-station observation counts to `reports/observation_counts`.
    If either class has no rows, the job fails and the previous model is kept.
    """
    warehouse = Warehouse.at(spark, out_dir)
    observations_df = read_curated_observations(
        warehouse, read_imported_stations(warehouse), first_date, last_date
    )
    return _train_and_save(observations_df, warehouse, seed, station_slots, solver)


def train_empty_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SAMPLE_SEED,
    station_slots: int = vectors.STATION_SLOTS,
    solver: str = "newton",
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Curate the unpacked raw tables, train and save the no-bikes classifier, and return its weights.

    Curated tables are written under `training_inputs/` to avoid overwriting ingested tables in the same warehouse.
    """
    warehouse = Warehouse.at(spark, out_dir)
    curated_warehouse = warehouse.within("training_inputs")
    curate_for_training(Dataset(spark, data_dir, time_zone), curated_warehouse)
    observations_df = read_curated_observations(
        curated_warehouse,
        stations.get_latest_listings(
            curated_warehouse.read(tables.STATIONS, schemas.STATIONS)
        ),
    )
    return _train_and_save(observations_df, warehouse, seed, station_slots, solver)


def svm_descent_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    station_slots: int = vectors.STATION_SLOTS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Fit the no-bikes classifier using deterministic subgradient descent with class weights."""
    scaled_df, _ = fit_and_scale(Dataset(spark, data_dir, time_zone).observations())
    try:
        with training_set(
            vectors.mask_out_of_range_stations(labelled(scaled_df), station_slots)
        ) as train_set:
            weights, step_count = vectors.run_subgradient_descent(
                train_set,
                station_slots,
                min(1.0, train_set.positives / train_set.negatives),
            )
    except MissingClassError as error:
        _log.warning("No model: %s", error)
        weights, step_count = np.empty(0), 0
    return vectors.build_weight_table(spark, weights).withColumn(
        "step_count", lit(step_count)
    )


def _train_per_station(
    data: Dataset, count_column: str, warehouse: Warehouse, table: str
) -> DataFrame:
    scaled_df, stats = fit_and_scale(data.observations())
    try:
        with training_set(labelled(scaled_df, count_column)) as train_set:
            model = fitting.fit(
                train_set, fitting.station_penalty(train_set.station_count)
            )
    except MissingClassError as error:
        _log.warning("No model: %s", error)
        return create_local_dataframe(data.spark, [], MODEL_TERMS)
    return model.with_terms(stats).save(warehouse, table).weights()


def train_all_stations_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Train and save a no-bikes classifier with a weight for every station, regardless of its ID."""
    data = Dataset(spark, data_dir, time_zone)
    return _train_per_station(
        data,
        "bikes_available",
        Warehouse.at(spark, out_dir),
        "models/no_bikes_all_stations",
    )


def train_no_docks_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Train and save a classifier that predicts when a station has no free docks."""
    data = Dataset(spark, data_dir, time_zone)
    return _train_per_station(
        data, "docks_available", Warehouse.at(spark, out_dir), "models/no_docks"
    )


def train_city_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Train and save a no-bikes classifier per city, since the effect of weather varies by city.

    The scaling statistics are computed across all cities and saved with a null `city`.
    """
    warehouse = Warehouse.at(spark, out_dir)
    table = "models/no_bikes_by_city"
    scaled_df, stats = fit_and_scale(Dataset(spark, data_dir, time_zone).observations())
    weights_df = groups.fit_per_group(labelled(scaled_df), "city")
    if weights_df.isEmpty():
        _log.warning("No model: no city has rows of both labels.")
        return weights_df
    stats_df = create_local_dataframe(
        spark, [(term, None, value) for term, value in stats.items()], MODEL_TERMS
    )
    warehouse.add_edition(
        table, weights_df.unionByName(stats_df.coalesce(1), allowMissingColumns=True)
    )
    return warehouse.read_edition(table, weights_df.schema).where(isnotnull("city"))


def _train_holdout_split(data: Dataset, days: int) -> tuple[DataFrame, DataFrame]:
    return sampling.split_by_date(materialize(labelled(data.observations())), days)


def _empty_holdout_result(holdout_df: DataFrame, **columns: str) -> DataFrame:
    null_columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    ]
    return holdout_df.select(*OBSERVATION_KEY, "label", *null_columns).limit(0)


def holdout_empty_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Score the last `holdout_days` days with a model trained on earlier data; write metrics to `reports/holdout`."""
    train_df, holdout_df = _train_holdout_split(
        Dataset(spark, data_dir, time_zone), holdout_days
    )
    stats = scaling.collect_stats(scaling.compute_weather_stats(train_df))
    try:
        with training_set(scaling.scale_features(train_df, stats)) as train_set:
            penalty = _RANKING_PENALTY_SHARE * fitting.station_penalty(
                train_set.station_count
            )
            model = fitting.fit(train_set, penalty).with_terms(stats)
    except MissingClassError as error:
        _log.warning("No model: %s", error)
        return _empty_holdout_result(holdout_df, margin="double", prediction="int")
    predictions_df = model.score(holdout_df).select(
        *OBSERVATION_KEY, "label", "margin", "prediction"
    )
    Warehouse.at(spark, out_dir).overwrite(
        "reports/holdout", evaluation.compute_ranking_metrics(predictions_df)
    )
    return predictions_df


def penalty_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Evaluate four L2 penalties on the holdout set and save the best model; ties go to the larger penalty."""
    train_df, holdout_df = _train_holdout_split(
        Dataset(spark, data_dir, time_zone), holdout_days
    )
    train_counts = sampling.class_counts(train_df)
    holdout_counts = sampling.class_counts(holdout_df)
    if not all(train_counts + holdout_counts):
        return create_local_dataframe(spark, [], _PENALTY_TRIALS_SCHEMA)
    stats = scaling.collect_stats(scaling.compute_weather_stats(train_df))
    with training_set(scaling.scale_features(train_df, stats)) as train_set:
        fits = fitting.fit_each(
            train_set, [10.0**exponent for exponent in PENALTY_EXPONENTS]
        )
    models = [fit.model.with_terms(stats) for fit in fits]

    def compute_holdout_error(model: LinearModel) -> float:
        return model.score(holdout_df).agg(evaluation.balanced_error_rate()).first()[0]

    holdout_errors = run_concurrently(
        spark, *[partial(compute_holdout_error, model) for model in models]
    )
    best_index = holdout_errors.index(min(holdout_errors))
    models[best_index].save(Warehouse.at(spark, out_dir), "models/no_bikes_tuned")
    trials = [
        (
            exponent,
            sum(train_counts),
            sum(holdout_counts),
            fit.cost,
            error,
            index == best_index,
        )
        for index, (exponent, fit, error) in enumerate(
            zip(PENALTY_EXPONENTS, fits, holdout_errors)
        )
    ]
    return create_local_dataframe(spark, trials, _PENALTY_TRIALS_SCHEMA)


def empty_probability_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_days: int = HOLDOUT_DAYS,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Train and save a model of the probability that a station has no bikes, then score the holdout set.

    `reports/calibration` compares the predicted probabilities with the observed outcomes.
    """
    warehouse = Warehouse.at(spark, out_dir)
    table = "models/empty_probability"
    train_df, holdout_df = _train_holdout_split(
        Dataset(spark, data_dir, time_zone), holdout_days
    )
    try:
        warehouse.add_edition(table, probability.fit_probability_model(train_df))
    except MissingClassError as error:
        _log.warning("No model: %s", error)
        return _empty_holdout_result(holdout_df, empty_probability="double")
    predictions_df = probability.predict_empty_probability(
        holdout_df, warehouse.read_edition(table, MODEL_TERMS)
    )
    warehouse.overwrite(
        "reports/calibration", probability.compute_calibration(predictions_df)
    )
    return predictions_df.select(*OBSERVATION_KEY, "label", "empty_probability")
