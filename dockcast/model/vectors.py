"""Linear SVM over a fixed-width feature vector.

With the default 100 station slots there are 113 features: 0 to 99 one-hot encode the station id,
100 to 105 hold the six weather scores and 106 to 112 one-hot encode Monday to Sunday. Out-of-range
stations share the weather and weekday weights but have no station weight. The intercept is the last weight.
"""

import math

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    transform,
    when,
)

from dockcast.model.blocks import Block, MissingClassError, TrainingSet, training_set
from dockcast.model.fitting import fit
from dockcast.model.linear import WEATHER_TERMS, WEEKDAY_TERMS, LinearModel
from dockcast.model.newton import HINGE
from dockcast.model.sampling import class_counts
from dockcast.operators.frames import create_local_dataframe
from dockcast.sources.schemas import DOUBLE, INPUT_TABLES, INT, SCORE_COLUMNS, schema_of
from dockcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STATION_SLOTS = 100

# The L2 penalty, iteration limit and convergence tolerance match the defaults of MLlib's SVMWithSGD.
PENALTY = 0.01
MAX_DESCENT_STEPS = 100
DESCENT_TOLERANCE = 0.001

_TERMS_AFTER_STATIONS = [*WEATHER_TERMS, *WEEKDAY_TERMS, "intercept"]
_INDEXED_WEIGHTS_SCHEMA = schema_of(feature_index=INT, weight=DOUBLE)


def _station_slot(slots: int) -> Column:
    return when(col("station_id").between(0, slots - 1), col("station_id"))


def mask_out_of_range_stations(scaled: DataFrame, slots: int) -> DataFrame:
    """Set station ids outside the slot range to null so that no weight is fitted for them."""
    return scaled.withColumn("station_id", _station_slot(slots))


def with_sparse_features(scaled: DataFrame, slots: int = STATION_SLOTS) -> DataFrame:
    """Add each row's non-zero features as `feature_indices` (ascending) and `feature_values`."""
    features = [
        (_station_slot(slots).cast("int"), lit(1.0)),
        *[
            (when(col(name) != 0, slots + offset), col(name))
            for offset, name in enumerate(SCORE_COLUMNS)
        ],
        (slots + len(SCORE_COLUMNS) + col("day_of_week"), lit(1.0)),
    ]
    indices = array(*[coalesce(index, lit(-1)) for index, _ in features])
    values = array(
        *[when(index.isNotNull(), value).otherwise(0.0) for index, value in features]
    )
    return scaled.withColumns(
        {
            "feature_indices": array_remove(indices, -1),
            "feature_values": array_remove(values, 0.0),
        }
    )


def with_ml_features(scaled: DataFrame, slots: int = STATION_SLOTS) -> DataFrame:
    """Add a `features` column containing the dense Spark ML feature vector."""

    def one_hot(index: Column, width: int) -> Column:
        return transform(
            array_repeat(lit(0), width), lambda _, i: i.eqNullSafe(index).cast("double")
        )

    features = concat(
        one_hot(col("station_id"), slots),
        array(*SCORE_COLUMNS),
        one_hot(col("day_of_week"), 7),
    )
    return scaled.withColumn("features", array_to_vector(features))


def run_subgradient_descent(
    training: TrainingSet, slots: int, negative_weight: float = 1.0
) -> tuple[np.ndarray, int]:
    """Run full-batch subgradient descent on the hinge loss and return the weights and iteration count.

    Initial weights, step sizes and stopping criterion are fixed, so the result is deterministic. With
    equal class weights it matches MLlib's SVMWithSGD, which also penalises the intercept.
    """
    class_weights = np.array([negative_weight, 1.0]) / (
        negative_weight * training.negatives + training.positives
    )
    weights = np.r_[np.zeros(slots + len(_TERMS_AFTER_STATIONS) - 1), 1.0]

    def gradient(block: Block) -> np.ndarray:
        slot = np.where(block.has_station, block.station_ids, slots)[
            block.station_of_row
        ]
        margin = np.r_[weights[:slots], 0.0][slot] + block.features @ np.roll(
            weights[slots:], 1
        )
        margin_grad = (
            -block.sign
            * block.count
            * class_weights[block.label]
            * (block.sign * margin < 1)
        )
        return np.r_[
            np.bincount(slot, margin_grad, slots + 1)[:slots],
            np.roll(margin_grad @ block.features, -1),
        ]

    for step in range(1, MAX_DESCENT_STEPS + 1):
        step_size = 1 / math.sqrt(step)
        prev_weights, weights = weights, weights * (
            1 - PENALTY * step_size
        ) - step_size * training.total(gradient)
        if np.linalg.norm(weights - prev_weights) < DESCENT_TOLERANCE * max(
            1.0, np.linalg.norm(weights)
        ):
            break
    return weights, step


def build_weight_table(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert a weight vector to a DataFrame of `feature_index` and `weight`."""
    return create_local_dataframe(
        spark, enumerate(weights.tolist()), _INDEXED_WEIGHTS_SCHEMA
    )


def to_vector(model: LinearModel, slots: int) -> np.ndarray:
    """Convert a model to a weight vector, omitting stations outside the slot range."""
    weights = np.r_[
        np.zeros(slots), [model.term(name) for name in _TERMS_AFTER_STATIONS]
    ]
    for station_id, weight in model.station_weights.where(
        _station_slot(slots).isNotNull()
    ).collect():
        weights[station_id] = weight
    return weights


def from_vector(spark: SparkSession, weights: np.ndarray, slots: int) -> LinearModel:
    """Build a model from a weight vector; the inverse of `to_vector`."""
    station_weights = create_local_dataframe(
        spark, enumerate(weights[:slots].tolist()), INPUT_TABLES["station_weights"]
    )
    return LinearModel(
        dict(zip(_TERMS_AFTER_STATIONS, weights[slots:].tolist())), station_weights
    )


def _fit_newton(labelled: DataFrame, slots: int) -> LinearModel:
    with training_set(mask_out_of_range_stations(labelled, slots)) as training:
        return fit(training, PENALTY, HINGE._replace(tolerance=0.005), balanced=False)


def _fit_descent(labelled: DataFrame, slots: int) -> LinearModel:
    with training_set(mask_out_of_range_stations(labelled, slots)) as training:
        return from_vector(
            labelled.sparkSession, run_subgradient_descent(training, slots)[0], slots
        )


def _fit_linear_svc(labelled: DataFrame, slots: int) -> LinearModel:
    if not all(class_counts(labelled)):
        raise MissingClassError("Cannot fit rows that lack a label.")
    svc_model = LinearSVC(regParam=PENALTY, standardization=False).fit(
        with_ml_features(labelled, slots)
    )
    return from_vector(
        labelled.sparkSession,
        np.r_[svc_model.coefficients.toArray(), svc_model.intercept],
        slots,
    )


SOLVERS = {
    "newton": _fit_newton,
    "descent": _fit_descent,
    "linear_svc": _fit_linear_svc,
}


def train_svm(
    labelled: DataFrame, slots: int = STATION_SLOTS, solver: str = "newton"
) -> LinearModel:
    """Fit a linear support vector classifier to scaled, labelled rows with uniform sample weights.

    `newton` converges in about five passes to a provably near-optimal loss. `descent` takes up to
    100 passes and reproduces SVMWithSGD. `linear_svc` uses Spark ML's estimator.
    """
    if solver not in SOLVERS:
        raise ValueError(
            f"Unknown solver {solver!r}; choose from {', '.join(SOLVERS)}."
        )
    return SOLVERS[solver](labelled, slots)
