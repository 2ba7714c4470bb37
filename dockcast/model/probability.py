"""Logistic regression for the probability that a station is empty, corrected per station and hour of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    substring,
)

from dockcast.model.blocks import training_set
from dockcast.model.fitting import fit
from dockcast.model.linear import LinearModel
from dockcast.model.newton import LOGISTIC
from dockcast.model.scaling import collect_stats, scale_features, compute_weather_stats

_HOUR_PREFIX = "hour_"

# Pseudocount added to the observed and expected counts of each class, which shrinks corrections toward zero.
_PRIOR_ROWS = 3

# Clip log odds to this magnitude so that probabilities never round to 0 or 1.
_MAX_LOG_ODDS = 30.0


def _hour_term() -> Column:
    return concat(lit(_HOUR_PREFIX), substring("local_time", 1, 2))


def _sigmoid(log_odds: Column) -> Column:
    clipped = greatest(lit(-_MAX_LOG_ODDS), least(log_odds, lit(_MAX_LOG_ODDS)))
    return 1 / (1 + exp(-clipped))


def fit_probability_model(labelled: DataFrame) -> DataFrame:
    """Fit the model without class balancing and return it as a table of terms.

    The table contains the `LinearModel` rows plus an `hour_HH` term per station and hour of day,
    because stations in residential and office areas run out at opposite times. Each such term is the
    log ratio of the observed odds to the odds predicted by the linear model.
    """
    stats = collect_stats(compute_weather_stats(labelled))
    with training_set(scale_features(labelled, stats)) as training:
        unit_prior_penalty = 1 / (training.negatives + training.positives)
        model = fit(training, unit_prior_penalty, LOGISTIC, balanced=False).with_terms(
            stats
        )

    def smoothed_log_odds(positive: Column) -> Column:
        return log(
            (F.sum(positive) + _PRIOR_ROWS) / (F.sum(1 - positive) + _PRIOR_ROWS)
        )

    correction = smoothed_log_odds(col("label")) - smoothed_log_odds(
        _sigmoid(col("margin"))
    )
    hour_terms = (
        model.score(labelled)
        .groupBy(_hour_term().alias("term"), "station_id")
        .agg(correction.alias("weight"))
    )
    return model.as_table().unionByName(hour_terms)


def predict_empty_probability(
    observations: DataFrame, model_table: DataFrame
) -> DataFrame:
    """Add `empty_probability`. Unknown stations are scored on weather and weekday only."""
    scored = (
        LinearModel.from_table(model_table)
        .score(observations)
        .withColumn("term", _hour_term())
    )
    with_corrections = scored.join(
        model_table.where(col("term").startswith(_HOUR_PREFIX)),
        ["station_id", "term"],
        "left",
    )
    probability = _sigmoid(col("margin") + coalesce("weight", lit(0.0)))
    return with_corrections.select(
        *observations.columns, probability.alias("empty_probability")
    )


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the predicted and observed fractions of empty hours in equal-width probability bins."""
    bin_idx = floor(col("empty_probability") * n_bins)
    return predictions.groupBy(
        (bin_idx / n_bins).alias("band_from"), ((bin_idx + 1) / n_bins).alias("band_to")
    ).agg(
        count("*").alias("observation_count"),
        avg("empty_probability").alias("predicted_share"),
        avg("label").alias("observed_share"),
    )
