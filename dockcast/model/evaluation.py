"""Metrics for prediction accuracy and stability."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    substring,
    try_divide,
    when,
)

from dockcast.operators import status
from dockcast.sources.schemas import MODEL_MEASURES

# Weather z-scores above this threshold are far outside the training distribution.
EXTREME_Z_SCORE = 3

# Maps each confusion matrix cell to its (prediction, label) pair.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "true_negatives": (0, 0),
    "false_negatives": (0, 1),
}
_STATION_HOUR_KEY = ["station_id", "local_date", "local_time"]


def _confusion_counts() -> list[Column]:
    return [
        count_if((col("prediction") == prediction) & (col("label") == label)).alias(
            name
        )
        for name, (prediction, label) in _CONFUSION_CELLS.items()
    ]


def error_rate(condition: Column | None = None) -> Column:
    """Return the misclassification rate of labelled rows, optionally filtered by `condition`."""
    is_misclassified = (col("prediction") != col("label")).cast("int")
    return avg(
        is_misclassified if condition is None else when(condition, is_misclassified)
    )


def balanced_error_rate() -> Column:
    """Return the mean of the per-class error rates, or null if either class is absent."""
    return (error_rate(col("label") == 1) + error_rate(col("label") == 0)) / 2


def compute_error_metrics(scored: DataFrame) -> DataFrame:
    """Aggregate scored, labelled rows into one row of confusion counts, error rate and balanced error rate."""
    return scored.agg(
        *_confusion_counts(),
        error_rate().alias("error_rate"),
        balanced_error_rate().alias("balanced_error"),
    )


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Extend `compute_error_metrics` with precision, recall and the exact ROC AUC of the margins."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="margin", numBins=0).evaluate(
        scored
    )
    true_positives = col("true_positives")
    return compute_error_metrics(scored).withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
            "area_under_roc": when(isnotnull("balanced_error"), auc),
        }
    )


def compute_feature_drift(scaled_forecast: DataFrame) -> DataFrame:
    """Measure the drift of forecast weather from the training distribution, per batch and feature."""
    features = list(MODEL_MEASURES.values())
    z_scores = scaled_forecast.unpivot(
        ["batch_id", "city"],
        [col(f"z_{feature}").alias(feature) for feature in features],
        "feature",
        "score",
    )
    city_stats = z_scores.groupBy("batch_id", "feature", "city").agg(
        count("*").alias("hours"),
        F.sum("score").alias("total"),
        F.max("score").alias("greatest"),
        count_if(col("score") > EXTREME_Z_SCORE).alias("extremes"),
    )
    return city_stats.groupBy("batch_id", "feature").agg(
        F.sum("hours").alias("hour_count"),
        (F.sum("total") / F.sum("hours")).alias("mean_score"),
        F.max("greatest").alias("max_score"),
        (F.sum("extremes") / F.sum("hours")).alias("extreme_share"),
        count_if(col("extremes") > 0).alias("extreme_cities"),
    )


def derive_outcome_labels(readings: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return a `label` per station and minute: 1 if any reading had no bikes, otherwise 0.

    Readings are restricted to the date range and times of day in `forecast`, which filters out most
    of them before timestamp parsing. At most 1,440 distinct times are collected to the driver.
    """
    min_date, max_date, times = forecast.agg(
        F.min("local_date"), F.max("local_date"), collect_set("local_time")
    ).first()
    filtered_readings = readings.where(
        (col("bikes_available") >= 0) & substring("time_text", 12, 5).isin(times)
    )
    return (
        status.parse_valid_readings(filtered_readings)
        .where(col("local_date").between(lit(min_date), lit(max_date)))
        .groupBy(*_STATION_HOUR_KEY)
        .agg((F.min("bikes_available") == 0).cast("int").alias("label"))
    )


def backtest(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare predictions with observed outcomes, per batch and city."""
    grouped = predictions.join(outcomes, _STATION_HOUR_KEY, "left").groupBy(
        "batch_id", "city"
    )
    unverified_count = count_if(isnull("label")).alias("unverified_count")
    return grouped.agg(
        *_confusion_counts(), unverified_count, error_rate().alias("error_rate")
    )


def find_prediction_changes(predictions: DataFrame) -> DataFrame:
    """Return the station hours whose prediction changed between consecutive batches."""
    previous_prediction = lag("prediction").over(
        Window.partitionBy(*_STATION_HOUR_KEY).orderBy("batch_id")
    )
    return (
        predictions.withColumn("is_flip", col("prediction") != previous_prediction)
        .groupBy(*_STATION_HOUR_KEY)
        .agg(
            count("*").alias("batch_count"),
            count_if("is_flip").alias("flip_count"),
            min_by("prediction", "batch_id").alias("first_prediction"),
            max_by("prediction", "batch_id").alias("last_prediction"),
            F.max(when(col("is_flip"), col("batch_id"))).alias("last_flip_batch"),
        )
        .where(col("flip_count") > 0)
    )
