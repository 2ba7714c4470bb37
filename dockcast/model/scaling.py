"""Weather feature scaling with absolute z-scores, shared by training and scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    weekday,
)

from dockcast.sources.schemas import MODEL_MEASURES

# Measures centred on ideal weather (clear, dry and calm) instead of their mean.
FIXED_CENTRES = {"visibility": 10.0, "precip_intensity": 0.0, "wind_speed": 0.0}

_MEAN_TERMS = {
    measure: f"avg_{measure}"
    for measure in MODEL_MEASURES
    if measure not in FIXED_CENTRES
}
_DEVIATION_TERMS = {
    measure: f"sd_{feature}" for measure, feature in MODEL_MEASURES.items()
}
STAT_TERMS = [*_MEAN_TERMS.values(), *_DEVIATION_TERMS.values()]

Stats = Mapping[str, float | None]


def _zero_if_constant(stddev: Column, min_value: Column, max_value: Column) -> Column:
    """Force `stddev` to exactly 0 for a constant measure, to avoid dividing by floating-point noise."""
    return stddev * (min_value < max_value).cast("int")


def compute_weather_stats(observations: DataFrame) -> DataFrame:
    """Return one row with the observation count and the weather means and sample standard deviations."""
    return observations.agg(
        F.count("*").alias("observation_count"),
        *[avg(measure).alias(term) for measure, term in _MEAN_TERMS.items()],
        *[
            _zero_if_constant(stddev_samp(m), F.min(m), F.max(m)).alias(term)
            for m, term in _DEVIATION_TERMS.items()
        ],
    )


def compute_daily_moments(observations: DataFrame) -> DataFrame:
    """Compute per-day partial aggregates that `compute_pooled_stats` merges into overall statistics."""
    moments = [
        struct(
            avg(measure).alias("mean"),
            var_pop(measure).alias("variance"),
            F.min(measure).alias("least"),
            F.max(measure).alias("greatest"),
        ).alias(measure)
        for measure in MODEL_MEASURES
    ]
    return observations.groupBy("local_date").agg(
        F.count("*").alias("observation_count"), *moments
    )


def compute_pooled_stats(moments: DataFrame) -> DataFrame:
    """Merge daily moments into the equivalent of `compute_weather_stats` on the underlying observations."""
    count = col("observation_count")
    means_row = moments.agg(
        *[F.sum(count * col(f"{m}.mean")) / F.sum(count) for m in MODEL_MEASURES]
    ).first()
    means = {
        measure: lit(value).cast("double")
        for measure, value in zip(MODEL_MEASURES, means_row)
    }

    def pooled_stddev(measure: str) -> Column:
        daily = col(measure)
        sum_of_squares = F.sum(
            count * (daily["variance"] + (daily["mean"] - means[measure]) ** 2)
        )
        stddev = sqrt(try_divide(sum_of_squares, F.sum(count) - 1))
        return _zero_if_constant(
            stddev, F.min(daily["least"]), F.max(daily["greatest"])
        )

    return moments.agg(
        coalesce(F.sum(count), lit(0)).alias("observation_count"),
        *[means[measure].alias(term) for measure, term in _MEAN_TERMS.items()],
        *[
            pooled_stddev(measure).alias(term)
            for measure, term in _DEVIATION_TERMS.items()
        ],
    )


def collect_stats(stats: DataFrame) -> dict[str, float | None]:
    """Collect the `STAT_TERMS` of a single-row statistics DataFrame into a dict."""
    return stats.select(*STAT_TERMS).first().asDict()


def scale_features(df: DataFrame, stats: Stats) -> DataFrame:
    """Add `day_of_week` (Monday is 0) and a `z_` score column per measure.

    Each score is the absolute distance from the measure's centre in standard deviations, so cold and
    heat are treated symmetrically. Measures with zero variance score 0.
    """

    def abs_z_score(measure: str) -> Column:
        centre = (
            FIXED_CENTRES[measure]
            if measure in FIXED_CENTRES
            else stats.get(_MEAN_TERMS[measure]) or 0.0
        )
        stddev = stats.get(_DEVIATION_TERMS[measure]) or 0.0
        return F.abs(col(measure) - centre) / stddev if stddev > 0 else lit(0.0)

    scores = {
        f"z_{feature}": abs_z_score(measure)
        for measure, feature in MODEL_MEASURES.items()
    }
    return df.withColumns({**scores, "day_of_week": weekday("local_date")})
