"""Join status readings to station listings and hourly weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from dockcast.operators import stations, status
from dockcast.operators.joins import skew_join
from dockcast.operators.sizing import prepare_lookup
from dockcast.operators.weather import HOUR_KEY
from dockcast.sources.schemas import HOURLY_STATUS, MODEL_MEASURES, OBSERVATIONS

OBSERVATION_KEY = HOURLY_STATUS.names


def join_distinct_listings(hourly_status: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each distinct hourly reading to every distinct dock count and city listed for its station.

    Deduplicating both sides before the join gives the same result as deduplicating afterwards,
    without the fan-out from duplicate rows.
    """
    distinct_listings = (
        stations.parse_listings(listings)
        .select("station_id", "dock_count", "city")
        .distinct()
    )
    return hourly_status.distinct().join(
        prepare_lookup(distinct_listings), "station_id"
    )


def join_release_listings(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join readings, which must still be in file scan order, to listings on release and station."""
    join_keys = ["release_tag", "station_id"]
    listing_columns = ["station_name", "dock_count", "landmark"]
    joined = skew_join(
        readings,
        listings.select(*join_keys, *listing_columns),
        join_keys,
        "left",
        in_file_order=True,
    )
    return status.with_times(joined).select(
        *join_keys, *status.COUNT_COLUMNS, "time_text", "local_date", *listing_columns
    )


def observe(
    hourly_status: DataFrame, station_cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each distinct hourly reading to the weather for its station's city at that exact hour.

    A single shuffle by city and hour serves both the deduplication and the weather join. Including the
    hour in the partition key prevents skew from a large city or a busy station. The sort-merge join keeps
    rows with the same weather adjacent, so they compress well in downstream writes and shuffles.
    """
    city_readings = (
        skew_join(hourly_status, station_cities, ["station_id"])
        .repartition(*HOUR_KEY)
        .distinct()
    )
    measures = weather.select(*HOUR_KEY, *MODEL_MEASURES).hint("merge")
    return city_readings.join(measures, HOUR_KEY).select(*OBSERVATIONS.names)


def labelled(
    observations: DataFrame, count_column: str = "bikes_available"
) -> DataFrame:
    """Add a binary `label`: 1 if the count is 0, 0 if it is positive. Drop rows with a null or negative count."""
    count = col(count_column)
    return observations.where(count >= 0).withColumn("label", (count == 0).cast("int"))


def empty_share_by_precipitation(observations: DataFrame) -> DataFrame:
    """Compute the share of empty-station observations per city, for wet and dry hours."""
    is_wet = (col("precip_intensity") > 0).alias("is_wet")
    return (
        labelled(observations)
        .groupBy("city", is_wet)
        .agg(
            F.count("*").alias("observation_count"),
            F.sum("label").alias("empty_count"),
            avg("label").alias("empty_share"),
            count_distinct("station_id").alias("station_count"),
        )
    )


def _correlation_with_label(measure: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where `corr` raises or returns rounding noise."""
    has_variance = (F.min(measure) < F.max(measure)) & (F.min("label") < F.max("label"))
    stddev_product = stddev_pop(measure) * stddev_pop("label")
    return when(has_variance, try_divide(covar_pop(measure, "label"), stddev_product))


def empty_correlation(observations: DataFrame) -> DataFrame:
    """Compute each measure's class means and its correlation with the empty-station label, per city."""
    measure_stats = [
        struct(
            lit(measure).alias("measure"),
            F.count("*").alias("observation_count"),
            avg(when(col("label") == 1, col(measure))).alias("mean_when_empty"),
            avg(when(col("label") == 0, col(measure))).alias("mean_when_stocked"),
            _correlation_with_label(measure).alias("correlation"),
        )
        for measure in MODEL_MEASURES
    ]
    by_city = (
        labelled(observations)
        .groupBy("city")
        .agg(array(*measure_stats).alias("measures"))
    )
    return by_city.select("city", inline("measures"))


def count_readings_by_outcome(
    readings: DataFrame, current_stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count each release's raw readings by outcome: usable for training, or the reason they are dropped.

    Readings are pre-aggregated before the joins. Station and hour are set to null for readings that
    already have a drop reason, so those aggregate to a few rows.
    """
    is_unparseable = col("station_id").isNull() | col("reported_at").isNull()
    drop_reason = when(is_unparseable, "unreadable").when(
        ~status.has_zero_minute_text(), "off_hour"
    )
    keys = [
        when(drop_reason.isNull(), col(c)).alias(c)
        for c in ["station_id", "local_date", "local_time"]
    ]
    has_label = (col("bikes_available") >= 0).alias("has_label")
    counts = (
        status.with_times(readings)
        .groupBy("release_tag", drop_reason.alias("lost"), *keys, has_label)
        .count()
    )

    station_lookup = current_stations.select(
        "station_id", "city", lit(True).alias("is_listed")
    )
    with_city = counts.join(prepare_lookup(station_lookup), "station_id", "left")
    joined = with_city.join(
        prepare_lookup(weather.select(*HOUR_KEY, lit(True).alias("has_weather"))),
        HOUR_KEY,
        "left",
    )
    outcome = (
        when(col("lost").isNotNull(), col("lost"))
        .when(col("is_listed").isNull(), "unknown_station")
        .when(col("has_weather").isNull(), "no_weather")
        .when(col("has_label"), "usable")
        .otherwise("no_label")
    )
    totals = joined.groupBy("release_tag", outcome.alias("outcome")).agg(
        F.sum("count").alias("reading_count")
    )
    release_total = F.sum("reading_count").over(Window.partitionBy("release_tag"))
    return totals.withColumn("release_share", col("reading_count") / release_total)
