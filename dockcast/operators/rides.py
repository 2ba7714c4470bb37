"""Daily ride statistics and ride analyses by weather, station and zip code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hour,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from dockcast.functions import clock
from dockcast.functions.aggregates import weighted_count
from dockcast.functions.parsing import us_date, us_time, zip_code
from dockcast.operators import status
from dockcast.operators.frames import top_n_with_row_number, with_computed_columns
from dockcast.operators.joins import skew_join
from dockcast.operators.medians import ROW_COUNT_COLUMN, histogram_groups, median
from dockcast.operators.weather import HOUR_KEY

_DURATION_QUANTILES = {"p50_duration": 0.5, "p90_duration": 0.9, "p99_duration": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _with_start_date(trips: DataFrame) -> DataFrame:
    return with_computed_columns(trips, local_date=us_date(col("start_text")))


def _with_valid_start_date(trips: DataFrame) -> DataFrame:
    return _with_start_date(trips).where(col("local_date").isNotNull())


def with_start_time(trips: DataFrame) -> DataFrame:
    """Add `started_at` and drop rides whose start time cannot be parsed."""
    return with_computed_columns(trips, started_at=us_time(col("start_text"))).where(
        col("started_at").isNotNull()
    )


def _with_zip_and_date(df: DataFrame, date_column: str) -> DataFrame:
    return with_computed_columns(
        df, zip_code=zip_code(col("zip_text")), local_date=us_date(col(date_column))
    )


def _count_and_median(trips: DataFrame, *keys: str) -> DataFrame:
    return histogram_groups(trips, keys, ["duration_seconds"]).agg(
        F.sum(ROW_COUNT_COLUMN).alias("ride_count"),
        median("duration_seconds").alias("median_duration"),
    )


def parse_trips(trips: DataFrame) -> DataFrame:
    """Add the `local_date` of each ride's start and its rider's `zip_code`."""
    return _with_start_date(trips).withColumn("zip_code", zip_code(col("zip_text")))


def parse_daily_weather(daily_weather: DataFrame) -> DataFrame:
    """Parse `zip_code` and `local_date` and select the weather measures used to enrich rides."""
    parsed = _with_zip_and_date(daily_weather, "date_text")
    return parsed.select(
        "zip_code",
        "local_date",
        "mean_temperature_f",
        "precipitation_text",
        "weather_events",
    )


def daily_stats(parsed_trips: DataFrame) -> DataFrame:
    """Compute the ride count and exact median duration per start date."""
    return _count_and_median(parsed_trips, "local_date")


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate daily p50, p90 and p99 ride durations using a mergeable sketch."""
    valid_trips = _with_valid_start_date(
        trips.where(col("duration_seconds").isNotNull())
    )
    sketch = percentile_approx(
        "duration_seconds", list(_DURATION_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    daily_quantiles = valid_trips.groupBy("local_date").agg(
        count("*").alias("ride_count"), sketch.alias("quantiles")
    )
    quantile_columns = [
        get("quantiles", index).alias(name)
        for index, name in enumerate(_DURATION_QUANTILES)
    ]
    return daily_quantiles.select("local_date", "ride_count", *quantile_columns)


def with_daily_weather(parsed_trips: DataFrame, parsed_weather: DataFrame) -> DataFrame:
    """Left join rides to all matching weather rows on rider zip code and date, using null-safe equality."""
    measure_columns = parsed_weather.drop("zip_code", "local_date").columns
    ride_columns = [
        "trip_id",
        "release_tag",
        "duration_seconds",
        "local_date",
        "start_station",
        "subscriber_type",
        "zip_code",
    ]
    join_key = struct("zip_code", "local_date").alias("zip_day")
    weather = parsed_weather.select(
        join_key, lit(True).alias("matched"), *measure_columns
    )
    joined = skew_join(
        parsed_trips.select(join_key, *ride_columns), weather, ["zip_day"], "left"
    )
    return joined.select(
        *ride_columns, col("matched").isNotNull().alias("has_weather"), *measure_columns
    )


def preview_weather_join(
    parsed_trips: DataFrame, parsed_weather: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` rows of `with_daily_weather`, ordered by release and trip ID.

    Every ride yields at least one row, so only the first `limit` rides and their duplicates are joined.
    """
    preview_columns = ["local_date", "start_station", "zip_code", "mean_temperature_f"]
    trip_keys = ["release_tag", "trip_id"]
    first_rides = parsed_trips.join(
        broadcast(parsed_trips.select(*trip_keys).orderBy(*trip_keys).limit(limit)),
        trip_keys,
        "left_semi",
    )
    preview = top_n_with_row_number(
        with_daily_weather(first_rides, parsed_weather),
        [*trip_keys, *preview_columns],
        limit,
        "row_no",
    )
    return preview.select("row_no", *preview_columns)


def zip_coverage(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Compute each rider zip code's share of all rides and its daily weather coverage."""
    join_keys = ["zip_code", "local_date"]
    weather_coverage = (
        _with_zip_and_date(daily_weather, "date_text")
        .select(*join_keys, lit(True).alias("covered"))
        .distinct()
    )
    zip_counts = (
        _with_zip_and_date(trips, "start_text")
        .groupBy(*join_keys)
        .count()
        .join(weather_coverage, join_keys, "left")
        .groupBy("zip_code")
        .agg(
            F.sum("count").alias("ride_count"),
            weighted_count(col("covered"), "count").alias("covered_count"),
        )
    )
    return zip_counts.withColumns(
        {
            "covered_share": col("covered_count") / col("ride_count"),
            "ride_share": col("ride_count") / trips.agg(count("*")).scalar(),
        }
    )


def weekday_pattern(trips: DataFrame) -> DataFrame:
    """Compute rides per day and median duration by weekday (Monday is 0) and rider type."""
    subscriber_type = col("subscriber_type")
    rider_type = (
        when(subscriber_type.rlike(r"(?i)\A *subscriber *\z"), "subscriber")
        .when(subscriber_type.rlike(r"(?i)\A *customer *\z"), "customer")
        .otherwise("other")
    )
    rides = _with_valid_start_date(trips).withColumns(
        {"day_of_week": weekday("local_date"), "rider_type": rider_type}
    )
    day_counts = rides.groupBy("day_of_week").agg(
        count_distinct("local_date").alias("day_count")
    )
    rides_per_day = (col("ride_count") / col("day_count")).alias("rides_per_day")
    weekday_stats = _count_and_median(rides, "day_of_week", "rider_type").join(
        day_counts, "day_of_week"
    )
    return weekday_stats.select(
        "day_of_week", "rider_type", "ride_count", rides_per_day, "median_duration"
    )


def city_trend(trips: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Compute zero-filled daily ride counts per city, their 7-day rolling mean and its week-over-week ratio."""
    by_station_day = _with_valid_start_date(trips).groupBy(
        col("start_station_id").alias("station_id"), "local_date"
    )
    daily_counts = (
        by_station_day.count()
        .join(station_cities, "station_id")
        .groupBy("city", col("local_date").alias("ride_date"))
        .agg(F.sum("count").alias("count"))
    )
    fill_end_date = date_sub(
        lead("ride_date").over(Window.partitionBy("city").orderBy("ride_date")), 1
    )
    ride_count = when(col("local_date") == col("ride_date"), col("count")).otherwise(0)
    filled_counts = (
        daily_counts.withColumn("quiet_until", coalesce(fill_end_date, "ride_date"))
        .withColumn("local_date", explode(sequence("ride_date", "quiet_until")))
        .select("city", "local_date", ride_count.alias("ride_count"))
    )
    city_window = Window.partitionBy("city").orderBy("local_date")
    week_mean = when(
        row_number().over(city_window) >= 7,
        avg("ride_count").over(city_window.rowsBetween(-6, 0)),
    )
    week_ratio = try_divide("week_mean", lag("week_mean", 7).over(city_window))
    return filled_counts.withColumn("week_mean", week_mean).withColumn(
        "week_ratio", week_ratio
    )


def hourly_with_weather(
    trips: DataFrame, station_cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each recorded weather hour with the count and median duration of rides starting in that hour."""
    rides = with_start_time(trips).select(
        col("start_station_id").alias("station_id"),
        col("started_at").cast("date").alias("local_date"),
        concat(clock.zero_pad(hour("started_at")), lit(":00")).alias("local_time"),
        "duration_seconds",
    )
    hourly_stats = _count_and_median(
        skew_join(rides, station_cities, ["station_id"]), *HOUR_KEY
    )
    hourly_weather = weather.select(
        *HOUR_KEY, "summary", "temperature", "precip_intensity", "wind_speed"
    )
    return hourly_weather.join(hourly_stats, HOUR_KEY, "left").fillna(0, ["ride_count"])


def station_flow(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour, and add the bikes available at the start of the hour."""
    join_keys = ["station_id", "hour_start"]

    def build_event(prefix: str, is_arrival: bool) -> Column:
        event_time = us_time(col(f"{prefix}_text")).alias("moment")
        return struct(
            col(f"{prefix}_station_id").alias("station_id"),
            event_time,
            lit(is_arrival).alias("arrives"),
        )

    hourly_flow = (
        trips.distinct()
        .select(inline(array(build_event("start", False), build_event("end", True))))
        .dropna()
        .groupBy(
            "station_id", clock.truncate_to_hour(col("moment")).alias("hour_start")
        )
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_arrivals", col("arrivals") - col("departures"))
    )
    availability = (
        status.parse_valid_readings(
            readings.where(
                status.has_zero_minute_text() & (col("bikes_available") >= 0)
            )
        )
        .groupBy(
            "station_id", clock.truncate_to_hour(col("reported_at")).alias("hour_start")
        )
        .agg(F.min("bikes_available").alias("bikes_at_start"))
    )
    return hourly_flow.join(availability, join_keys, "left")


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count bikes delivered or removed by rebalancing vans per station and day.

    A relocation is inferred when a ride starts at a different station from where the bike's previous
    ride ended, and takes the date of the later ride. Rides are ordered by start time, end time and
    `trip_id`. An unparseable start time falls back to the end time; rides with no bike ID or no valid
    timestamp are dropped. Records are deduplicated on bike ID, trip ID, timestamps and stations.

    Windows are partitioned by bike and date; only each day's first ride enters the cross-day window.
    """
    sort_columns = [
        "moment",
        "ended_at",
        "trip_id",
        "start_station_id",
        "end_station_id",
    ]
    started_at = us_time(col("start_text"))
    ended_at = us_time(col("end_text"))
    parsed_trips = with_computed_columns(
        trips, moment=coalesce(started_at, ended_at), ended_at=ended_at
    )
    valid_trips = parsed_trips.dropna(subset=["bike_id", "moment"]).withColumn(
        "local_date", col("moment").cast("date")
    )
    day_window = Window.partitionBy("bike_id", "local_date").orderBy(*sort_columns)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_relocated = col("left_at") != col("start_station_id")
    is_first_of_day = col("opens_day")
    candidates = (
        valid_trips.select("bike_id", "local_date", *sort_columns)
        .distinct()
        .withColumns(
            {
                "left_at": lag("end_station_id").over(day_window),
                "opens_day": row_number().over(day_window) == 1,
                "overnight_at": last("end_station_id").over(full_day_window),
            }
        )
        .where(is_first_of_day | is_relocated)
    )
    cross_day_window = Window.partitionBy(
        "bike_id", when(~is_first_of_day, col("local_date"))
    ).orderBy("local_date")
    previous_station = when(
        is_first_of_day, lag("overnight_at").over(cross_day_window)
    ).otherwise(col("left_at"))
    is_removal = col("side") == "left_at"
    return (
        candidates.withColumn("left_at", previous_station)
        .where(is_relocated)
        .unpivot("local_date", ["left_at", "start_station_id"], "side", "station_id")
        .groupBy("station_id", "local_date")
        .agg(
            count_if(~is_removal).alias("delivered"),
            count_if(is_removal).alias("removed"),
        )
        .withColumn("net_delivered", col("delivered") - col("removed"))
    )


def estimate_distinct_zips(trips: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Estimate the number of distinct rider zip codes per city, plus a grand total row with a null city."""
    rides = trips.select(
        col("start_station_id").alias("station_id"),
        zip_code(col("zip_text")).alias("zip_code"),
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("zip_code", _SKETCH_PRECISION))
    city_rollup = skew_join(rides, station_cities, ["station_id"]).rollup("city")
    return city_rollup.agg(
        count("*").alias("ride_count"),
        count_if(isnull("zip_code")).alias("unreadable_count"),
        estimate.alias("distinct_zips"),
    )
