"""Dashboard tables built from published predictions.

Functions that use only hourly columns or only station columns also accept input without the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from dockcast.functions import labels
from dockcast.operators.frames import top_n_with_row_number, keep_first_per_key

_SLOT_KEY = ["local_date", "local_time"]


def get_latest_by_station_name(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction for each city, time slot and station name."""
    key = ["city", *_SLOT_KEY, "station_name"]
    with_name = predictions.where(isnotnull("station_name")).select(
        *key, "batch_id", "station_id", "prediction"
    )
    return keep_first_per_key(
        with_name,
        ["station_name", "city", *_SLOT_KEY],
        [desc("batch_id"), desc("station_id")],
    )


def get_horizon_slots(predictions: DataFrame, num_slots: int) -> DataFrame:
    """Return the earliest `num_slots` time slots across all cities, numbered from 1 in `slot_no`."""
    return top_n_with_row_number(
        predictions.select(*_SLOT_KEY).distinct(), _SLOT_KEY, num_slots, "slot_no"
    ).select("slot_no", *_SLOT_KEY)


def filter_to_horizon(predictions: DataFrame, num_slots: int) -> DataFrame:
    """Filter predictions to the dashboard's forecast horizon and add `slot_no`."""
    return predictions.join(
        broadcast(get_horizon_slots(predictions, num_slots)), _SLOT_KEY
    )


def build_slot_headers(predictions: DataFrame, num_slots: int) -> DataFrame:
    """Build column headers with a time label for every slot and a date label where the date changes."""
    day = col("local_date")
    is_new_day = ~day.eqNullSafe(lag(day).over(Window.orderBy(*_SLOT_KEY)))
    return get_horizon_slots(predictions, num_slots).withColumns(
        {
            "date_label": when(is_new_day, labels.format_date_label(day)),
            "time_label": labels.time_label(col("local_time")),
        }
    )


def _city_label() -> Column:
    return labels.city_label(col("city")).alias("city_label")


def collect_stations_by_city(predictions: DataFrame) -> DataFrame:
    """Return one row per city with a sorted list of its station names.

    Names are deduplicated across the cluster first, so each city's aggregation buffers only distinct names.
    """
    distinct_names = predictions.select("city", "station_name").distinct()
    by_city = distinct_names.groupBy("city").agg(
        sort_array(collect_list("station_name")).alias("station_names")
    )
    return by_city.select(
        "city",
        _city_label(),
        "station_names",
        size("station_names").alias("name_count"),
    )


def build_availability_grid(predictions: DataFrame, num_slots: int) -> DataFrame:
    """Pivot to one row per city and station name and one column per slot, breaking ties by highest station id."""

    def slot_availability(slot_no: int) -> Column:
        prediction = max_by(
            "prediction", when(col("slot_no") == slot_no, col("station_id"))
        )
        state = when(prediction == 0, "available").when(prediction == 1, "unavailable")
        return state.alias(f"slot_{slot_no:02d}")

    with_slot = predictions.where(isnotnull("station_name")).join(
        broadcast(get_horizon_slots(predictions, num_slots)), _SLOT_KEY, "left"
    )
    grid = with_slot.groupBy("city", "station_name").agg(
        *map(slot_availability, range(1, num_slots + 1))
    )
    return grid.select("city", _city_label(), *grid.columns[1:])


def build_weather_strip(predictions: DataFrame, num_slots: int) -> DataFrame:
    """Return weather values and display labels per city and slot; null where the forecast lacks the slot."""
    horizon_slots = get_horizon_slots(predictions, num_slots)
    city_hours = predictions.select(
        "city", *_SLOT_KEY, *labels.DISPLAY_UNITS
    ).distinct()
    city_hours = city_hours.join(broadcast(horizon_slots), _SLOT_KEY, "left")
    slot_values = when(
        isnotnull("slot_no"), struct("slot_no", struct(*labels.DISPLAY_UNITS))
    )
    by_city = city_hours.groupBy("city").agg(
        map_from_entries(collect_list(slot_values)).alias("by_slot")
    )

    def build_measure_struct(measure: str) -> Column:
        value = try_element_at("by_slot", "slot_no")[measure]
        label = labels.format_measure_label(measure, value)
        return struct(
            lit(measure).alias("measure"),
            value.alias("measure_value"),
            label.alias("value_label"),
        )

    return (
        by_city.withColumn(
            "slot_numbers", horizon_slots.agg(collect_list("slot_no")).scalar()
        )
        .withColumn("slot_no", explode("slot_numbers"))
        .select(
            "city",
            "slot_no",
            inline(array(*map(build_measure_struct, labels.DISPLAY_UNITS))),
        )
    )
