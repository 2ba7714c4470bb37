"""City keys and display labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, day, lit, month, replace, substring, when

from dockcast.functions.clock import zero_pad

# Dashboard display format for each measure: (scale factor, unit suffix).
DISPLAY_UNITS = {
    "temperature": (1, "°F"),
    "humidity": (100, "%"),
    "precip_intensity": (1, " in"),
    "pressure": (1, " mb"),
    "visibility": (1, " mi"),
    "wind_speed": (1, " mph"),
}


def city_key(name: Column) -> Column:
    """Convert a city name to the key used by the weather files, replacing spaces with underscores."""
    return replace(name, lit(" "), lit("_"))


def city_label(key: Column) -> Column:
    """Convert a city key to its display name, replacing underscores with spaces."""
    return replace(key, lit("_"), lit(" "))


def format_date_label(date: Column) -> Column:
    """Format a date as `MM/dd`."""
    return concat(zero_pad(month(date)), lit("/"), zero_pad(day(date)))


def time_label(hour_minute: Column) -> Column:
    """Convert an `HH:mm` string to 12-hour format, such as `07:00 PM`."""
    hour = substring(hour_minute, 1, 2).cast("int")
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return concat(zero_pad((hour + 11) % 12 + 1), substring(hour_minute, 3, 3), am_pm)


def format_measure_label(measure: str, value: Column) -> Column:
    """Format a weather value as an integer with its unit, rounding half away from zero."""
    factor, unit = DISPLAY_UNITS[measure]
    rounded = F.round(value * factor).try_cast("decimal(38, 0)")
    return concat(rounded.cast("string"), lit(unit))
