"""Declared schemas for the input tables and the files shared between jobs.

Units are degrees Fahrenheit, inches, miles, mph and millibars; humidity is a fraction.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each hourly weather measure to its field name in the weather service's JSON.
# The order matches the columns of the weather history CSV.
WEATHER_MEASURES = {
    "precip_intensity": "precipIntensity",
    "precip_probability": "precipProbability",
    "temperature": "temperature",
    "apparent_temperature": "apparentTemperature",
    "humidity": "humidity",
    "wind_speed": "windSpeed",
    "visibility": "visibility",
    "pressure": "pressure",
}

# Maps each measure used by the model to its feature name, in feature order.
MODEL_MEASURES = {
    "temperature": "temperature",
    "humidity": "humidity",
    "visibility": "visibility",
    "pressure": "pressure",
    "precip_intensity": "precipitation",
    "wind_speed": "wind_speed",
}

SCORE_COLUMNS = [f"z_{feature}" for feature in MODEL_MEASURES.values()]

INPUT_TABLES = {
    "status_readings": schema_of(
        station_id=LONG,
        bikes_available=INT,
        docks_available=INT,
        time_text=TEXT,
        release_tag=TEXT,
    ),
    "station_listings": schema_of(
        station_id=LONG,
        station_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        dock_count=INT,
        landmark=TEXT,
        installed_text=TEXT,
        release_tag=TEXT,
    ),
    "trips": schema_of(
        trip_id=LONG,
        duration_seconds=INT,
        start_text=TEXT,
        start_station=TEXT,
        start_station_id=LONG,
        end_text=TEXT,
        end_station=TEXT,
        end_station_id=LONG,
        bike_id=LONG,
        subscriber_type=TEXT,
        zip_text=TEXT,
        release_tag=TEXT,
    ),
    "daily_weather": schema_of(
        zip_text=TEXT,
        date_text=TEXT,
        max_temperature_f=INT,
        mean_temperature_f=INT,
        min_temperature_f=INT,
        precipitation_text=TEXT,
        weather_events=TEXT,
        release_tag=TEXT,
    ),
    "weather_sites": schema_of(city=TEXT, latitude=DOUBLE, longitude=DOUBLE),
    "weather_docs": schema_of(file_path=TEXT, json_text=TEXT),
    "forecast_docs": schema_of(batch_id=TEXT, city=TEXT, json_text=TEXT),
    "weather_lines": schema_of(line_no=LONG, csv_line=TEXT),
    "release_archives": schema_of(archive_name=TEXT, zip_bytes=BinaryType()),
    "saved_model": schema_of(term=TEXT, term_value=DOUBLE),
    "station_weights": schema_of(station_id=LONG, weight=DOUBLE),
}

STATION_CSV = schema_of(
    station_id=LONG,
    station_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    dock_count=INT,
    landmark=TEXT,
    installed_text=TEXT,
)

STATUS_CSV = schema_of(
    station_id=LONG, bikes_available=INT, docks_available=INT, time_text=TEXT
)

STATIONS = schema_of(
    **{column.name: column.dataType for column in INPUT_TABLES["station_listings"]},
    city=TEXT,
    installed_date=DATE,
)

HOURLY_STATUS = schema_of(
    station_id=LONG,
    bikes_available=INT,
    docks_available=INT,
    local_date=DATE,
    local_time=TEXT,
)

HOURLY_WEATHER = schema_of(
    local_date=DATE,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    local_time=TEXT,
    summary=TEXT,
    **dict.fromkeys(WEATHER_MEASURES, DOUBLE),
)

OBSERVATIONS = StructType(
    [*HOURLY_STATUS, *schema_of(city=TEXT, **dict.fromkeys(MODEL_MEASURES, DOUBLE))]
)

OBSERVATION_COUNTS = schema_of(station_id=LONG, observation_count=LONG)

FORECAST = schema_of(
    batch_id=TEXT,
    city=TEXT,
    local_date=DATE,
    local_time=TEXT,
    **dict.fromkeys(MODEL_MEASURES, DOUBLE),
)

PUBLICATION = schema_of(
    batch_id=TEXT,
    station_id=LONG,
    station_name=TEXT,
    city=TEXT,
    dock_count=INT,
    local_date=DATE,
    local_time=TEXT,
    **dict.fromkeys([*MODEL_MEASURES, *SCORE_COLUMNS], DOUBLE),
    day_of_week=INT,
    margin=DOUBLE,
    prediction=INT,
)

MODEL_TERMS = schema_of(term=TEXT, station_id=LONG, weight=DOUBLE)
