"""Accident record schemas for files, feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

# The 46 columns of an accident report, in file and table column order.
COLUMN_TYPES = {
    "id": STRING,
    "source": STRING,
    "severity": INTEGER,
    "start_time": TIMESTAMP_NTZ,
    "end_time": TIMESTAMP_NTZ,
    "start_lat": DOUBLE,
    "start_lng": DOUBLE,
    "end_lat": DOUBLE,
    "end_lng": DOUBLE,
    "distance_mi": DOUBLE,
    "description": STRING,
    "street": STRING,
    "city": STRING,
    "county": STRING,
    "state": STRING,
    "zipcode": STRING,
    "country": STRING,
    "timezone": STRING,
    "airport_code": STRING,
    "weather_timestamp": TIMESTAMP_NTZ,
    "temperature_f": DOUBLE,
    "wind_chill_f": DOUBLE,
    "humidity_pct": DOUBLE,
    "pressure_in": DOUBLE,
    "visibility_mi": DOUBLE,
    "wind_direction": STRING,
    "wind_speed_mph": DOUBLE,
    "precipitation_in": DOUBLE,
    "weather_condition": STRING,
    "amenity": BOOLEAN,
    "bump": BOOLEAN,
    "crossing": BOOLEAN,
    "give_way": BOOLEAN,
    "junction": BOOLEAN,
    "no_exit": BOOLEAN,
    "railway": BOOLEAN,
    "roundabout": BOOLEAN,
    "station": BOOLEAN,
    "stop": BOOLEAN,
    "traffic_calming": BOOLEAN,
    "traffic_signal": BOOLEAN,
    "turning_loop": BOOLEAN,
    "sunrise_sunset": STRING,
    "civil_twilight": STRING,
    "nautical_twilight": STRING,
    "astronomical_twilight": STRING,
}

COLUMNS = tuple(COLUMN_TYPES)
BOOLEAN_COLUMNS = tuple(
    name for name, dtype in COLUMN_TYPES.items() if dtype == BOOLEAN
)
TIMESTAMP_COLUMNS = tuple(
    name for name, dtype in COLUMN_TYPES.items() if dtype == TIMESTAMP_NTZ
)
TIME_AND_LOCATION_COLUMNS = ("start_time", "start_lat", "start_lng")

# String columns used as categorical features, in feature order.
CATEGORICAL_COLUMNS = (
    "source",
    "timezone",
    "airport_code",
    "wind_direction",
    "weather_condition",
    "sunrise_sunset",
    "civil_twilight",
    "nautical_twilight",
    "astronomical_twilight",
    "state",
)

# Distance and weather measurements used as numeric features, in feature order.
MEASURE_COLUMNS = (
    "distance_mi",
    "temperature_f",
    "wind_chill_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
    "precipitation_in",
)

# Accident table constraints, in addition to the unique id.
REQUIRED_COLUMNS = ("id", "source", "severity", "start_time", "start_lat", "start_lng")
SEVERITIES = (1, 2, 3, 4)
CODE_COLUMNS = ("state", "country")
MAX_CODE_LENGTH = 2

# Sort key that orders an accident's feed messages from oldest to newest.
FEED_ORDER = ("received_at", "message_id")

ACCIDENT_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype in COLUMN_TYPES.items()]
)
TEXT_SCHEMA = StructType([StructField(name, STRING) for name in COLUMNS])
RAW_SCHEMA = StructType([StructField("line_no", LongType()), *TEXT_SCHEMA])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TIMESTAMP_NTZ),
        *ACCIDENT_SCHEMA,
    ]
)
WAREHOUSE_SCHEMA = StructType(
    [
        *(field for field in ACCIDENT_SCHEMA if field.name != "state"),
        ACCIDENT_SCHEMA["state"],
    ]
)
