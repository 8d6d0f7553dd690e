"""Explicit schemas for every table the jobs read or write; nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SITES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("name", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
    ]
)

RESPONSES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("run_id", LongType(), False),
        StructField("name", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("start_date", StringType(), False),
        StructField("end_date", StringType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

LOCATIONS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("latitude", DoubleType(), False),
        StructField("longitude", DoubleType(), False),
        StructField("timezone", StringType(), False),
    ]
)

WEATHER_HOURLY = StructType(
    [
        StructField("id", LongType(), False),
        StructField("location_id", LongType(), False),
        StructField("timestamp_utc", StringType(), False),
        StructField("temperature_c", DoubleType(), True),
        StructField("wind_speed_ms", DoubleType(), True),
        StructField("solar_rad_wm2", DoubleType(), True),
    ]
)

# Names of the three measures, as stored columns and as archive variables.
MEASURES = ["temperature_c", "wind_speed_ms", "solar_rad_wm2"]
ARCHIVE_VARIABLES = ["temperature_2m", "wind_speed_10m", "shortwave_radiation"]

# Parsed shape of an archive body: top-level values as raw JSON text, and the
# hourly object as arrays of typed elements (so absent and null, text and number stay distinct).
BODY_TOP = "map<string,string>"
BODY_HOURLY = "map<string,array<variant>>"
BODY_TYPED = (
    "struct<timezone:string,hourly:struct<time:array<string>,temperature_2m:array<double>,"
    "wind_speed_10m:array<double>,shortwave_radiation:array<double>>>"
)

READING_COLUMNS = StructType(
    [
        StructField("name", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
        StructField("timestamp_utc", StringType(), True),
        StructField("temperature_c", DoubleType(), True),
        StructField("wind_speed_ms", DoubleType(), True),
        StructField("solar_rad_wm2", DoubleType(), True),
        StructField("seq", LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "sites": SITES,
    "responses": RESPONSES,
    "locations": LOCATIONS,
    "weather_hourly": WEATHER_HOURLY,
}
