"""Declared schemas of the input tables and messages; no job infers a schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TELEMETRY = _schema(("entity_id", StringType()), ("entity_type", StringType()),
                    ("key", StringType()), ("ts", LongType()),
                    ("dbl_v", DoubleType()), ("long_v", LongType()))

LEVEL_LOGS = _schema(("endpoint_keyhash", StringType()), ("timestamp", LongType()),
                     ("date", DateType()), ("level", IntegerType()))

TEMP_READINGS = _schema(("station", StringType()), ("time", LongType()),
                        ("value", DoubleType()))

SENSOR_DEVICES = _schema(("serial", StringType()), ("label", StringType()),
                         ("role", StringType()))

SENSOR_FEED = _schema(("msg_partition", IntegerType()), ("msg_offset", LongType()),
                      ("msg_time", TimestampType()), ("msg_key", StringType()),
                      ("msg_value", StringType()))

OBSERVATIONS = _schema(("place", StringType()), ("time", StringType()),
                       ("type", StringType()), ("value", DoubleType()))

OBS_XML = _schema(("doc_id", LongType()), ("fetched_at", TimestampType()),
                  ("body", StringType()))

WEATHER_API_RESPONSES = _schema(("response_id", LongType()), ("fetched_at", TimestampType()),
                                ("city_id", LongType()), ("body", StringType()))

TABLES = {
    "telemetry": TELEMETRY,
    "level_logs": LEVEL_LOGS,
    "temp_readings": TEMP_READINGS,
    "sensor_devices": SENSOR_DEVICES,
    "sensor_feed": SENSOR_FEED,
    "observations": OBSERVATIONS,
    "obs_xml": OBS_XML,
    "weather_api_responses": WEATHER_API_RESPONSES,
}

# Sensor message JSON, read as text per field so that quoted numbers, nested
# values and both key spellings survive parsing; typing happens afterwards.
SENSOR_MESSAGE_FIELDS = ["serialNumber", "date", "temp", "Temp", "humidity", "Humidity",
                         "pressure", "Pressure"]
SENSOR_MESSAGE_TEXT = _schema(*[(n, StringType()) for n in SENSOR_MESSAGE_FIELDS])
# The same fields under names that differ by more than letter case.
SENSOR_MESSAGE_RENAMED = _schema(("serial", StringType()), ("date", StringType()),
                                 ("temp_lc", StringType()), ("temp_uc", StringType()),
                                 ("humidity_lc", StringType()), ("humidity_uc", StringType()),
                                 ("pressure_lc", StringType()), ("pressure_uc", StringType()))

# Current-weather response body: only the fields the jobs use.
WEATHER_BODY = StructType([
    StructField("dt", LongType()),
    StructField("id", LongType()),
    StructField("main", _schema(("temp", DoubleType()), ("pressure", DoubleType()),
                                ("humidity", DoubleType()))),
])
