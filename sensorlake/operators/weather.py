"""Current-weather API responses and weather-station readings.

Responses are raw JSON bodies polled repeatedly; calls within a few minutes
return the same observation (``dt``) again.  They are parsed once with a
declared schema (``dt``, ``id``, ``main.temp/pressure/humidity``) and reduced to
one row per (city, dt) by a map-side-combined ``min_by`` over (fetched_at,
response_id), which stays cheap for the most-polled city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import envelope_body, finite_or_null, format_epoch_seconds, is_json_object, nan_to_null
from sensorlake.operators.frames import packed_order, with_columns_once

# Local time of the sites: a fixed UTC+3, used only for the date text.
LOCAL_OFFSET_SECONDS = 10_800
# Epoch seconds whose date has a year of four digits, in any time zone.
DATED = (-62_135_500_000, 253_402_200_000)
# What a weather station reads when it is switched on.
GLITCH = 85.0
DATE_TEXT = "dd.MM.yyyy HH:mm:ss"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``valid``, ``city`` and the typed body fields.

    Valid means the body is a JSON object with an integer ``dt`` in the years 1 to 9999
    and an object ``main``.  Numbers that are NaN or infinite count as missing.  ``city`` is ``city_id``, else the body's integer ``id``.
    """
    body = F.from_json("body", schemas.WEATHER_BODY)
    df = with_columns_once(responses, {"_object": is_json_object(F.col("body")),
                                       "b": body})
    valid = F.col("_object") & F.col("b.dt").between(*DATED) & F.col("b.main").isNotNull()
    return df.select(
        "response_id", "fetched_at", "city_id", "body",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(F.col("city_id"), F.col("b.id")).alias("city"),
        F.col("b.dt").alias("dt"),
        *[finite_or_null(f"b.main.{n}").alias(n) for n in ("temp", "pressure", "humidity")])


def telemetry_records(parsed: DataFrame, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> DataFrame:
    """Valid responses as telemetry: ts (ms), local date text, humidity, pressure, temp, body."""
    ts = F.col("dt") * F.lit(1000)
    date = format_epoch_seconds(F.col("dt"), DATE_TEXT, offset_seconds)
    values = F.struct(F.col("date"), F.col("humidity"), F.col("pressure"), F.col("temp"))
    return (parsed.where(F.col("valid"))
            .select("*", ts.alias("ts"), date.alias("date"))
            .withColumn("body", envelope_body(F.col("ts"), values)))


def dedup_responses(parsed: DataFrame, *more: Column) -> DataFrame:
    """One row per (city, dt): the earliest call (ties to the smallest id) and the call count.

    ``more`` are further aggregates over the same responses.
    """
    columns = ["response_id", "fetched_at", "temp", "pressure", "humidity"]
    call = packed_order(F.unix_micros("fetched_at"), F.col("response_id"))
    return (parsed.where(F.col("valid") & F.col("city").isNotNull()).groupBy("city", "dt")
            .agg(*[F.min_by(c, call).alias(c) for c in columns], F.count(F.lit(1)).alias("responses"), *more))


def hourly_city_temps(deduped: DataFrame) -> DataFrame:
    """Per city and UTC hour of ``dt``: observations and mean temperature."""
    hour = F.timestamp_seconds(F.floor(F.col("dt") / 3600) * 3600)
    return (deduped.groupBy("city", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("observations"), F.avg("temp").alias("temp")))


def station_hourly_means(readings: DataFrame) -> DataFrame:
    """Per station and UTC clock hour: readings and mean, min and max of the values."""
    v = nan_to_null("value")
    hour = F.timestamp_seconds(F.floor(F.col("time") / 3600) * 3600)
    return (readings.select("station", hour.alias("hour_start"), v.alias("v"))
            .groupBy("station", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("v").alias("mean"),
                 F.min("v").alias("min_value"), F.max("v").alias("max_value")))


def outdoor_readings(readings: DataFrame) -> DataFrame:
    """Temperature readings with a value, without power-on glitches."""
    return readings.select("station", "time", nan_to_null("value").alias("value")).where(F.col("value") != GLITCH)


def wind_readings(telemetry: DataFrame) -> DataFrame:
    """Wind speeds of all devices, with their time in milliseconds."""
    return (telemetry.where(F.col("key") == "windspeedms").select("ts", nan_to_null("dbl_v").alias("value"))
            .where(F.col("value").isNotNull()))
