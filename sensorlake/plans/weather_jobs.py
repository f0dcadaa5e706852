"""Current-weather responses and weather-station jobs, and the telemetry delivery job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir
from sensorlake.operators import weather
from sensorlake.operators.timelines import filled_hours, known_hours
from sensorlake.sinks import DryRunTransport, deliver, write_table
from sensorlake.sources import read_tables_dir

FEED_COLUMNS = ["response_id", "ts", "date", "humidity", "pressure", "temp", "body"]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_tables_dir(spark, tables_dir, "weather_api_responses")
    return weather.parse_responses(raw)


def current_weather_feed(spark: SparkSession, tables_dir: str, transport=None,
                         status_path: str | None = None) -> DataFrame:
    """Telemetry records from stored responses; each body is posted and its status stored.

    Records are stored once under ``status_path`` (a new run folder by default),
    posted from storage and returned from storage.
    """
    work = status_path or new_run_dir(spark, "current_weather_feed")
    write_table(weather.telemetry_records(_parsed(spark, tables_dir)).select(*FEED_COLUMNS),
                f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    deliver(records, "body", ["response_id"], transport or DryRunTransport(),
            f"{work}/deliveries")
    return records


def weather_response_dedup(spark: SparkSession, tables_dir: str,
                           quarantine: str | None = None) -> DataFrame:
    """One row per (city, dt), earliest call kept; invalid responses are quarantined."""
    parsed = _parsed(spark, tables_dir)
    quarantine = quarantine or new_run_dir(spark, "weather_quarantine")
    write_table(parsed.where(~F.col("valid"))
                .select("response_id", "fetched_at", "city_id", "body"), quarantine)
    return weather.dedup_responses(parsed)


def weather_api_hourly_city_temps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC hour of dt: observations and mean temperature."""
    return weather.hourly_city_temps(weather.dedup_responses(_parsed(spark, tables_dir)))


def station_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC clock hour: readings and mean, min and max temperature."""
    return weather.station_hourly_means(read_tables_dir(spark, tables_dir, "temp_readings"))


def filled_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each station's record, missing ones on the line between their neighbours."""
    readings = weather.outdoor_readings(read_tables_dir(spark, tables_dir, "temp_readings"))
    hours = filled_hours(known_hours(readings, ["station"]), ["station"])
    return hours.select("station", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "measured",
                        F.col("value").alias("temperature"))


def telemetry_delivery(spark: SparkSession, tables_dir: str, transport=None,
                       status_path: str | None = None, max_attempts: int = 3) -> DataFrame:
    """Post every telemetry body the jobs produce and return one status per body.

    Bodies: hourly level envelopes, sensor delta payloads and current-weather
    records.  They are posted from the executors with timeouts and bounded
    retries; statuses are written once and returned from storage.
    """
    from sensorlake.operators import levels, sensors
    from sensorlake.plans import level_jobs, sensor_jobs

    parts = []
    setup = level_jobs.hourly_setup(spark, tables_dir)
    if setup.grid is not None:
        matrix = level_jobs.setup_matrix(setup)
        parts.append(levels.envelopes(matrix, setup.grid).select(
            F.concat(F.lit("level|"), F.col("ts").cast("string")).alias("id"), "body"))
    deltas = sensor_jobs.sensor_pair_deltas(spark, tables_dir, require_all_baselines=False)
    parts.append(sensors.delta_payloads(deltas).select(
        F.concat_ws("|", F.lit("delta"), F.col("batch").cast("string"), "baseline",
                    "compared").alias("id"), "body"))
    records = weather.telemetry_records(_parsed(spark, tables_dir))
    parts.append(records.select(
        F.concat(F.lit("weather|"), F.col("response_id").cast("string")).alias("id"), "body"))
    bodies = parts[0]
    for p in parts[1:]:
        bodies = bodies.unionByName(p)
    status_path = status_path or new_run_dir(spark, "telemetry_delivery")
    return deliver(bodies, "body", ["id"], transport or DryRunTransport(), status_path,
                   max_attempts=max_attempts)


_PARSED_SQL = """
WITH p AS (
  SELECT response_id, fetched_at, city_id,
         json_valid(body) AND json_type(body) = 'OBJECT' AS obj, body
  FROM weather_api_responses WHERE body IS NOT NULL AND body <> ''),
v AS (
  SELECT response_id, fetched_at, coalesce(city_id,
           CASE WHEN json_type(body::JSON, '$.id') IN ('UBIGINT', 'BIGINT')
                THEN (body::JSON->>'id')::BIGINT END) AS city,
         (body::JSON->>'dt')::BIGINT AS dt,
         TRY_CAST(body::JSON->>'$.main.temp' AS DOUBLE) AS temp,
         TRY_CAST(body::JSON->>'$.main.pressure' AS DOUBLE) AS pressure,
         TRY_CAST(body::JSON->>'$.main.humidity' AS DOUBLE) AS humidity
  FROM p WHERE obj AND json_type(body::JSON, '$.dt') IN ('UBIGINT', 'BIGINT')
           AND json_type(body::JSON, '$.main') = 'OBJECT')
"""

WEATHER_RESPONSE_DEDUP_SQL = _PARSED_SQL + """
SELECT city, dt, arg_min(response_id, (fetched_at, response_id)) AS response_id,
       min(fetched_at) AS fetched_at,
       arg_min_null(temp, (fetched_at, response_id)) AS temp,
       arg_min_null(pressure, (fetched_at, response_id)) AS pressure,
       arg_min_null(humidity, (fetched_at, response_id)) AS humidity, count(*) AS responses
FROM v WHERE city IS NOT NULL GROUP BY city, dt
"""

STATION_HOURLY_MEANS_SQL = """
SELECT station, make_timestamp((time // 3600) * 3600 * 1000000) AS hour_start, count(*) AS readings,
       avg(v) AS mean, min(v) AS min_value, max(v) AS max_value
FROM (SELECT station, time, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM temp_readings)
GROUP BY ALL
"""

WEATHER_API_HOURLY_CITY_TEMPS_SQL = """
WITH d AS (""" + WEATHER_RESPONSE_DEDUP_SQL.strip() + """)
SELECT city, make_timestamp((dt // 3600) * 3600 * 1000000) AS hour_start,
       count(*) AS observations, avg(temp) AS temp
FROM d GROUP BY ALL
"""

_RECORD_COLUMNS = """
       dt * 1000 AS ts,
       strftime(make_timestamp((dt + 10800) * 1000000), '%d.%m.%Y %H:%M:%S') AS date,
       humidity, pressure, temp,
       '{"ts":' || (dt * 1000) || ',"values":{"date":"'
       || strftime(make_timestamp((dt + 10800) * 1000000), '%d.%m.%Y %H:%M:%S')
       || '","humidity":' || coalesce(CAST(humidity AS VARCHAR), 'null')
       || ',"pressure":' || coalesce(CAST(pressure AS VARCHAR), 'null')
       || ',"temp":' || coalesce(CAST(temp AS VARCHAR), 'null') || '}}' AS body
"""

CURRENT_WEATHER_FEED_SQL = _PARSED_SQL + """
, valid AS (SELECT p.response_id, (p.body::JSON->>'dt')::BIGINT AS dt,
                   TRY_CAST(p.body::JSON->>'$.main.temp' AS DOUBLE) AS temp,
                   TRY_CAST(p.body::JSON->>'$.main.pressure' AS DOUBLE) AS pressure,
                   TRY_CAST(p.body::JSON->>'$.main.humidity' AS DOUBLE) AS humidity
            FROM p WHERE obj AND json_type(p.body::JSON, '$.dt') IN ('UBIGINT', 'BIGINT')
                     AND json_type(p.body::JSON, '$.main') = 'OBJECT')
SELECT response_id,""" + _RECORD_COLUMNS + "FROM valid"

CURRENT_WEATHER_STREAM_SQL = """
WITH d AS (""" + WEATHER_RESPONSE_DEDUP_SQL.strip() + """)
SELECT city, dt, response_id,""" + _RECORD_COLUMNS + "FROM d"

FILLED_STATION_HOURS_SQL = """
WITH known AS (
  SELECT station, time // 3600 AS h, avg(value) AS a FROM temp_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 85 GROUP BY ALL),
spans AS (
  SELECT *, coalesce(lead(h) OVER w, h + 1) AS h2, lead(a) OVER w AS b
  FROM known WINDOW w AS (PARTITION BY station ORDER BY h)),
hours AS (SELECT *, unnest(range(h, h2)) AS x FROM spans)
SELECT station, make_timestamp(x * 3600000000) AS hour_start, x = h AS measured,
       CASE WHEN x = h THEN a ELSE (a * (h2 - x) + b * (x - h)) / (h2 - h) END AS temperature
FROM hours
"""
