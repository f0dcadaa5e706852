"""Sensor-feed jobs over the stored topic (batch replays of the live comparison).

Replays stand in for the live 30-second micro-batches with hour batches of
arrival time.  The device table is a small fixed dimension; every join with it
is a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir
from sensorlake.operators import sensors
from sensorlake.sinks import DryRunTransport, deliver, write_table
from sensorlake.sources import read_tables_dir


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables_dir(spark, tables_dir, "sensor_feed")


def _devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables_dir(spark, tables_dir, "sensor_devices")


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensors.good_messages(sensors.decode_messages(_feed(spark, tables_dir)))


def decode_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor message with its well-formed flag and typed fields."""
    return sensors.decode_messages(_feed(spark, tables_dir))


def quarantine_sensor_messages(spark: SparkSession, tables_dir: str,
                               quarantine: str | None = None) -> DataFrame:
    """Malformed messages, written to a quarantine table and returned from it."""
    quarantine = quarantine or new_run_dir(spark, "sensor_quarantine")
    write_table(sensors.malformed_messages(_feed(spark, tables_dir)), quarantine)
    return spark.read.parquet(quarantine)


def labelled_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good messages of known sensors with their label and role."""
    labelled = sensors.label_devices(_good(spark, tables_dir), _devices(spark, tables_dir))
    return labelled.select(*sensors.POSITION, "serial", "label", "role", *sensors.MEASURES)


def first_reading_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each serial's first good message per hour batch, by arrival order."""
    good = _good(spark, tables_dir).where(F.col("serial").isNotNull())
    return sensors.first_readings(good, ["serial"])


def labelled_first_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known sensors' first good message per hour batch, with label and role."""
    labelled = sensors.label_devices(_good(spark, tables_dir), _devices(spark, tables_dir))
    return sensors.first_readings(labelled, ["serial", "label", "role"])


def sensor_pair_deltas(spark: SparkSession, tables_dir: str,
                       require_all_baselines: bool = True) -> DataFrame:
    """Baseline-minus-compared deltas per hour batch, from first readings."""
    firsts = labelled_first_readings(spark, tables_dir)
    return sensors.pair_deltas(firsts, _devices(spark, tables_dir), require_all_baselines)


def delta_payloads(spark: SparkSession, tables_dir: str, transport=None,
                   status_path: str | None = None) -> DataFrame:
    """One flat JSON payload per batch and pair; each is posted and its status stored.

    The payloads are stored once under ``status_path`` (a new run folder by
    default), posted from storage and returned from storage.
    """
    deltas = sensor_pair_deltas(spark, tables_dir, require_all_baselines=False)
    work = status_path or new_run_dir(spark, "delta_payloads")
    write_table(sensors.delta_payloads(deltas), f"{work}/payloads")
    payloads = spark.read.parquet(f"{work}/payloads")
    deliver(payloads, "body", ["batch", "baseline", "compared"],
            transport or DryRunTransport(), f"{work}/deliveries")
    return payloads


def unknown_sensor_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials missing from the device table: good messages and first and last arrival."""
    return sensors.unknown_serials(_good(spark, tables_dir), _devices(spark, tables_dir))


def sensor_late_messages(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 60
                         ) -> DataFrame:
    """Messages that reached the broker more than max_lag_seconds after their device time."""
    return sensors.late_messages(_good(spark, tables_dir), max_lag_seconds)


def sensor_device_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serial and UTC hour of arrival: messages and mean readings."""
    return sensors.hourly_device_means(_good(spark, tables_dir))


def sensor_delta_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and sensor pair: batches and mean deltas."""
    deltas = sensor_pair_deltas(spark, tables_dir, require_all_baselines=False)
    return sensors.daily_delta_summary(deltas)


_DECODED_SQL = """
WITH d AS (
  SELECT msg_partition, msg_offset, msg_time, msg_value,
         json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' AS obj,
         msg_value::JSON AS j
  FROM sensor_feed WHERE msg_value IS NOT NULL AND msg_value <> ''),
f AS (
  SELECT *,
    [j->'temp', j->'Temp', j->'humidity', j->'Humidity', j->'pressure', j->'Pressure'] AS vals
  FROM d WHERE obj),
g AS (
  SELECT *, list_bool_and(list_transform(vals, lambda v: v IS NULL OR json_type(v) = 'NULL'
          OR json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
          OR (json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$',
              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))) AS ok
  FROM f),
good AS (
  SELECT msg_partition, msg_offset, msg_time, j->>'serialNumber' AS serial, j->>'date' AS date,
    CAST(coalesce(j->>'temp', j->>'Temp') AS DOUBLE) AS temp,
    CAST(coalesce(j->>'humidity', j->>'Humidity') AS DOUBLE) AS humidity,
    CAST(coalesce(j->>'pressure', j->>'Pressure') AS DOUBLE) AS pressure
  FROM g WHERE ok)
"""

LABELLED_SENSOR_MESSAGES_SQL = _DECODED_SQL + """
SELECT msg_partition, msg_offset, serial, label, role, temp, humidity, pressure
FROM good JOIN sensor_devices USING (serial)
"""

UNKNOWN_SENSOR_SERIALS_SQL = _DECODED_SQL + """
SELECT serial, count(*) AS messages, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM good WHERE serial IS NOT NULL AND serial NOT IN (SELECT serial FROM sensor_devices)
GROUP BY serial
"""

FIRST_READING_PER_DEVICE_SQL = _DECODED_SQL + """
SELECT batch, serial, msg_partition, msg_offset, temp, humidity, pressure FROM (
  SELECT *, floor(epoch_us(msg_time) / 3600000000)::BIGINT AS batch,
         row_number() OVER (PARTITION BY floor(epoch_us(msg_time) / 3600000000), serial
                            ORDER BY msg_partition, msg_offset) AS rn
  FROM good WHERE serial IS NOT NULL) WHERE rn = 1
"""


SENSOR_PAIR_DELTAS_ALL_SQL = """
WITH fr AS (""" + FIRST_READING_PER_DEVICE_SQL.strip() + """),
lf AS (SELECT fr.*, d.label, d.role FROM fr JOIN sensor_devices d USING (serial))
SELECT b.batch, b.label AS baseline, c.label AS compared, b.temp - c.temp AS temp_delta,
       b.humidity - c.humidity AS humidity_delta, b.pressure - c.pressure AS pressure_delta
FROM lf b JOIN lf c ON b.batch = c.batch AND b.role = 'baseline' AND c.role = 'compared'
"""

SENSOR_DEVICE_HOURLY_MEANS_SQL = _DECODED_SQL + """
SELECT serial, make_timestamp((epoch_us(msg_time) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS messages, avg(temp) AS temp, avg(humidity) AS humidity,
       avg(pressure) AS pressure
FROM good WHERE serial IS NOT NULL GROUP BY ALL
"""

SENSOR_PAIR_DELTAS_SQL = SENSOR_PAIR_DELTAS_ALL_SQL.replace(
    "FROM lf b JOIN lf c",
    "FROM lf b JOIN lf c").rstrip() + """
  AND b.batch IN (SELECT batch FROM lf WHERE role = 'baseline' GROUP BY batch
                  HAVING count(*) = (SELECT count(*) FROM sensor_devices WHERE role = 'baseline'))
"""

DECODE_SENSOR_MESSAGES_SQL = _DECODED_SQL + """
SELECT f.msg_partition, f.msg_offset, f.msg_time, good.msg_offset IS NOT NULL AS good,
       good.serial, good.date, good.temp, good.humidity, good.pressure
FROM sensor_feed f LEFT JOIN good USING (msg_partition, msg_offset)
"""

QUARANTINE_SENSOR_MESSAGES_SQL = _DECODED_SQL + """
SELECT f.msg_partition, f.msg_offset, f.msg_time, f.msg_value
FROM sensor_feed f ANTI JOIN good USING (msg_partition, msg_offset)
"""

SENSOR_LATE_MESSAGES_SQL = _DECODED_SQL + """
, timed AS (
  SELECT *, (epoch_us(msg_time) // 1000000)
            - (epoch(try_strptime(date, '%Y-%m-%d %H:%M:%S')) - 10800) AS lag
  FROM good WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT msg_partition, msg_offset, serial, msg_time, lag::BIGINT AS lag_seconds
FROM timed WHERE lag > 60
"""

SENSOR_DELTA_DAILY_SUMMARY_SQL = """
WITH d AS (""" + SENSOR_PAIR_DELTAS_ALL_SQL.strip() + """)
SELECT DATE '1970-01-01' + CAST(floor(batch * 3600 / 86400) AS INTEGER) AS day, baseline, compared,
       count(*) AS batches, avg(temp_delta) AS temp_delta, avg(humidity_delta) AS humidity_delta,
       avg(pressure_delta) AS pressure_delta
FROM d GROUP BY ALL
"""

LIVE_SENSOR_VIEW_SQL = _DECODED_SQL + """
SELECT msg_partition, msg_offset, serial, date, temp, humidity, pressure FROM good
"""

SENSOR_FEED_ARCHIVE_SQL = _DECODED_SQL + """
SELECT msg_partition, msg_offset, msg_time,
       DATE '1970-01-01' + CAST(epoch_us(msg_time) // 86400000000 AS INTEGER) AS msg_date,
       serial, date, temp, humidity, pressure
FROM good
"""

SENSOR_EVENT_TIME_WINDOWS_SQL = _DECODED_SQL + """
, timed AS (
  SELECT *, epoch(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::BIGINT - 10800 AS t
  FROM good WHERE serial IS NOT NULL
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT serial, make_timestamp((t // 600) * 600 * 1000000) AS window_start, count(*) AS messages,
       avg(temp) AS temp, avg(humidity) AS humidity, avg(pressure) AS pressure
FROM timed WHERE t IS NOT NULL GROUP BY serial, t // 600
"""

SENSOR_OUTAGES_SQL = _DECODED_SQL + """
, seen AS (
  SELECT serial, label, msg_time AS silent_from,
         lead(msg_time) OVER (PARTITION BY serial ORDER BY msg_time) AS silent_until
  FROM good JOIN sensor_devices USING (serial)),
timed AS (
  SELECT *, epoch_us(coalesce(silent_until, (SELECT max(msg_time) FROM sensor_feed)))
            - epoch_us(silent_from) AS micros
  FROM seen)
SELECT serial, label, silent_from, silent_until, micros // 1000000 AS seconds
FROM timed WHERE micros > 3600000000
"""


def _json_number(expr: str) -> str:
    return f"coalesce(CAST(round({expr}, 10) AS VARCHAR), 'null')"


DELTA_PAYLOADS_SQL = """
WITH d AS (""" + SENSOR_PAIR_DELTAS_ALL_SQL.strip() + """)
SELECT batch, baseline, compared,
       '{"' || baseline || 'Temp - ' || compared || '":' || """ + _json_number("temp_delta") + """
       || ',"' || baseline || 'Humidity - ' || compared || '":' || """ + \
    _json_number("humidity_delta") + """
       || ',"' || baseline || 'Pressure - ' || compared || '":' || """ + \
    _json_number("pressure_delta") + """ || '}' AS body
FROM d
"""
