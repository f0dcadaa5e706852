"""Telemetry jobs: series selection, extents, weekly and daily reports, rollups,
cleaning, validation, latest values and approximate daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir, standing_dir
from sensorlake.operators import buckets, telemetry
from sensorlake.sinks import write_jsonl, write_snapshot, write_table
from sensorlake.sources import read_tables_dir

DEFAULT_KEYS = ("temperature", "humidity", "air_pressure")
ROLLUP_SCHEMA = ("entity_id string, key string, n_rows bigint, n_values bigint, "
                 "min_value double, max_value double, mean_value double, day date")
WEEK_LO_MS = 1_497_052_800_000   # 2017-06-10 00:00 UTC
WEEK_HI_MS = 1_497_657_600_000   # 2017-06-17 00:00 UTC


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables_dir(spark, tables_dir, "telemetry")


def telemetry_series(spark: SparkSession, tables_dir: str, entity_ids=None,
                     keys=DEFAULT_KEYS) -> DataFrame:
    """Readings of chosen devices and metrics (default: the busiest device)."""
    df = _telemetry(spark, tables_dir)
    if entity_ids is None:
        top = telemetry.busiest_value(df, "entity_id")
        entity_ids = [] if top is None else [top]
    return telemetry.select_series(df, entity_id=entity_ids, key=keys)


def metric_series(spark: SparkSession, tables_dir: str, key: str = "windspeedms") -> DataFrame:
    """One metric over all devices as ``type, ts, value``."""
    return telemetry.metric_series(_telemetry(spark, tables_dir), key)


def telemetry_time_range(spark: SparkSession, tables_dir: str, lo: int = WEEK_LO_MS,
                         hi: int = WEEK_HI_MS, closed: bool = False) -> DataFrame:
    """Telemetry rows with ts inside (lo, hi), or [lo, hi] when closed."""
    return telemetry.time_range(_telemetry(spark, tables_dir), "ts", lo, hi, closed)


def series_extent(spark: SparkSession, tables_dir: str,
                  origin_ms: int = buckets.WEEKLY_ORIGIN_MS) -> DataFrame:
    """Per device metric: first and last ts, rows, and whole weeks since the weekly origin."""
    return telemetry.series_extent(_telemetry(spark, tables_dir), origin_ms, buckets.WEEK_MS)


def weekly_report(spark: SparkSession, tables_dir: str, entity_ids=None, keys=None,
                  origin_ms: int = buckets.WEEKLY_ORIGIN_MS, output: str | None = None
                  ) -> DataFrame:
    """Weekly mean per device, metric and completed week; written as JSON lines.

    Lines are in order of device, metric and week.  Without ``entity_ids``/``keys`` every
    series is reported.  The report is
    written once to ``output`` (a new run folder by default) and read back.
    """
    df = _telemetry(spark, tables_dir)
    allowed = {}
    if entity_ids is not None:
        allowed["entity_id"] = entity_ids
    if keys is not None:
        allowed["key"] = keys
    series = telemetry.select_series(df, **allowed) if allowed else df
    report = buckets.weekly_means(series, origin_ms).orderBy("Device", "Datatype", "week").drop("week")
    output = output or new_run_dir(spark, "weekly_report")
    write_jsonl(report, output)
    return (spark.read.schema("Device string, `Time frame` string, Datatype string, "
                              "`Avg value` double").json(output))


def telemetry_daily_rollup(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Per device, metric and UTC day: counts and min/max/mean, stored partitioned by day."""
    rollup = telemetry.daily_rollup(_telemetry(spark, tables_dir))
    output = output or new_run_dir(spark, "telemetry_daily_rollup")
    write_table(rollup, output, partition_by=["day"], cluster=True)
    stored = spark.read.schema(ROLLUP_SCHEMA).parquet(output)
    return stored.select("entity_id", "key", F.col("day").cast("date").alias("day"), "n_rows",
                         "n_values", "min_value", "max_value", "mean_value")


def telemetry_dedup(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Telemetry without exact repeats, stored as a clean table for later jobs."""
    clean = telemetry.dedup(_telemetry(spark, tables_dir))
    output = output or new_run_dir(spark, "telemetry_dedup")
    write_table(clean, output)
    return spark.read.parquet(output).select(*telemetry.TELEMETRY_COLUMNS)


def telemetry_validation(spark: SparkSession, tables_dir: str,
                         quarantine: str | None = None) -> DataFrame:
    """Rows breaking each rule; rows breaking a per-row rule go to a quarantine table."""
    df = _telemetry(spark, tables_dir)
    quarantine = quarantine or new_run_dir(spark, "telemetry_quarantine")
    write_table(telemetry.broken_rows(df), quarantine)
    return telemetry.validation_counts(df)


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: estimated distinct reporting devices (within 1-2%) and exact rows."""
    return telemetry.active_devices(_telemetry(spark, tables_dir))


def approx_daily_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device metric and UTC day: value count and approximate p50 and p95."""
    return telemetry.daily_value_quantiles(_telemetry(spark, tables_dir))


def daily_wind_means(spark: SparkSession, tables_dir: str, key: str = "windspeedms",
                     snapshot: str | None = None) -> DataFrame:
    """Mean wind speed per completed 24 h from the first reading; saved as a snapshot."""
    series = telemetry.metric_series(_telemetry(spark, tables_dir), key)
    daily = buckets.closed_daily_means(series).orderBy("day")
    snapshot = snapshot or new_run_dir(spark, "daily_wind_means")
    return write_snapshot(daily, snapshot).select("date", "avg_value")


SERIES_EXTENT_SQL = """
SELECT entity_id, key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       greatest(floor((max(ts) - 1495411200000) / 604800000), 0)::BIGINT AS whole_weeks
FROM telemetry GROUP BY entity_id, key
"""

METRIC_SERIES_SQL = """
SELECT key AS type, ts, CASE WHEN isnan(dbl_v) THEN NULL ELSE dbl_v END AS value
FROM telemetry WHERE key = 'windspeedms'
"""

TELEMETRY_TIME_RANGE_SQL = """
SELECT * FROM telemetry WHERE ts > 1497052800000 AND ts < 1497657600000
"""

TELEMETRY_SERIES_SQL = """
WITH top AS (SELECT entity_id FROM telemetry GROUP BY entity_id
             ORDER BY count(*) DESC, entity_id LIMIT 1)
SELECT t.* FROM telemetry t JOIN top USING (entity_id)
WHERE t.key IN ('temperature', 'humidity', 'air_pressure')
"""

TELEMETRY_DAILY_ROLLUP_SQL = """
WITH v AS (SELECT entity_id, key, DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day,
                  CASE WHEN isnan(dbl_v) THEN NULL ELSE dbl_v END AS x FROM telemetry)
SELECT entity_id, key, day, count(*) AS n_rows, count(x) AS n_values, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value
FROM v GROUP BY entity_id, key, day
"""

TELEMETRY_DEDUP_SQL = "SELECT DISTINCT * FROM telemetry"

TELEMETRY_VALIDATION_SQL = r"""
WITH g AS (SELECT entity_id, entity_type, key, ts, dbl_v, long_v, count(*) AS c
           FROM telemetry GROUP BY ALL)
SELECT 'bad_time' AS reason, coalesce(sum(c) FILTER (WHERE ts < 946684800000), 0)::BIGINT AS rows FROM g
UNION ALL SELECT 'bad_key', coalesce(sum(c) FILTER (WHERE key <> regexp_replace(lower(key), '^\s+|\s+$', '', 'g')), 0)::BIGINT FROM g
UNION ALL SELECT 'no_value', coalesce(sum(c) FILTER (WHERE (dbl_v IS NULL OR isnan(dbl_v))
                                                    AND long_v IS NULL), 0)::BIGINT FROM g
UNION ALL SELECT 'repeated', coalesce(sum(c - 1), 0)::BIGINT FROM g
"""

APPROX_DAILY_ROWS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day,
       count(DISTINCT entity_id) AS devices, count(*) AS rows
FROM telemetry WHERE ts >= 946684800000 GROUP BY day
"""

DAILY_WIND_MEANS_SQL = """
WITH s AS (SELECT ts, dbl_v AS v FROM telemetry
           WHERE key = 'windspeedms' AND dbl_v IS NOT NULL AND NOT isnan(dbl_v)),
     e AS (SELECT min(ts) AS o, (max(ts) - min(ts)) // 86400000 AS n FROM s),
     d AS (SELECT i FROM e, range(0, e.n) r(i))
SELECT strftime(make_timestamp((e.o + d.i * 86400000) * 1000), '%d.%m.%Y') AS date,
       avg(s.v) AS avg_value
FROM d, e, s
WHERE s.ts BETWEEN e.o + d.i * 86400000 AND e.o + (d.i + 1) * 86400000
GROUP BY d.i, e.o
"""


def latest_telemetry_upsert(spark: SparkSession, tables_dir: str,
                            table: str | None = None) -> DataFrame:
    """Merge the telemetry table into a latest-values table and return the table.

    By default the table belongs to the folder of tables, so a second run builds on the first.
    """
    from sensorlake.sinks.latest import merge_latest
    table = table or standing_dir(spark, "latest_telemetry", tables_dir)
    return merge_latest(_telemetry(spark, tables_dir), table)


LATEST_TELEMETRY_SQL = """
SELECT entity_id, key, ts, dbl_v, long_v FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, key
         ORDER BY ts DESC, dbl_v DESC NULLS LAST, long_v DESC NULLS LAST) AS rn
  FROM telemetry) WHERE rn = 1
"""


WEEKLY_MEANS_SQL = """
WITH s AS (SELECT entity_id, key, (max(ts) - 1495411200000) // 604800000 AS n
           FROM telemetry GROUP BY entity_id, key),
w AS (SELECT s.entity_id, s.key, r.week FROM s, range(0, s.n) r(week) WHERE s.n > 0),
m AS (SELECT entity_id, key, (ts - 1495411200000) // 604800000 AS week,
             avg(CASE WHEN isnan(dbl_v) THEN NULL ELSE dbl_v END) AS a
      FROM telemetry WHERE ts > 1495411200000 AND (ts - 1495411200000) % 604800000 <> 0
      GROUP BY ALL)
SELECT w.entity_id AS "Device",
       strftime(make_timestamp((1495411200000 + w.week * 604800000) * 1000), '%d.%m.%Y %H:%M:%S')
       || '-' ||
       strftime(make_timestamp((1495411200000 + (w.week + 1) * 604800000) * 1000),
                '%d.%m.%Y %H:%M:%S') AS "Time frame",
       w.key AS "Datatype", m.a AS "Avg value"
FROM w LEFT JOIN m USING (entity_id, key, week)
"""
