"""Jobs over the telemetry of the whole fleet: clean hours, weekly overview, spikes, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorlake.context import checked_broadcast, new_run_dir
from sensorlake.functions import finite_or_null
from sensorlake.operators import history, retention
from sensorlake.operators.telemetry import TELEMETRY_COLUMNS, gathered, mended
from sensorlake.sinks import write_snapshot, write_table
from sensorlake.sources import read_tables_dir

METRICS = ("temperature", "humidity", "air_pressure", "windspeedms", "co2", "battery", "rssi")
HOUR_MS = 3_600_000
# Sizes of the stored sketches: ranks are off by less than 1%, device counts by about 1%, and
# a device's share of the values by less than 0.1%.
QUANTILE_K = 400
DEVICES_LG_K = 13
TRACKED_DEVICES = 4000
# 2017-08-01 00:00 UTC: readings from here on stay as they are.
RETENTION_CUT_MS = 1_501_545_600_000


def device_hours(telemetry: DataFrame) -> DataFrame:
    """One row per device and hour: the readings of ``METRICS`` and each one's mean, repeats counted once.

    Repeats and means both need a device's hour in one task, so rows are shuffled once, and
    with their metric's number, which is shorter than its name.
    """
    number = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    rows = mended(telemetry).where(F.col("metric").isin(*METRICS)).select(
        "entity_id", number.cast("int").alias("metric"), F.floor(F.col("time") / HOUR_MS).alias("hour"), "time", "value")
    once = gathered(rows, telemetry.count(), "entity_id", "hour").distinct()
    means = [F.avg(F.when(F.col("metric") == n, F.col("value"))).alias(m) for n, m in enumerate(METRICS, 1)]
    hours = once.groupBy("entity_id", "hour").agg(F.count(F.lit(1)).alias("readings"), *means)
    return hours.select("entity_id", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "readings", *METRICS)


def clean_device_hours(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per device and hour with the mean of each metric, after mending known faults."""
    hours = device_hours(read_tables_dir(spark, tables_dir, "telemetry"))
    return write_snapshot(hours, output or new_run_dir(spark, "clean_device_hours"))


def store_day_summaries(telemetry: DataFrame, summaries: str) -> None:
    """Store one summary per metric and day of ``telemetry``, replacing those of the same days.

    A summary has the number of values and three mergeable sketches: of the values'
    quantiles, of the distinct devices and of the busiest ones.
    """
    day = F.date_from_unix_date(F.floor(F.col("time") / history.DAY_MS).cast("int"))
    daily = mended(telemetry).groupBy("metric", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_K)).alias("quantiles"),
        F.hll_sketch_agg("entity_id", F.lit(DEVICES_LG_K)).alias("devices"),
        F.expr(f"approx_top_k_accumulate(entity_id, {TRACKED_DEVICES})").alias("busiest"))
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries))


def weeks_from_summaries(daily: DataFrame) -> DataFrame:
    """Weekly overview per metric, merged from stored day summaries."""
    week = F.date_sub("day", F.weekday("day")).alias("week_start")
    merged = daily.groupBy("metric", week).agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("quantiles").alias("q"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(busiest, {TRACKED_DEVICES}), 1)").alias("top"))
    return merged.select(
        "metric", "week_start", "n_values", F.kll_sketch_get_quantile_double("q", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("q", F.lit(0.95)).alias("p95"), "devices",
        F.get("top", F.lit(0))["item"].alias("busiest_device"))


def fleet_weekly_summary(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Per metric and week: values, median, 95th percentile, devices and the busiest one.

    ``summaries`` (a new run folder by default) keeps the day summaries.  Pass the same one
    to every run and only the new days' telemetry, and the weeks stay current without old
    telemetry being read again.
    """
    summaries = summaries or new_run_dir(spark, "fleet_day_summaries")
    store_day_summaries(read_tables_dir(spark, tables_dir, "telemetry"), summaries)
    schema = ("metric string, n_values bigint, quantiles binary, devices binary, busiest struct<sketch: binary, "
              "maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>, day date")
    return weeks_from_summaries(spark.read.schema(schema).parquet(summaries))


def telemetry_spikes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Readings far outside their series' last 28 days; the telemetry is stored with them blanked.

    ``output`` (a new run folder by default) gets ``limits`` (median and spread per series
    and day) and ``telemetry`` (every row, spikes without their ``dbl_v``).  ``series`` and
    ``marked`` beside them are the steps in between: the series' numbers, and every row with
    its mark, stored so that rows and limits are joined once only.
    """
    output = output or new_run_dir(spark, "telemetry_spikes")
    telemetry = read_tables_dir(spark, tables_dir, "telemetry").select(*TELEMETRY_COLUMNS)
    numbers = checked_broadcast(write_snapshot(history.series_numbers(telemetry), f"{output}/series"))
    finite = (telemetry.select(*history.SERIES, "ts", finite_or_null("dbl_v").alias("value"))
              .dropna(subset=[*history.SERIES, "value"]))
    limits = history.daily_limits(history.numbered(finite, numbers)).join(numbers, "series").drop("series")
    limits = write_snapshot(limits.select(*history.SERIES, "day", "median", "spread"), f"{output}/limits")
    marked = history.with_limits(history.numbered(telemetry, numbers), history.numbered(limits, numbers))
    marked = write_snapshot(marked.join(numbers, "series").select(*TELEMETRY_COLUMNS, "spike", "median", "spread"),
                            f"{output}/marked")
    write_table(marked.withColumn("dbl_v", F.when(~F.col("spike"), F.col("dbl_v"))).select(*TELEMETRY_COLUMNS),
                f"{output}/telemetry")
    return marked.where("spike").select(*history.SERIES, "ts", F.col("dbl_v").alias("value"), "median", "spread")


def telemetry_retention(spark: SparkSession, tables_dir: str, store: str | None = None,
                        cut_ms: int = RETENTION_CUT_MS) -> DataFrame:
    """The telemetry store with every hour before ``cut_ms`` summarised; later readings stay.

    ``store`` (a new run folder by default) holds one table per cut, and a list of the cuts
    that were finished.  The first run reads the telemetry table; later ones go on from the
    newest finished table and summarise only what lies between its cut and the new one.  A
    run whose cut is not newer writes nothing.  A run that broke off is never read and is
    simply repeated.  Tables of earlier cuts are left to the storage's own expiry rules.
    """
    store = store or new_run_dir(spark, "telemetry_retention")
    try:
        done = spark.read.schema("cut_ms bigint").parquet(f"{store}/finished").agg(F.max("cut_ms")).first()[0]
    except AnalysisException:   # nothing stored yet
        done = None
    if done is None:
        rows = retention.as_readings(read_tables_dir(spark, tables_dir, "telemetry"))
    else:
        rows = spark.read.schema(retention.SCHEMA).parquet(f"{store}/cut={done}")
        if done >= cut_ms:
            return rows
    write_table(retention.thin(rows, cut_ms, done), f"{store}/cut={cut_ms}")
    write_table(spark.createDataFrame([(cut_ms,)], "cut_ms bigint"), f"{store}/finished", mode="append")
    return spark.read.schema(retention.SCHEMA).parquet(f"{store}/cut={cut_ms}")


CLEAN_DEVICE_HOURS_SQL = """
WITH mended AS (
  SELECT DISTINCT entity_id, trim(lower(key), E' \\t\\n\\r\\x0b\\f') AS metric,
         CASE WHEN ts < 946684800000 THEN ts * 1000 ELSE ts END AS time,
         CASE WHEN dbl_v IS NULL OR isnan(dbl_v) THEN long_v::DOUBLE ELSE dbl_v END AS value
  FROM telemetry)
SELECT entity_id, make_timestamp(time // 3600000 * 3600000000) AS hour_start, count(*) AS readings,
""" + ",\n".join(f"       avg(value) FILTER (metric = '{m}') AS {m}" for m in METRICS) + """
FROM mended WHERE value IS NOT NULL
  AND metric IN ('temperature', 'humidity', 'air_pressure', 'windspeedms', 'co2', 'battery', 'rssi')
GROUP BY ALL
"""

TELEMETRY_SPIKES_SQL = """
WITH finite AS (
  SELECT entity_id, key, ts, dbl_v AS value, ts // 86400000 AS day FROM telemetry WHERE isfinite(dbl_v)),
past AS (
  SELECT d.entity_id, d.key, d.day, f.value
  FROM (SELECT DISTINCT entity_id, key, day FROM finite) AS d
  JOIN finite AS f ON f.entity_id = d.entity_id AND f.key = d.key AND f.day BETWEEN d.day - 28 AND d.day - 1),
middle AS (
  SELECT entity_id, key, day, quantile_cont(value, 0.5) AS median FROM past GROUP BY ALL HAVING count(*) >= 10),
limits AS (
  SELECT entity_id, key, day, any_value(median) AS median, quantile_cont(abs(value - median), 0.5) AS spread
  FROM past JOIN middle USING (entity_id, key, day) GROUP BY ALL)
SELECT entity_id, key, ts, value, median, spread
FROM finite JOIN limits USING (entity_id, key, day) WHERE abs(value - median) > 7.413 * spread
"""

TELEMETRY_RETENTION_SQL = f"""
WITH readings AS (
  SELECT entity_id, entity_type, key, ts,
         CASE WHEN dbl_v IS NULL OR isnan(dbl_v) THEN long_v::DOUBLE ELSE dbl_v END AS value
  FROM telemetry)
SELECT entity_id, entity_type, key, ts, 1 AS readings, value AS min_value, value AS max_value, value AS mean_value
FROM readings WHERE value IS NOT NULL AND ts >= {RETENTION_CUT_MS}
UNION ALL
SELECT entity_id, entity_type, key, ts - (ts % 3600000 + 3600000) % 3600000 AS ts, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM readings WHERE value IS NOT NULL AND ts < {RETENTION_CUT_MS}
GROUP BY 1, 2, 3, 4
"""
