"""How presses of the level buttons go together and what the weather does to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir
from sensorlake.functions import nan_to_null
from sensorlake.operators.frames import order_by_time
from sensorlake.operators.timelines import bursts, filled_hours, known_hours, last_known
from sensorlake.operators.weather import outdoor_readings, wind_readings
from sensorlake.sinks import write_table
from sensorlake.sources import read_tables_dir

# Site clocks are three hours ahead of UTC.
LOCAL_OFFSET_SECONDS = 10_800
# 2017-08-17 00:00 UTC
FORECAST_CUT = 1_502_928_000
# Presses that pull a coefficient of the forecast half-way to zero, per unit of its input.
SHRINKAGE = 20.0


def valid_level() -> Column:
    """A press's level if it is one of the four buttons, else null."""
    return F.when(F.col("level").between(0, 3), F.col("level"))


def _temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outdoor_readings(read_tables_dir(spark, tables_dir, "temp_readings"))


def _winds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_readings(read_tables_dir(spark, tables_dir, "telemetry"))


def level_press_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 10,
                       output: str | None = None) -> DataFrame:
    """Each endpoint's presses, those in quick succession joined into one burst.

    The timeline is written to ``output`` (a new run folder by default) in the order of
    endpoints and time, and returned from there.
    """
    presses = read_tables_dir(spark, tables_dir, "level_logs")
    found = bursts(presses, "endpoint_keyhash", gap_seconds,
                   {"presses": F.count(F.lit(1)), "max_level": F.max(valid_level())},
                   {"presses": F.sum("presses"), "max_level": F.max("max_level")})
    timeline = found.select("endpoint_keyhash", "burst", F.timestamp_seconds("start_s").alias("start_time"),
                            F.timestamp_seconds("end_s").alias("end_time"), "presses", "max_level")
    output = output or new_run_dir(spark, "press_bursts")
    write_table(order_by_time(timeline, "start_time", within=["endpoint_keyhash"]), output)
    return spark.read.parquet(output)


def with_weather(presses: DataFrame, temperatures: DataFrame, winds: DataFrame | None = None) -> DataFrame:
    """Presses with the temperature (and wind) last measured before them.

    The weather is looked up once for every second that has presses.
    """
    seconds = presses.select(F.col("timestamp").alias("t")).distinct()
    found = last_known(seconds, temperatures.select(F.col("time").alias("t"), "value"), 86_400).select(
        F.col("t").alias("timestamp"), F.col("value").alias("temperature"),
        F.timestamp_seconds("value_t").alias("temperature_time"))
    if winds is not None:
        blown = last_known(seconds.select((F.col("t") * 1000).alias("t")), winds.select(F.col("ts").alias("t"), "value"),
                           3_600_000)
        found = found.join(blown.select((F.col("t") / 1000).cast("long").alias("timestamp"), F.col("value").alias("wind"),
                                        F.timestamp_millis("value_t").alias("wind_time")), "timestamp")
    return presses.join(found, "timestamp")


def press_weather(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every press with the outdoor temperature and wind last measured before it, stored as a table."""
    presses = read_tables_dir(spark, tables_dir, "level_logs")
    rows = with_weather(presses, _temperatures(spark, tables_dir), _winds(spark, tables_dir))
    output = output or new_run_dir(spark, "press_weather")
    write_table(rows.select("endpoint_keyhash", "timestamp", "level", "temperature", "temperature_time", "wind",
                            "wind_time"), output)
    return spark.read.parquet(output)


def heat_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels per degree at each endpoint, plain and with the hour of the day held constant."""
    presses = read_tables_dir(spark, tables_dir, "level_logs").where(valid_level().isNotNull())
    rows = with_weather(presses, _temperatures(spark, tables_dir)).where(F.col("temperature").isNotNull())
    hour = F.pmod(F.floor((F.col("timestamp") + LOCAL_OFFSET_SECONDS) / 3600), F.lit(24))
    x, y = F.col("temperature"), F.col("level").cast("double")
    n = F.count(F.lit(1))
    # Sums of squares within each hour of the day; between the hours they follow from the means.
    hours = rows.groupBy("endpoint_keyhash", hour.alias("hour")).agg(
        n.alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), (n * F.covar_pop(x, y)).alias("xy"),
        (n * F.var_pop(x)).alias("xx"), F.min(x).alias("low"), F.max(x).alias("high"))
    means = hours.groupBy("endpoint_keyhash").agg(
        F.sum("n").alias("presses"), (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"),
        (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("my"))
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    slopes = hours.join(means, "endpoint_keyhash").groupBy("endpoint_keyhash", "presses").agg(
        F.when(F.min("low") < F.max("high"), F.sum(F.col("xy") + F.col("n") * dx * dy)
               / F.sum(F.col("xx") + F.col("n") * dx * dx)).alias("plain_effect"),
        F.when(F.max((F.col("low") < F.col("high"))), F.sum("xy") / F.sum(F.when(F.col("low") < F.col("high"), F.col("xx"))))
        .alias("effect"))
    return slopes.select("endpoint_keyhash", "presses", "plain_effect", "effect")


def daily_levels_and_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date: presses, their mean level, and the day's mean outdoor temperature and wind."""
    presses = read_tables_dir(spark, tables_dir, "level_logs").where(F.col("date").isNotNull())

    def day(seconds: Column) -> Column:
        return F.date_from_unix_date(F.floor((seconds + LOCAL_OFFSET_SECONDS) / 86_400).cast("int")).alias("date")

    temperatures = read_tables_dir(spark, tables_dir, "temp_readings")
    warm = temperatures.groupBy(day(F.col("time"))).agg(F.avg(nan_to_null("value")).alias("temperature"))
    windy = _winds(spark, tables_dir).groupBy(day(F.col("ts") / 1000)).agg(F.avg("value").alias("wind"))
    return (presses.groupBy("date").agg(F.count(F.lit(1)).alias("presses"), F.avg(valid_level()).alias("mean_level"))
            .join(warm, "date", "left").join(windy, "date", "left"))


def forecast_inputs(temperature: Column, hour: Column) -> list[Column]:
    """What the expected level depends on: a constant, the temperature and the time of the day."""
    angle = (hour + LOCAL_OFFSET_SECONDS // 3600) * F.lit(2 * np.pi / 24)
    return [F.lit(1.0), temperature / 10, F.sin(angle), F.cos(angle), F.sin(angle * 2), F.cos(angle * 2)]


def level_forecast(spark: SparkSession, tables_dir: str, cut: int = FORECAST_CUT) -> DataFrame:
    """Expected mean level of each later hour, by a regression on earlier presses.

    Presses before ``cut`` (epoch seconds) are learned from; hours from then on are
    predicted from temperature and time of day and stand beside their real mean level.
    Hours without readings take the temperature between the nearest known hours, hours
    outside the record the mean one.
    """
    presses = read_tables_dir(spark, tables_dir, "level_logs").where(valid_level().isNotNull())
    hours = (presses.groupBy(F.floor(F.col("timestamp") / 3600).alias("hour"), (F.col("timestamp") < cut).alias("learn"))
             .agg(F.count(F.lit(1)).alias("presses"), F.avg("level").alias("mean_level")))
    known = filled_hours(known_hours(_temperatures(spark, tables_dir), []), []).select("hour", "value")
    usual = known.agg(F.avg("value")).first()[0] or 0.0
    warmth = F.coalesce("value", F.lit(usual)) - usual
    inputs = forecast_inputs(warmth, F.col("hour"))
    rows = hours.join(known, "hour", "left").withColumn("inputs", F.array(*inputs))
    # The sums that the least-squares fit needs; their number depends on the inputs alone.
    k = len(inputs)
    weight, level = F.col("presses"), F.col("mean_level")
    sums = rows.where("learn").agg(
        F.array(*[F.sum(weight * F.get("inputs", F.lit(i)) * F.get("inputs", F.lit(j))) for i in range(k) for j in range(k)]),
        F.array(*[F.sum(weight * level * F.get("inputs", F.lit(i))) for i in range(k)])).first()
    scored = rows.where("not learn")
    if sums[0][0] is None:
        scored, fit = scored.limit(0), np.zeros(k)
    else:
        held = np.diag([0.0] + [SHRINKAGE] * (k - 1))
        fit = np.linalg.solve(np.array(sums[0]).reshape(k, k) + held, np.array(sums[1]))
    line = sum((F.get("inputs", F.lit(i)) * float(c) for i, c in enumerate(fit)), F.lit(0.0))
    return scored.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "presses", "mean_level",
                         F.greatest(F.lit(0.0), F.least(F.lit(3.0), line)).alias("predicted"))


LEVEL_PRESS_BURSTS_SQL = """
WITH marked AS (
  SELECT *, coalesce((timestamp - lag(timestamp) OVER w > 10)::INT, 1) AS starts
  FROM level_logs WINDOW w AS (PARTITION BY endpoint_keyhash ORDER BY timestamp)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY endpoint_keyhash ORDER BY timestamp)::BIGINT AS burst
  FROM marked)
SELECT endpoint_keyhash, burst, make_timestamp(min(timestamp) * 1000000) AS start_time,
       make_timestamp(max(timestamp) * 1000000) AS end_time, count(*) AS presses,
       max(level) FILTER (level BETWEEN 0 AND 3) AS max_level
FROM numbered GROUP BY endpoint_keyhash, burst
"""

_WARM_SQL = """
WITH warm AS (
  SELECT time AS t, avg(value) AS temperature FROM temp_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 85 GROUP BY time)
"""

PRESS_WEATHER_SQL = _WARM_SQL + """
, windy AS (
  SELECT ts AS t, avg(dbl_v) AS wind FROM telemetry
  WHERE key = 'windspeedms' AND dbl_v IS NOT NULL AND NOT isnan(dbl_v) GROUP BY ts)
SELECT endpoint_keyhash, timestamp, level, temperature, make_timestamp(warm.t * 1000000) AS temperature_time,
       wind, make_timestamp(windy.t * 1000) AS wind_time
FROM level_logs ASOF LEFT JOIN warm ON timestamp >= warm.t ASOF LEFT JOIN windy ON timestamp * 1000 >= windy.t
"""

HEAT_EFFECT_SQL = _WARM_SQL + """
, presses AS (
  SELECT endpoint_keyhash, level, temperature, (timestamp + 10800) // 3600 % 24 AS hour
  FROM level_logs ASOF JOIN warm ON timestamp >= warm.t WHERE level BETWEEN 0 AND 3),
centred AS (
  SELECT *, level - avg(level) OVER w AS y, temperature - avg(temperature) OVER w AS x,
         max(temperature) OVER w > min(temperature) OVER w AS differ
  FROM presses WINDOW w AS (PARTITION BY endpoint_keyhash, hour))
SELECT endpoint_keyhash, count(*) AS presses,
       CASE WHEN min(temperature) < max(temperature) THEN covar_pop(level, temperature) / var_pop(temperature) END
         AS plain_effect,
       sum(x * y) FILTER (differ) / sum(x * x) FILTER (differ) AS effect
FROM centred GROUP BY endpoint_keyhash
"""

DAILY_LEVELS_AND_WEATHER_SQL = """
WITH warm AS (
  SELECT make_timestamp((time + 10800) * 1000000)::DATE AS date, avg(value) AS temperature
  FROM temp_readings WHERE NOT isnan(value) GROUP BY ALL),
windy AS (
  SELECT make_timestamp((ts + 10800000) * 1000)::DATE AS date, avg(dbl_v) AS wind
  FROM telemetry WHERE key = 'windspeedms' AND NOT isnan(dbl_v) GROUP BY ALL),
presses AS (
  SELECT date, count(*) AS presses, avg(level) FILTER (level BETWEEN 0 AND 3) AS mean_level
  FROM level_logs WHERE date IS NOT NULL GROUP BY date)
SELECT * FROM presses LEFT JOIN warm USING (date) LEFT JOIN windy USING (date)
"""

LIVE_ANNOYANCE_BOARD_SQL = """
WITH presses AS (
  SELECT endpoint_keyhash, timestamp // 600 * 600 AS w, count(*) AS presses,
         avg(level) FILTER (level BETWEEN 0 AND 3) AS mean_level
  FROM level_logs GROUP BY ALL),
warm AS (
  SELECT w, avg(value) AS temperature FROM (SELECT DISTINCT w FROM presses) AS windows
  JOIN temp_readings ON time >= w - 3000 AND time < w + 600 WHERE NOT isnan(value) GROUP BY w)
SELECT endpoint_keyhash, make_timestamp(w * 1000000) AS window_start, presses, mean_level, temperature
FROM presses LEFT JOIN warm USING (w)
"""
