"""Level events against outdoor temperature, and level tallies.

All hourly jobs share one set-up: the temperature record's hour grid (origin =
first reading, whole hours to the last), the hourly means on that grid, and
the events of one endpoint (default: the busiest) that fall strictly inside an
hour.  The pipeline job also stores the hourly table as a snapshot, posts one
telemetry body per hour and records the delivery statuses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir, standing_dir
from sensorlake.operators import buckets, levels
from sensorlake.sinks import (
    DryRunTransport, append_by_name, deliver, read_snapshot, write_snapshot,
)
from sensorlake.sources import read_tables_dir

DEFAULT_DAY = dt.date(2017, 7, 7)

MATRIX_COLUMNS = ["hour_start", "tmp", *levels.LEVEL_COLUMNS]


@dataclass
class HourlySetup:
    grid: buckets.HourGrid | None
    hourly: DataFrame | None
    events: DataFrame
    endpoint: str | None


def hourly_setup(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                 all_endpoints: bool = False) -> HourlySetup:
    readings = read_tables_dir(spark, tables_dir, "temp_readings")
    events = read_tables_dir(spark, tables_dir, "level_logs")
    if not all_endpoints:
        endpoint = endpoint if endpoint is not None else levels.busiest_endpoint(events)
        events = events.where(F.col("endpoint_keyhash") == F.lit(endpoint))
    grid = buckets.hour_grid(readings)
    hourly = buckets.hourly_means(readings, grid) if grid else None
    return HourlySetup(grid, hourly, events, endpoint)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


MATRIX_SCHEMA = ("hour_start timestamp, tmp double, level_0 bigint, level_1 bigint, "
                 "level_2 bigint, level_3 bigint")


def setup_matrix(setup: HourlySetup, keep_total: bool = False, keys: tuple[str, ...] = ()
                 ) -> DataFrame | None:
    """The hourly level table of a set-up (None when there are no readings)."""
    if setup.grid is None:
        return None
    aligned = levels.events_in_hours(setup.events, setup.grid)
    return levels.level_matrix(aligned, setup.hourly, setup.grid, keys, keep_total)


def hourly_temperature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of every hour from the first reading, empty hours included."""
    readings = read_tables_dir(spark, tables_dir, "temp_readings")
    grid = buckets.hour_grid(readings)
    if grid is None:
        return _empty(spark, "hour_start timestamp, tmp double")
    return buckets.hourly_means(readings, grid).select("hour_start", "tmp")


def events_to_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event (all endpoints) with the hour strictly containing it and its mean."""
    s = hourly_setup(spark, tables_dir, all_endpoints=True)
    if s.grid is None:
        return _empty(spark, "endpoint_keyhash string, timestamp bigint, level int, "
                             "hour_start timestamp, tmp double")
    aligned = levels.events_in_hours(s.events, s.grid)
    joined = levels.with_hour_means(aligned, s.hourly, s.grid, "inner")
    return joined.select("endpoint_keyhash", "timestamp", "level",
                         s.grid.start(F.col("i")).alias("hour_start"), "tmp")


def hourly_level_counts(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                        ) -> DataFrame:
    """Events per hour and level value at one endpoint (default: the busiest)."""
    s = hourly_setup(spark, tables_dir, endpoint)
    if s.grid is None:
        return _empty(spark, "hour_start timestamp, level int, events bigint")
    aligned = levels.events_in_hours(s.events, s.grid)
    return levels.hourly_level_rows(aligned, s.grid).select("hour_start", "level", "events")


def hourly_level_shares(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                        ) -> DataFrame:
    """Per hour and level 0..3: total events, level events, share and percent label."""
    s = hourly_setup(spark, tables_dir, endpoint)
    if s.grid is None:
        return _empty(spark, "hour_start timestamp, level int, total bigint, events bigint, "
                             "share double, share_label string")
    aligned = levels.events_in_hours(s.events, s.grid)
    return levels.level_shares(aligned, s.grid).drop("i")


def hourly_level_matrix(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                        ) -> DataFrame:
    """The hourly level and temperature table, computed without side effects."""
    m = setup_matrix(hourly_setup(spark, tables_dir, endpoint))
    return _empty(spark, MATRIX_SCHEMA) if m is None else m.select(*MATRIX_COLUMNS)


@dataclass
class LevelTemperatureRun:
    matrix: DataFrame
    statuses: DataFrame | None
    snapshot: str


def run_level_temperature(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                          transport=None, work_dir: str | None = None) -> LevelTemperatureRun:
    """Hourly level/temperature pipeline: snapshot the table, post one body per hour.

    The snapshot is what later jobs (charts, scatter points) read.  Bodies are
    posted from the executors by ``transport`` (dry run when none is given)
    and one status per body is stored next to the snapshot.
    """
    work_dir = work_dir or new_run_dir(spark, "hourly_level_temperature")
    s = hourly_setup(spark, tables_dir, endpoint)
    m = setup_matrix(s)
    if m is None:
        return LevelTemperatureRun(_empty(spark, MATRIX_SCHEMA), None, "")
    stored = write_snapshot(m.withColumn("origin", F.lit(s.grid.origin)), f"{work_dir}/snapshot")
    bodies = levels.envelopes(stored, s.grid)
    statuses = deliver(bodies, "body", ["ts"], transport or DryRunTransport(),
                       f"{work_dir}/deliveries")
    return LevelTemperatureRun(stored.select(*MATRIX_COLUMNS), statuses, f"{work_dir}/snapshot")


def scatter_points_from_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The chart job: scatter points read from a stored hourly level snapshot."""
    return levels.scatter_points(read_snapshot(spark, snapshot))


def hourly_level_temperature(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                             transport=None) -> DataFrame:
    """Per hour with events at one endpoint: mean temperature and level 0..3 counts.

    Runs the whole pipeline: snapshot, one posted body per hour, delivery statuses.
    """
    return run_level_temperature(spark, tables_dir, endpoint, transport).matrix


def hourly_level_envelopes(spark: SparkSession, tables_dir: str, endpoint: str | None = None,
                           transport=None, status_path: str | None = None) -> DataFrame:
    """One telemetry body per hour with events; each is posted and its status stored."""
    s = hourly_setup(spark, tables_dir, endpoint)
    m = setup_matrix(s)
    if m is None:
        return _empty(spark, "ts bigint, body string")
    bodies = levels.envelopes(m, s.grid)
    status_path = status_path or new_run_dir(spark, "hourly_level_envelopes")
    statuses = deliver(bodies, "body", ["ts"], transport or DryRunTransport(), status_path)
    return statuses.select(F.col("delivery_id").cast("long").alias("ts"), "body")


def complete_level_hours(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                         ) -> DataFrame:
    """Hours of the level table with a temperature and all four level counts."""
    return levels.complete_hours(hourly_level_matrix(spark, tables_dir, endpoint))


def masked_level_matrix(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                        ) -> DataFrame:
    """The level table with every value of 25 or more blanked; rows kept."""
    return levels.mask_at_least(hourly_level_matrix(spark, tables_dir, endpoint))


def level_scatter_points(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                         ) -> DataFrame:
    """Chart points (tmp, level, count) of complete hours after masking large values."""
    return levels.scatter_points(hourly_level_matrix(spark, tables_dir, endpoint))


def level_temperature_correlation(spark: SparkSession, tables_dir: str,
                                  endpoint: str | None = None) -> DataFrame:
    """Per level 0..3: Pearson r between the hour's mean temperature and its count."""
    complete = levels.complete_hours(hourly_level_matrix(spark, tables_dir, endpoint))
    return levels.level_temperature_correlation(complete)


def level_share_trend(spark: SparkSession, tables_dir: str, endpoint: str | None = None
                      ) -> DataFrame:
    """Per level 0..3: least-squares line of the hour's level share against temperature."""
    s = hourly_setup(spark, tables_dir, endpoint)
    m = setup_matrix(s, keep_total=True)
    if m is None:
        m = _empty(spark, MATRIX_SCHEMA + ", total bigint")
    return levels.level_share_trend(m)


def endpoint_hourly_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly level table of every endpoint at once."""
    s = hourly_setup(spark, tables_dir, all_endpoints=True)
    m = setup_matrix(s, keys=("endpoint_keyhash",))
    if m is None:
        return _empty(spark, "endpoint_keyhash string, " + MATRIX_SCHEMA)
    return m.select("endpoint_keyhash", *MATRIX_COLUMNS)


def level_matrix_snapshot_append(spark: SparkSession, tables_dir: str,
                                 endpoint: str | None = None, snapshot: str | None = None
                                 ) -> DataFrame:
    """Append this run's hourly rows, by column name, to a chart snapshot; return it.

    By default the snapshot belongs to the folder of tables, so every run adds to it.
    """
    s = hourly_setup(spark, tables_dir, endpoint)
    m = setup_matrix(s)
    snapshot = snapshot or standing_dir(spark, "level_matrix_snapshot", tables_dir)
    rows = (_empty(spark, MATRIX_SCHEMA) if m is None else m.select(*MATRIX_COLUMNS))
    run = rows.withColumns({"endpoint_keyhash": F.lit(s.endpoint),
                            "run_at": F.current_timestamp()})
    return append_by_name(run, snapshot)


def _level_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables_dir(spark, tables_dir, "level_logs")


def level_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events at each level 3, 2, 1 and 0 over all endpoints and dates (0 if never seen)."""
    return levels.level_tallies(_level_logs(spark, tables_dir))


def level_daily_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date and endpoint: all events and the count at each level 0..3."""
    return levels.daily_tallies(_level_logs(spark, tables_dir))


def level_events_on_date(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Level events whose stored date is the given day."""
    return levels.on_date(_level_logs(spark, tables_dir), day)


def events_on_date_count(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """How many level events were logged on the given day, all levels together."""
    return levels.on_date(_level_logs(spark, tables_dir), day).agg(
        F.count(F.lit(1)).alias("events"))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.
_HOURS_SQL = """
WITH e AS (SELECT min(time) AS o, (max(time) - min(time)) // 3600 AS n FROM temp_readings),
h AS (SELECT r.i, e.o + 3600 * r.i AS s FROM e, range(0, e.n + 1) r(i)),
m AS (SELECT h.i, avg(CASE WHEN isnan(t.value) THEN NULL ELSE t.value END) AS tmp
      FROM h JOIN temp_readings t ON t.time > h.s AND t.time < h.s + 3600 GROUP BY h.i),
hourly AS (SELECT h.i, h.s, m.tmp FROM h LEFT JOIN m USING (i))
"""

HOURLY_TEMPERATURE_MEANS_SQL = _HOURS_SQL + """
SELECT make_timestamp(s * 1000000) AS hour_start, tmp FROM hourly
"""

_BUSIEST = """, ep AS (SELECT endpoint_keyhash FROM level_logs GROUP BY 1
               ORDER BY count(*) DESC, endpoint_keyhash LIMIT 1),
ev AS (SELECT l.*, hourly.i, hourly.s, hourly.tmp FROM level_logs l JOIN hourly
       ON l.timestamp > hourly.s AND l.timestamp < hourly.s + 3600
       WHERE l.endpoint_keyhash = (SELECT endpoint_keyhash FROM ep))
"""

HOURLY_LEVEL_TEMPERATURE_SQL = _HOURS_SQL + _BUSIEST + """
SELECT make_timestamp(s * 1000000) AS hour_start, any_value(tmp) AS tmp,
       nullif(count(*) FILTER (WHERE level = 0), 0) AS level_0,
       nullif(count(*) FILTER (WHERE level = 1), 0) AS level_1,
       nullif(count(*) FILTER (WHERE level = 2), 0) AS level_2,
       nullif(count(*) FILTER (WHERE level = 3), 0) AS level_3
FROM ev GROUP BY s
"""

HOURLY_LEVEL_COUNTS_SQL = _HOURS_SQL + _BUSIEST + """
SELECT make_timestamp(s * 1000000) AS hour_start, level, count(*) AS events FROM ev GROUP BY s, level
"""

HOURLY_LEVEL_SHARES_SQL = _HOURS_SQL + _BUSIEST + """
, t AS (SELECT s, count(*) AS total FROM ev GROUP BY s),
c AS (SELECT s, level, count(*) AS events FROM ev WHERE level BETWEEN 0 AND 3 GROUP BY s, level)
SELECT make_timestamp(s * 1000000) AS hour_start, level, total, events,
       events / total AS share, printf('%.1f', (events / total) * 100) || '%' AS share_label
FROM c JOIN t USING (s)
"""

EVENTS_TO_HOURS_SQL = _HOURS_SQL + """
SELECT l.endpoint_keyhash, l.timestamp, l.level, make_timestamp(hourly.s * 1000000) AS hour_start,
       hourly.tmp
FROM level_logs l JOIN hourly ON l.timestamp > hourly.s AND l.timestamp < hourly.s + 3600
"""

LEVEL_TALLIES_SQL = """
SELECT v.level, count(l.level) AS events
FROM (VALUES (3), (2), (1), (0)) v(level) LEFT JOIN level_logs l ON l.level = v.level
GROUP BY v.level
"""

LEVEL_DAILY_TALLIES_SQL = """
SELECT date, endpoint_keyhash, count(*) AS events,
       count(*) FILTER (WHERE level = 0) AS level_0, count(*) FILTER (WHERE level = 1) AS level_1,
       count(*) FILTER (WHERE level = 2) AS level_2, count(*) FILTER (WHERE level = 3) AS level_3
FROM level_logs WHERE date IS NOT NULL GROUP BY date, endpoint_keyhash
"""

LEVEL_EVENTS_ON_DATE_SQL = "SELECT * FROM level_logs WHERE date = DATE '2017-07-07'"

EVENTS_ON_DATE_COUNT_SQL = "SELECT count(*) AS events FROM level_logs WHERE date = DATE '2017-07-07'"

_MATRIX_SQL = _HOURS_SQL + _BUSIEST + """
, mx AS (SELECT s, make_timestamp(s * 1000000) AS hour_start, any_value(tmp) AS tmp,
         count(*) AS total,
         nullif(count(*) FILTER (WHERE level = 0), 0) AS level_0,
         nullif(count(*) FILTER (WHERE level = 1), 0) AS level_1,
         nullif(count(*) FILTER (WHERE level = 2), 0) AS level_2,
         nullif(count(*) FILTER (WHERE level = 3), 0) AS level_3
         FROM ev GROUP BY s)
"""

COMPLETE_LEVEL_HOURS_SQL = _MATRIX_SQL + """
SELECT hour_start, tmp, level_0, level_1, level_2, level_3 FROM mx
WHERE tmp IS NOT NULL AND level_0 IS NOT NULL AND level_1 IS NOT NULL
  AND level_2 IS NOT NULL AND level_3 IS NOT NULL
"""

MASKED_LEVEL_MATRIX_SQL = _MATRIX_SQL + """
SELECT hour_start, CASE WHEN tmp < 25 THEN tmp END AS tmp,
       CASE WHEN level_0 < 25 THEN level_0 END AS level_0,
       CASE WHEN level_1 < 25 THEN level_1 END AS level_1,
       CASE WHEN level_2 < 25 THEN level_2 END AS level_2,
       CASE WHEN level_3 < 25 THEN level_3 END AS level_3
FROM mx
"""

LEVEL_SCATTER_POINTS_SQL = _MATRIX_SQL + """
, c AS (SELECT * FROM mx WHERE tmp IS NOT NULL AND level_0 IS NOT NULL AND level_1 IS NOT NULL
        AND level_2 IS NOT NULL AND level_3 IS NOT NULL AND tmp < 25),
p AS (SELECT hour_start, tmp, 0 AS level, level_0 AS events FROM c
      UNION ALL SELECT hour_start, tmp, 1, level_1 FROM c
      UNION ALL SELECT hour_start, tmp, 2, level_2 FROM c
      UNION ALL SELECT hour_start, tmp, 3, level_3 FROM c)
SELECT hour_start, tmp, level, events FROM p WHERE events < 25
"""

_CORR = """
SELECT {k} AS level, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND min(tmp) < max(tmp) AND min(level_{k}) < max(level_{k})
            THEN corr(tmp, level_{k}) END AS pearson_r
FROM c"""

LEVEL_TEMPERATURE_CORRELATION_SQL = _MATRIX_SQL + """
, c AS (SELECT * FROM mx WHERE tmp IS NOT NULL AND level_0 IS NOT NULL
        AND level_1 IS NOT NULL AND level_2 IS NOT NULL AND level_3 IS NOT NULL)
""" + " UNION ALL ".join(_CORR.format(k=k) for k in range(4))

_TREND = """
SELECT {k} AS level, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND min(tmp) < max(tmp)
            THEN regr_slope(coalesce(level_{k}, 0) / total, tmp) END AS slope,
       CASE WHEN count(*) >= 2 AND min(tmp) < max(tmp)
            THEN regr_intercept(coalesce(level_{k}, 0) / total, tmp) END AS intercept
FROM t"""

LEVEL_SHARE_TREND_SQL = _MATRIX_SQL + """
, t AS (SELECT * FROM mx WHERE tmp IS NOT NULL)
""" + " UNION ALL ".join(_TREND.format(k=k) for k in range(4))

HOURLY_LEVEL_ENVELOPES_SQL = _MATRIX_SQL + """
SELECT s * 1000 AS ts,
       '{"ts":' || (s * 1000) || ',"values":{' || concat_ws(',',
           CASE WHEN level_0 IS NOT NULL THEN '"type0":' || level_0 END,
           CASE WHEN level_1 IS NOT NULL THEN '"type1":' || level_1 END,
           CASE WHEN level_2 IS NOT NULL THEN '"type2":' || level_2 END,
           CASE WHEN level_3 IS NOT NULL THEN '"type3":' || level_3 END) || '}}' AS body
FROM mx
"""

ENDPOINT_HOURLY_LEVELS_SQL = _HOURS_SQL + """
, ev AS (SELECT l.*, hourly.s, hourly.tmp FROM level_logs l JOIN hourly
         ON l.timestamp > hourly.s AND l.timestamp < hourly.s + 3600)
SELECT endpoint_keyhash, make_timestamp(s * 1000000) AS hour_start, any_value(tmp) AS tmp,
       nullif(count(*) FILTER (WHERE level = 0), 0) AS level_0,
       nullif(count(*) FILTER (WHERE level = 1), 0) AS level_1,
       nullif(count(*) FILTER (WHERE level = 2), 0) AS level_2,
       nullif(count(*) FILTER (WHERE level = 3), 0) AS level_3
FROM ev GROUP BY endpoint_keyhash, s
"""
