"""Daily weather observation report and its building blocks.

The pipeline reads observations as JSON lines with a declared schema (NaN
turned into null on input), publishes the four notebook views and returns the
one-row report; the report's aggregates come from a single scan.  Stored
tables in Parquet use the same readers with ``format="parquet"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir, standing_dir, table_source
from sensorlake.operators import observations as ops
from sensorlake.sinks import write_jsonl, write_table
from sensorlake.sinks.latest import MergeRule, merge_ranked
from sensorlake.sources import parse_observation_documents, read_observations, read_tables_dir

REPORT_YEAR = 2015
REPORT_MONTH = 5


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, **{"format": "parquet", **table_source(tables_dir, "observations")})


def hot_days(spark: SparkSession, tables_dir: str, above: float = ops.HOT_ABOVE) -> DataFrame:
    """Observation rows of type tmax above the threshold (default 20)."""
    return ops.hot_days(_obs(spark, tables_dir), above)


def cold_days(spark: SparkSession, tables_dir: str, below: float = ops.COLD_BELOW) -> DataFrame:
    """Observation rows of type tmin below the threshold (default -20)."""
    return ops.cold_days(_obs(spark, tables_dir), below)


def precipitation_days(spark: SparkSession, tables_dir: str, at_least: float = 0.0) -> DataFrame:
    """Observation rows of type rrday at or above the threshold (0 counts; negative is none)."""
    return ops.precipitation_days(_obs(spark, tables_dir), at_least)


def snow_cover_days(spark: SparkSession, tables_dir: str, at_least: float = 0.0) -> DataFrame:
    """Observation rows of type snow at or above the threshold (0 counts; negative is none)."""
    return ops.snow_cover_days(_obs(spark, tables_dir), at_least)


def daily_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mean temperature (tday) rows as recorded."""
    return ops.daily_temperatures(_obs(spark, tables_dir))


def observations_in_month(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
                          month: int = REPORT_MONTH) -> DataFrame:
    """Observation rows whose time text starts with a full timestamp in the month."""
    # Rows are copied as stored, NaN included.
    raw = read_tables_dir(spark, tables_dir, "observations")
    return ops.in_month(raw, year, month)


def observation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of observation rows."""
    return ops.observation_count(_obs(spark, tables_dir))


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of observation rows per type (exact text)."""
    return ops.count_by_type(_obs(spark, tables_dir))


def observation_days(spark: SparkSession, tables_dir: str, types_per_day: int = 5) -> DataFrame:
    """Observation rows divided by the types per day (not distinct dates)."""
    return ops.observation_days(_obs(spark, tables_dir), types_per_day)


def observation_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest well-formed time text and the span label joining them."""
    return ops.observation_span(_obs(spark, tables_dir))


def month_mean_temperature(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
                           month: int = REPORT_MONTH) -> DataFrame:
    """Mean daily temperature over the tday rows of one month."""
    return ops.month_mean(_obs(spark, tables_dir), year, month)


def overall_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every tday row, whatever its date."""
    return ops.overall_mean(_obs(spark, tables_dir))


def observations_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n observation rows by time, place, type and value."""
    return ops.preview(_obs(spark, tables_dir), n)


def weather_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the four notebook views and return their rows via SQL."""
    ops.register_views(spark, _obs(spark, tables_dir))
    return ops.views_contents(spark)


def observations_validation(spark: SparkSession, tables_dir: str,
                            quarantine: str | None = None) -> DataFrame:
    """Rule counts over the rows as stored; per-row rule breakers go to quarantine."""
    raw = read_tables_dir(spark, tables_dir, "observations")
    quarantine = quarantine or new_run_dir(spark, "observations_quarantine")
    write_table(ops.broken_rows(raw), quarantine)
    return ops.validation_counts(raw)


def monthly_observation_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place, type and yyyy-MM: mean value and number of values."""
    return ops.monthly_means(_obs(spark, tables_dir))


def extreme_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and year: hot, cold, precipitation and snow-cover day counts."""
    return ops.extreme_day_counts(_obs(spark, tables_dir))


def run_weather_report(spark: SparkSession, observations_path: str, year: int = REPORT_YEAR,
                       month: int = REPORT_MONTH, format: str = "json") -> DataFrame:
    """The report pipeline: read observations, publish views, return the one-row summary."""
    return _report(spark, read_observations(spark, observations_path, format=format), year, month)


def _report(spark: SparkSession, obs: DataFrame, year: int, month: int) -> DataFrame:
    ops.register_views(spark, obs)
    return ops.weather_report(obs, year, month)


def daily_weather_report(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
                         month: int = REPORT_MONTH) -> DataFrame:
    """One-row weather summary of the stored observations table (see run_weather_report)."""
    return _report(spark, _obs(spark, tables_dir), year, month)


def run_xml_to_jsonl(spark: SparkSession, docs: DataFrame, output: str,
                     bad_documents: str) -> DataFrame:
    """Parse XML documents, write the rows as JSON lines (Time, Type, Value) and
    the ids of documents that are not well-formed to ``bad_documents``.

    Returns the parsed rows with their document id and position, as written.
    """
    parsed = parse_observation_documents(docs)
    rows_path = f"{output}_rows"
    write_table(parsed, rows_path)
    stored = spark.read.parquet(rows_path)
    write_table(stored.where(~F.col("well_formed")).select("doc_id", "error"), bad_documents)
    rows = stored.where(F.col("well_formed")).select("doc_id", "position", "Time", "Type",
                                                     "Value")
    write_jsonl(rows.select("Time", "Type", "Value"), output)
    return rows


def _newest_download() -> Column:
    return F.struct("fetched_at", "doc_id")


MERGED_OBSERVATIONS = MergeRule(
    "place string, time string, type string, value double, doc_id bigint, fetched_at timestamp",
    ("place", "time", "type"), _newest_download)


def merged_xml_observations(spark: SparkSession, tables_dir: str, table: str | None = None,
                            bad_documents: str | None = None) -> DataFrame:
    """Merge downloaded XML documents into a table of current observations and return it.

    Each place, time and type keeps the value of the newest download that has one.  By
    default the table belongs to the folder of tables, so a second run builds on the first.
    Documents that are not well-formed XML are reported under ``bad_documents``.
    """
    docs = read_tables_dir(spark, tables_dir, "obs_xml")
    work = new_run_dir(spark, "merged_observations")
    write_table(parse_observation_documents(docs).join(docs.select("doc_id", "fetched_at"), "doc_id"), f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    write_table(parsed.where("not well_formed").select("doc_id", "fetched_at", "error"),
                bad_documents or f"{work}/bad_documents")
    whole = F.col("Time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    usable = parsed.where(whole & F.col("place").isNotNull() & F.col("Type").isNotNull() & F.col("Value").isNotNull())
    newest = F.max(F.struct("fetched_at", "doc_id", "position", F.col("Value").alias("value")))
    best = usable.groupBy("place", F.col("Time").alias("time"), F.col("Type").alias("type")).agg(newest.alias("best"))
    return merge_ranked(best.select("place", "time", "type", "best.value", "best.doc_id", "best.fetched_at"),
                        table or standing_dir(spark, "merged_observations", tables_dir), MERGED_OBSERVATIONS)


def xml_observations_to_jsonl(spark: SparkSession, tables_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """XML observation documents as Time, Type, Value rows, written as JSON lines."""
    work_dir = work_dir or new_run_dir(spark, "xml_observations")
    docs = read_tables_dir(spark, tables_dir, "obs_xml")
    return run_xml_to_jsonl(spark, docs, f"{work_dir}/jsonl", f"{work_dir}/bad_documents")


_CLEAN = "(SELECT place, time, type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value " \
         "FROM observations)"
HOT_DAYS_SQL = f"SELECT * FROM {_CLEAN} WHERE type = 'tmax' AND value > 20"
COLD_DAYS_SQL = f"SELECT * FROM {_CLEAN} WHERE type = 'tmin' AND value < -20"
PRECIPITATION_DAYS_SQL = f"SELECT * FROM {_CLEAN} WHERE type = 'rrday' AND value >= 0"
SNOW_COVER_DAYS_SQL = f"SELECT * FROM {_CLEAN} WHERE type = 'snow' AND value >= 0"
DAILY_TEMPERATURES_SQL = f"SELECT * FROM {_CLEAN} WHERE type = 'tday'"
_MONTH_RE = r"^2015-05-[0-9]{2}\w[0-9]{2}:[0-9]{2}:[0-9]{2}\w"
OBSERVATIONS_IN_MONTH_SQL = (f"SELECT * FROM observations "
                             f"WHERE regexp_matches(time, '{_MONTH_RE}', 'i')")
OBSERVATION_COUNT_SQL = "SELECT count(*) AS observations FROM observations"
COUNT_BY_TYPE_SQL = "SELECT type, count(*) AS observations FROM observations GROUP BY type"
OBSERVATION_DAYS_SQL = "SELECT count(*) / 5.0 AS days FROM observations"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
OBSERVATION_SPAN_SQL = f"""
SELECT min(time) AS first_time, max(time) AS last_time, min(time) || ' - ' || max(time) AS span
FROM observations WHERE regexp_full_match(time, '{_ISO[1:-1]}')
"""
MONTH_MEAN_TEMPERATURE_SQL = (f"SELECT avg(value) AS mean FROM {_CLEAN} WHERE type = 'tday' "
                              f"AND regexp_matches(time, '{_MONTH_RE}', 'i')")
OVERALL_MEAN_TEMPERATURE_SQL = f"SELECT avg(value) AS mean FROM {_CLEAN} WHERE type = 'tday'"
WEATHER_VIEWS_SQL = f"""
SELECT 'snow_days' AS view, * FROM {_CLEAN} WHERE type = 'snow'
UNION ALL SELECT 'max_temps', * FROM {_CLEAN} WHERE type = 'tmax' AND value > 20
UNION ALL SELECT 'min_temps', * FROM {_CLEAN} WHERE type = 'tmin' AND value < -20
UNION ALL SELECT 'rain_days', * FROM {_CLEAN} WHERE type = 'rrday' AND value >= 0
"""
OBSERVATIONS_VALIDATION_SQL = f"""
WITH g AS (SELECT place, time, type, value, count(*) AS c FROM observations GROUP BY ALL)
SELECT 'bad_time' AS reason,
       coalesce(sum(c) FILTER (WHERE time IS NULL OR NOT regexp_full_match(time, '{_ISO[1:-1]}')), 0)::BIGINT AS rows FROM g
UNION ALL SELECT 'no_value', coalesce(sum(c) FILTER (WHERE value IS NULL OR isnan(value)), 0)::BIGINT FROM g
UNION ALL SELECT 'bad_type', coalesce(sum(c) FILTER (WHERE type IS NULL OR type NOT IN
                 ('rrday', 'tday', 'snow', 'tmin', 'tmax')), 0)::BIGINT FROM g
UNION ALL SELECT 'repeated', coalesce(sum(c - 1), 0)::BIGINT FROM g
"""
MONTHLY_OBSERVATION_MEANS_SQL = f"""
SELECT place, type, substr(time, 1, 7) AS month, avg(value) AS mean, count(value) AS "values"
FROM {_CLEAN} WHERE regexp_matches(time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY ALL
"""
EXTREME_DAY_COUNTS_SQL = f"""
SELECT place, substr(time, 1, 4) AS year,
       count(*) FILTER (WHERE type = 'tmax' AND value > 20) AS hot_days,
       count(*) FILTER (WHERE type = 'tmin' AND value < -20) AS cold_days,
       count(*) FILTER (WHERE type = 'rrday' AND value >= 0) AS rain_days,
       count(*) FILTER (WHERE type = 'snow' AND value >= 0) AS snow_days
FROM {_CLEAN} WHERE regexp_matches(time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') GROUP BY ALL
"""
DAILY_WEATHER_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM observations) AS observation_count,
       (SELECT count(*) / 5.0 FROM observations) AS observation_days,
       s.first_time, s.last_time, s.span,
       ({MONTH_MEAN_TEMPERATURE_SQL}) AS month_mean,
       ({OVERALL_MEAN_TEMPERATURE_SQL}) AS overall_mean
FROM ({OBSERVATION_SPAN_SQL}) s
"""
OBSERVATIONS_PREVIEW_SQL = f"""
SELECT * FROM {_CLEAN} ORDER BY time NULLS LAST, place NULLS LAST, type NULLS LAST,
       value NULLS LAST LIMIT 20
"""
