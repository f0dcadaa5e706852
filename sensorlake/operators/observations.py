"""Daily weather observations in long form: ``place, time (text), type, value``.

Five types a day per place: ``rrday`` (precipitation mm, -1 = none), ``tday``
(daily mean C), ``snow`` (depth cm, -1 = none), ``tmin`` and ``tmax`` (C).
Inputs are expected to have NaN already turned into null (see
``sources.observations``).  The one-row report is a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import full_iso_time, range_label, starts_with_date, time_in_month

OBSERVATION_TYPES = ("rrday", "tday", "snow", "tmin", "tmax")
OBSERVATION_COLUMNS = ["place", "time", "type", "value"]

# Thresholds of the extreme-day filters.
HOT_ABOVE = 20.0
COLD_BELOW = -20.0


def of_type(obs: DataFrame, type_: str) -> DataFrame:
    return obs.where(F.col("type") == type_)


def hot_days(obs: DataFrame, above: float = HOT_ABOVE) -> DataFrame:
    """``tmax`` rows with value > above."""
    return obs.where((F.col("type") == "tmax") & (F.col("value") > above))


def cold_days(obs: DataFrame, below: float = COLD_BELOW) -> DataFrame:
    """``tmin`` rows with value < below."""
    return obs.where((F.col("type") == "tmin") & (F.col("value") < below))


def precipitation_days(obs: DataFrame, at_least: float = 0.0) -> DataFrame:
    """``rrday`` rows with value >= at_least; zero counts, negative means none."""
    return obs.where((F.col("type") == "rrday") & (F.col("value") >= at_least))


def snow_cover_days(obs: DataFrame, at_least: float = 0.0) -> DataFrame:
    """``snow`` rows with value >= at_least; zero counts, negative means none."""
    return obs.where((F.col("type") == "snow") & (F.col("value") >= at_least))


def daily_temperatures(obs: DataFrame) -> DataFrame:
    """The ``tday`` rows as recorded (already daily means)."""
    return of_type(obs, "tday")


def in_month(obs: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose time text starts with a full timestamp in the month."""
    return obs.where(time_in_month("time", year, month))


def observation_count(obs: DataFrame) -> DataFrame:
    return obs.agg(F.count(F.lit(1)).alias("observations"))


def count_by_type(obs: DataFrame) -> DataFrame:
    return obs.groupBy("type").agg(F.count(F.lit(1)).alias("observations"))


def observation_days(obs: DataFrame, types_per_day: int = 5) -> DataFrame:
    """Row count divided by the types per day (true division), not distinct dates."""
    return obs.agg((F.count(F.lit(1)) / F.lit(float(types_per_day))).alias("days"))


def _span_columns():
    t = F.when(full_iso_time("time"), F.col("time"))
    first, last = F.min(t), F.max(t)
    return first, last, range_label(first, last, " - ")


def observation_span(obs: DataFrame) -> DataFrame:
    """Smallest and largest well-formed time text, and ``first - last``."""
    first, last, span = _span_columns()
    return obs.agg(first.alias("first_time"), last.alias("last_time"), span.alias("span"))


def month_mean(obs: DataFrame, year: int, month: int) -> DataFrame:
    return in_month(daily_temperatures(obs), year, month).agg(F.avg("value").alias("mean"))


def overall_mean(obs: DataFrame) -> DataFrame:
    """Mean of every ``tday`` row, whatever its date (there is no year filter)."""
    return daily_temperatures(obs).agg(F.avg("value").alias("mean"))


def weather_report(obs: DataFrame, year: int, month: int, types_per_day: int = 5) -> DataFrame:
    """One row: count, days, span, the month's mean and the overall mean, in one pass."""
    first, last, span = _span_columns()
    tday = F.col("type") == "tday"
    month_value = F.when(tday & time_in_month("time", year, month), F.col("value"))
    return obs.agg(
        F.count(F.lit(1)).alias("observation_count"),
        (F.count(F.lit(1)) / F.lit(float(types_per_day))).alias("observation_days"),
        first.alias("first_time"), last.alias("last_time"), span.alias("span"),
        F.avg(month_value).alias("month_mean"),
        F.avg(F.when(tday, F.col("value"))).alias("overall_mean"))


def preview(obs: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by time, place, type, value (nulls last); a top-n, not a sort."""
    return obs.orderBy(*[F.col(c).asc_nulls_last() for c in OBSERVATION_COLUMNS]).limit(n)


VIEW_NAMES = ("snow_days", "max_temps", "min_temps", "rain_days")


def register_views(spark: SparkSession, obs: DataFrame) -> None:
    """Publish the four notebook views.  ``snow_days`` has no value filter."""
    obs.createOrReplaceTempView("observations_clean")
    of_type(obs, "snow").createOrReplaceTempView("snow_days")
    hot_days(obs).createOrReplaceTempView("max_temps")
    cold_days(obs).createOrReplaceTempView("min_temps")
    precipitation_days(obs).createOrReplaceTempView("rain_days")


def views_contents(spark: SparkSession) -> DataFrame:
    """All registered views' rows, answered with SQL, tagged with the view name."""
    parts = [f"SELECT '{v}' AS view, place, time, type, value FROM {v}" for v in VIEW_NAMES]
    return spark.sql(" UNION ALL ".join(parts))


def validation_counts(obs: DataFrame) -> DataFrame:
    """Four rows ``(reason, rows)``: bad_time, no_value, bad_type, repeated (one shuffle).

    Rules are evaluated once per distinct row after grouping, weighted by its count.
    """
    per_row = rule_flags(obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("c")))

    def rows_if(flag):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("c"))), F.lit(0)).cast("long")

    totals = per_row.agg(rows_if("bad_time").alias("bad_time"),
                         rows_if("no_value").alias("no_value"),
                         rows_if("bad_type").alias("bad_type"),
                         F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long")
                         .alias("repeated"))
    return totals.select(F.expr(
        "stack(4, 'bad_time', bad_time, 'no_value', no_value, 'bad_type', bad_type, "
        "'repeated', repeated) as (reason, rows)"))


def rule_flags(obs: DataFrame) -> DataFrame:
    """Rows with one flag per rule: malformed time, missing value, unknown type."""
    return obs.withColumns({
        "bad_time": F.coalesce(~full_iso_time("time"), F.lit(True)),
        "no_value": F.col("value").isNull() | F.isnan("value"),
        "bad_type": F.coalesce(~F.col("type").isin(list(OBSERVATION_TYPES)), F.lit(True)),
    })


def broken_rows(obs: DataFrame) -> DataFrame:
    return rule_flags(obs).where(F.col("bad_time") | F.col("no_value") | F.col("bad_type"))


def monthly_means(obs: DataFrame) -> DataFrame:
    """Per (place, type, yyyy-MM): mean of the values and how many there are."""
    return (obs.where(starts_with_date("time"))
            .groupBy("place", "type", F.substring("time", 1, 7).alias("month"))
            .agg(F.avg("value").alias("mean"), F.count("value").alias("values")))


def extreme_day_counts(obs: DataFrame) -> DataFrame:
    """Per (place, year): hot, cold, precipitation and snow-cover day counts."""
    t, v = F.col("type"), F.col("value")
    return (obs.where(starts_with_date("time"))
            .groupBy("place", F.substring("time", 1, 4).alias("year"))
            .agg(F.count_if((t == "tmax") & (v > HOT_ABOVE)).cast("long").alias("hot_days"),
                 F.count_if((t == "tmin") & (v < COLD_BELOW)).cast("long").alias("cold_days"),
                 F.count_if((t == "rrday") & (v >= 0)).cast("long").alias("rain_days"),
                 F.count_if((t == "snow") & (v >= 0)).cast("long").alias("snow_days")))
