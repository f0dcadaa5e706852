"""Fixed-width time buckets counted from an origin.

Bucket ``i`` runs from ``origin + i*width`` to ``origin + (i+1)*width``.  The
three reports that use buckets differ in their edge rules, so each rule is its
own function; all of them compute the bucket index arithmetically (no range
join), aggregate per index, and attach empty buckets from a generated grid
whose size depends on the time span, never on the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import format_epoch_seconds, nan_to_null, range_label

WEEK_MS = 604_800_000
DAY_MS = 86_400_000
HOUR_S = 3_600
# Monday 2017-05-22 00:00 UTC, the origin of the weekly report.
WEEKLY_ORIGIN_MS = 1_495_411_200_000


def open_bucket_index(t: Column, origin, width) -> Column:
    """Index of the bucket strictly containing ``t``; null on an edge or before the origin."""
    off = t - F.lit(origin) if not isinstance(origin, Column) else t - origin
    return F.when((off > 0) & (off % F.lit(width) != 0), F.floor(off / F.lit(width)))


@dataclass(frozen=True)
class HourGrid:
    """Hours ``0..n`` from ``origin`` (epoch seconds), each an open interval."""

    origin: int
    n: int
    width: int = HOUR_S

    @property
    def size(self) -> int:
        return self.n + 1

    def bounds(self, t: Column) -> Column:
        """Plain range test covering every hour; Parquet can skip row groups with it."""
        return (t > F.lit(self.origin)) & (t < F.lit(self.origin + self.size * self.width))

    def index(self, t: Column) -> Column:
        """Hour strictly containing ``t`` (null on an edge or outside every hour)."""
        i = open_bucket_index(t, self.origin, self.width)
        return F.when(i <= self.n, i).cast("long")

    def start(self, i: Column) -> Column:
        """Start of hour ``i`` as a timestamp."""
        return F.timestamp_seconds(F.lit(self.origin) + i * F.lit(self.width))

    def start_millis(self, i: Column) -> Column:
        return (F.lit(self.origin) + i * F.lit(self.width)) * F.lit(1000)

    def table(self, spark: SparkSession) -> DataFrame:
        """Every hour as ``i``; generated in parallel by ``spark.range``."""
        return spark.range(0, self.size).withColumnRenamed("id", "i")


def hour_grid(readings: DataFrame, time_col: str = "time") -> HourGrid | None:
    """The grid spanned by a reading table: origin = first time, n = whole hours to the last.

    Only the table's minimum and maximum reach the driver.  No readings, no grid.
    """
    lo, hi = readings.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return None
    return HourGrid(origin=int(lo), n=int((hi - lo) // HOUR_S))


def hourly_means(readings: DataFrame, grid: HourGrid, value_col: str = "value",
                 time_col: str = "time") -> DataFrame:
    """Mean value of each hour of the grid, ``i, hour_start, tmp``; empty hours give null."""
    i = grid.index(F.col(time_col))
    means = (readings.where(grid.bounds(F.col(time_col)))
             .select(i.alias("i"), nan_to_null(value_col).alias("v"))
             .where(F.col("i").isNotNull())
             .groupBy("i").agg(F.avg("v").alias("tmp")))
    return (grid.table(readings.sparkSession).join(means, "i", "left")
            .select("i", grid.start(F.col("i")).alias("hour_start"), "tmp"))


def weekly_means(series: DataFrame, origin_ms: int = WEEKLY_ORIGIN_MS,
                 width_ms: int = WEEK_MS) -> DataFrame:
    """Mean per (entity_id, key) and completed week from a fixed origin.

    Week ``i`` of a series exists for ``0 <= i < n``, ``n`` being the whole
    weeks from the origin to the series' last reading.  Readings exactly on a
    week edge count in neither week; a week without values has a null mean.
    Output: ``Device, Time frame, Datatype, Avg value`` plus ``week`` for order.

    One scan: rows are aggregated per series and week (edge and pre-origin rows
    land in a null week that only contributes the last time), then per series
    into the last time and a map of week means, which holds at most one entry
    per week of the time span.  The full week list is generated from ``n`` and
    looked up in that map, so empty weeks need no join.
    """
    keys = ["entity_id", "key"]
    idx = open_bucket_index(F.col("ts"), origin_ms, width_ms)
    per_week = (series.select(*keys, "ts", idx.alias("week"), nan_to_null("dbl_v").alias("v"))
                .groupBy(*keys, "week")
                .agg(F.max("ts").alias("last_ts"), F.avg("v").alias("avg")))
    entry = F.when(F.col("week").isNotNull(), F.struct(F.col("week").cast("long"), "avg"))
    per_series = per_week.groupBy(*keys).agg(
        F.max("last_ts").alias("last_ts"),
        F.map_from_entries(F.collect_list(entry)).alias("means"))
    n = F.floor((F.col("last_ts") - F.lit(origin_ms)) / F.lit(width_ms))
    weeks = (per_series.where(n > 0)
             .select(*keys, "means",
                     F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("week")))
    start_s = (F.lit(origin_ms) + F.col("week") * F.lit(width_ms)) / 1000
    end_s = start_s + F.lit(width_ms // 1000)
    fmt = "dd.MM.yyyy HH:mm:ss"
    label = range_label(format_epoch_seconds(start_s.cast("long"), fmt),
                        format_epoch_seconds(end_s.cast("long"), fmt), "-")
    return weeks.select(F.col("entity_id").alias("Device"), label.alias("Time frame"),
                        F.col("key").alias("Datatype"),
                        F.element_at("means", F.col("week")).alias("Avg value"), "week")


def closed_daily_means(series: DataFrame, width_ms: int = DAY_MS,
                       offset_seconds: int = 0) -> DataFrame:
    """Mean per completed day counted from the first reading, both day edges closed.

    ``series`` has ``ts`` (ms) and ``value``; rows without a value are dropped
    first.  A reading exactly on an edge counts in both neighbouring days.
    Days without readings are dropped; ``n < 1`` gives no rows.  ``date`` is
    the day's start as ``dd.MM.yyyy`` at the given UTC offset.
    """
    clean = series.where(F.col("value").isNotNull())
    lo, hi = clean.agg(F.min("ts"), F.max("ts")).first()
    spark = series.sparkSession
    if lo is None or (hi - lo) // width_ms < 1:
        return spark.createDataFrame([], "date string, avg_value double, day long")
    n = (hi - lo) // width_ms
    off = F.col("ts") - F.lit(lo)
    i = F.floor(off / F.lit(width_ms))
    days = F.when((off % F.lit(width_ms) == 0) & (i > 0), F.array(i - 1, i)).otherwise(F.array(i))
    per_day = (clean.select(F.explode(days).alias("day"), "value")
               .where(F.col("day") < n)
               .groupBy("day").agg(F.avg("value").alias("avg_value")))
    start_s = ((F.lit(lo) + F.col("day") * F.lit(width_ms)) / 1000).cast("long")
    return per_day.select(format_epoch_seconds(start_s, "dd.MM.yyyy", offset_seconds)
                          .alias("date"), "avg_value", "day")
