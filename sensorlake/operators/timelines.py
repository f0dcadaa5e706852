"""Steps over time in which a row depends on the rows before or after it.

A busy key's rows never meet in one task.  Rows are first reduced to one per key and
instant; then each stretch of time is ordered on its own, and what reaches over its edge (a
burst that goes on, the last reading) is carried from a summary with one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stretches of time that are ordered by one task each: a day of seconds, an hour of milliseconds.
RANGE_SECONDS = 86_400
HOUR_S = 3_600


def bursts(events: DataFrame, key: str, gap_seconds: int, aggregates: dict[str, Column],
           merges: dict[str, Column], time_col: str = "timestamp",
           range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """Join events of a key that follow each other within ``gap_seconds``.

    Returns one row per burst: ``key``, burst (from 1 in time order), start_s and end_s
    (first and last ``time_col``) and ``aggregates`` of its rows.  These are first computed
    per second; ``merges`` says how they combine.
    """
    seconds = (events.groupBy(key, F.col(time_col).alias("t")).agg(*[a.alias(n) for n, a in aggregates.items()])
               .withColumn("range", F.floor(F.col("t") / range_seconds)))
    inside = Window.partitionBy(key, "range").orderBy("t")
    starts = (F.col("t") - F.lag("t").over(inside) > gap_seconds).cast("int")
    marked = seconds.withColumn("starts", F.coalesce(starts, F.lit(0)))
    along = Window.partitionBy(key).orderBy("range")
    ranges = (marked.groupBy(key, "range").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                               F.sum("starts").alias("within"))
              .withColumn("opens", F.coalesce((F.col("first") - F.lag("last").over(along) > gap_seconds).cast("int"),
                                              F.lit(1))))
    # Bursts begun up to the first row of a range, that row included.
    begun = F.sum(F.col("opens") + F.col("within")).over(along) - F.col("within")
    numbered = marked.join(ranges.select(key, "range", begun.alias("begun")), [key, "range"])
    burst = F.col("begun") + F.sum("starts").over(inside)
    return (numbered.withColumn("burst", burst).groupBy(key, "burst")
            .agg(F.min("t").alias("start_s"), F.max("t").alias("end_s"), *[m.alias(n) for n, m in merges.items()]))


def last_known(times: DataFrame, readings: DataFrame, range_width: int) -> DataFrame:
    """For each time the latest reading at or before it, however old.

    ``times`` has distinct ``t``; ``readings`` has ``t`` and ``value``, and readings of the
    same time count as their mean.  Returns t, value and value_t (the reading's time), both
    null before the first reading.
    """
    means = readings.groupBy("t").agg(F.avg("value").alias("value"))
    range_ = F.floor(F.col("t") / range_width).alias("range")
    reading = F.struct(F.col("t").alias("value_t"), "value")
    known = means.select("t", range_, reading.alias("reading"))
    both = known.unionByName(times.select("t", range_), allowMissingColumns=True)
    # At the same time the reading stands before the row that asks for it.
    before = Window.partitionBy("range").orderBy("t", F.col("reading").isNull())
    ends = known.groupBy("range").agg(F.max("reading").alias("end"))
    ranges = both.select("range").distinct().join(ends, "range", "left")
    # One row per stretch of time, so ordering all of them is little work.
    earlier = F.last("end", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    found = (both.withColumn("asks", F.col("reading").isNull())
             .withColumn("reading", F.last("reading", ignorenulls=True).over(before)).where("asks")
             .join(ranges.select("range", earlier.alias("carried")), "range")
             .withColumn("reading", F.coalesce("reading", "carried")))
    return found.select("t", "reading.value", "reading.value_t")


def known_hours(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ``value`` per key and clock hour that has one; ``hour`` counts hours since 1970."""
    return readings.groupBy(*keys, F.floor(F.col("time") / HOUR_S).alias("hour")).agg(F.avg("value").alias("value"))


def filled_hours(hours: DataFrame, keys: list[str]) -> DataFrame:
    """Every hour from a key's first known one to its last, with ``measured`` and ``value``.

    An hour between two known ones lies on the straight line between them.  ``hours`` has
    one row per key and known hour, so a key's rows are few however many readings it has.
    """
    ahead = Window.partitionBy(*keys).orderBy("hour")
    spans = (hours.withColumn("next_hour", F.coalesce(F.lead("hour").over(ahead), F.col("hour") + 1))
             .withColumn("next_value", F.lead("value").over(ahead)))
    steps = spans.select(*keys, F.col("hour").alias("start"), "next_hour", "value", "next_value",
                         F.explode(F.sequence(F.col("hour"), F.col("next_hour") - 1)).alias("hour"))
    since, left = F.col("hour") - F.col("start"), F.col("next_hour") - F.col("hour")
    between = (F.col("value") * left + F.col("next_value") * since) / (since + left)
    return steps.select(*keys, "hour", (since == 0).alias("measured"),
                        F.when(since == 0, F.col("value")).otherwise(between).alias("value"))
