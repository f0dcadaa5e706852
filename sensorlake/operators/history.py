"""Telemetry values judged by their own series' recent history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import finite_or_null

DAY_MS = 86_400_000
HISTORY_DAYS = 28
LEAST_VALUES = 10
# Five standard deviations in median deviations, if values are normally distributed.
SPIKE_SPREADS = 7.413
SERIES = ["entity_id", "key"]


def weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    """Median of values that occur ``counts`` times; the mean of the middle two of an even number."""
    order = np.argsort(values, kind="stable")
    upto = np.cumsum(counts[order])
    low, high = np.searchsorted(upto, [(upto[-1] - 1) // 2, upto[-1] // 2], side="right")
    low, high = values[order[low]], values[order[high]]
    return low if low == high else low / 2 + high / 2


def series_numbers(telemetry: DataFrame) -> DataFrame:
    """A number (``series``) for every entity_id and key.  Store it: another run may number them otherwise."""
    return telemetry.select(*SERIES).distinct().withColumn("series", F.monotonically_increasing_id())


def numbered(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` with the number of their series in place of entity_id and key, which are long to shuffle."""
    same = [rows[c].eqNullSafe(numbers[c]) for c in SERIES]
    return rows.join(numbers, same).select("series", *(c for c in rows.columns if c not in SERIES))


def daily_limits(readings: DataFrame, days: int = HISTORY_DAYS, least: int = LEAST_VALUES) -> DataFrame:
    """Median and median deviation of each series' values over the ``days`` dates before a day.

    ``readings`` has series (a number), ts (ms) and value.  Days whose history has fewer than
    ``least`` values give no row.  A task gets one series' values of twice ``days`` dates,
    each value once per date with its count.
    """
    counted = (readings.groupBy("series", F.floor(F.col("ts") / DAY_MS).alias("day"), "value")
               .agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("day") / days)
    blocks = counted.withColumn("block", F.explode(F.array(own, own + 1)))

    def limits(t: pa.Table) -> pa.Table:
        day, value, n = (t[c].to_numpy() for c in ("day", "value", "n"))
        found = []
        for d in np.unique(day[day // days == t["block"][0].as_py()]).tolist():
            past = (day >= d - days) & (day < d)
            if n[past].sum() >= least:
                middle = weighted_median(value[past], n[past])
                found.append((d, middle, weighted_median(np.abs(value[past] - middle), n[past])))
        day, median, spread = zip(*found) if found else ((), (), ())
        return pa.table({"series": pa.array([t["series"][0].as_py()] * len(day), pa.int64()),
                         "day": pa.array(day, pa.int64()),
                         "median": pa.array(median, pa.float64()), "spread": pa.array(spread, pa.float64())})

    return blocks.groupBy("series", "block").applyInArrow(
        limits, "series bigint, day bigint, median double, spread double")


def with_limits(telemetry: DataFrame, limits: DataFrame) -> DataFrame:
    """Every telemetry row and whether it is a ``spike``; those have their day's ``median`` and ``spread``.

    Both tables have ``series`` in place of entity_id and key.
    """
    value = finite_or_null("dbl_v")
    spike = F.abs(value - F.col("median")) > F.col("spread") * SPIKE_SPREADS
    return (telemetry.withColumn("day", F.floor(F.col("ts") / DAY_MS)).join(limits, ["series", "day"], "left")
            .withColumn("spike", F.coalesce(spike, F.lit(False)))
            .withColumns({c: F.when(F.col("spike"), F.col(c)) for c in ("median", "spread")}))
