"""Thin out old telemetry: single readings become one summary per series and hour.

Readings and summaries share one form, so a table that was thinned before can be thinned
again: its summaries carry the number of readings, and their means are weighted by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import nan_to_null

HOUR_MS = 3_600_000
SERIES = ["entity_id", "entity_type", "key"]
SCHEMA = ("entity_id string, entity_type string, key string, ts bigint, readings bigint, "
          "min_value double, max_value double, mean_value double")


def as_readings(telemetry: DataFrame) -> DataFrame:
    """Every telemetry row with a value, as a summary of one reading."""
    value = F.coalesce(nan_to_null("dbl_v"), F.col("long_v").cast("double"))
    return (telemetry.select(*SERIES, "ts", F.lit(1).cast("bigint").alias("readings"), value.alias("min_value"))
            .where(F.col("min_value").isNotNull())
            .select("*", F.col("min_value").alias("max_value"), F.col("min_value").alias("mean_value")))


def thin(rows: DataFrame, cut_ms: int, thinned_to: int | None = None) -> DataFrame:
    """One row per series and hour before ``cut_ms``; later rows stay as they are.

    Rows before ``thinned_to``, the cut of an earlier run, are whole hours already: they
    are passed on without a shuffle.  Both cuts must be full hours.
    """
    for cut in (cut_ms, thinned_to or 0):
        if cut % HOUR_MS:
            raise ValueError(f"a cut must be a full hour, not {cut}")
    old = F.col("ts") < cut_ms
    final = F.lit(False) if thinned_to is None else F.col("ts") < thinned_to
    hour = (F.col("ts") - F.pmod("ts", F.lit(HOUR_MS))).alias("ts")
    hours = rows.where(old & ~final).groupBy(*SERIES, hour).agg(
        F.sum("readings").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        (F.sum(F.col("mean_value") * F.col("readings")) / F.sum("readings")).alias("mean_value"))
    return rows.where(~old | final).unionByName(hours.withColumnRenamed("n", "readings"))
