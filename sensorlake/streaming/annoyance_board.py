"""Live board of presses and outdoor temperature from two streams.

Presses and readings are aggregated on their own, so neither stream waits for the other.
The board joins what both have published; a late row corrects its windows on the next look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import nan_to_null
from sensorlake.sources import read_table_stream
from sensorlake.streaming.runner import run_together
from sensorlake.streaming.updates import SLICE_SECONDS, keep_published, latest, published

WINDOW_S = 600
# Windows whose readings count for one row: the hour that ends with it.
WARMTH_WINDOWS = 6
PRESSES_SCHEMA = "endpoint_keyhash string, window long, presses long, mean_level double"
WARMTH_SCHEMA = "window long, total double, n long"


def run_board(spark: SparkSession, presses: dict, readings: dict, work_dir: str,
              run_seconds: float | None = None):
    """Aggregate both streams per ten minutes; ``presses`` and ``readings`` are options of their sources."""
    pressed = read_table_stream(spark, schema=schemas.LEVEL_LOGS, **{"path": None, **presses})
    level = F.when(F.col("level").between(0, 3), F.col("level"))
    counted = pressed.groupBy("endpoint_keyhash", F.floor(F.col("timestamp") / WINDOW_S).alias("window")).agg(
        F.count(F.lit(1)).alias("presses"), F.avg(level).alias("mean_level"))
    read = read_table_stream(spark, schema=schemas.TEMP_READINGS, **{"path": None, **readings})
    value = nan_to_null("value")
    warmth = read.groupBy(F.floor(F.col("time") / WINDOW_S).alias("window")).agg(
        F.sum(value).alias("total"), F.count(value).alias("n"))
    slice_ = F.expr(f"window div {SLICE_SECONDS // WINDOW_S}")
    return run_together([
        keep_published(counted, f"{work_dir}/presses", slice_, f"{work_dir}/checkpoint/presses", "board_presses"),
        keep_published(warmth, f"{work_dir}/warmth", slice_, f"{work_dir}/checkpoint/warmth", "board_warmth"),
    ], run_seconds)


def board(spark: SparkSession, work_dir: str) -> DataFrame:
    """The board as of what both streams have committed."""
    presses = latest(published(spark, f"{work_dir}/presses", PRESSES_SCHEMA), ["endpoint_keyhash", "window"])
    warmth = latest(published(spark, f"{work_dir}/warmth", WARMTH_SCHEMA), ["window"])
    # Each window's readings count for itself and the five windows after it.
    reach = F.explode(F.sequence(F.col("window"), F.col("window") + WARMTH_WINDOWS - 1)).alias("window")
    hourly = warmth.where("n > 0").select(reach, "total", "n").groupBy("window").agg(
        (F.sum("total") / F.sum("n")).alias("temperature"))
    return presses.join(hourly, "window", "left").select(
        "endpoint_keyhash", F.timestamp_seconds(F.col("window") * WINDOW_S).alias("window_start"), "presses",
        "mean_level", "temperature")
