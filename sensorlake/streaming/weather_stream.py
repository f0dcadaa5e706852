"""Live current-weather feed: one telemetry record per new (city, observation time).

Polls repeat the same observation for several minutes.  Spark keeps the best response of
each (city, dt): the earliest call, ties to the smallest response id.  A key is posted by
the micro-batch that first sees it, so each observation is posted once (again only if that
batch runs again after a failure).  Invalid responses go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import weather
from sensorlake.sinks import DryRunTransport, deliver
from sensorlake.sources import read_table_stream
from sensorlake.streaming.runner import each_batch, epoch_path, run_together, to_files
from sensorlake.streaming.updates import SLICE_SECONDS, latest, publish, published

BEST_SCHEMA = ("city long, dt long, response_id long, fetched_at timestamp, temp double, pressure double, "
               "humidity double, responses long, new boolean")
RESULT_COLUMNS = ["city", "dt", "response_id", "ts", "date", "humidity", "pressure", "temp",
                  "body"]


def _records(best: DataFrame) -> DataFrame:
    return weather.telemetry_records(best.withColumn("valid", F.lit(True))).select(
        *RESULT_COLUMNS)


def run_current_weather_stream(spark: SparkSession, source: str | None, work_dir: str, transport=None,
                               run_seconds: float | None = None,
                               max_files_per_trigger: int | None = None, **source_options):
    parsed = weather.parse_responses(read_table_stream(
        spark, source, schemas.WEATHER_API_RESPONSES, max_files_per_trigger, **source_options))
    transport = transport or DryRunTransport()
    path = f"{work_dir}/best"
    # The current timestamp is the same in all rows of a micro-batch, also when it runs again:
    # a key whose first and last rows have the same one was not there before.
    timed = parsed.withColumn("now", F.current_timestamp())
    best = weather.dedup_responses(timed, (F.min("now") == F.max("now")).alias("new"))
    bad = parsed.where(~F.col("valid")).select("response_id", "fetched_at", "city_id", "body")

    def handle(changed: DataFrame, epoch: int) -> None:
        publish(changed, path, epoch, F.expr(f"dt div {SLICE_SECONDS}"))
        mine = published(changed.sparkSession, path, BEST_SCHEMA).where(F.col("epoch") == epoch)
        deliver(_records(mine.where("new")), "body", ["city", "dt"], transport,
                epoch_path(f"{work_dir}/deliveries", epoch))

    return run_together([
        each_batch(best, handle, f"{work_dir}/checkpoint/best", "current_weather_stream").outputMode("update"),
        to_files(bad, f"{work_dir}/quarantine", f"{work_dir}/checkpoint/quarantine", "current_weather_quarantine"),
    ], run_seconds)


def current_weather_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return _records(latest(published(spark, f"{work_dir}/best", BEST_SCHEMA), ["city", "dt"]))
