"""Live jobs on the sensor topic: SQL view, archive, comparison, device-clock windows and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorlake.operators import sensors
from sensorlake.sinks import DryRunTransport, deliver
from sensorlake.sources import read_sensor_stream
from sensorlake.streaming.runner import each_batch, epoch_path, run_together, to_files
from sensorlake.streaming.updates import SLICE_SECONDS, keep_published, latest, publish, published

VIEW_COLUMNS = ["msg_partition", "msg_offset", "serial", "date", *sensors.MEASURES]


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All ``epoch=N`` folders under ``path`` (no rows, with ``schema``, before the first)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- live view

def run_live_view(spark: SparkSession, source: str | None, output: str, checkpoint: str,
                  sql: str = "SELECT * FROM data", run_seconds: float | None = None,
                  **source_options):
    """Expose each batch's well-formed messages as the view ``data`` and store ``sql`` on it.

    Empty batches and malformed messages pass through without stopping the query.
    """
    stream = read_sensor_stream(spark, source, **source_options)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        good = sensors.good_messages(sensors.decode_messages(batch)).select(*VIEW_COLUMNS)
        good.createOrReplaceTempView("data")
        good.sparkSession.sql(sql).write.mode("overwrite").parquet(epoch_path(output, epoch_id))

    (query,) = run_together([each_batch(stream, handle, checkpoint, "live_sensor_view")], run_seconds)
    return query


# ------------------------------------------------------------------ archive

def run_archive(spark: SparkSession, source: str | None, archive: str, quarantine: str,
                checkpoint: str, run_seconds: float | None = None, **source_options):
    """Append decoded messages to a table partitioned by ``msg_date``; bad ones to quarantine.

    Both outputs are file sinks, whose commit log makes every micro-batch land
    exactly once across restarts.
    """
    stream = read_sensor_stream(spark, source, **source_options)
    decoded = sensors.decode_messages(stream, keep=("msg_value",))
    msg_date = F.date_from_unix_date(
        F.floor(F.unix_micros("msg_time") / F.lit(86_400_000_000)).cast("int"))
    good = decoded.where(F.col("good")).select(
        "msg_partition", "msg_offset", "msg_time", msg_date.alias("msg_date"), "serial", "date",
        *sensors.MEASURES)
    bad = decoded.where(~F.col("good")).select("msg_partition", "msg_offset", "msg_time",
                                               "msg_value")
    return run_together([to_files(good, archive, f"{checkpoint}/archive", "sensor_archive", "msg_date"),
                         to_files(bad, quarantine, f"{checkpoint}/quarantine", "sensor_quarantine")], run_seconds)


# --------------------------------------------------------------- comparison

FIRSTS_SCHEMA = ("batch long, serial string, label string, role string, msg_partition int, "
                 "msg_offset long, temp double, humidity double, pressure double")
FIRSTS_KEYS = ["batch", "serial", "label", "role"]
LIVE_BATCH_SECONDS = 30
# Batches whose first readings are stored and read together.
BATCHES_PER_SLICE = 1000


def run_live_deltas(spark: SparkSession, source: str | None, devices: DataFrame, work_dir: str,
                    transport=None, batch_seconds: int | None = None,
                    run_seconds: float | None = None, **source_options):
    """Per batch: first readings, baseline-minus-compared deltas, posted payloads.

    A pair is posted when it first appears and again only if its body changes.  Batches
    last 30 seconds live (with ``run_seconds``) and an hour in replays by default.  Spark
    keeps each device's first reading per batch, so late messages correct it.

    Layout under ``work_dir``: ``firsts`` (published first readings), ``quarantine``
    (malformed messages), ``deliveries/epoch=N`` (statuses of the payloads posted for the
    batches that epoch touched) and ``checkpoint``.
    """
    decoded = sensors.decode_messages(read_sensor_stream(spark, source, **source_options), keep=("msg_value",))
    good, bad = sensors.split_malformed(decoded)
    if batch_seconds is None:
        batch_seconds = sensors.REPLAY_BATCH_SECONDS if run_seconds is None else LIVE_BATCH_SECONDS
    transport = transport or DryRunTransport()
    device_rows = sensors.device_dimension(devices)
    labelled = sensors.label_devices(good, device_rows, checked=True)
    firsts = sensors.first_readings(labelled, FIRSTS_KEYS[1:], sensors.arrival_batch(batch_seconds))
    path = f"{work_dir}/firsts"

    def handle(changed: DataFrame, epoch: int) -> None:
        publish(changed, path, epoch, F.expr(f"batch div {BATCHES_PER_SLICE}"))
        s = changed.sparkSession
        mine = published(s, path, FIRSTS_SCHEMA).where(F.col("epoch") == epoch)
        slices = {r["slice"] for r in mine.select("slice").distinct().collect()}
        if not slices:
            return
        stored = published(s, path, FIRSTS_SCHEMA, slices).join(mine.select("batch").distinct(), "batch", "left_semi")

        def payloads(rows: DataFrame) -> DataFrame:
            return sensors.delta_payloads(sensors.pair_deltas(latest(rows, FIRSTS_KEYS), device_rows))

        new = payloads(stored.where(F.col("epoch") <= epoch)).join(
            payloads(stored.where(F.col("epoch") < epoch)), ["batch", "baseline", "compared", "body"], "left_anti")
        deliver(new, "body", ["batch", "baseline", "compared"], transport, epoch_path(f"{work_dir}/deliveries", epoch))

    return run_together([
        each_batch(firsts, handle, f"{work_dir}/checkpoint/firsts", "live_sensor_deltas").outputMode("update"),
        to_files(bad, f"{work_dir}/quarantine", f"{work_dir}/checkpoint/quarantine", "live_sensor_quarantine"),
    ], run_seconds)


def live_deltas_result(spark: SparkSession, work_dir: str, devices: DataFrame,
                       require_all_baselines: bool = False) -> DataFrame:
    """Deltas over everything the stream has committed so far."""
    firsts = latest(published(spark, f"{work_dir}/firsts", FIRSTS_SCHEMA), FIRSTS_KEYS)
    return sensors.pair_deltas(firsts, devices.select("serial", "label", "role"), require_all_baselines)


# ------------------------------------------------------- device-clock windows

WINDOWS_SCHEMA = ("serial string, window_start timestamp, messages long, temp double, humidity double, "
                  "pressure double")


def run_event_time_windows(spark: SparkSession, source: str | None, work_dir: str,
                           width_seconds: int = 600, run_seconds: float | None = None,
                           **source_options):
    """Ten-minute device-clock means per sensor, corrected whenever a late message arrives."""
    good = sensors.good_messages(sensors.decode_messages(read_sensor_stream(spark, source, **source_options)))
    slice_ = F.expr(f"unix_seconds(window_start) div {SLICE_SECONDS}")
    return run_together([keep_published(sensors.window_means(good, width_seconds), f"{work_dir}/windows", slice_,
                                        f"{work_dir}/checkpoint", "sensor_event_time_windows")], run_seconds)


def event_time_windows_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return latest(published(spark, f"{work_dir}/windows", WINDOWS_SCHEMA), ["serial", "window_start"])


# -------------------------------------------------------------------- outages

SPANS_SCHEMA = "serial string, label string, span long, first_time timestamp, last_time timestamp"


def run_outage_watch(spark: SparkSession, source: str | None, devices: DataFrame, work_dir: str,
                     gap_seconds: int = 3600, run_seconds: float | None = None, **source_options):
    """Watch the topic for sensors that send nothing for more than ``gap_seconds``.

    Spark keeps the first and the last arrival of every known sensor in each stretch of
    ``gap_seconds``.  Within such a stretch no silence can be too long, so these two times
    are enough, in whatever order messages arrive.
    """
    decoded = sensors.decode_messages(read_sensor_stream(spark, source, **source_options))
    spans = sensors.arrival_spans(decoded, sensors.device_dimension(devices), gap_seconds)
    slice_ = F.expr(f"span * {gap_seconds} div {SLICE_SECONDS}")
    return run_together([keep_published(spans, f"{work_dir}/spans", slice_, f"{work_dir}/checkpoint",
                                        "sensor_outages")], run_seconds)


def outages_result(spark: SparkSession, work_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """All silences over what the stream has committed so far, open ones included."""
    spans = latest(published(spark, f"{work_dir}/spans", SPANS_SCHEMA), ["serial", "label", "span"])
    return sensors.silences(spans, gap_seconds)
