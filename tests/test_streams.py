"""Streaming jobs: replays in several micro-batches equal the batch jobs, and a
restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import sensors, weather
from sensorlake.plans import sensor_jobs
from sensorlake.sources import read_tables_dir
from sensorlake.streaming import sensor_streams, weather_stream
from sensorlake.streaming.runner import run_together
from tests.conftest import assert_same_rows, tables_dir
from tests.helpers import scratch_dir

PARTS = 3


def _split_feed(spark, name, order_col, parts=PARTS):
    """The table cut into ``parts`` files by a row number, as arriving topic segments."""
    src = read_tables_dir(spark, tables_dir("sf0.01"), name)
    folder = scratch_dir(f"{name}-stream-")
    ranked = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_col)))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{p}")))
    return folder


def _stage(folder: str, upto: int) -> str:
    """A source folder holding the first ``upto`` segments (symbolic links)."""
    staged = scratch_dir("staged-")
    for p in range(1, upto + 1):
        part = os.path.join(folder, f"part{p}")
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(part, f), os.path.join(staged, f"p{p}-{f}"))
    return staged


def _add_segment(folder: str, staged: str, p: int) -> None:
    part = os.path.join(folder, f"part{p}")
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.symlink(os.path.join(part, f), os.path.join(staged, f"p{p}-{f}"))


def plain_outages(feed, devices, gap):
    """Silences by a loop over all messages in time order."""
    labels = {d.serial: d.label for d in devices.collect()}
    end = feed.agg(F.max("msg_time")).first()[0]
    last, out = {}, []
    for m in sensors.good_messages(sensors.decode_messages(feed)).orderBy("msg_time").collect():
        if m.serial in labels:
            if m.serial in last and (m.msg_time - last[m.serial]).total_seconds() > gap:
                out.append((m.serial, last[m.serial], m.msg_time))
            last[m.serial] = m.msg_time
    out += [(s, t, None) for s, t in last.items() if (end - t).total_seconds() > gap]
    return sorted(((s, labels[s], a, b, int(((b or end) - a).total_seconds())) for s, a, b in out), key=str)


@pytest.mark.parametrize("gap", [3600, 900])
def test_outages_in_shuffled_order_and_over_a_restart(spark, gap):
    folder = _split_feed(spark, "sensor_feed", [F.xxhash64("msg_offset")])
    devices = read_tables_dir(spark, tables_dir("sf0.01"), "sensor_devices")
    work, staged = scratch_dir("outages-"), _stage(folder, 1)
    sensor_streams.run_outage_watch(spark, staged, devices, work, gap, max_files_per_trigger=1)
    for p in range(2, PARTS + 1):
        _add_segment(folder, staged, p)
    sensor_streams.run_outage_watch(spark, staged, devices, work, gap, max_files_per_trigger=1)
    got = sorted(map(tuple, sensor_streams.outages_result(spark, work, gap).collect()), key=str)
    feed = read_tables_dir(spark, tables_dir("sf0.01"), "sensor_feed")
    assert got == plain_outages(feed, devices, gap) and got


class _Rows:
    """Adapter giving DuckDB-style rows to ``assert_same_rows`` from a Spark frame."""

    def __init__(self, df):
        self.description = [(c,) for c in df.columns]
        self._rows = [tuple(r) for r in df.collect()]

    def fetchall(self):
        return self._rows


def test_live_deltas_restart_equals_batch(spark):
    folder = _split_feed(spark, "sensor_feed", ["msg_partition", "msg_offset"])
    devices = read_tables_dir(spark, tables_dir("sf0.01"), "sensor_devices")
    staged = _stage(folder, 1)
    work = scratch_dir("deltas-")
    sensor_streams.run_live_deltas(spark, staged, devices, work, max_files_per_trigger=1)
    for p in range(2, PARTS + 1):
        _add_segment(folder, staged, p)
    sensor_streams.run_live_deltas(spark, staged, devices, work, max_files_per_trigger=1)
    got = sensor_streams.live_deltas_result(spark, work, devices)
    want = sensor_jobs.sensor_pair_deltas(spark, tables_dir("sf0.01"), False)
    assert_same_rows(got, _Rows(want))
    statuses = spark.read.parquet(f"{work}/deliveries")
    assert statuses.where(F.col("status") != "dry_run").count() == 0


def test_archive_restart_has_each_message_once(spark):
    folder = _split_feed(spark, "sensor_feed", ["msg_partition", "msg_offset"])
    staged = _stage(folder, 2)
    work = scratch_dir("archive-")
    args = (f"{work}/archive", f"{work}/quarantine", f"{work}/checkpoint")
    sensor_streams.run_archive(spark, staged, *args, max_files_per_trigger=1)
    _add_segment(folder, staged, 3)
    sensor_streams.run_archive(spark, staged, *args, max_files_per_trigger=1)
    sensor_streams.run_archive(spark, staged, *args)
    archive = spark.read.parquet(f"{work}/archive")
    feed = read_tables_dir(spark, tables_dir("sf0.01"), "sensor_feed")
    good = sensors.good_messages(sensors.decode_messages(feed))
    assert archive.count() == good.count()
    assert archive.select("msg_partition", "msg_offset").distinct().count() == good.count()
    bad = spark.read.parquet(f"{work}/quarantine").count()
    assert bad == feed.count() - good.count()


def test_event_time_windows_equal_batch(spark):
    folder = _split_feed(spark, "sensor_feed", ["msg_time"])
    work = scratch_dir("windows-")
    staged = _stage(folder, 1)
    sensor_streams.run_event_time_windows(spark, staged, work, max_files_per_trigger=1)
    for p in range(2, PARTS + 1):
        _add_segment(folder, staged, p)
    sensor_streams.run_event_time_windows(spark, staged, work, max_files_per_trigger=1)
    got = sensor_streams.event_time_windows_result(spark, work)
    feed = read_tables_dir(spark, tables_dir("sf0.01"), "sensor_feed")
    good = sensors.good_messages(sensors.decode_messages(feed))
    want = sensors.window_means(good)
    assert_same_rows(got, _Rows(want), rel=1e-9)


def test_weather_stream_posts_each_observation_once(spark):
    # Segments in reverse call order: later polls arrive first.
    folder = _split_feed(spark, "weather_api_responses", [F.col("response_id").desc()])
    work = scratch_dir("weather-")
    staged = _stage(folder, 2)
    weather_stream.run_current_weather_stream(spark, staged, work, max_files_per_trigger=1)
    _add_segment(folder, staged, 3)
    weather_stream.run_current_weather_stream(spark, staged, work, max_files_per_trigger=1)
    got = weather_stream.current_weather_result(spark, work)
    responses = read_tables_dir(spark, tables_dir("sf0.01"), "weather_api_responses")
    best = weather.dedup_responses(weather.parse_responses(responses))
    want = weather.telemetry_records(best.withColumn("valid", F.lit(True))).select(
        *weather_stream.RESULT_COLUMNS)
    assert_same_rows(got, _Rows(want))
    posted = spark.read.parquet(f"{work}/deliveries")
    assert posted.count() == posted.select("delivery_id").distinct().count() == want.count()


def test_live_view_passes_bad_and_empty_batches(spark):
    folder = scratch_dir("view-src-")
    rows = [(0, 1, None, None, "oops"), (0, 2, None, None, "")]
    df = spark.createDataFrame(rows, schemas.SENSOR_FEED).withColumn(
        "msg_time", F.current_timestamp())
    df.coalesce(1).write.parquet(os.path.join(folder, "a"))
    spark.createDataFrame([], schemas.SENSOR_FEED).coalesce(1).write.parquet(
        os.path.join(folder, "b"))
    staged = scratch_dir("view-")
    for sub in ("a", "b"):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(folder, sub, f), os.path.join(staged, f"{sub}-{f}"))
    work = scratch_dir("view-out-")
    sensor_streams.run_live_view(spark, staged, f"{work}/view", f"{work}/ck",
                                 max_files_per_trigger=1)
    assert spark.read.parquet(f"{work}/view").count() == 0


def test_query_may_end_while_it_is_looked_at():
    class Query:
        looks = 0

        @property
        def isActive(self):
            self.looks += 1
            return self.looks == 1

        def exception(self):
            return None

        def stop(self):
            pass

        def awaitTermination(self, seconds):
            return True

    class Writer:
        def trigger(self, **_):
            return self

        def start(self):
            return Query()

    assert len(run_together([Writer()])) == 1
