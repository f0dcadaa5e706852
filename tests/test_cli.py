"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

import json

from sensorlake.__main__ import jobs, main
from sensorlake.plans import stream_jobs, weather_jobs
from sensorlake.sources import read_tables_dir
from tests.conftest import tables_dir
from tests.helpers import scratch_dir


def test_every_job_is_listed():
    names = jobs()
    assert len(names) >= 68
    assert "run_level_temperature" not in names and "hourly_setup" not in names
    assert all((fn.__doc__ or "").strip() for fn in names.values())


def test_run_writes_output(spark):
    out = f"{scratch_dir()}/hot"
    assert main(["hot_days", "--tables", tables_dir("sf0.001"), "--param", "above=30",
                 "--output", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert rows and all(r["value"] > 30 for r in rows)


def test_tables_from_their_own_sources(spark):
    folder, out = scratch_dir(), f"{scratch_dir()}/means"
    stored = read_tables_dir(spark, tables_dir("sf0.001"), "temp_readings")
    stored.write.orc(f"{folder}/readings")
    source = json.dumps({"format": "orc", "path": f"{folder}/readings"})
    assert main(["station_hourly_means", "--source", f"temp_readings={source}", "--output", out]) == 0
    expected = weather_jobs.station_hourly_means(spark, tables_dir("sf0.001"))
    assert expected.count() and spark.read.parquet(out).drop("mean").exceptAll(expected.drop("mean")).count() == 0


def test_stream_from_its_own_source(spark):
    folder = scratch_dir()
    feed = read_tables_dir(spark, tables_dir("sf0.001"), "sensor_feed")
    feed.write.json(f"{folder}/feed")
    found = stream_jobs.live_sensor_view(spark, {"sensor_feed": {"format": "json", "path": f"{folder}/feed"}})
    assert found.count() == stream_jobs.live_sensor_view(spark, tables_dir("sf0.001")).count() > 0
