"""Readers with declared schemas, JSON-lines output, appends by column name and live runs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import level_jobs
from sensorlake.sinks import append_by_name, write_jsonl
from sensorlake.sources import read_table
from sensorlake.streaming import sensor_streams
from tests.conftest import tables_dir
from tests.helpers import scratch_dir


def test_read_table_with_declared_schema_from_json(spark):
    folder = scratch_dir("json-table-")
    with open(os.path.join(folder, "t.json"), "w") as fh:
        fh.write('{"station": "a", "time": 10, "value": 1.5, "extra": 1}\n')
        fh.write('{"station": "b", "time": "x"}\n')
    df = read_table(spark, folder, name="temp_readings", format="json")
    assert df.schema == schemas.TEMP_READINGS
    assert sorted(tuple(r) for r in df.collect()) == [("a", 10, 1.5), ("b", None, None)]


def test_jsonl_keeps_null_fields(spark):
    out = f"{scratch_dir()}/out"
    write_jsonl(spark.createDataFrame([("x", None)], "Time string, Value double"), out)
    lines = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert lines == [{"Time": "x", "Value": None}]


def test_append_by_name_aligns_columns(spark):
    path = f"{scratch_dir()}/snap"
    append_by_name(spark.createDataFrame([(1, 2.0)], "a long, b double"), path)
    stored = append_by_name(spark.createDataFrame([(3.0, "new", 4)], "b double, c string, a long"),
                            path)
    rows = sorted((r["a"], r["b"], r["c"]) for r in stored.collect())
    assert rows == [(1, 2.0, None), (4, 3.0, "new")]


def test_snapshot_append_grows_by_one_run(spark):
    snap = f"{scratch_dir()}/levels"
    first = level_jobs.level_matrix_snapshot_append(spark, tables_dir("sf0.001"), snapshot=snap)
    n = first.count()
    second = level_jobs.level_matrix_snapshot_append(spark, tables_dir("sf0.001"), snapshot=snap)
    assert second.count() == 2 * n
    assert second.select("run_at").distinct().count() == 2


def test_live_view_stops_after_run_time(spark):
    work = scratch_dir("live-")
    query = sensor_streams.run_live_view(
        spark, os.path.join(tables_dir("sf0.001"), "sensor_feed.parquet"), f"{work}/view",
        f"{work}/ck", sql="SELECT serial, count(*) AS n FROM data GROUP BY serial",
        run_seconds=20)
    assert not query.isActive
    view = spark.read.parquet(f"{work}/view")
    assert view.agg(F.sum("n")).first()[0] > 0
