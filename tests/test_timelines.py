"""Bursts, last readings, filled hours and the level forecast against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import timelines
from sensorlake.plans import annoyance_jobs, stream_jobs
from sensorlake.sources import read_tables_dir
from tests.conftest import tables_dir
from tests.helpers import write_tables


def plain_bursts(rows, gap):
    out, last = [], {}
    for key, t in sorted(rows):
        if key in last and t - last[key][3] <= gap:
            last[key][3] = t
            last[key][4] += 1
        else:
            last[key] = [key, last[key][1] + 1 if key in last else 1, t, t, 1]
            out.append(last[key])
    return sorted(map(tuple, out))


@pytest.mark.parametrize("keys, range_seconds", [("a", 20), ("abc", 20), ("ab", 7), ("ab", 100_000)])
def test_bursts_over_the_edges_of_ranges(spark, keys, range_seconds):
    rng = random.Random(range_seconds)
    rows = [(rng.choice(keys), rng.randint(-200, 3000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, timestamp long").repartition(5)
    got = timelines.bursts(df, "k", 3, {"n": F.count(F.lit(1))}, {"n": F.sum("n")}, range_seconds=range_seconds)
    assert sorted(map(tuple, got.collect())) == plain_bursts(rows, 3)


def test_bursts_over_ranges_without_events(spark):
    rows = [("a", 1), ("a", 2), ("a", 95), ("a", 96), ("a", 101)]
    df = spark.createDataFrame(rows, "k string, timestamp long")
    for gap in (1, 5, 93):
        got = timelines.bursts(df, "k", gap, {"n": F.count(F.lit(1))}, {"n": F.sum("n")}, range_seconds=10)
        assert sorted(map(tuple, got.collect())) == plain_bursts(rows, gap)


@pytest.mark.parametrize("width", [5, 40, 10_000])
def test_last_known_reading(spark, width):
    rng = random.Random(width)
    times = sorted({rng.randint(0, 1000) for _ in range(200)})
    readings = [(rng.randint(300, 600) if i % 2 else rng.randint(100, 900), float(i)) for i in range(60)]
    want = []
    for t in times:
        at = max((r for r, _ in readings if r <= t), default=None)
        same = [v for r, v in readings if r == at]
        want.append((t, sum(same) / len(same) if same else None, at))
    got = timelines.last_known(spark.createDataFrame([(t,) for t in times], "t long"),
                               spark.createDataFrame(readings, "t long, value double"), width)
    assert sorted(map(tuple, got.collect())) == want and want[0][2] is None


def test_weather_of_presses_without_readings(spark):
    folder = write_tables(spark, {"level_logs": [("e", 5, None, 1), ("e", 5, None, None)], "temp_readings": [("s", 1, 85.0)],
                                  "telemetry": [("d", "DEVICE", "windspeedms", 5001, 2.0, None)]})
    assert [tuple(r) for r in annoyance_jobs.press_weather(spark, folder).orderBy("level").collect()] == [
        ("e", 5, None, None, None, None, None), ("e", 5, 1, None, None, None, None)]
    assert annoyance_jobs.heat_effect(spark, folder).count() == 0


def forecast_error(rows, usual):
    n = sum(r.presses for r in rows)
    return (sum(r.presses * (r.predicted - r.mean_level) ** 2 for r in rows) / n,
            sum(r.presses * (usual - r.mean_level) ** 2 for r in rows) / n, n)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_mean(spark, scale):
    presses = read_tables_dir(spark, tables_dir(scale), "level_logs").where("level between 0 and 3")
    usual = presses.where(F.col("timestamp") < annoyance_jobs.FORECAST_CUT).agg(F.avg("level")).first()[0]
    rows = annoyance_jobs.level_forecast(spark, tables_dir(scale)).collect()
    error, plain, n = forecast_error(rows, usual)
    assert all(0 <= r.predicted <= 3 for r in rows)
    assert n == presses.where(F.col("timestamp") >= annoyance_jobs.FORECAST_CUT).count()
    assert n < 500 or error <= (0.7 if n >= 5000 else 1.2) * plain


def test_forecast_does_not_look_at_what_it_predicts(spark):
    rng = random.Random(2)
    presses = [("e", 3600 * rng.randint(0, 200), None, rng.randint(0, 3)) for _ in range(500)]
    changed = [(e, t, d, 3 - v if t >= 360_000 else v) for e, t, d, v in presses]
    readings = [("s", 3600 * h + 5, float(h % 24)) for h in range(0, 150, 3)]
    found = []
    for rows in (presses, changed):
        folder = write_tables(spark, {"level_logs": rows, "temp_readings": readings})
        found.append({r.hour_start: (r.predicted, r.mean_level)
                      for r in annoyance_jobs.level_forecast(spark, folder, cut=360_000).collect()})
    assert {h: p for h, (p, _) in found[0].items()} == {h: p for h, (p, _) in found[1].items()}
    assert found[0] != found[1]
    assert annoyance_jobs.level_forecast(spark, folder, cut=0).count() == 0
    folder = write_tables(spark, {"level_logs": presses, "temp_readings": []})
    assert annoyance_jobs.level_forecast(spark, folder, cut=360_000).where("predicted is not null").count() > 0


def test_board_is_corrected_by_later_rows(spark):
    folder = write_tables(spark, {"level_logs": [("e", 4000, None, 1)], "temp_readings": []})
    work = folder + "/board"
    assert [tuple(r)[2:] for r in stream_jobs.live_annoyance_board(spark, folder, work).collect()] == [(1, 1.0, None)]
    for name, rows in (("temp_readings", [("s", 600, 9.0), ("s", 599, 90.0), ("s", 4199, 11.0), ("s", 4200, 90.0)]),
                       ("level_logs", [("e", 4001, None, 3), ("e", 4199, None, None), ("f", 4200, None, 7)])):
        more = write_tables(spark, {name: rows})
        spark.read.parquet(f"{more}/{name}.parquet").write.mode("append").parquet(f"{folder}/{name}.parquet")
    got = stream_jobs.live_annoyance_board(spark, folder, work).orderBy("endpoint_keyhash").collect()
    assert [(r[0], *r[2:]) for r in got] == [("e", 3, 2.0, 10.0), ("f", 1, None, 50.5)]
