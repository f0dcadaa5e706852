"""The fleet's weekly overview within its error bounds, spikes in made-up series, retention."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import telemetry as telemetry_ops
from sensorlake.operators.telemetry import mended
from sensorlake.plans import fleet_jobs
from sensorlake.sources import read_tables_dir
from tests.conftest import tables_dir
from tests.helpers import scratch_dir, write_tables

DAY = 86_400_000


def check_weeks(weeks, telemetry):
    exact = defaultdict(list)
    for r in mended(telemetry).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.time // DAY)
        exact[r.metric, day - dt.timedelta(days=day.weekday())].append((r.value, r.entity_id))
    rows = weeks.collect()
    assert {(r.metric, r.week_start): r.n_values for r in rows} == {k: len(v) for k, v in exact.items()}
    for r in rows:
        found = exact[r.metric, r.week_start]
        values, n = sorted(v for v, _ in found), len(found)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert sum(x < v for x in values) <= (q + 0.02) * n and sum(x <= v for x in values) >= (q - 0.02) * n
            assert values[0] <= v <= values[-1]
        devices = Counter(e for _, e in found)
        assert abs(r.devices - len(devices)) <= max(1, 0.05 * len(devices))
        assert devices[r.busiest_device] >= max(devices.values()) - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_overview_is_within_its_bounds(spark, scale):
    check_weeks(fleet_jobs.fleet_weekly_summary(spark, tables_dir(scale)),
                read_tables_dir(spark, tables_dir(scale), "telemetry"))


def test_weeks_grow_by_daily_runs_in_any_order(spark):
    telemetry = read_tables_dir(spark, tables_dir("sf0.001"), "telemetry")
    one_week = telemetry.where(F.col("ts").between(1_497_225_600_000, 1_497_830_399_999))   # Monday to Sunday
    summaries = scratch_dir("summaries-")
    for part in (3, 0, 6, 1, 5, 2, 4, 3):
        folder = scratch_dir("day-")
        day = one_week.where(F.floor(F.col("ts") / DAY) % 7 == part)
        day.write.parquet(f"{folder}/telemetry.parquet")
        weeks = fleet_jobs.fleet_weekly_summary(spark, folder, summaries)
    check_weeks(weeks, one_week)


def test_planted_spikes_are_found_and_blanked(spark):
    rows = []
    for day in range(40):
        for hour in range(6):
            at = day * DAY + hour * 3_600_000
            rows += [("a", "D", "t", at, 20 + hour / 10, None), ("b", "D", "t", at, 5.0, None),
                     ("c", "D", "t", at, float(day), None)]
    spikes = [("a", "D", "t", 35 * DAY + 1, 90.0, None), ("b", "D", "t", 36 * DAY + 1, 5.1, None)]
    early = [("a", "D", "t", 5, 90.0, None), ("z", "D", "t", 39 * DAY, 90.0, None),
             ("a", "D", "t", 39 * DAY, float("nan"), None), ("a", "D", "n", 39 * DAY, None, 3)]
    folder, output = write_tables(spark, {"telemetry": rows + spikes * 2 + early}), scratch_dir("spikes-")
    found = fleet_jobs.telemetry_spikes(spark, folder, output).collect()
    assert sorted((r.entity_id, r.ts, r.value) for r in found) == sorted((s[0], s[3], s[4]) for s in spikes * 2)
    stored = spark.read.parquet(f"{output}/telemetry")
    assert stored.count() == len(rows) + 8
    assert stored.where("dbl_v is null").count() == 5


def test_spikes_are_read_from_the_stored_rows(spark):
    rows = [("a", "D", "t", day * DAY + n, float(n), None) for day in range(4) for n in range(6)]
    nameless = [(None, *r[1:]) for r in rows]
    spikes = [("a", "D", "t", 3 * DAY + 9, 90.0, None), (None, "D", "t", 3 * DAY + 9, 90.0, None)]
    folder, output = write_tables(spark, {"telemetry": rows + nameless + spikes}), scratch_dir("spikes-")
    found = fleet_jobs.telemetry_spikes(spark, folder, output)
    assert [tuple(r) for r in found.collect()] == [("a", "t", 3 * DAY + 9, 90.0, 2.5, 1.5)]
    assert all(f"{output}/" in file for file in found.inputFiles())
    stored = spark.read.parquet(f"{output}/telemetry")
    assert stored.count() == len(rows) * 2 + 2
    assert [r.entity_id for r in stored.where("dbl_v is null").collect()] == ["a"]


def test_search_for_repeats_is_spread_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(telemetry_ops, "ROWS_PER_TASK", 100)
    rows = [("a", "D", "t", n % 1900, float("nan"), None) for n in range(2000)]
    telemetry = read_tables_dir(spark, write_tables(spark, {"telemetry": rows}), "telemetry")
    sizes = [r["count"] for r in telemetry_ops.dedup(telemetry).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1900
    assert len(sizes) == 20 and max(sizes) < 200


def test_device_hours_shuffle_rows_once_and_keep_odd_ones(spark):
    # Made-up readings: repeats, values in either column, times in seconds, rows without device or time.
    hour, nan = 417_000 * 3_600_000, float("nan")
    rows = [("a", "D", "co2", hour, 1.0, None), ("a", "D", " CO2 ", hour, 1.0, None), ("a", None, "co2", hour, nan, 1),
            ("a", "D", "co2", hour, 4.0, None), ("a", "D", "rssi", hour // 1000 + 3599, None, -7),
            ("a", "D", "rssi", hour + 3_600_000, -0.0, None), ("a", "D", "rssi", hour + 3_600_000, 0.0, None),
            ("A", "D", "co2", hour, 2.0, None), (None, "D", "co2", hour, 3.0, None), (None, "D", "co2", hour, 3.0, None),
            ("a", "D", "co2", None, 5.0, None), ("a", "D", None, hour, 6.0, None), ("a", "D", "other", hour, 6.0, None),
            ("b", "D", "co2", hour, nan, None)]
    telemetry = read_tables_dir(spark, write_tables(spark, {"telemetry": rows}), "telemetry")
    hours = fleet_jobs.device_hours(telemetry)
    assert hours._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    at = dt.datetime(2017, 7, 28)
    found = sorted(((r.entity_id, r.hour_start, r.readings, r.co2, r.rssi) for r in hours.collect()), key=str)
    assert found == sorted([
        ("a", at, 3, 2.5, -7.0), ("a", at + dt.timedelta(hours=1), 1, None, 0.0), ("A", at, 1, 2.0, None),
        (None, at, 1, 3.0, None), ("a", None, 1, 5.0, None)], key=str)
    assert fleet_jobs.device_hours(telemetry.limit(0)).count() == 0


def test_store_is_thinned_the_same_in_one_step_or_several(spark):
    hour = 3_600_000
    cuts = (416_000 * hour, 416_500 * hour, fleet_jobs.RETENTION_CUT_MS)

    def contents(df):
        return sorted((tuple(map(str, r[:7])), round(r.mean_value, 6)) for r in df.collect())

    folder, store = tables_dir("odd"), scratch_dir("store-")
    once = fleet_jobs.telemetry_retention(spark, folder)
    for cut in cuts:
        stepwise = fleet_jobs.telemetry_retention(spark, folder, store, cut)
    assert contents(stepwise) == contents(once)
    files = sorted(stepwise.inputFiles())
    for cut in (cuts[2], cuts[0]):
        again = fleet_jobs.telemetry_retention(spark, folder, store, cut)
        assert sorted(again.inputFiles()) == files
    assert sorted(r.cut_ms for r in spark.read.parquet(f"{store}/finished").collect()) == sorted(cuts)
    with pytest.raises(ValueError):
        fleet_jobs.telemetry_retention(spark, folder, scratch_dir("store-"), hour + 1)


def test_old_readings_become_hours(spark):
    cut = 10 * 3_600_000
    rows = [("a", "D", "t", -1, 1.0, None), ("a", "D", "t", 5, float("nan"), 2), ("a", "D", "t", 5, float("nan"), 2),
            ("a", "D", "t", 3_599_999, 8.0, 1), ("a", "D", "t", 6, None, None), ("a", None, "t", 7, 3.0, None),
            ("a", "D", "t", cut, 4.0, None), ("a", "D", "t", cut, 4.0, None)]
    folder = write_tables(spark, {"telemetry": rows})
    found = fleet_jobs.telemetry_retention(spark, folder, cut_ms=cut).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", "D", "t", -3_600_000, 1, 1.0, 1.0, 1.0), ("a", "D", "t", 0, 3, 2.0, 8.0, 4.0),
        ("a", None, "t", 0, 1, 3.0, 3.0, 3.0), ("a", "D", "t", cut, 1, 4.0, 4.0, 4.0),
        ("a", "D", "t", cut, 1, 4.0, 4.0, 4.0)], key=str)
