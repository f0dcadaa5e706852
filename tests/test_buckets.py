"""Weekly, daily and hourly bucket rules on hand-made series with readings on the edges."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.operators import buckets
from sensorlake.plans import level_jobs, telemetry_jobs
from tests.helpers import write_tables

A = 1_495_411_200_000  # Monday 2017-05-22 00:00 UTC
W = 604_800_000


def test_weekly_means_edges_and_empty_weeks(spark):
    rows = [("d1", "temperature", ts, v) for ts, v in [
        (A - 1, 500.0), (A, 100.0), (A + 1, 10.0), (A + W - 1, 20.0), (A + W, 200.0),
        (A + 2 * W + 1, 30.0), (A + 2 * W + 2, None), (A + 3 * W + 5, 40.0)]]
    rows.append(("d2", "humidity", A + 5, 50.0))
    df = spark.createDataFrame(rows, "entity_id string, key string, ts long, dbl_v double")
    got = sorted((r["Device"], r["Time frame"], r["Datatype"], r["Avg value"])
                 for r in buckets.weekly_means(df).collect())
    assert got == [
        ("d1", "05.06.2017 00:00:00-12.06.2017 00:00:00", "temperature", 30.0),
        ("d1", "22.05.2017 00:00:00-29.05.2017 00:00:00", "temperature", 15.0),
        ("d1", "29.05.2017 00:00:00-05.06.2017 00:00:00", "temperature", None),
    ]


def test_daily_means_count_edge_rows_twice(spark):
    m, d = 1_500_033_600_000, 86_400_000
    rows = [(m - 5, None), (m, 2.0), (m + d, 4.0), (m + d + 1, 8.0), (m + 3 * d + 1, 5.0),
            (m + 4 * d + 1, 9.0)]
    tel = [("dev", "DEVICE", "windspeedms", ts, v, None) for ts, v in rows]
    tel.append(("dev", "DEVICE", "windspeedms", m - 7, float("nan"), None))
    tel.append(("dev", "DEVICE", "temperature", m - 10 * d, 1.0, None))
    folder = write_tables(spark, {"telemetry": tel})
    got = sorted(tuple(r) for r in telemetry_jobs.daily_wind_means(spark, folder).collect())
    assert got == [("14.07.2017", 3.0), ("15.07.2017", 6.0), ("17.07.2017", 5.0)]


def test_daily_means_less_than_a_day_gives_nothing(spark):
    tel = [("dev", "DEVICE", "windspeedms", 1_500_000_000_000 + i, 1.0, None) for i in range(3)]
    folder = write_tables(spark, {"telemetry": tel})
    assert telemetry_jobs.daily_wind_means(spark, folder).count() == 0


T0 = 1_499_415_000  # 2017-07-07 08:10 UTC


def _level_tables(spark):
    readings = [("central", T0 + s, v) for s, v in
                [(0, 99.0), (10, 10.0), (20, 20.0), (3600, 99.0), (7210, 26.0), (10810, 5.0)]]
    readings.append(("central", T0 + 30, float("nan")))
    readings.append(("other", T0 + 40, None))
    day = dt.date(2017, 7, 7)
    events = [("e1", T0, day, 0)]
    for level, n in [(0, 1), (1, 2), (2, 4), (3, 8), (7, 1)]:
        events += [("e1", T0 + 100, day, level)] * n
    events.append(("e2", T0 + 100, day, 0))
    events.append(("e1", T0 + 3700, day, 1))
    for level, n in [(0, 25), (1, 1), (2, 1), (3, 1)]:
        events += [("e1", T0 + 7300, day, level)] * n
    events.append(("e1", T0 + 7400, None, None))      # null level counts in the total only
    events.append(("e1", T0 + 50_000, day, 2))        # after the last hour: ignored
    return write_tables(spark, {"temp_readings": readings, "level_logs": events})


@pytest.fixture(scope="module")
def level_folder(spark):
    return _level_tables(spark)


def _hour(i):
    return dt.datetime.fromtimestamp(T0 + 3600 * i, dt.timezone.utc).replace(tzinfo=None)


def test_hourly_means_keep_empty_hours(spark, level_folder):
    got = sorted(tuple(r) for r in
                 level_jobs.hourly_temperature_means(spark, level_folder).collect())
    assert got == [(_hour(0), 15.0), (_hour(1), None), (_hour(2), 26.0), (_hour(3), 5.0)]


def test_level_matrix(spark, level_folder):
    got = sorted(tuple(r) for r in
                 level_jobs.hourly_level_temperature(spark, level_folder, "e1").collect())
    assert got == [(_hour(0), 15.0, 1, 2, 4, 8), (_hour(1), None, None, 1, None, None),
                   (_hour(2), 26.0, 25, 1, 1, 1)]


def test_level_shares_and_labels(spark, level_folder):
    got = {(r["hour_start"], r["level"]): (r["total"], r["events"], r["share_label"])
           for r in level_jobs.hourly_level_shares(spark, level_folder, "e1").collect()}
    assert got[(_hour(0), 0)] == (16, 1, "6.2%")
    assert got[(_hour(0), 3)] == (16, 8, "50.0%")
    assert got[(_hour(1), 1)] == (1, 1, "100.0%")
    assert got[(_hour(2), 0)] == (29, 25, "86.2%")
    assert len(got) == 9


def test_level_counts_keep_odd_levels(spark, level_folder):
    got = {(r["hour_start"], r["level"]): r["events"]
           for r in level_jobs.hourly_level_counts(spark, level_folder, "e1").collect()}
    assert got[(_hour(0), 7)] == 1
    assert got[(_hour(2), None)] == 1


def test_scatter_points_mask_after_dropping_incomplete_hours(spark, level_folder):
    got = sorted(tuple(r) for r in
                 level_jobs.level_scatter_points(spark, level_folder, "e1").collect())
    assert got == [(_hour(0), 15.0, k, n) for k, n in [(0, 1), (1, 2), (2, 4), (3, 8)]]


def test_masked_matrix_keeps_rows(spark, level_folder):
    got = sorted(tuple(r) for r in
                 level_jobs.masked_level_matrix(spark, level_folder, "e1").collect())
    assert got[2] == (_hour(2), None, None, 1, 1, 1)


def test_envelope_leaves_out_absent_levels(spark, level_folder):
    got = {r["ts"]: r["body"] for r in
           level_jobs.hourly_level_envelopes(spark, level_folder, "e1").collect()}
    assert got[(T0 + 3600) * 1000] == '{"ts":1499418600000,"values":{"type1":1}}'
    assert got[T0 * 1000] == ('{"ts":1499415000000,"values":{"type0":1,"type1":2,'
                              '"type2":4,"type3":8}}')


def test_tallies_and_date_count(spark, level_folder):
    tallies = {r["level"]: r["events"] for r in
               level_jobs.level_tallies(spark, level_folder).collect()}
    assert tallies == {0: 28, 1: 4, 2: 6, 3: 9}
    count = level_jobs.events_on_date_count(spark, level_folder, dt.date(2017, 7, 7)).first()
    assert count["events"] == 48


def test_busiest_endpoint_is_default(spark, level_folder):
    a = level_jobs.hourly_level_temperature(spark, level_folder).collect()
    b = level_jobs.hourly_level_temperature(spark, level_folder, "e1").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_correlation_over_complete_hours(spark, level_folder):
    got = level_jobs.level_temperature_correlation(spark, level_folder, "e1").collect()
    got = {r["level"]: (r["hours"], r["pearson_r"]) for r in got}
    assert got[0] == (2, pytest.approx(1.0))
    assert got[3] == (2, pytest.approx(-1.0))


def test_correlation_null_when_constant(spark):
    from sensorlake.operators import levels
    m = spark.createDataFrame([(1.0, 1, 2, 3, 4), (2.0, 1, 3, 4, 5)],
                              "tmp double, level_0 long, level_1 long, level_2 long, level_3 long")
    got = {r["level"]: r["pearson_r"] for r in levels.level_temperature_correlation(m).collect()}
    assert got[0] is None and got[1] == pytest.approx(1.0)


def test_share_trend_fits_a_line(spark, level_folder):
    got = {r["level"]: r for r in level_jobs.level_share_trend(spark, level_folder, "e1")
           .collect()}
    # Hours 0 (tmp 15, 16 events) and 2 (tmp 26, 29 events); level 0 shares 1/16 and 25/29.
    slope = (25 / 29 - 1 / 16) / 11
    assert got[0]["hours"] == 2
    assert got[0]["slope"] == pytest.approx(slope)
    assert got[0]["intercept"] == pytest.approx(1 / 16 - slope * 15)


def test_chart_job_reads_the_snapshot(spark, level_folder):
    run = level_jobs.run_level_temperature(spark, level_folder, "e1")
    assert run.statuses.count() == 3
    from_snapshot = level_jobs.scatter_points_from_snapshot(spark, run.snapshot).collect()
    direct = level_jobs.level_scatter_points(spark, level_folder, "e1").collect()
    assert sorted(map(tuple, from_snapshot)) == sorted(map(tuple, direct))
