"""Results do not depend on the session time zone or on the number of partitions."""

from __future__ import annotations

import math

import pytest

from sensorlake.plans import level_jobs, sensor_jobs, telemetry_jobs, weather_jobs, weather_report
from tests.conftest import tables_dir

JOBS = [telemetry_jobs.telemetry_daily_rollup, telemetry_jobs.weekly_report,
        telemetry_jobs.daily_wind_means, level_jobs.hourly_level_shares,
        level_jobs.hourly_level_envelopes, sensor_jobs.sensor_pair_deltas,
        sensor_jobs.sensor_late_messages, weather_jobs.current_weather_feed,
        weather_jobs.weather_api_hourly_city_temps, weather_report.daily_weather_report]


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_other_zone_and_partitioning(spark, job):
    folder = tables_dir("sf0.001")
    base = _rows(job(spark, folder))
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    try:
        conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(job(spark, folder)) == base
    finally:
        for k, v in saved.items():
            conf.set(k, v)
