"""Every job on empty tables returns no rows instead of failing; the delivery job
reports one status per body it posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import level_jobs, sensor_jobs, stream_jobs, telemetry_jobs, weather_jobs
from sensorlake.plans import weather_report
from tests.conftest import TABLES, tables_dir
from tests.helpers import write_tables

ALL_JOBS = [getattr(m, n) for m, names in [
    (telemetry_jobs, ["telemetry_series", "metric_series", "telemetry_time_range",
                      "series_extent", "weekly_report", "telemetry_daily_rollup",
                      "telemetry_dedup", "telemetry_validation", "latest_telemetry_upsert",
                      "approx_active_devices", "approx_daily_value_quantiles",
                      "daily_wind_means"]),
    (level_jobs, ["hourly_temperature_means", "events_to_hours", "hourly_level_counts",
                  "hourly_level_shares", "hourly_level_temperature", "hourly_level_envelopes",
                  "complete_level_hours", "masked_level_matrix", "level_scatter_points",
                  "level_temperature_correlation", "level_share_trend",
                  "endpoint_hourly_levels", "level_matrix_snapshot_append", "level_tallies",
                  "level_daily_tallies", "level_events_on_date", "events_on_date_count"]),
    (weather_report, ["hot_days", "cold_days", "precipitation_days", "snow_cover_days",
                      "daily_temperatures", "observations_in_month", "observation_count",
                      "count_by_type", "observation_days", "observation_span",
                      "month_mean_temperature", "overall_mean_temperature",
                      "observations_preview", "weather_views", "observations_validation",
                      "monthly_observation_means", "extreme_day_counts",
                      "daily_weather_report", "xml_observations_to_jsonl"]),
    (sensor_jobs, ["decode_sensor_messages", "quarantine_sensor_messages",
                   "labelled_sensor_messages", "first_reading_per_device",
                   "sensor_pair_deltas", "delta_payloads", "unknown_sensor_serials",
                   "sensor_late_messages", "sensor_device_hourly_means",
                   "sensor_delta_daily_summary"]),
    (stream_jobs, ["live_sensor_view", "sensor_feed_archive", "live_sensor_deltas",
                   "sensor_event_time_windows", "current_weather_stream"]),
    (weather_jobs, ["current_weather_feed", "weather_response_dedup",
                    "weather_api_hourly_city_temps", "station_hourly_means",
                    "telemetry_delivery"]),
] for n in names]

# Queries whose one-row answer exists even over nothing (counts, means, tallies).
ONE_ROW = {"telemetry_validation": 4, "level_temperature_correlation": 4,
           "level_share_trend": 4, "level_tallies": 4, "events_on_date_count": 1,
           "observation_count": 1, "observation_days": 1, "observation_span": 1,
           "month_mean_temperature": 1, "overall_mean_temperature": 1,
           "observations_validation": 4, "daily_weather_report": 1}


@pytest.fixture(scope="module")
def empty_folder(spark):
    return write_tables(spark, {t: [] for t in TABLES})


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_job_on_empty_tables(spark, empty_folder, job):
    rows = job(spark, empty_folder).collect()
    assert len(rows) == ONE_ROW.get(job.__name__, 0)


def test_delivery_reports_every_body(spark):
    folder = tables_dir("sf0.001")
    statuses = weather_jobs.telemetry_delivery(spark, folder)
    bodies = (level_jobs.hourly_level_envelopes(spark, folder).count()
              + sensor_jobs.delta_payloads(spark, folder).count()
              + weather_jobs.current_weather_feed(spark, folder).count())
    assert statuses.count() == bodies
    assert statuses.select("delivery_id").distinct().count() == bodies
    assert statuses.where(F.col("status") != "dry_run").count() == 0
