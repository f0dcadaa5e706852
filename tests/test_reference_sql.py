"""Each query with a fixed result equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sensorlake.plans import annoyance_jobs as A
from sensorlake.plans import fleet_jobs as FL
from sensorlake.plans import import_jobs as I
from sensorlake.plans import level_jobs as L
from sensorlake.plans import sensor_jobs as S
from sensorlake.plans import stream_jobs as ST
from sensorlake.plans import telemetry_jobs as T
from sensorlake.plans import weather_jobs as W
from sensorlake.plans import weather_report as R
import os

from tests.conftest import assert_same_rows, duck_connection, tables_dir

CASES = {
    "telemetry_series": (T.telemetry_series, T.TELEMETRY_SERIES_SQL),
    "metric_series": (T.metric_series, T.METRIC_SERIES_SQL),
    "telemetry_time_range": (T.telemetry_time_range, T.TELEMETRY_TIME_RANGE_SQL),
    "series_extent": (T.series_extent, T.SERIES_EXTENT_SQL),
    "weekly_means": (T.weekly_report, T.WEEKLY_MEANS_SQL),
    "telemetry_daily_rollup": (T.telemetry_daily_rollup, T.TELEMETRY_DAILY_ROLLUP_SQL),
    "telemetry_dedup": (T.telemetry_dedup, T.TELEMETRY_DEDUP_SQL),
    "telemetry_validation": (T.telemetry_validation, T.TELEMETRY_VALIDATION_SQL),
    "latest_telemetry_upsert": (T.latest_telemetry_upsert, T.LATEST_TELEMETRY_SQL),
    "daily_wind_means": (T.daily_wind_means, T.DAILY_WIND_MEANS_SQL),
    "hourly_temperature_means": (L.hourly_temperature_means, L.HOURLY_TEMPERATURE_MEANS_SQL),
    "events_to_hours": (L.events_to_hours, L.EVENTS_TO_HOURS_SQL),
    "hourly_level_counts": (L.hourly_level_counts, L.HOURLY_LEVEL_COUNTS_SQL),
    "hourly_level_shares": (L.hourly_level_shares, L.HOURLY_LEVEL_SHARES_SQL),
    "hourly_level_temperature": (L.hourly_level_temperature, L.HOURLY_LEVEL_TEMPERATURE_SQL),
    "level_tallies": (L.level_tallies, L.LEVEL_TALLIES_SQL),
    "complete_level_hours": (L.complete_level_hours, L.COMPLETE_LEVEL_HOURS_SQL),
    "masked_level_matrix": (L.masked_level_matrix, L.MASKED_LEVEL_MATRIX_SQL),
    "level_scatter_points": (L.level_scatter_points, L.LEVEL_SCATTER_POINTS_SQL),
    "level_temperature_correlation": (L.level_temperature_correlation,
                                      L.LEVEL_TEMPERATURE_CORRELATION_SQL),
    "level_share_trend": (L.level_share_trend, L.LEVEL_SHARE_TREND_SQL),
    "hourly_level_envelopes": (L.hourly_level_envelopes, L.HOURLY_LEVEL_ENVELOPES_SQL),
    "endpoint_hourly_levels": (L.endpoint_hourly_levels, L.ENDPOINT_HOURLY_LEVELS_SQL),
    "observations_preview": (R.observations_preview, R.OBSERVATIONS_PREVIEW_SQL),
    "decode_sensor_messages": (S.decode_sensor_messages, S.DECODE_SENSOR_MESSAGES_SQL),
    "quarantine_sensor_messages": (S.quarantine_sensor_messages,
                                   S.QUARANTINE_SENSOR_MESSAGES_SQL),
    "sensor_late_messages": (S.sensor_late_messages, S.SENSOR_LATE_MESSAGES_SQL),
    "sensor_delta_daily_summary": (S.sensor_delta_daily_summary,
                                   S.SENSOR_DELTA_DAILY_SUMMARY_SQL),
    "live_sensor_view": (ST.live_sensor_view, S.LIVE_SENSOR_VIEW_SQL),
    "delta_payloads": (S.delta_payloads, S.DELTA_PAYLOADS_SQL),
    "sensor_feed_archive": (ST.sensor_feed_archive, S.SENSOR_FEED_ARCHIVE_SQL),
    "sensor_event_time_windows": (ST.sensor_event_time_windows,
                                  S.SENSOR_EVENT_TIME_WINDOWS_SQL),
    "sensor_outages": (ST.sensor_outages, S.SENSOR_OUTAGES_SQL),
    "level_press_bursts": (A.level_press_bursts, A.LEVEL_PRESS_BURSTS_SQL),
    "press_weather": (A.press_weather, A.PRESS_WEATHER_SQL),
    "heat_effect": (A.heat_effect, A.HEAT_EFFECT_SQL),
    "daily_levels_and_weather": (A.daily_levels_and_weather, A.DAILY_LEVELS_AND_WEATHER_SQL),
    "live_annoyance_board": (ST.live_annoyance_board, A.LIVE_ANNOYANCE_BOARD_SQL),
    "filled_station_hours": (W.filled_station_hours, W.FILLED_STATION_HOURS_SQL),
    "clean_device_hours": (FL.clean_device_hours, FL.CLEAN_DEVICE_HOURS_SQL),
    "telemetry_retention": (FL.telemetry_retention, FL.TELEMETRY_RETENTION_SQL),
    "telemetry_spikes": (FL.telemetry_spikes, FL.TELEMETRY_SPIKES_SQL),
    "store_import": (I.store_import, I.STORE_IMPORT_SQL),
    "current_weather_feed": (W.current_weather_feed, W.CURRENT_WEATHER_FEED_SQL),
    "current_weather_stream": (ST.current_weather_stream, W.CURRENT_WEATHER_STREAM_SQL),
    "weather_api_hourly_city_temps": (W.weather_api_hourly_city_temps,
                                      W.WEATHER_API_HOURLY_CITY_TEMPS_SQL),
    "level_daily_tallies": (L.level_daily_tallies, L.LEVEL_DAILY_TALLIES_SQL),
    "level_events_on_date": (L.level_events_on_date, L.LEVEL_EVENTS_ON_DATE_SQL),
    "events_on_date_count": (L.events_on_date_count, L.EVENTS_ON_DATE_COUNT_SQL),
    "hot_days": (R.hot_days, R.HOT_DAYS_SQL),
    "cold_days": (R.cold_days, R.COLD_DAYS_SQL),
    "precipitation_days": (R.precipitation_days, R.PRECIPITATION_DAYS_SQL),
    "snow_cover_days": (R.snow_cover_days, R.SNOW_COVER_DAYS_SQL),
    "daily_temperatures": (R.daily_temperatures, R.DAILY_TEMPERATURES_SQL),
    "observations_in_month": (R.observations_in_month, R.OBSERVATIONS_IN_MONTH_SQL),
    "observation_count": (R.observation_count, R.OBSERVATION_COUNT_SQL),
    "count_by_type": (R.count_by_type, R.COUNT_BY_TYPE_SQL),
    "observation_days": (R.observation_days, R.OBSERVATION_DAYS_SQL),
    "observation_span": (R.observation_span, R.OBSERVATION_SPAN_SQL),
    "month_mean_temperature": (R.month_mean_temperature, R.MONTH_MEAN_TEMPERATURE_SQL),
    "overall_mean_temperature": (R.overall_mean_temperature, R.OVERALL_MEAN_TEMPERATURE_SQL),
    "weather_views": (R.weather_views, R.WEATHER_VIEWS_SQL),
    "observations_validation": (R.observations_validation, R.OBSERVATIONS_VALIDATION_SQL),
    "monthly_observation_means": (R.monthly_observation_means, R.MONTHLY_OBSERVATION_MEANS_SQL),
    "extreme_day_counts": (R.extreme_day_counts, R.EXTREME_DAY_COUNTS_SQL),
    "daily_weather_report": (R.daily_weather_report, R.DAILY_WEATHER_REPORT_SQL),
    "labelled_sensor_messages": (S.labelled_sensor_messages, S.LABELLED_SENSOR_MESSAGES_SQL),
    "unknown_sensor_serials": (S.unknown_sensor_serials, S.UNKNOWN_SENSOR_SERIALS_SQL),
    "first_reading_per_device": (S.first_reading_per_device, S.FIRST_READING_PER_DEVICE_SQL),
    "sensor_pair_deltas": (S.sensor_pair_deltas, S.SENSOR_PAIR_DELTAS_SQL),
    "live_sensor_deltas": (ST.live_sensor_deltas, S.SENSOR_PAIR_DELTAS_ALL_SQL),
    "sensor_device_hourly_means": (S.sensor_device_hourly_means,
                                   S.SENSOR_DEVICE_HOURLY_MEANS_SQL),
    "weather_response_dedup": (W.weather_response_dedup, W.WEATHER_RESPONSE_DEDUP_SQL),
    "station_hourly_means": (W.station_hourly_means, W.STATION_HOURLY_MEANS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    job, sql = CASES[name]
    result = job(spark, tables_dir("sf0.01"))
    assert_same_rows(result, duck.execute(sql), rel=1e-9)


@pytest.fixture(scope="module")
def odd_duck():
    folder = tables_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    con = duck_connection(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_rows(spark, odd_duck, name):
    """The same comparison on the small tables full of nulls, repeats and odd keys."""
    job, sql = CASES[name]
    result = job(spark, tables_dir("odd"))
    assert_same_rows(result, odd_duck.execute(sql), rel=1e-9)
