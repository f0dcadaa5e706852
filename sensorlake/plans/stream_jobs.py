"""Streaming jobs over a stored copy of their topic, or over the topic itself.

From a folder of tables a job replays the stored table as a file stream.  Given the
topic's own source instead, such as ``{"sensor_feed": {"format": "kafka",
"kafka.bootstrap.servers": ..., "subscribe": ...}}``, it reads that.  With
``run_seconds`` it runs live for that long, otherwise it takes everything available now
and stops.  Outputs and checkpoint lie under ``work_dir``, by default a new run folder in
the shared checkpoint directory; the result is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.context import Tables, new_run_dir, table_source
from sensorlake.sources import read_tables_dir
from sensorlake.streaming import annoyance_board, sensor_streams, weather_stream

ARCHIVE_SCHEMA = ("msg_partition int, msg_offset bigint, msg_time timestamp, serial string, "
                  "date string, temp double, humidity double, pressure double, msg_date date")


def _source(tables: Tables, name: str) -> tuple[str | None, dict[str, str]]:
    """Path, and format and options, of a stream's source."""
    options = table_source(tables, name)
    return options.pop("path", None), options


def live_sensor_view(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     run_seconds: float | None = None) -> DataFrame:
    """Stream the topic, expose each batch as the SQL view data, and return the stored rows."""
    work_dir = work_dir or new_run_dir(spark, "live_sensor_view")
    source, options = _source(tables_dir, "sensor_feed")
    sensor_streams.run_live_view(spark, source, f"{work_dir}/view", f"{work_dir}/checkpoint",
                                 run_seconds=run_seconds, **options)
    return sensor_streams.read_epochs(
        spark, f"{work_dir}/view",
        "msg_partition int, msg_offset long, serial string, date string, temp double, "
        "humidity double, pressure double").select(*sensor_streams.VIEW_COLUMNS)


def sensor_feed_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        run_seconds: float | None = None) -> DataFrame:
    """Stream the topic into a msg_date-partitioned archive (bad messages quarantined)."""
    work_dir = work_dir or new_run_dir(spark, "sensor_feed_archive")
    source, options = _source(tables_dir, "sensor_feed")
    sensor_streams.run_archive(spark, source, f"{work_dir}/archive", f"{work_dir}/quarantine",
                               f"{work_dir}/checkpoint", run_seconds=run_seconds, **options)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{work_dir}/archive").select(
        "msg_partition", "msg_offset", "msg_time", "msg_date", "serial", "date",
        "temp", "humidity", "pressure")


def live_sensor_deltas(spark: SparkSession, tables_dir: str, transport=None,
                       work_dir: str | None = None, run_seconds: float | None = None) -> DataFrame:
    """Stream the comparison of baseline and compared sensors; returns the final deltas."""
    work_dir = work_dir or new_run_dir(spark, "live_sensor_deltas")
    devices = read_tables_dir(spark, tables_dir, "sensor_devices")
    source, options = _source(tables_dir, "sensor_feed")
    sensor_streams.run_live_deltas(spark, source, devices, work_dir, transport,
                                   run_seconds=run_seconds, **options)
    return sensor_streams.live_deltas_result(spark, work_dir, devices)


def sensor_event_time_windows(spark: SparkSession, tables_dir: str,
                              work_dir: str | None = None,
                              run_seconds: float | None = None) -> DataFrame:
    """Stream ten-minute device-clock window means per sensor, late messages included."""
    work_dir = work_dir or new_run_dir(spark, "sensor_event_time_windows")
    source, options = _source(tables_dir, "sensor_feed")
    sensor_streams.run_event_time_windows(spark, source, work_dir, run_seconds=run_seconds, **options)
    return sensor_streams.event_time_windows_result(spark, work_dir)


def current_weather_stream(spark: SparkSession, tables_dir: str, transport=None,
                           work_dir: str | None = None,
                           run_seconds: float | None = None) -> DataFrame:
    """Stream weather responses into one posted telemetry record per (city, dt)."""
    work_dir = work_dir or new_run_dir(spark, "current_weather_stream")
    source, options = _source(tables_dir, "weather_api_responses")
    weather_stream.run_current_weather_stream(spark, source, work_dir, transport, run_seconds,
                                              **options)
    return weather_stream.current_weather_result(spark, work_dir)


def sensor_outages(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600, work_dir: str | None = None,
                   run_seconds: float | None = None) -> DataFrame:
    """Stream the topic and return every silence of a known sensor longer than gap_seconds."""
    work_dir = work_dir or new_run_dir(spark, "sensor_outages")
    devices = read_tables_dir(spark, tables_dir, "sensor_devices")
    source, options = _source(tables_dir, "sensor_feed")
    sensor_streams.run_outage_watch(spark, source, devices, work_dir, gap_seconds, run_seconds, **options)
    return sensor_streams.outages_result(spark, work_dir, gap_seconds)


def live_annoyance_board(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         run_seconds: float | None = None) -> DataFrame:
    """Per endpoint and ten minutes: presses, their mean level and the last hour's temperature."""
    work_dir = work_dir or new_run_dir(spark, "annoyance_board")
    annoyance_board.run_board(spark, table_source(tables_dir, "level_logs"), table_source(tables_dir, "temp_readings"),
                              work_dir, run_seconds)
    return annoyance_board.board(spark, work_dir)
