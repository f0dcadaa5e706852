"""sensorlake: Spark jobs for sensor, weather and level-event time series.

The library reads device telemetry, button-press level logs, weather station
readings, message-queue sensor JSON, weather observations (JSON lines and XML)
and current-weather API responses, and turns them into bucketed means,
level/temperature tables, sensor comparisons, weather reports and telemetry
messages.  Every job is a DataFrame plan: filters and projections reach the
Parquet scan, aggregations combine map-side before they shuffle, and Python
runs on executors only where Spark has no built-in (XML by position, HTTP).

Layout:
  functions/  column expressions (time, numbers, JSON bodies, text patterns)
  sources/    table, JSON-lines, XML-document and stream readers
  operators/  DataFrame -> DataFrame building blocks per domain
  plans/      end-to-end jobs taking table locations and parameters
  sinks/      file, snapshot, quarantine and HTTP delivery writers
  streaming/  Structured Streaming jobs with restart-safe checkpoints
  session.py  recommended cluster settings; ``python -m sensorlake`` runs any job
"""

__version__ = "0.1.0"
