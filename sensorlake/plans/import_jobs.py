"""Copying tables from the stores that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import new_run_dir, table_source
from sensorlake.sinks import write_snapshot
from sensorlake.sources.tables import SCHEMALESS, read_table

# The time column of each table and how it becomes a timestamp.
TIMES = {"telemetry": ("ts", F.timestamp_millis), "level_logs": ("timestamp", F.timestamp_seconds),
         "temp_readings": ("time", F.timestamp_seconds)}


def store_import(spark: SparkSession, tables_dir: str, landing: str | None = None) -> DataFrame:
    """Copy telemetry, level logs and temperatures whole into landing tables and report on them.

    Each table may lie in a store of its own, given by the format and options of its Spark
    source; stores that bring their own schema are copied with all their columns.  Tables
    land under ``landing`` (a new run folder by default); a second run replaces them.
    """
    landing = landing or new_run_dir(spark, "landing")
    reports = []
    for name, (time, as_timestamp) in TIMES.items():
        source = table_source(tables_dir, name)
        known = name if source.get("format") in SCHEMALESS else None
        landed = write_snapshot(read_table(spark, name=known, **source), f"{landing}/{name}.parquet")
        reports.append(landed.agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"), as_timestamp(F.min(time)).alias("first_time"),
            as_timestamp(F.max(time)).alias("last_time")).select("table", "rows", "first_time", "last_time"))
    return reduce(DataFrame.union, reports)


STORE_IMPORT_SQL = """
SELECT 'telemetry' AS "table", count(*) AS rows, make_timestamp(min(ts) * 1000) AS first_time,
       make_timestamp(max(ts) * 1000) AS last_time FROM telemetry
UNION ALL
SELECT 'level_logs', count(*), make_timestamp(min(timestamp) * 1000000), make_timestamp(max(timestamp) * 1000000)
FROM level_logs
UNION ALL
SELECT 'temp_readings', count(*), make_timestamp(min(time) * 1000000), make_timestamp(max(time) * 1000000)
FROM temp_readings
"""
