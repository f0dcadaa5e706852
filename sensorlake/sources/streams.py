"""Streaming sources.

The sensor topic is read with Spark's Kafka source when deployed
(``format="kafka"`` with ``kafka.bootstrap.servers`` and ``subscribe``
options); its key/value/partition/offset/timestamp columns are renamed to the
feed's ``msg_*`` columns.  Replays and tests read the same columns from a
folder of Parquet files, one micro-batch per new file (or per
``maxFilesPerTrigger`` files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake import schemas


def read_table_stream(spark: SparkSession, path: str | None, schema: StructType,
                      max_files_per_trigger: int | None = None, format: str = "parquet",
                      **options) -> DataFrame:
    """A Parquet folder, or one Parquet file, as an append-only stream.

    Other file formats are read with ``schema`` too.  A source that brings its own schema
    is named by its ``format`` and options, without a path, and projected to ``schema``.
    """
    if path is None:
        raw = spark.readStream.format(format).options(**options).load()
        return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.readStream.format(format).options(**options).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = os.path.split(path)
    # A stream reads folders; a table that is one file is picked out of its folder.
    if format == "parquet" and name.endswith(".parquet") and any(
            f.endswith(f"/{name}") for f in spark.read.schema(schema).parquet(path).inputFiles()):
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.load(path)


def read_sensor_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                       max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """The sensor topic as ``msg_partition, msg_offset, msg_time, msg_key, msg_value``."""
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("partition").cast("int").alias("msg_partition"),
            F.col("offset").cast("long").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"))
    return read_table_stream(spark, path, schemas.SENSOR_FEED, max_files_per_trigger, format, **options)
