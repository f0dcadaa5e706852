"""Batch table scans with declared schemas.

In production the telemetry and level logs live in a wide-column store and are
read through its Spark connector (``format`` plus host/keyspace/table options,
given per read so that two stores can be read in one session); a folder of
Parquet tables needs no options.  Either way only the declared columns are
selected, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.context import Tables, table_source

# Text formats, which have no schema of their own.
SCHEMALESS = ("json", "csv")


def read_table(spark: SparkSession, path: str | None = None, *, name: str | None = None,
               format: str = "parquet", **options) -> DataFrame:
    """Scan one table.

    ``name`` selects the declared schema of a known table.  Sources with a schema
    of their own (Parquet, or a connector with ``keyspace``/``table`` options) are
    projected to the declared columns; JSON and CSV are parsed with it.
    """
    reader = spark.read.format(format).options(**options)
    schema = schemas.TABLES.get(name) if name else None
    if format in SCHEMALESS and schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path) if path is not None else reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_tables_dir(spark: SparkSession, tables_dir: Tables, name: str) -> DataFrame:
    """Table ``name`` from a folder holding one ``<name>.parquet`` per table, or from its own source."""
    return read_table(spark, name=name, **table_source(tables_dir, name))
