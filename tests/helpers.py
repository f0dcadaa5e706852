"""Building small input tables for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from sensorlake import schemas


def scratch_dir(prefix: str = "case-") -> str:
    return tempfile.mkdtemp(prefix=prefix)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]],
                 folder: str | None = None) -> str:
    """Write each table's rows (in its declared column order) as ``<name>.parquet``."""
    folder = folder or scratch_dir("tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, schemas.TABLES[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
