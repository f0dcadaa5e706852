"""File sinks.  Every writer is a distributed ``DataFrameWriter`` call; nothing is
collected to the driver.  Reading a written table back also cuts the plan's
lineage, so later steps start from stored rows instead of recomputing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_jsonl(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per line; missing values written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", cluster: bool = False) -> None:
    """Write a Parquet table, optionally partitioned (one folder per partition value).

    ``cluster`` first brings each partition's rows together, so that its folder gets
    few files instead of one per task; adaptive execution splits large partitions.
    """
    if partition_by and cluster:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save an intermediate table for later jobs and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return read_snapshot(df.sparkSession, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def _existing_schema(spark: SparkSession, path: str):
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        return None


def append_by_name(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a stored snapshot matching columns by name.

    Columns the snapshot has but ``df`` lacks are written as null; new columns
    are added (readers merge the schemas).  Returns the whole snapshot.
    """
    spark = df.sparkSession
    schema = _existing_schema(spark, path)
    if schema is not None:
        have = set(df.columns)
        for field in schema.fields:
            if field.name not in have:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        ordered = [f.name for f in schema.fields] + [c for c in df.columns
                                                     if c not in {f.name for f in schema.fields}]
        df = df.select(*ordered)
    df.write.mode("append").parquet(path)
    return read_snapshot(spark, path)
