"""Published rows of a streaming aggregate.

Spark holds the aggregate's state in the stream's checkpoint and gives each micro-batch the
rows that changed.  They are stored under ``slice=S/epoch=N``: an epoch that runs again
after a failure replaces its own rows, and of each key the row of the latest epoch counts.
A slice is a stretch of time, so a reader that needs some keys lists only their slices.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

# Usual length of a slice: 30 days, so that even a replay of years writes few folders.
SLICE_SECONDS = 2_592_000


def publish(changed: DataFrame, path: str, epoch: int, slice_: Column) -> None:
    """Store the changed rows of one epoch."""
    rows = changed.withColumns({"slice": F.coalesce(slice_.cast("long"), F.lit(0)), "epoch": F.lit(epoch).cast("long")})
    # Each slice's rows come together first, so that an epoch writes few files.
    (rows.hint("rebalance", "slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slice", "epoch").parquet(path))


def published(spark: SparkSession, path: str, schema: str, slices: Iterable[int] | None = None) -> DataFrame:
    """All stored rows with their ``slice`` and ``epoch``; none before the first epoch."""
    full = f"{schema}, slice long, epoch long"
    paths = [path] if slices is None else [f"{path}/slice={s}" for s in sorted(slices)]
    try:
        return spark.read.schema(full).option("basePath", path).parquet(*paths)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest epoch for each of ``keys``."""
    rest = [c for c in rows.columns if c not in (*keys, "slice", "epoch")]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in rest])


def keep_published(aggregate: DataFrame, path: str, slice_: Column, checkpoint: str, name: str) -> DataStreamWriter:
    """A streaming query that publishes every change of ``aggregate``."""
    def handle(changed: DataFrame, epoch: int) -> None:
        publish(changed, path, epoch, slice_)

    return (aggregate.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .outputMode("update").foreachBatch(handle))
