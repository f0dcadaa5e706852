"""Starting, pacing and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LIVE_TRIGGER = "30 seconds"


def run_together(writers: list[DataStreamWriter], run_seconds: float | None = None,
                 trigger: str = LIVE_TRIGGER) -> list[StreamingQuery]:
    """Run the queries of one job side by side.

    With ``run_seconds`` they run live on a processing-time trigger and are stopped after
    that long; without it, they process everything available now and end.  Whichever query
    fails or ends first, no other one is left behind, and the first failure is raised.
    """
    ends = None if run_seconds is None else time.monotonic() + run_seconds
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            paced = writer.trigger(availableNow=True) if ends is None else writer.trigger(processingTime=trigger)
            queries.append(paced.start())
        while not any(q.exception() for q in queries):
            active = [q for q in queries if q.isActive]
            if not active or ends is not None and time.monotonic() >= ends:
                break
            active[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
    return queries


def each_batch(stream: DataFrame, handler, checkpoint: str, name: str) -> DataStreamWriter:
    """A query that hands every micro-batch to ``handler(batch_df, epoch_id)``."""
    return stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)


def to_files(stream: DataFrame, path: str, checkpoint: str, name: str, *partitions: str) -> DataStreamWriter:
    """A query that appends to a Parquet table; the sink's commit log stores each row once."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).queryName(name))
    return writer.partitionBy(*partitions) if partitions else writer


def epoch_path(base: str, epoch_id: int) -> str:
    return f"{base}/epoch={epoch_id}"
