"""Session settings for running the jobs on a cluster.

The jobs themselves set nothing on the session.  These are the settings they
are designed for: adaptive execution (runtime partition coalescing, skew-join
splitting and broadcast conversion from measured sizes), shuffle and scan
partitions sized for the cluster, and a shared checkpoint folder for stream
checkpoints, snapshots and job outputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        # Start with a few shuffle partitions per core; AQE merges the small ones.
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Arrow batches for mapInPandas steps (XML parsing, HTTP delivery).
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5000",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(app_name: str, total_cores: int, checkpoint_dir: str | None = None,
                  master: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``recommended_conf`` plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(total_cores, checkpoint_dir), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
