"""Session-level helpers: where jobs keep their state and how they size joins."""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension or bucket table may have and still be
# broadcast to every executor; above it the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 1_000_000

# Where a job finds its tables: a folder with one ``<name>.parquet`` each, or for every
# table name the ``format``, ``path`` and options of the Spark source that holds it.
Tables = str | Mapping[str, Mapping[str, str]]


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` so that every executor and a
    restarted driver see the same files.  A job never invents a machine-local
    folder: the setting must be present on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a mounted share) before running jobs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared work root for one run of ``job``."""
    return f"{work_root(spark)}/sensorlake/{job}/{uuid.uuid4().hex}"


def standing_dir(spark: SparkSession, job: str, tables: Tables) -> str:
    """The folder under the shared work root that runs of ``job`` on ``tables`` have in common."""
    text = tables.rstrip("/") if isinstance(tables, str) else json.dumps(tables, sort_keys=True)
    name = hashlib.sha256(text.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/sensorlake/{job}/{name}"


def table_source(tables: Tables, name: str) -> dict[str, str]:
    """What the readers need for table ``name``: its path, or its format, options and path."""
    if isinstance(tables, str):
        return {"path": os.path.join(tables, f"{name}.parquet")}
    if name not in tables:
        raise ValueError(f"no source given for table {name}")
    return dict(tables[name])


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked, so the join shuffles both sides instead of shipping a table that
    grows with the data to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_at_most(df: DataFrame, known_rows: int,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its row count, already known, is within the bound."""
    return F.broadcast(df) if known_rows <= max_rows else df
