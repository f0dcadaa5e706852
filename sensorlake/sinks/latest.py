"""Tables that keep the highest-ranked row of each key, merged run by run.

Examples are each series' latest telemetry value and each observation's newest download.

The table is stored as immutable versions (``<path>/version=N``).  A merge
ranks each key's best incoming row against the stored one and keeps only
strict upgrades; when there are none, nothing is written, so a rerun on the
same input leaves the table exactly as it was.  Otherwise the next version is
the stored rows without the upgraded keys plus the upgrades.  Because the
ranking is a total order applied per key, merging the parts of a table in any
sequence gives the same table as merging it whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorlake.operators.telemetry import latest_rank, latest_values


@dataclass(frozen=True)
class MergeRule:
    """What a merged table holds: its columns, its keys and how rows of a key are ranked."""

    schema: str
    keys: tuple[str, ...]
    rank: Callable[[], Column]


LATEST_TELEMETRY = MergeRule("entity_id string, key string, ts bigint, dbl_v double, long_v bigint",
                             ("entity_id", "key"), latest_rank)


def _committed(spark: SparkSession, path: str, version: int) -> bool:
    """Whether the write of ``version`` finished (its job left the ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{path}/version={version}/_SUCCESS").count()
    except AnalysisException:
        return False
    return True


def _write(df: DataFrame, path: str) -> None:
    """Write one version, with the marker that readers look for whatever the session's default."""
    (df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(path))


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest committed version holding rows (an empty first version counts as none).

    A version whose write was cut short (no ``_SUCCESS`` marker) is skipped; the
    next merge writes over it.  If several versions are stored and none is marked, the
    markers themselves were lost, and starting afresh would drop the table: that is an
    error.
    """
    try:
        versions = [r[0] for r in spark.read.schema("version int").parquet(path)
                    .select("version").distinct().orderBy(F.desc("version")).collect()]
    except AnalysisException:
        return None
    for version in versions:
        if version is not None and _committed(spark, path, version):
            return int(version)
    if len(versions) > 1 or any(v != 1 for v in versions):
        raise RuntimeError(f"{path} holds versions {versions} but none is marked complete")
    return None


def _version(spark: SparkSession, path: str, version: int, rule: MergeRule) -> DataFrame:
    return spark.read.schema(rule.schema).parquet(f"{path}/version={version}")


def read_latest(spark: SparkSession, path: str, rule: MergeRule = LATEST_TELEMETRY) -> DataFrame:
    """The newest version of the table (no rows when nothing was stored yet)."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], rule.schema)
    return _version(spark, path, version, rule)


def merge_latest(telemetry_rows: DataFrame, path: str) -> DataFrame:
    """Merge new telemetry into the latest-values table at ``path``; returns the table."""
    return merge_ranked(latest_values(telemetry_rows), path, LATEST_TELEMETRY)


def merge_ranked(incoming: DataFrame, path: str, rule: MergeRule) -> DataFrame:
    """Merge rows, one per key, into the table at ``path``; returns the table."""
    spark, keys = incoming.sparkSession, list(rule.keys)
    version = current_version(spark, path)
    if version is None:
        # Overwrite: an earlier empty or failed first version holds no rows.
        _write(incoming, f"{path}/version=1")
        return _version(spark, path, 1, rule)
    stored = _version(spark, path, version, rule)
    old = stored.select(*keys, rule.rank().alias("old_rank"))
    upgrades = (incoming.join(old, keys, "left")
                .where(F.col("old_rank").isNull() | (rule.rank() > F.col("old_rank")))
                .select(*stored.columns)
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if upgrades.limit(1).count() == 0:
            return stored
        merged = stored.join(upgrades.select(*keys), keys, "left_anti").unionByName(upgrades)
        _write(merged, f"{path}/version={version + 1}")
    finally:
        upgrades.unpersist()
    return _version(spark, path, version + 1, rule)
