"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["telemetry", "level_logs", "temp_readings", "sensor_devices", "sensor_feed",
          "observations", "obs_xml", "weather_api_responses"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sensorlake-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("sensorlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_connection(folder: str):
    """DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duck_connection(tables_dir("sf0.01"))
    yield con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float))
                                           else round(float(v), 6)) for v in row)


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, duck_rel, columns=None, rel: float = 1e-9):
    """Multiset equality of a Spark result and DuckDB rows, floats within ``rel``."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    names = [d[0] for d in duck_rel.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in duck_rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
