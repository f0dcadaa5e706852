"""Delivery retries, the latest-values merge, and the approximate statistics."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import telemetry
from sensorlake.sinks import deliver
from sensorlake.sinks.latest import current_version, merge_latest
from sensorlake.sources import read_tables_dir
from tests.conftest import tables_dir
from tests.helpers import scratch_dir


def test_delivery_retries_then_reports(spark):
    class FlakyTransport:
        """Fails the first attempt of every body, and always fails bodies containing 'x'."""

        def __init__(self):
            self.seen = set()

        def send(self, body):
            if "x" in body:
                return 400, "rejected", False
            if body not in self.seen:
                self.seen.add(body)
                return 503, "busy", True
            return 200, None, False

    bodies = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":2}'), (3, '{"x":3}')],
                                   "id long, body string")
    out = deliver(bodies, "body", ["id"], FlakyTransport(), f"{scratch_dir()}/statuses",
                  max_attempts=3, backoff_seconds=0.0)
    got = {r["delivery_id"]: (r["status"], r["http_status"], r["attempts"])
           for r in out.collect()}
    assert got == {"1": ("delivered", 200, 2), "2": ("delivered", 200, 2),
                   "3": ("failed", 400, 1)}


def test_delivery_gives_up_after_bounded_attempts(spark):
    class DownTransport:
        def send(self, body):
            return None, "connection refused", True

    bodies = spark.createDataFrame([(1, "{}")], "id long, body string")
    row = deliver(bodies, "body", ["id"], DownTransport(), f"{scratch_dir()}/s",
                  max_attempts=4, backoff_seconds=0.0).first()
    assert (row["status"], row["attempts"]) == ("failed", 4)


def _rows(df):
    return sorted((r["entity_id"], r["key"], r["ts"], r["dbl_v"], r["long_v"])
                  for r in df.collect())


def test_latest_merge_of_parts_equals_whole(spark):
    nan = float("nan")
    rows = [("d", "k", 5, 1.0, None), ("d", "k", 5, None, 9), ("d", "k", 5, nan, None),
            ("d", "k", 4, 99.0, None), ("d", "j", 1, None, None), ("d", "j", 1, None, 3),
            ("e", "k", 7, 2.0, 1), ("e", "k", 7, 2.0, 2)]
    df = spark.createDataFrame(
        [("x", "DEVICE", *r[:2], *r[2:]) for r in rows],
        "entity_id string, entity_type string, key string, e string, ts long, dbl_v double, "
        "long_v long").select(F.col("key").alias("entity_id"), "entity_type",
                              F.col("e").alias("key"), "ts", "dbl_v", "long_v")
    whole = _rows(telemetry.latest_values(df))
    path = scratch_dir("latest-")
    parts = [df.where(F.col("ts") >= 5), df.where(F.col("ts") < 5)]
    for part in parts:
        merge_latest(part, path)
    merged = merge_latest(parts[0], path)
    version = current_version(spark, path)
    again = merge_latest(df, path)
    assert current_version(spark, path) == version
    got, got_again = _rows(merged), _rows(again)
    norm = [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in whole]
    assert [tuple("nan" if isinstance(v, float) and v != v else v for v in r)
            for r in got] == norm
    assert [tuple("nan" if isinstance(v, float) and v != v else v for v in r)
            for r in got_again] == norm
    assert ("d", "k", 5, None, None) not in whole
    assert ("e", "k", 7, 2.0, 2) in whole


@pytest.fixture(scope="module")
def telemetry_pdf(spark):
    return read_tables_dir(spark, tables_dir("sf0.01"), "telemetry").toPandas()


def test_active_devices_within_five_percent(spark, telemetry_pdf):
    df = read_tables_dir(spark, tables_dir("sf0.01"), "telemetry")
    got = {r["day"]: (r["devices"], r["rows"]) for r in telemetry.active_devices(df).collect()}
    pdf = telemetry_pdf[telemetry_pdf.ts >= telemetry.MIN_VALID_TS].copy()
    pdf["day"] = pd.to_datetime(pdf.ts // 86_400_000, unit="D").dt.date
    exact = pdf.groupby("day").agg(devices=("entity_id", "nunique"), rows=("ts", "size"))
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        est, n = got[day]
        assert n == row["rows"]
        assert abs(est - row["devices"]) <= max(1, 0.05 * row["devices"])


def test_quantiles_rank_error_within_one_percent(spark, telemetry_pdf):
    df = read_tables_dir(spark, tables_dir("sf0.01"), "telemetry")
    got = telemetry.daily_value_quantiles(df).toPandas()
    pdf = telemetry_pdf[telemetry_pdf.dbl_v.notna()].copy()
    pdf["day"] = pd.to_datetime(pdf.ts // 86_400_000, unit="D").dt.date
    groups = {k: g.dbl_v.to_numpy() for k, g in pdf.groupby(["entity_id", "key", "day"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.entity_id, r.key, r.day)]
        n = len(values)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert values.min() <= v <= values.max()
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def test_http_transport_reports_refused_connections(spark):
    from sensorlake.sinks import HttpTransport
    # Port 9 on the loopback address has no listener: every attempt is refused.
    transport = HttpTransport("http://127.0.0.1:9/telemetry", timeout=2.0)
    bodies = spark.createDataFrame([(1, "{}"), (2, "{}")], "id long, body string")
    rows = deliver(bodies, "body", ["id"], transport, f"{scratch_dir()}/s", max_attempts=2,
                   backoff_seconds=0.0).collect()
    assert [(r["status"], r["attempts"], r["http_status"]) for r in rows] == \
        [("failed", 2, None), ("failed", 2, None)]
    assert all(r["error"] for r in rows)


def test_latest_skips_a_version_cut_short(spark):
    df = spark.createDataFrame([("x", "DEVICE", "k", 1, 1.0, None)],
                               "entity_id string, entity_type string, key string, ts long, "
                               "dbl_v double, long_v long")
    path = scratch_dir("latest-cut-")
    merge_latest(df, path)
    # Files of a version whose write never committed: no _SUCCESS marker.
    later = df.withColumn("ts", F.lit(9).cast("long"))
    staging = f"{scratch_dir()}/staging"
    later.select("entity_id", "key", "ts", "dbl_v", "long_v").write.parquet(staging)
    import os
    import shutil
    os.makedirs(f"{path}/version=2")
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/{name}", f"{path}/version=2/{name}")
    assert current_version(spark, path) == 1
    merged = merge_latest(df.withColumn("ts", F.lit(5).cast("long")), path)
    assert [r["ts"] for r in merged.collect()] == [5]
    assert current_version(spark, path) == 2
