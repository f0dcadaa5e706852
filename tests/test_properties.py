"""Bucket rules against plain-Python loops on random series (Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import buckets, levels

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Times near bucket edges are common on purpose: offsets of whole hours plus -1, 0 or +1.
hour_times = st.lists(st.tuples(st.integers(0, 6), st.sampled_from([-1, 0, 1, 1800])),
                      min_size=1, max_size=25)
values = st.one_of(st.none(), st.just(float("nan")),
                   st.floats(-40, 40, allow_nan=False).map(lambda v: round(v, 1)))


def _naive_hourly(rows):
    origin = min(t for t, _ in rows)
    n = (max(t for t, _ in rows) - origin) // 3600
    out = {}
    for i in range(n + 1):
        lo, hi = origin + 3600 * i, origin + 3600 * (i + 1)
        vs = [v for t, v in rows if lo < t < hi and v is not None and not math.isnan(v)]
        out[i] = sum(vs) / len(vs) if vs else None
    return out


@SETTINGS
@given(offsets=hour_times, data=st.data())
def test_hourly_means_equal_loop(spark, offsets, data):
    base = 1_499_415_000
    rows = [(base + 3600 * h + d, data.draw(values)) for h, d in offsets]
    df = spark.createDataFrame([("s", t, v) for t, v in rows],
                               "station string, time long, value double")
    grid = buckets.hour_grid(df)
    got = {r["i"]: r["tmp"] for r in buckets.hourly_means(df, grid).collect()}
    want = _naive_hourly(rows)
    assert got.keys() == want.keys()
    for i, w in want.items():
        assert (got[i] is None and w is None) or math.isclose(got[i], w, abs_tol=1e-9)


def _naive_daily(rows, width):
    clean = [(t, v) for t, v in rows if v is not None]
    if not clean:
        return {}
    origin = min(t for t, _ in clean)
    n = (max(t for t, _ in clean) - origin) // width
    out = {}
    for i in range(n):
        lo, hi = origin + i * width, origin + (i + 1) * width
        vs = [v for t, v in clean if lo <= t <= hi]
        if vs:
            out[i] = sum(vs) / len(vs)
    return out


@SETTINGS
@given(offsets=st.lists(st.tuples(st.integers(0, 5), st.sampled_from([-1, 0, 1, 43200])),
                        min_size=1, max_size=25), data=st.data())
def test_closed_daily_means_equal_loop(spark, offsets, data):
    day = 86_400_000
    base = 1_500_033_600_000
    rows = [(base + day * k + d, data.draw(st.one_of(st.none(), st.integers(0, 20)
                                                       .map(float))))
            for k, d in offsets]
    df = spark.createDataFrame(rows, "ts long, value double")
    got = {r["day"]: r["avg_value"] for r in buckets.closed_daily_means(df).collect()}
    want = _naive_daily(rows, day)
    assert got.keys() == want.keys()
    for i, w in want.items():
        assert math.isclose(got[i], w, abs_tol=1e-9)


@SETTINGS
@given(levels_seen=st.lists(st.one_of(st.none(), st.integers(-1, 5)), min_size=1, max_size=40))
def test_shares_never_exceed_one(spark, levels_seen):
    grid = buckets.HourGrid(origin=0, n=0)
    df = spark.createDataFrame([("e", 100, lv) for lv in levels_seen],
                               "endpoint_keyhash string, timestamp long, level int")
    aligned = levels.events_in_hours(df, grid)
    shares = levels.level_shares(aligned, grid).collect()
    total = sum(r["share"] for r in shares)
    assert total <= 1 + 1e-12
    in_range = sum(1 for lv in levels_seen if lv is not None and 0 <= lv <= 3)
    assert math.isclose(total, in_range / len(levels_seen), abs_tol=1e-12)


def _naive_weekly(rows, origin, width):
    """{(entity, key, week): mean or None} by the weekly rule, written as loops."""
    out = {}
    series = {}
    for ent, key, ts, v in rows:
        series.setdefault((ent, key), []).append((ts, v))
    for (ent, key), pts in series.items():
        n = (max(ts for ts, _ in pts) - origin) // width
        for i in range(max(n, 0)):
            lo, hi = origin + i * width, origin + (i + 1) * width
            vs = [v for ts, v in pts if lo < ts < hi and v is not None and not math.isnan(v)]
            out[(ent, key, i)] = sum(vs) / len(vs) if vs else None
    return out


@SETTINGS
@given(points=st.lists(st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["t", "h"]),
                                 st.integers(-1, 4), st.sampled_from([-1, 0, 1, 3600])),
                       min_size=1, max_size=30), data=st.data())
def test_weekly_means_equal_loop(spark, points, data):
    origin, width = buckets.WEEKLY_ORIGIN_MS, buckets.WEEK_MS
    rows = [(e, k, origin + w * width + d, data.draw(values)) for e, k, w, d in points]
    df = spark.createDataFrame(rows, "entity_id string, key string, ts long, dbl_v double")
    got = {(r["Device"], r["Datatype"], r["week"]): r["Avg value"]
           for r in buckets.weekly_means(df).collect()}
    want = _naive_weekly(rows, origin, width)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert (got[k] is None and w is None) or math.isclose(got[k], w, abs_tol=1e-9)
