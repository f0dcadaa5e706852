"""Message decoding against a plain-Python statement of the same rules (Hypothesis)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import sensors

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
FIELDS = ["temp", "Temp", "humidity", "Humidity", "pressure", "Pressure"]


def expected(text):
    """(good, serial, temp, humidity, pressure) by the decoding rules."""
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        return (False, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None)

    def numeric(v):
        if v is None:
            return True
        if isinstance(v, bool):
            return False
        if isinstance(v, (int, float)):
            return True
        return isinstance(v, str) and DECIMAL.fullmatch(v) is not None

    if not all(numeric(obj.get(k)) for k in FIELDS):
        return (False, None, None, None, None)

    def value(name):
        v = obj.get(name)
        if v is None:
            v = obj.get(name.capitalize())
        return None if v is None else float(v)

    serial = obj.get("serialNumber")
    serial = serial if serial is None or isinstance(serial, str) else json.dumps(serial)
    return (True, serial, value("temp"), value("humidity"), value("pressure"))


# Made-up message parts for the test.
numbers = st.one_of(st.integers(-50, 1100), st.floats(-50, 1100, allow_nan=False).map(
    lambda v: round(v, 2)))
field_values = st.one_of(numbers, numbers.map(str), st.none(), st.sampled_from(
    ["err", "", "12,5", " 1", "NaN", True, [1], {"v": 1}]))
messages = st.dictionaries(st.sampled_from(["serialNumber", "date", "note", *FIELDS]),
                           field_values, max_size=6).map(json.dumps)
texts = st.one_of(messages, messages.map(lambda m: m[: max(1, len(m) // 2)]),
                  st.sampled_from(["null", "", "oops", "[1, 2]", "3", None]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=60))
def test_decode_matches_rules(spark, batch):
    now = dt.datetime(2017, 6, 26, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(0, i, now, None, t) for i, t in enumerate(batch)],
                               "msg_partition int, msg_offset long, msg_time timestamp, "
                               "msg_key string, msg_value string")
    got = {r["msg_offset"]: (r["good"], r["serial"], r["temp"], r["humidity"], r["pressure"])
           for r in sensors.decode_messages(df).collect()}
    for i, text in enumerate(batch):
        want = expected(text)
        have = got[i]
        assert have[0] == want[0], text
        if want[0] and isinstance(json.loads(text).get("serialNumber"), str):
            assert have[1] == want[1], text
        for a, b in zip(have[2:], want[2:]):
            assert (a is None and b is None) or math.isclose(a, b), text
