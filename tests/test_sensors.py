"""Sensor message decoding and the baseline comparison on hand-made messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sensorlake.operators import sensors
from sensorlake.plans import sensor_jobs
from tests.helpers import write_tables

UTC = dt.timezone.utc
H0 = dt.datetime(2017, 6, 26, 10, 0, 0, tzinfo=UTC)
DEVICES = [("s0", "Rasp", "baseline"), ("s1", "Ruuvi", "baseline"),
           ("s2", "hallway", "compared"), ("s3", "staircase", "compared")]


def _msg(serial, temp, humidity, pressure, temp_key="temp"):
    body = {"serialNumber": serial, "date": "2017-06-26 13:00:00", temp_key: temp,
            "humidity": humidity}
    if pressure is not None:
        body["pressure"] = pressure
    return json.dumps(body)


def _feed(extra=(), temp_key="temp"):
    rows = [(0, 1, H0, "s0", _msg("s0", 21, 40, 1000, temp_key)),
            (0, 2, H0, "s1", _msg("s1", 22, 42, 1001)),
            (0, 3, H0, "s2", _msg("s2", 18, 45, None)),
            (0, 4, H0, "s2", _msg("s2", 99, 99, 999)),
            (0, 5, H0, None, _msg("unknown", 0, 0, 0)),
            (0, 6, H0 + dt.timedelta(hours=1), "s0", _msg("s0", 20, 40, 1000)),
            (0, 7, H0 + dt.timedelta(hours=1), "s2", _msg("s2", 17, 41, 998))]
    return rows + list(extra)


def _deltas(spark, feed, require):
    folder = write_tables(spark, {"sensor_feed": feed, "sensor_devices": DEVICES})
    b0 = int(H0.timestamp()) // 3600
    return sorted((r["batch"] - b0, r["baseline"], r["compared"], r["temp_delta"],
                   r["humidity_delta"], r["pressure_delta"])
                  for r in sensor_jobs.sensor_pair_deltas(spark, folder, require).collect())


EXPECTED = [(0, "Rasp", "hallway", 3.0, -5.0, None), (0, "Ruuvi", "hallway", 4.0, -3.0, None),
            (1, "Rasp", "hallway", 3.0, -1.0, 2.0)]


def test_pair_deltas_from_first_readings(spark):
    assert _deltas(spark, _feed(), False) == EXPECTED
    assert _deltas(spark, _feed(), True) == EXPECTED[:2]


def test_key_spelling_and_bad_messages_change_nothing(spark):
    # "oops" stands for a message cut or garbled by its sender.
    bad = [(1, 1, H0, None, "oops")]
    assert _deltas(spark, _feed(bad, temp_key="Temp"), False) == EXPECTED
    folder = write_tables(spark, {"sensor_feed": _feed(bad), "sensor_devices": DEVICES})
    rejected = sensor_jobs.quarantine_sensor_messages(spark, folder).collect()
    assert [(r["msg_partition"], r["msg_offset"], r["msg_value"]) for r in rejected] == \
        [(1, 1, "oops")]


def test_payload_body(spark):
    folder = write_tables(spark, {"sensor_feed": _feed(), "sensor_devices": DEVICES})
    bodies = [r["body"] for r in sensor_jobs.delta_payloads(spark, folder).collect()]
    assert len(bodies) == 3
    assert ('{"RaspTemp - hallway":3.0,"RaspHumidity - hallway":-5.0,'
            '"RaspPressure - hallway":null}') in bodies


@pytest.mark.parametrize("text,good,temp", [
    ('{"serialNumber":"a","temp":"21.5"}', True, 21.5),
    ('{"serialNumber":"a","Temp":21.5}', True, 21.5),
    ('{"serialNumber":"a","temp":null,"Temp":3}', True, 3.0),
    ('{"serialNumber":"a","temp":"err"}', False, None),
    ('{"serialNumber":"a","temp":1,"Temp":"err"}', False, None),
    ('{"serialNumber":"a","pressure":true}', False, None),
    ('{"serialNumber":"a","humidity":{"v":1}}', False, None),
    ('{"serialNumber":"a","note":"' + "x" * 5000 + '"}', True, None),
    ("{}", True, None), ("null", False, None), ("", False, None), ("oops", False, None),
    ('{"serialNumber":"a","temp":2', False, None), ("[1,2]", False, None), (None, False, None),
])
def test_decode_rules(spark, text, good, temp):
    df = spark.createDataFrame([(0, 0, H0, None, text)],
                               "msg_partition int, msg_offset long, msg_time timestamp, "
                               "msg_key string, msg_value string")
    row = sensors.decode_messages(df).first()
    assert row["good"] is good
    assert row["temp"] == temp


def test_device_time_and_lag(spark):
    df = spark.createDataFrame(
        [(0, 0, dt.datetime(2017, 6, 26, 10, 2, 0, 900000, tzinfo=UTC), "2017-06-26 13:00:00"),
         (0, 1, dt.datetime(2017, 6, 26, 10, 0, 30, tzinfo=UTC), "2017-06-26 13:00:00"),
         (0, 2, dt.datetime(2017, 6, 26, 10, 0, 30, tzinfo=UTC), "2017-06-26T13:00:00")],
        "msg_partition int, msg_offset long, msg_time timestamp, date string")
    got = sensors.late_messages(df.withColumn("serial", df.date), 60).collect()
    assert [(r["msg_offset"], r["lag_seconds"]) for r in got] == [(0, 120)]
