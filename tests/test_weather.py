"""Weather report, XML observations and current-weather records on hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sensorlake.operators import observations as ops
from sensorlake.operators import weather
from sensorlake.plans import weather_report
from sensorlake.sources import parse_observation_documents, read_observations
from tests.helpers import scratch_dir

WIDE = [("2015-01-10T00:00:00Z", [-1, -18, 30, -20.1, "NaN"]),
        ("2015-05-01T00:00:00Z", [0, 10, 0, -20, 20]),
        ("2015-05-02T00:00:00Z", [2.5, 14, -1, 5, 20.1])]
TYPES = ["rrday", "tday", "snow", "tmin", "tmax"]


def _jsonl(rows) -> str:
    folder = scratch_dir("obs-")
    path = os.path.join(folder, "observations.jsonl")
    with open(path, "w") as fh:
        for place, time, type_, value in rows:
            value_text = value if isinstance(value, str) else json.dumps(value)
            fh.write('{"place": %s, "time": %s, "type": %s, "value": %s}\n'
                     % (json.dumps(place), json.dumps(time), json.dumps(type_), value_text))
    return path


def _report_rows():
    return [("p", t, ty, v) for t, vals in WIDE for ty, v in zip(TYPES, vals)]


def test_weather_report_from_json_lines(spark):
    path = _jsonl(_report_rows())
    row = weather_report.run_weather_report(spark, path, 2015, 5).first()
    assert row["observation_count"] == 15
    assert row["observation_days"] == 3.0
    assert row["span"] == "2015-01-10T00:00:00Z - 2015-05-02T00:00:00Z"
    assert row["month_mean"] == 12.0
    assert row["overall_mean"] == 2.0
    views = {}
    for r in ops.views_contents(spark).collect():
        views.setdefault(r["view"], []).append(r["time"][:10])
    assert sorted(views["max_temps"]) == ["2015-05-02"]
    assert sorted(views["min_temps"]) == ["2015-01-10"]
    assert sorted(views["rain_days"]) == ["2015-05-01", "2015-05-02"]
    assert len(views["snow_days"]) == 3
    obs = read_observations(spark, path)
    assert sorted(r["time"][:10] for r in ops.snow_cover_days(obs).collect()) == \
        ["2015-01-10", "2015-05-01"]


def test_month_rule(spark):
    times = ["2015-05-02t00:00:00z", "2015-05-04T00:00:00Zjunk", "2015-05-03 00:00:00",
             " 2015-05-01T00:00:00Z", "", None, "2015-05-05", "2015-06-01T00:00:00Z"]
    df = spark.createDataFrame([("p", t, "tday", 1.0) for t in times],
                               "place string, time string, type string, value double")
    got = sorted(r["time"] for r in ops.in_month(df, 2015, 5).collect())
    assert got == ["2015-05-02t00:00:00z", "2015-05-04T00:00:00Zjunk"]


def test_span_ignores_malformed_times(spark):
    times = ["2015-05-02T00:00:00Z", "2015-05-01T00:00:00Z\n", "2014-01-01 00:00:00",
             "2016-01-01T00:00:00Zjunk", None]
    df = spark.createDataFrame([("p", t, "tday", 1.0) for t in times],
                               "place string, time string, type string, value double")
    row = ops.observation_span(df).first()
    assert (row["first_time"], row["last_time"]) == ("2015-05-02T00:00:00Z",
                                                     "2015-05-02T00:00:00Z")


# Made-up provider documents for the test; tag names are invented.
GOOD_DOC = """<w:root xmlns:w="urn:w" xmlns:o="urn:o">
  <w:member><o:obs><o:loc>p</o:loc><o:time>2015-05-01T00:00:00Z</o:time><o:name>tday</o:name><o:val>10.0</o:val></o:obs></w:member>
  <w:member><o:obs><o:loc>p</o:loc><o:time>2015-05-01T00:00:00Z</o:time><o:name>snow</o:name><o:val>NaN</o:val></o:obs></w:member>
  <w:member><o:obs><o:loc>p</o:loc><o:time>t</o:time><o:name>tmin</o:name><o:val> 12.5 </o:val></o:obs></w:member>
  <w:member><o:obs><o:loc>p</o:loc><o:time>t</o:time><o:name>tmax</o:name><o:val>12,5</o:val></o:obs></w:member>
  <w:member><o:obs><o:loc>p</o:loc></o:obs></w:member>
  <w:member><o:obs><o:loc>p</o:loc><o:time></o:time><o:name>tday</o:name><o:val>2</o:val></o:obs></w:member>
</w:root>"""


def test_xml_documents_by_position(spark):
    docs = spark.createDataFrame([(1, GOOD_DOC), (2, GOOD_DOC[:120])], "doc_id long, body string")
    rows = sorted(tuple(r) for r in parse_observation_documents(docs).collect())
    members = [r[:5] for r in rows if r[5]]
    assert members == [
        (1, 1, "2015-05-01T00:00:00Z", "tday", 10.0),
        (1, 2, "2015-05-01T00:00:00Z", "snow", None),
        (1, 3, "t", "tmin", 12.5),
        (1, 4, "t", "tmax", None),
        (1, 5, None, None, None),
        (1, 6, None, "tday", 2.0)]
    bad = [r for r in rows if not r[5]]
    assert [r[0] for r in bad] == [2]


def test_xml_to_jsonl_writes_lines(spark):
    docs = spark.createDataFrame([(1, GOOD_DOC), (2, "<a>")], "doc_id long, body string")
    out = scratch_dir("xml-")
    weather_report.run_xml_to_jsonl(spark, docs, f"{out}/jsonl", f"{out}/bad")
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{out}/jsonl").collect()]
    assert {"Time": "2015-05-01T00:00:00Z", "Type": "tday", "Value": 10.0} in lines
    assert {"Time": None, "Type": None, "Value": None} in lines
    assert [r["doc_id"] for r in spark.read.parquet(f"{out}/bad").collect()] == [2]


def _responses(spark, bodies, city_ids=None):
    rows = [(i, dt.datetime(2017, 7, 14, 12, 0, i, tzinfo=dt.timezone.utc),
             (city_ids or [None] * len(bodies))[i], b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, fetched_at timestamp, city_id long, "
                                       "body string")


def test_current_weather_record(spark):
    df = _responses(spark, [
        '{"dt":1500033600,"main":{"temp":17.5,"pressure":1009,"humidity":63,"temp_min":16}}',
        '{"cod":"404","message":"city not found"}', "<html></html>", "",
        '{"dt":1.5e9,"main":{"temp":1}}', '{"dt":1500033600,"main":3}',
        '{"dt":1500033600,"main":{"pressure":1000}}'])
    got = {r["response_id"]: r for r in
           weather.telemetry_records(weather.parse_responses(df)).collect()}
    assert sorted(got) == [0, 6]
    assert got[0]["body"] == ('{"ts":1500033600000,"values":{"date":"14.07.2017 15:00:00",'
                              '"humidity":63.0,"pressure":1009.0,"temp":17.5}}')
    assert got[6]["body"] == ('{"ts":1500033600000,"values":{"date":"14.07.2017 15:00:00",'
                              '"humidity":null,"pressure":1000.0,"temp":null}}')


def test_dedup_keeps_earliest_call(spark):
    body = '{"dt":1500033600,"id":7,"main":{"temp":%s}}'
    df = _responses(spark, [body % 2, body % 1, body % 3, '{"dt":5,"main":{}}'],
                    [None, 7, 7, None])
    parsed = weather.parse_responses(df)
    got = sorted(tuple(r) for r in weather.dedup_responses(parsed)
                 .select("city", "dt", "response_id", "temp", "responses").collect())
    assert got == [(7, 1500033600, 0, 2.0, 3)]
    assert parsed.where(F.col("valid") & F.col("city").isNull()).count() == 1


def test_report_from_xml_documents_through_json_lines(spark):
    """XML documents -> JSON lines with Time/Type/Value keys -> the one-row report."""
    members = "".join(
        f"<w:member><o:obs><o:loc>p</o:loc><o:time>{t}</o:time><o:name>{ty}</o:name>"
        f"<o:val>{v}</o:val></o:obs></w:member>"
        for t, vals in WIDE for ty, v in zip(TYPES, vals))
    doc = f'<w:root xmlns:w="urn:w" xmlns:o="urn:o">{members}</w:root>'
    docs = spark.createDataFrame([(1, doc)], "doc_id long, body string")
    out = scratch_dir("xml-report-")
    weather_report.run_xml_to_jsonl(spark, docs, f"{out}/jsonl", f"{out}/bad")
    row = weather_report.run_weather_report(spark, f"{out}/jsonl", 2015, 5).first()
    assert (row["observation_count"], row["observation_days"]) == (15, 3.0)
    assert (row["month_mean"], row["overall_mean"]) == (12.0, 2.0)
    assert row["span"] == "2015-01-10T00:00:00Z - 2015-05-02T00:00:00Z"


def test_json_lines_accept_both_key_spellings(spark):
    path = _jsonl([])
    with open(path, "a") as fh:
        fh.write('{"Time": "2015-05-01T00:00:00Z", "Type": "tday", "Value": 1.5}\n')
        fh.write('{"time": "t", "Time": "T", "type": "snow", "value": NaN}\n')
    rows = sorted(tuple(r) for r in read_observations(spark, path).collect())
    assert rows == [(None, "2015-05-01T00:00:00Z", "tday", 1.5), (None, "t", "snow", None)]
