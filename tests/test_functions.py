"""Column expressions and generic table steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import format_epoch_seconds, percent_label, to_epoch, utc_date_of_millis
from sensorlake.operators.frames import (
    complete_cases, first_per_group, mask_not_below, order_by_time,
)
from sensorlake.sources import parse_observation_documents, read_xml_documents
from tests.helpers import scratch_dir


def test_epoch_conversions(spark):
    row = spark.range(1).select(
        to_epoch(F.lit(1_500_033_600_123), "ms", "s").alias("s"),
        to_epoch(F.lit(-1), "ms", "s").alias("neg"),
        to_epoch(F.lit(1_500_033_600), "s", "ms").alias("ms"),
        to_epoch(to_epoch(F.lit(1_500_033_600), "s", "timestamp"), "timestamp", "s").alias("rt"),
        format_epoch_seconds(F.lit(1_500_033_600), "dd.MM.yyyy HH:mm:ss", 10_800).alias("txt"),
        utc_date_of_millis(F.lit(1_500_076_799_999)).alias("day")).first()
    assert (row["s"], row["neg"], row["ms"], row["rt"]) == (1_500_033_600, -1,
                                                           1_500_033_600_000, 1_500_033_600)
    assert row["txt"] == "14.07.2017 15:00:00"
    assert row["day"] == dt.date(2017, 7, 14)


def test_labels_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            format_epoch_seconds(F.lit(1_500_033_600), "dd.MM.yyyy HH:mm:ss").alias("t"),
            utc_date_of_millis(F.lit(1_500_076_799_999)).alias("d")).first()
        assert row["t"] == "14.07.2017 12:00:00" and row["d"] == dt.date(2017, 7, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("a,b,label", [(1, 16, "6.2%"), (1, 8, "12.5%"), (1, 1, "100.0%"),
                                       (3, 16, "18.8%"), (1, 3, "33.3%"), (25, 28, "89.3%")])
def test_percent_label_matches_python(spark, a, b, label):
    got = spark.range(1).select(percent_label(F.lit(a) / F.lit(b))).first()[0]
    assert got == label == "%.1f%%" % (a / b * 100)


def test_generic_steps(spark):
    df = spark.createDataFrame([("a", 3, 1.0, 30.0), ("a", 1, None, 2.0), ("b", 2, 5.0, 7.0),
                                ("a", 1, 9.0, 1.0)], "k string, pos int, x double, y double")
    assert complete_cases(df, ["x"]).count() == 3
    masked = [tuple(r) for r in mask_not_below(df, ["x", "y"], 25).collect()]
    assert ("a", 3, 1.0, None) in masked
    firsts = sorted((tuple(r) for r in first_per_group(df, ["k"], ["pos"]).collect()),
                    key=lambda r: r[0])
    assert firsts == [("a", 1, None, 2.0), ("b", 2, 5.0, 7.0)]
    assert [r["pos"] for r in order_by_time(df, "pos", ascending=False).collect()] == [3, 2, 1, 1]


def test_xml_files_reader(spark):
    folder = scratch_dir("xmlfiles-")
    # A made-up two-member document for the test.
    doc = ("<r><m><p><a>x</a><t>2015-05-01T00:00:00Z</t><n>tday</n><v>1.5</v></p></m>"
           "<m><p><a>x</a><t>2015-05-01T00:00:00Z</t><n>snow</n><v>n/a</v></p></m></r>")
    for name in ("one.xml", "two.xml"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(doc)
    docs = read_xml_documents(spark, folder)
    rows = parse_observation_documents(docs).where("well_formed").collect()
    assert len(rows) == 4 and {r["doc_id"] for r in rows}.__len__() == 2
    assert sorted(r["Value"] for r in rows if r["Value"] is not None) == [1.5, 1.5]
