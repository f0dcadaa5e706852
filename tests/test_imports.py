"""Tables copied from other stores, and observations merged from XML documents."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sensorlake.plans import import_jobs, weather_report
from sensorlake.sources import parse_observation_documents, read_tables_dir
from tests.conftest import tables_dir
from tests.helpers import scratch_dir, write_tables


def plain_merge(spark, docs):
    """Newest value per place, time and type by a loop over all members."""
    fetched = {r.doc_id: r.fetched_at for r in docs.select("doc_id", "fetched_at").collect()}
    best = {}
    for r in parse_observation_documents(docs).where("well_formed").collect():
        if None in (r.place, r.Time, r.Type, r.Value) or not re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.Time, re.ASCII):
            continue
        rank = (fetched[r.doc_id], r.doc_id, r.position)
        key = (r.place, r.Time, r.Type)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r.Value)
    return sorted((*k, v, rank[1], rank[0]) for k, (rank, v) in best.items())


def test_merged_observations_in_any_order_of_runs(spark):
    docs = read_tables_dir(spark, tables_dir("sf0.01"), "obs_xml")
    want = plain_merge(spark, docs)
    rows = docs.collect()
    random.Random(3).shuffle(rows)
    table = scratch_dir("merged-")
    for part in (rows[::3], rows[2::3], rows[1::3], rows[::3]):
        folder = write_tables(spark, {"obs_xml": [tuple(r) for r in part]})
        merged = weather_report.merged_xml_observations(spark, folder, table)
    assert sorted(map(tuple, merged.collect())) == want
    stored = spark.read.parquet(table).agg(F.max("version")).first()[0]
    again = weather_report.merged_xml_observations(spark, tables_dir("sf0.01"), table)
    assert sorted(map(tuple, again.collect())) == want
    assert spark.read.parquet(table).agg(F.max("version")).first()[0] == stored


def test_newer_document_without_a_value_replaces_nothing(spark):
    # Made-up documents: an old one with a value, a new one without, and one cut short.
    member = "<m><p><a>{}</a><t>2015-05-01T00:00:00Z</t><n>tday</n><v>{}</v></p></m>"
    bodies = [f"<r>{member.format('x', 1.5)}{member.format('x', 2.5)}{member.format('', 9)}</r>",
              f"<r>{member.format('x', 'n/a')}</r>", "<r><m>"]
    docs = spark.createDataFrame([(i, f"2017-01-0{i + 1} 00:00:00", b) for i, b in enumerate(bodies)],
                                 "doc_id long, fetched_at string, body string")
    folder, bad = scratch_dir("xml-"), scratch_dir("bad-")
    docs.withColumn("fetched_at", F.to_timestamp("fetched_at")).write.parquet(f"{folder}/obs_xml.parquet")
    (row,) = weather_report.merged_xml_observations(spark, folder, f"{folder}/table", bad).collect()
    assert tuple(row)[:5] == ("x", "2015-05-01T00:00:00Z", "tday", 2.5, 0)
    assert [r.doc_id for r in spark.read.parquet(bad).collect()] == [2]


def test_import_from_several_stores_keeps_every_row_and_column(spark):
    folder = write_tables(spark, {"telemetry": [("a", "D", "k", 5, float("nan"), None)] * 2 + [("a", "D", "k", 7, None, 1)],
                                  "level_logs": [], "temp_readings": []})
    lines = scratch_dir("lines-")
    spark.sql("select 's' as station, 60L as time, 1.5D as value").write.mode("overwrite").json(lines)
    wider = f"{folder}/levels"
    spark.sql("select 'e' as endpoint_keyhash, 5L as timestamp, null as `date`, 1 as level, 'more' as note").select(
        "endpoint_keyhash", "timestamp", F.col("date").cast("date").alias("date"), "level", "note").write.orc(wider)
    sources = {"telemetry": {"path": f"{folder}/telemetry.parquet"}, "level_logs": {"format": "orc", "path": wider},
               "temp_readings": {"format": "json", "path": lines}}
    landing = scratch_dir("landing-")
    for _ in range(2):
        report = {r.table: r.rows for r in import_jobs.store_import(spark, sources, landing).collect()}
        assert report == {"telemetry": 3, "level_logs": 1, "temp_readings": 1}
    telemetry = spark.read.parquet(f"{landing}/telemetry.parquet")
    assert telemetry.where("isnan(dbl_v)").count() == 2 and telemetry.where("dbl_v is null").count() == 1
    assert spark.read.parquet(f"{landing}/level_logs.parquet").first()["note"] == "more"
    empty = {r.table: tuple(r)[1:] for r in import_jobs.store_import(spark, folder).collect()}
    assert empty["level_logs"] == (0, None, None)
