"""Stored tables and streams keep every row, and only whole JSON objects are read."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.context import standing_dir
from sensorlake.operators import sensors, weather
from sensorlake.sinks.files import write_table
from sensorlake.sinks.latest import merge_latest
from sensorlake.sources.observations import read_observations
from sensorlake.streaming import sensor_streams
from tests.helpers import scratch_dir

TELEMETRY = "entity_id string, entity_type string, key string, ts long, dbl_v double, long_v long"
MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def test_merge_keeps_the_table_where_sessions_write_no_markers(spark):
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(MARKER, "false")
    try:
        path = scratch_dir("latest-")
        merge_latest(spark.createDataFrame([("a", "D", "k", 9, 1.0, None)], TELEMETRY), path)
        merge_latest(spark.createDataFrame([("b", "D", "k", 1, 2.0, None)], TELEMETRY), path)
        table = merge_latest(spark.createDataFrame([("a", "D", "k", 2, 3.0, None)], TELEMETRY), path)
        assert sorted((r.entity_id, r.ts) for r in table.collect()) == [("a", 9), ("b", 1)]
    finally:
        hadoop.unset(MARKER)


def test_unmarked_versions_are_an_error_not_an_empty_table(spark):
    path = scratch_dir("latest-")
    row = spark.createDataFrame([("a", "k", 9, 1.0, None)], "entity_id string, key string, ts long, dbl_v double, long_v long")
    for v in (1, 2):
        row.write.option(MARKER, "false").parquet(f"{path}/version={v}")
    with pytest.raises(RuntimeError, match="none is marked"):
        merge_latest(spark.createDataFrame([("b", "D", "k", 1, 2.0, None)], TELEMETRY), path)


@pytest.mark.parametrize("text, good", [
    ('{"temp":1}', True), (' {"temp":1} \n', True), ('{"temp":"1.5","x":{"y":[1]}}', True), ('{}', True),
    ('{"temp":1} junk', False), ('{"temp":1}}', False), ('{"temp":1}{"temp":2}', False), ("{'temp':1}", False),
    ('{"temp":1}] x', False), ('{"temp":1},{"temp":2}', False), ('{"temp":1},"b":{"c":1}', False),
    ('[1]', False), ('null', False), ('', False), (None, False), ('"{"', False)])
def test_only_whole_json_objects_are_good_messages(spark, text, good):
    feed = spark.createDataFrame([(0, 1, None, text)], "msg_partition int, msg_offset long, msg_time timestamp, msg_value string")
    assert sensors.decode_messages(feed).first()["good"] is good


def test_odd_weather_numbers_and_dates_do_not_stop_the_feed(spark):
    bodies = ['{"dt":1500000000,"main":{"temp":"NaN","pressure":1000,"humidity":50}}',
              '{"dt":1500000000000000,"main":{"temp":1}}', '{"dt":1500000000,"main":{"temp":1}} x']
    rows = spark.createDataFrame([(i, None, 7, b) for i, b in enumerate(bodies)],
                                 "response_id long, fetched_at timestamp, city_id long, body string")
    parsed = weather.parse_responses(rows)
    assert [r.valid for r in parsed.orderBy("response_id").collect()] == [True, False, False]
    (record,) = weather.telemetry_records(parsed).collect()
    assert record["temp"] is None and json.loads(record["body"])


def test_blank_lines_are_no_observations(spark):
    path = scratch_dir("lines-")
    spark.createDataFrame([('{"time":"2015-01-01","type":"tday","value":1}',), ("",), ("  ",)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    assert read_observations(spark, path).count() == 1


def test_each_pair_is_posted_once_over_several_micro_batches(spark):
    devices = spark.createDataFrame([("s1", "Rasp", "baseline"), ("s2", "Attic", "compared")],
                                    "serial string, label string, role string")
    source, work = scratch_dir("feed-"), scratch_dir("pairs-")
    # Made-up messages of one hour, one file and so one micro-batch each.
    for i in range(4):
        body = json.dumps({"serialNumber": f"s{i % 2 + 1}", "temp": 20 + i})
        spark.sql(f"select 0 as msg_partition, {i}L as msg_offset, timestamp'2017-06-26 10:0{i}:00' as msg_time, "
                  f"'k' as msg_key, '{body}' as msg_value").coalesce(1).write.mode("append").parquet(source)
    sensor_streams.run_live_deltas(spark, source, devices, work, max_files_per_trigger=1)
    posts = Counter((r.delivery_id, r.body) for r in spark.read.parquet(f"{work}/deliveries").collect())
    assert list(posts.values()) == [1]


def test_standing_folders_follow_the_input(spark):
    assert standing_dir(spark, "j", "/a/") == standing_dir(spark, "j", "/a") != standing_dir(spark, "j", "/b")


def test_clustered_writes_can_split_a_large_partition(spark):
    path = scratch_dir("days-")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000).select(F.lit(1).alias("day"), F.rand(1).alias("x"))
        write_table(rows, path, ["day"], cluster=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = spark.read.parquet(path)
    assert stored.count() == 200_000 and len(stored.inputFiles()) > 1
