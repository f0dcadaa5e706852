"""Shards from fixed virtual slots and a versioned slot-to-shard map.

A record's virtual slot is a hash of its key and never changes.  Only the small
map from slots to shards changes: it is computed from the bytes each slot holds,
stored under a version, and edited when shards drift apart.  Moving data means
moving whole slots; no record is ever hashed anew.

Everything here is DataFrame work.  The map has ``n_slots`` rows whatever the
input, and balancing it is one fold over those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slots per map: about a hundred per shard at 40 shards, so that one slot is
# about one percent of a shard.
N_SLOTS = 4096

# Share of the mean by which a shard may exceed it and keep its slots.
TOLERANCE = 0.002


def virtual_slot(key: Column, n_slots: int = N_SLOTS) -> Column:
    """The slot of a key: fixed for as long as ``n_slots`` is."""
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """Bytes per slot: virtual_slot, bytes."""
    return records.groupBy(F.col(slot).alias("virtual_slot")).agg(F.sum(size).alias("bytes"))


def initial_map(spark, n_shards: int, n_slots: int = N_SLOTS) -> DataFrame:
    """Version 0: slots dealt to shards in turn, before anything is known of their sizes."""
    return spark.range(n_slots).select(
        F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
        F.pmod("id", F.lit(n_shards)).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, sizes: DataFrame, n_shards: int,
              tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of ``slot_map``: as few slots moved as balance allows.

    Slots are taken from large to small.  A slot stays where it is while its
    shard has room (the mean plus ``tolerance``); otherwise it moves to the shard
    that holds least so far.  Slots without data keep their shard.  The result has
    the columns version, virtual_slot, shard and bytes.
    """
    known = slot_map.join(sizes, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    order = F.sort_array(F.collect_list(F.struct(
        (-F.col("bytes")).alias("rank"), "virtual_slot", "shard")))
    gathered = known.agg(order.alias("slots"), F.sum("bytes").alias("total"),
                         (F.max("version") + 1).cast("int").alias("version"))
    room = (F.col("total") / n_shards * (1 + tolerance)).alias("room")
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), n_shards).alias("loads"),
                     F.expr("cast(array() as array<int>)").alias("picks"))

    def pick(loads: Column, slot: Column) -> Column:
        least = F.array_position(loads, F.array_min(loads)).cast("int") - 1
        stays = (slot["shard"] < n_shards) & (
            (slot["rank"] == 0) | (F.get(loads, slot["shard"]) - slot["rank"] <= F.col("room")))
        return F.when(stays, slot["shard"]).otherwise(least)

    def place(state: Column, slot: Column) -> Column:
        chosen = pick(state["loads"], slot)
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(
                i == chosen, load - slot["rank"]).otherwise(load)).alias("loads"),
            F.concat(state["picks"], F.array(chosen)).alias("picks"))

    placed = (gathered.select("slots", "version", room)
              .select("slots", "version",
                      F.aggregate("slots", start, place, lambda s: s["picks"]).alias("picks")))
    return (placed.select("version", F.explode(F.arrays_zip("slots", "picks")).alias("z"))
            .select("version", F.col("z.slots.virtual_slot").alias("virtual_slot"),
                    F.col("z.picks").alias("shard"), (-F.col("z.slots.rank")).alias("bytes")))


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Append one version of a map to the stored versions in ``folder``."""
    slot_map.write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the newest."""
    stored = spark.read.parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def number_within_shards(records: DataFrame, slot_map: DataFrame, order: list[Column],
                         parts: int = 16) -> DataFrame:
    """Add each record's shard and its place there, counted from 0 without gaps.

    Records are numbered within small groups (a virtual slot, cut in ``parts`` by a
    hash of ``order``) and groups are then laid end to end, so no task ever sorts
    a whole shard.
    """
    cut = records.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = cut.groupBy("virtual_slot", "part").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("shard").orderBy("virtual_slot", "part")
              .rowsBetween(Window.unboundedPreceding, -1))
    # At most n_slots x parts short rows, whatever the input.
    offsets = counts.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot", "part").orderBy(*order)
    return (cut.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), ["virtual_slot", "part"])
            .withColumn("slot", F.col("first") + F.col("nth"))
            .drop("part", "nth", "first"))


def shard_documents(docs: DataFrame, n_shards: int, map_folder: str,
                    previous: DataFrame | None = None, n_slots: int = N_SLOTS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text, ...) into a shard of near-equal bytes.

    ``map_folder`` keeps the slot map's versions.  Without a ``previous`` map, version 0
    is stored first; the map is then edited for the bytes that the slots now hold, and
    the new version stored and used.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, virtual_slot,
    shard and slot (the row's place in its shard).  A null text counts as empty.  Rows
    that lack an id or share one are told apart by their text; repeated rows each get
    their own place.  An empty table gives no rows.  Other columns are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(body.cast("binary"))
    records = docs.select(
        "doc_id", (F.octet_length(body) + 16).cast("bigint").alias("size"),
        crc.alias("text_crc32"), virtual_slot(F.struct("doc_id", crc), n_slots).alias("virtual_slot"))
    if previous is None:
        previous = initial_map(docs.sparkSession, n_shards, n_slots)
        store_map(previous.withColumn("bytes", F.lit(None).cast("bigint")), map_folder)
    store_map(rebalance(previous, slot_bytes(records), n_shards), map_folder)
    current = load_map(docs.sparkSession, map_folder)
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return number_within_shards(records, current, order).select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot")
