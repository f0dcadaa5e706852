"""Exact duplicates by exchanging compressed fingerprints.

Texts count as equal when they are identical without ASCII white space.  Most texts
have no copy, so they should not travel to find that out:

1. each chunk of documents sends the sorted fingerprints of its texts, Golomb coded,
   to the owners of the fingerprint ranges;
2. an owner answers each chunk with one bit per fingerprint: seen elsewhere or not;
3. only the texts so suspected are shuffled, and grouped by their very bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import golomb
from sensorlake.llm.common import (
    CHUNK_BYTES, MIN_CHUNKS, checkpoint, chunked, free_name, power_of_two, split_by_owner, text_bytes)

WHITE = b" \t\n\x0b\x0c\r"
# Owners serve about so many fingerprints each.  The fewer there are, the more fingerprints
# a chunk has for each of them, and the better these compress.
OWNER_ROWS = 1 << 20
MIN_OWNERS = 32


def _digests(bodies: list[bytes]) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """Normalised texts, their SHA-256 and the digests' first 64 bits."""
    texts = [b.translate(None, WHITE) for b in bodies]
    sha = [hashlib.sha256(t).digest() for t in texts]
    marks = np.frombuffer(b"".join(s[:8] for s in sha), ">u8").astype(np.uint64)
    return texts, sha, marks


def _points(body: bytes) -> int:
    """Code points of valid UTF-8: the bytes that continue none."""
    if body.isascii():
        return len(body)
    return int(np.count_nonzero(np.frombuffer(body, np.int8) >= -64))


def find_copies(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, ...), the row that stands for its text.

    Returns doc_id, row_key (a hash of id and text), keep_id, group_size, kept and
    text_sha256 (hex, of the normalised text).  Of equal texts the one with the most code points stays, then the smallest
    doc_id; a null id comes last.  Exactly one row per group is kept, also where rows are
    repeated whole.  Null and blank texts are equal to the empty one.  An empty table
    gives no rows.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    n_chunks = max(MIN_CHUNKS, -(-text_bytes(docs) // chunk_bytes))
    n_owners = power_of_two(max(MIN_OWNERS, docs.count() / OWNER_ROWS))
    chunks = chunked(docs, n_chunks)

    def ask(t: pa.Table) -> pa.Table:
        marks = np.unique(_digests(t["body"].to_pylist())[2])
        cuts = split_by_owner(marks, n_owners)
        owners = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "owner": pa.array(owners, pa.int32()),
            "chunk": pa.array(np.full(len(owners), t["chunk"][0].as_py()), pa.int32()),
            "code": pa.array([golomb.encode(marks[cuts[o]:cuts[o + 1]]) for o in owners], pa.binary())})

    def answer(t: pa.Table) -> pa.Table:
        sent = [golomb.decode(c) for c in t["code"].to_pylist()]
        values, times = np.unique(np.concatenate(sent), return_counts=True)
        again = values[times > 1]
        return pa.table({
            "chunk": t["chunk"], "owner": t["owner"],
            "seen": pa.array([np.packbits(np.isin(s, again, assume_unique=True)).tobytes()
                              for s in sent], pa.binary())})

    def judge(t: pa.Table, replies: pa.Table) -> pa.Table:
        bodies = t["body"].to_pylist()
        texts, sha, marks = _digests(bodies)
        own, place, times = np.unique(marks, return_inverse=True, return_counts=True)
        sizes = np.diff(split_by_owner(own, n_owners))
        seen = times > 1
        at = np.concatenate(([0], np.cumsum(sizes)))
        for o, bits in zip(replies["owner"].to_pylist(), replies["seen"].to_pylist()):
            seen[at[o]:at[o + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=sizes[o]).astype(bool)
        suspect = seen[place]
        return pa.table({
            "chunk": t["chunk"], "nth": pa.array(np.arange(len(bodies)), pa.int32()), "doc_id": t["doc_id"],
            "row_key": t["row_key"], "points": pa.array([_points(b) for b in bodies], pa.int64()), "sha": pa.array(sha, pa.binary()),
            "suspect": pa.array([x if s else None for x, s in zip(texts, suspect)], pa.binary())})

    replies = (chunks.groupBy("chunk").applyInArrow(ask, "owner int, chunk int, code binary")
               .groupBy("owner").applyInArrow(answer, "chunk int, owner int, seen binary"))
    judged = checkpoint(chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        judge, f"chunk int, nth int, doc_id {kind}, row_key bigint, points bigint, sha binary, suspect binary"))

    # Grouping by the text itself is the comparison of bytes.  Copies merge in each task
    # before the shuffle, so a text with very many copies sends one row per task.
    best = F.min(F.struct((-F.col("points")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                          "doc_id", "chunk", "nth"))
    groups = (judged.where(F.col("suspect").isNotNull()).groupBy("suspect").agg(
        best.alias("best"), F.count("*").alias("group_size"), F.first("sha").alias("sha"),
        F.collect_set("chunk").alias("chunks"))
        .where("group_size > 1").select("best", "group_size", "sha", F.explode("chunks").alias("chunk")))
    return _mark(judged.drop("suspect"), groups)


def _mark(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each row with its group, chunk by chunk, and keep one row of each group."""
    joined = rows.join(groups, ["chunk", "sha"], "left")
    is_best = (F.col("chunk") == F.col("best.chunk")) & (F.col("nth") == F.col("best.nth"))
    return joined.select(
        "doc_id", "row_key",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("group_size").isNull() | is_best).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns."""
    key, doc_id = free_name(docs, "copy_key"), free_name(docs, "copy_id")
    keys = find_copies(docs).where("kept").select(F.col("row_key").alias(key), F.col("doc_id").alias(doc_id))
    # The id is compared too, as hashes of different rows can be equal.  Rows repeated
    # whole share both; the join has already brought them together.
    same = (F.xxhash64("doc_id", "text") == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(doc_id))
    return docs.join(keys, same).dropDuplicates([key, doc_id]).select(*docs.columns)
