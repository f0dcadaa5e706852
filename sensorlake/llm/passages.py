"""Remove passages that occur more than once, wherever they stand.

A window is a fixed number of consecutive words of one document.  Every window gets a
Rabin-Karp hash: the polynomial over the word hashes modulo 2^64, computed for all
windows at once from prefix sums.  Chunks of documents send their distinct window
hashes to the owners of the hash ranges, which count them over all chunks and answer
with one bit per hash.  Repeated windows that touch or overlap merge into one interval,
and the words inside the intervals are removed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.common import (
    CHUNK_BYTES, MIN_CHUNKS, WordHashes, chunked, mix, power_of_two, split_by_owner, text_bytes)

BASE = 0x9E3779B97F4A7C15   # odd, so it has an inverse modulo 2^64
_words = WordHashes()


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse."""
    ups = np.full(n + 1, BASE, np.uint64)
    downs = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``size`` word hashes."""
    n = len(words)
    if n < size:
        return np.array([], np.uint64)
    ups, downs = _powers(power_of_two(n))
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * ups[:n], dtype=np.uint64)))
    return mix((prefix[size:] - prefix[:-size]) * downs[:n - size + 1])


def _windows(bodies: list[bytes], size: int):
    """Words of each text, the windows' first words (counted over all texts) and hashes."""
    texts = [b.split() for b in bodies]
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    hashes = window_hashes(np.concatenate([_words.of(t) for t in texts]), size)
    starts = np.arange(len(hashes))
    # Leave out windows that run over the end of a document.
    inside = starts + size <= np.repeat(ends, lengths)[:len(hashes)]
    return texts, lengths, starts[inside], hashes[inside]


def remove_repeated_passages(docs: DataFrame, window: int = 35,
                             chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut out of ``docs`` (doc_id, text, ...) every word covered by a repeated window.

    A window of ``window`` words is repeated if the same words also start anywhere else,
    in the same document or another.  Windows are judged on the texts as given, so both
    copies of a passage go.  Words are what stands between ASCII white space.

    Returns one row per input row: doc_id, n_words, n_removed, removed (the intervals, as
    first word and word after the last, counted from 0) and kept_text (the other words,
    joined by one space).  A null text has no words.  Repeated rows repeat each other's
    windows.  An empty table gives no rows.  Other columns are ignored.

    Two different windows share a hash with a chance of 2^-64 per pair.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    n_chunks = max(MIN_CHUNKS, -(-text_bytes(docs) // chunk_bytes))
    n_owners = power_of_two(n_chunks)
    chunks = chunked(docs, n_chunks)

    def ask(t: pa.Table) -> pa.Table:
        marks = np.unique(_windows(t["body"].to_pylist(), window)[3])
        cuts = split_by_owner(marks, n_owners)
        owners = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "owner": pa.array(owners, pa.int32()),
            "chunk": pa.array(np.full(len(owners), t["chunk"][0].as_py()), pa.int32()),
            "hashes": pa.array([marks[cuts[o]:cuts[o + 1]].tobytes() for o in owners], pa.binary())})

    def answer(t: pa.Table) -> pa.Table:
        sent = [np.frombuffer(h, np.uint64) for h in t["hashes"].to_pylist()]
        together = np.sort(np.concatenate(sent))
        again = np.unique(together[1:][together[1:] == together[:-1]])
        return pa.table({
            "chunk": t["chunk"], "owner": t["owner"],
            "seen": pa.array([np.packbits(np.isin(s, again, assume_unique=True)).tobytes()
                              for s in sent], pa.binary())})

    def cut(t: pa.Table, replies: pa.Table) -> pa.Table:
        texts, lengths, starts, hashes = _windows(t["body"].to_pylist(), window)
        own, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        sizes = np.diff(split_by_owner(own, n_owners))
        at = np.concatenate(([0], np.cumsum(sizes)))
        repeated = times > 1
        for o, bits in zip(replies["owner"].to_pylist(), replies["seen"].to_pylist()):
            repeated[at[o]:at[o + 1]] |= np.unpackbits(
                np.frombuffer(bits, np.uint8), count=sizes[o]).astype(bool)
        first = starts[repeated[place]]
        total = int(lengths.sum())
        change = np.bincount(first, minlength=total + 1) - np.bincount(first + window, minlength=total + 1)
        gone = np.cumsum(change)[:total] > 0
        removed, spans, kept = [], [], []
        for words, mask in zip(texts, np.split(gone, np.cumsum(lengths)[:-1])):
            removed.append(int(mask.sum()))
            if removed[-1]:
                edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
                spans.append([{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                words = [w for w, g in zip(words, mask.tolist()) if not g]
            else:
                spans.append([])
            kept.append(b" ".join(words))
        span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        return pa.table({
            "doc_id": t["doc_id"], "n_words": pa.array(lengths), "n_removed": pa.array(removed, pa.int64()),
            "removed": pa.array(spans, pa.list_(span)),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    replies = (chunks.groupBy("chunk").applyInArrow(ask, "owner int, chunk int, hashes binary")
               .groupBy("owner").applyInArrow(answer, "chunk int, owner int, seen binary"))
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        cut, f"doc_id {kind}, n_words bigint, n_removed bigint, "
             "removed array<struct<first: int, end: int>>, kept_text string")
