"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of
its runs of three words, so similar texts differ in few bits.  Equal fingerprints count
once.  Different ones are sorted into tiles by how many bits are set in each part of the
fingerprint.  Two fingerprints within the radius differ by no more than it in these
counts, summed over the parts, so all other pairs of tiles are skipped and the remaining
ones are compared whole: numpy's exclusive-or and bit counts of one tile against another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.context import checked_broadcast
from sensorlake.llm.common import checkpoint
from sensorlake.llm.components import connected_components

BITS = 64
WORDS = 3
SEED = 42
AT_ONCE = 1 << 16      # word runs whose bits are counted together
BLOCK = 8192           # fingerprints of one tile that are compared together
CELLS = 1 << 20        # pairs of fingerprints held at once
DIGIT = 128            # more than the bits of a part: counts become digits of one number


def fingerprint(body: bytes, size: int = WORDS) -> np.uint64:
    """Majority of the hash bits over all runs of ``size`` words, repeats included.

    A shorter text is one run; a text without words has fingerprint 0.
    """
    words = body.lower().split()
    if not words:
        return np.uint64(0)
    size = min(size, len(words))
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1]
    ends = ends[size - 1:]
    hash_of, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), AT_ONCE):
        spans = zip(starts[i:i + AT_ONCE].tolist(), ends[i:i + AT_ONCE].tolist())
        marks = np.array([hash_of(text[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Rows doc_id, fingerprint (a signed 64-bit number) of whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(body) for body in b.column("body").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body")).mapInArrow(
        run, f"doc_id {kind}, fingerprint bigint")


def parts_for(n: int) -> int:
    """Into how many parts to cut fingerprints so that ``n`` of them fill their tiles.

    More parts skip more pairs but make more and smaller tiles: about 140 of them with
    two parts, 7,000 with four and a million with eight.
    """
    tiles = {p: (np.sqrt(2 * np.pi * np.e * BITS / p) / 2) ** p for p in (2, 4, 8)}
    return max([p for p, t in tiles.items() if n >= 16 * t], default=1)


def tile_of(mark: Column, parts: int) -> Column:
    """Bits set in each part of ``mark``, as digits of one number."""
    width = BITS // parts
    cut = [F.shiftrightunsigned(mark, i * width) for i in range(parts)]
    if parts > 1:
        cut = [c.bitwiseAND(F.lit((1 << width) - 1)) for c in cut]
    return sum((F.bit_count(c).cast("bigint") * F.lit(DIGIT ** i) for i, c in enumerate(cut[1:], 1)),
               F.bit_count(cut[0]).cast("bigint"))


def tile_steps(parts: int, radius: int) -> list[int]:
    """Differences between the numbers of tiles that must be compared, each pair once.

    A step that would take a digit below 0 borrows, which gives a digit that no tile has.
    """
    steps = (sum(d * DIGIT ** i for i, d in enumerate(m)) for m in _moves(parts, radius))
    return sorted(s for s in steps if s >= 0)


def _moves(parts: int, left: int) -> Iterator[tuple[int, ...]]:
    """All changes of ``parts`` counts that add up to ``left`` at most."""
    if not parts:
        yield ()
        return
    for d in range(-left, left + 1):
        for rest in _moves(parts - 1, left - abs(d)):
            yield (d, *rest)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of fingerprints that differ in at most ``radius`` bits."""
    step, found = max(1, CELLS // len(b)), []
    for i in range(0, len(a), step):
        x, y = np.nonzero(np.bitwise_count(a[i:i + step, None] ^ b) <= radius)
        found.append((x + i, y))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def close_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Links a, b between all different ``fingerprint`` values within ``radius`` bits."""
    parts = parts_for(marks.count())
    tiled = marks.select("fingerprint", tile_of(F.col("fingerprint"), parts).alias("tile"))
    # Only tiles above the block size are looked up: at most one for every BLOCK fingerprints.
    large = checked_broadcast(tiled.groupBy("tile").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK))
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)))
    tiles = checkpoint(tiled.join(large, "tile", "left").groupBy("tile", block.alias("block"))
                       .agg(F.collect_list("fingerprint").alias("marks")))
    # Which blocks meet is settled on their names; their contents follow.
    names = tiles.select("tile", "block")
    others = F.array(*[F.col("tile") + s for s in tile_steps(parts, radius)])
    meet = (names.select("tile", "block", F.explode(others).alias("tile_b"))
            .join(names.select(F.col("tile").alias("tile_b"), F.col("block").alias("block_b")), "tile_b")
            .where("tile <> tile_b or block <= block_b"))
    pairs = (meet.join(tiles, ["tile", "block"])
             .join(tiles.select(F.col("tile").alias("tile_b"), F.col("block").alias("block_b"),
                                F.col("marks").alias("marks_b")), ["tile_b", "block_b"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = batch.column("marks"), batch.column("marks_b")
            starts, starts_b = own.offsets.to_numpy(), other.offsets.to_numpy()
            left, right = own.values.to_numpy().view(np.uint64), other.values.to_numpy().view(np.uint64)
            for i in range(batch.num_rows):
                a, b = left[starts[i]:starts[i + 1]], right[starts_b[i]:starts_b[i + 1]]
                x, y = close_pairs(a, b, radius)
                if len(x):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[x].view(np.int64)), pa.array(b[y].view(np.int64))], ["a", "b"])

    return pairs.select("marks", "marks_b").mapInArrow(run, "a bigint, b bigint").where("a <> b")


def near_duplicates(docs: DataFrame, radius: int = 2) -> DataFrame:
    """Families of documents whose fingerprints are linked by ``radius`` differing bits or fewer.

    ``docs`` has doc_id and text; other columns are ignored.  Words are lower-cased (A-Z)
    and stand between ASCII white space.  A null text counts as empty; texts without words
    have fingerprint 0 and are linked like any other.

    Returns one row per input row: doc_id, fingerprint (a signed 64-bit number) and
    component_id (the smallest doc_id that links lead to, its own included).  Repeated rows
    are linked like other copies; a null doc_id is never the smallest unless all are null.
    An empty table gives no rows.  No link is missed, whatever the number of documents.
    """
    marked = checkpoint(fingerprints(docs))
    nodes = checkpoint(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    linked = connected_components(close_fingerprints(nodes, radius))
    roots = linked.union(linked.select("component", "component").distinct())
    family = roots.withColumnRenamed("node", "fingerprint").join(nodes, "fingerprint")
    least = family.groupBy("component").agg(F.min("least").alias("component_id"))
    reached = family.join(least, "component").select("fingerprint", "component_id")
    final = nodes.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return marked.join(final, "fingerprint").select("doc_id", "fingerprint", "component_id")
