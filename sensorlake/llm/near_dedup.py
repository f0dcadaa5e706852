"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of five words.  Of 128 hash functions, the minimum over
the set is taken.  Groups of five minima (bands) bring together documents that are
probably alike; of each minimum two low bits are kept and packed, and counting equal bits
estimates the similarity, corrected for bits that are equal by chance.  Pairs far below
the threshold stop there.  Families of documents that may be linked are then compared on
their full sets, so links are exact.

Equal sets count as one node from the start, and no step writes out the pairs of a group:
families come back as links to a few of their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import WordHashes, checkpoint, free_name, mix
from sensorlake.llm.components import connected_components

WORDS = 5
HASHES = 128
BANDS, ROWS = 25, 5
BITS = 2
# By how much an estimate may fall short of the threshold: five standard deviations of
# the estimate at a similarity of 0.85.
SLACK = 0.18
BLOCK = 2048   # documents of a family that are compared at once

_rng = np.random.default_rng(5)
MULTIPLIERS = _rng.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_words = WordHashes()


def shingles(body: bytes, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; one for a shorter text, none without words."""
    words = _words.of(body.lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def minima(marks: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low = (marks >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (MULTIPLIERS[:, None] * low[None, at:at + 2048]).min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """Two low bits of each (scrambled) minimum, in 64-bit words."""
    bits = mix(least.astype(np.uint64)) & np.uint64(3)
    return (bits.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (last axis), corrected for chance collisions."""
    differ = a ^ b
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    same = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / HASHES
    chance = 0.5 ** BITS
    return (same - chance) / (1 - chance)


def signatures(docs: DataFrame) -> DataFrame:
    """Rows doc_id, row_key, node, n_shingles, bands, bits of whole texts.

    ``node`` is a 128-bit hash of the full set, null for an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes, sizes, bands, bits = [], [], [], []
            for body in b.column("body").to_pylist():
                marks = shingles(body)
                sizes.append(len(marks))
                if not len(marks):
                    nodes.append(None), bands.append(None), bits.append(None)
                    continue
                least = minima(marks)
                nodes.append(xxhash.xxh3_128_digest(marks.tobytes()))
                keys = np.arange(BANDS, dtype=np.uint64)
                for r in least[:BANDS * ROWS].reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = mix(keys + r * np.uint64(0x9E3779B97F4A7C15))
                bands.append(keys.view(np.int64))
                bits.append(pack(least).tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("row_key"), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "row_key", "node", "n_shingles", "bands", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("body")).mapInArrow(
        run, f"doc_id {kind}, row_key bigint, node binary, n_shingles bigint, bands array<bigint>, bits binary")


def in_block_pairs(members: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Deal the members of each group out so that any two of them meet in one task.

    ``sizes`` has the groups and their sizes n.  A group is cut into blocks of ``BLOCK``
    members and each pair of blocks becomes one ``cell``; small groups are a single cell.
    """
    spread = members.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (spread.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
            .drop("own", "other", "blocks", "n"))


def forest(n: int, linked) -> list[tuple[int, int]]:
    """Links that hold together what ``linked`` does: n - 1 at most.

    ``linked(i, others)`` says which of ``others`` are linked with i.  Members already
    reached are not asked about again, so a tight group costs one pass.
    """
    left, found = np.arange(n), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            new = left[hit]
            found.extend((i, int(j)) for j in new)
            queue.extend(new.tolist())
            left = left[~hit]
    return found


def _likely_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links a, b between nodes that share a band and whose packed bits say they may be alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(t: pa.Table) -> pa.RecordBatch:
            band, cell = t["band"].to_numpy(), t["cell"].to_numpy()
            nodes = t["node"].to_pylist()
            bits = np.frombuffer(b"".join(t["bits"].to_pylist()), np.uint64).reshape(len(nodes), -1)
            cuts = np.flatnonzero((np.diff(band) != 0) | (np.diff(cell) != 0)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(nodes)]))
            two = starts[ends - starts == 2]
            two = two[estimate(bits[two], bits[two + 1]) >= threshold - SLACK]
            pairs = [(i, i + 1) for i in two.tolist()]
            for s, e in zip(starts, ends):
                if e - s > 2:
                    own = bits[s:e]
                    pairs += [(s + i, s + j) for i, j in forest(
                        e - s, lambda i, others: estimate(own[i], own[others]) >= threshold - SLACK)]
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i, _ in pairs], pa.binary()),
                 pa.array([nodes[j] for _, j in pairs], pa.binary())], ["a", "b"])

        # Rows come sorted; a group may go on in the next batch.
        held: pa.Table | None = None
        for b in batches:
            t = pa.Table.from_batches([b])
            held = t if held is None else pa.concat_tables([held, t])
            last = held["band"][-1].as_py()
            cut = int(np.searchsorted(held["band"].to_numpy(), last))
            if cut:
                yield links(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield links(held)

    return (members.select("band", "cell", "node", "bits").repartition("band", "cell")
            .sortWithinPartitions("band", "cell").mapInArrow(run, "a binary, b binary").distinct())


def _exact_links(t: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of one cell whose full sets are alike enough."""
    nodes, sets = [], []
    for body in t["body"].to_pylist():
        marks = shingles(body)
        nodes.append(xxhash.xxh3_128_digest(marks.tobytes()))
        sets.append(marks)
    # Copies of a text may all be there; one of each set is enough.
    first = sorted({n: i for i, n in reversed(list(enumerate(nodes)))}.values())
    nodes, sets = [nodes[i] for i in first], [sets[i] for i in first]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, mark = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(mark, kind="stable")
    holders, at = owner[order], np.concatenate(([0], np.cumsum(np.bincount(mark))))
    starts = np.concatenate(([0], np.cumsum(size)))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        marks = mark[starts[i]:starts[i + 1]]
        lengths = at[marks + 1] - at[marks]
        places = np.repeat(at[marks] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=len(sets))[others]
        return 100 * common >= percent * (size[i] + size[others] - common)

    pairs = forest(len(sets), linked)
    return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.binary()),
                     "b": pa.array([nodes[j] for _, j in pairs], pa.binary())})


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Families of documents linked by a similarity of ``percent`` hundredths or more.

    ``docs`` has doc_id and text; other columns are ignored.  Similarity is the size of the
    intersection of two sets of five-word runs over that of their union; words are
    lower-cased (A-Z) and stand between ASCII white space.  A text of fewer words is one
    run; without words, or null, it is linked with nothing.

    Returns one row per input row: doc_id, row_key (a hash of id and text), n_shingles, component_id (the smallest doc_id
    that links lead to, its own included) and kept (whether that is the row's own).
    Repeated rows are linked like other copies; rows that share the smallest id are all
    kept.  An empty table gives no rows.

    Two documents at exactly the threshold share no band with a chance of 4e-7, and less
    when they are more alike.
    """
    threshold = percent / 100
    signed = checkpoint(signatures(docs))
    nodes = (signed.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands"), F.first("bits").alias("bits"),
                  F.first("row_key").alias("row_key")))
    nodes = checkpoint(nodes)
    banded = nodes.select("node", "bits", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    likely = _likely_links(in_block_pairs(banded, "band", shared), threshold)
    families = checkpoint(_with_roots(connected_components(likely)))

    # Full texts of the families only, one per distinct set.
    sizes = families.groupBy("component").agg(F.count("*").alias("n"))
    cells = in_block_pairs(families.join(nodes.select("node", "row_key"), "node"), "component", sizes)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    links = (texts.join(cells.select("row_key", "component", "cell"), "row_key")
             .groupBy("component", "cell").applyInArrow(lambda t: _exact_links(t, percent), "a binary, b binary"))
    tight = _with_roots(connected_components(links))
    least = (tight.join(nodes.select("node", "least"), "node").groupBy("component")
             .agg(F.min("least").alias("component_id")))
    reached = tight.join(least, "component").select("node", "component_id")
    final = nodes.select("node", "least").join(reached, "node", "left").select(
        "node", F.coalesce("component_id", "least").alias("component_id"))
    return signed.select("doc_id", "row_key", "n_shingles", "node").join(final, "node", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.col("component_id").isNull()).alias("kept"))


def _with_roots(components: DataFrame) -> DataFrame:
    """Add each component's own least node, which has no link to a smaller one."""
    return components.union(components.select("component", "component").distinct())


def keep_one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` without the near-duplicates of another row; columns stay as they are."""
    key, doc_id = free_name(docs, "near_key"), free_name(docs, "near_id")
    gone = near_duplicates(docs, percent).where("not kept").select(
        F.col("row_key").alias(key), F.col("doc_id").alias(doc_id)).distinct()
    # The id is compared too, as hashes of different rows can be equal.
    same = (F.xxhash64("doc_id", "text") == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(doc_id))
    return docs.join(gone, same, "left_anti")
