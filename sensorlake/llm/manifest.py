"""Merkle manifest of a dataset: one root digest, and proofs that a row belongs to it.

Rows are leaves, in order within their group.  Every 16 neighbouring digests are hashed
into a parent until one digest per group is left; the groups' digests are hashed into the
root in the same way.  While a parent is hashed, the state of the hash before each child is
kept.  To fold a replaced child, the state before its place is resumed with the
replacement and the siblings to its right; what stands to its left is not hashed again.

Digests are built in blocks of three levels (4,096 nodes).  Only the blocks' digests go on
to the next levels, and only the siblings on a block's way to the root come back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.context import checked_broadcast
from sensorlake.llm.common import checkpoint

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT ** LEVELS
WAY = "array<struct<left: string, right: string>>"
SIBLINGS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; ``-`` for null."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


class Parent:
    """A parent node: its digest, and the hash state before each of its children."""

    def __init__(self, children: list[bytes]):
        state = hashlib.sha256()
        self.children, self.before = children, []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        """The children to the left and to the right of a place, joined."""
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])

    def fold(self, slot: int, child: bytes, right: bytes) -> bytes:
        """The digest with ``child`` in place ``slot``."""
        state = self.before[slot].copy()
        state.update(child + right)
        return state.hexdigest().encode()


def build(nodes: list[bytes], whole: bool) -> list[list[Parent]]:
    """Levels of parents above a block; ``whole`` tells that the block is all its tree has left."""
    levels: list[list[Parent]] = []
    while len(levels) < LEVELS and not (whole and len(nodes) == 1):
        parents = [Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        levels.append(parents)
        nodes = [p.digest for p in parents]
    return levels


def _sorted_nodes(t: pa.Table) -> tuple[pa.Table, list[bytes], bool]:
    t = t.sort_by("place")
    return t, [d.encode() for d in t["digest"].to_pylist()], t["size"][0].as_py() <= BLOCK


def _block_digest(t: pa.Table) -> pa.Table:
    """A block's own digest, as a node of the next levels."""
    t, nodes, whole = _sorted_nodes(t)
    levels = build(nodes, whole)
    return pa.table({
        "tree": t["tree"][:1], "place": pa.array([t["place"][0].as_py() // BLOCK], pa.int64()),
        "size": pa.array([-(-t["size"][0].as_py() // BLOCK)], pa.int64()),
        "digest": [(levels[-1][0].digest if levels else nodes[0]).decode()]})


def _way_up(t: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's siblings on every level up to the root: its block's own, then the block's."""
    t, nodes, whole = _sorted_nodes(t)
    levels, upper = build(nodes, whole), above["siblings"][0].as_py()
    ways = []
    for i in range(len(nodes)):
        own = []
        for parents in levels:
            i, slot = divmod(i, FANOUT)
            left, right = parents[i].siblings(slot)
            own.append({"left": left.decode(), "right": right.decode()})
        ways.append(own + upper)
    return pa.table({"tree": t["tree"], "place": t["place"], "digest": t["digest"],
                     "siblings": pa.array(ways, SIBLINGS)})


def _prove(t: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root that its claimed digest leads to."""
    t, nodes, whole = _sorted_nodes(t)
    levels = build(nodes, whole)
    upper = [(hashlib.sha256(s["left"].encode()), s["right"].encode(), (s["left"] + s["right"]).encode())
             for s in above["siblings"][0].as_py()]
    # What follows a parent in its children's proofs, and the right siblings of every node.
    rest = {(len(levels), 0): b"".join(text for _, _, text in upper)}
    rights: list[list[bytes]] = []
    for level in range(len(levels) - 1, -1, -1):
        row = []
        for i, parent in enumerate(levels[level]):
            for slot in range(len(parent.children)):
                left, right = parent.siblings(slot)
                row.append(right)
                rest[level, i * FANOUT + slot] = left + right + rest[level + 1, i]
        rights.insert(0, row)
    proofs, folded = [], []
    for i, value in enumerate(t["claimed"].to_pylist()):
        proofs.append(hashlib.sha256(rest[0, i]).hexdigest())
        value = value.encode()
        for level, parents in enumerate(levels):
            right = rights[level][i]
            i, slot = divmod(i, FANOUT)
            value = parents[i].fold(slot, value, right)
        for before, right, _ in upper:
            state = before.copy()
            state.update(value + right)
            value = state.hexdigest().encode()
        folded.append(value.decode())
    return pa.table({"row": t["row"], "leaf": t["digest"], "subroot": [above["subroot"][0].as_py()] * len(nodes),
                     "proof_sha256": proofs, "folded_root": folded})


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's place in the order of ``order``, from 0, as column ``name``.

    Rows are sorted in ranges; only the ranges' row counts are added up in one place.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    at = F.monotonically_increasing_id()
    placed = checkpoint(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", at))
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    starts = counts.select("_part", before.alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_before", "_at"))


def _blocks(df: DataFrame):
    """Nodes grouped by the block that they are hashed in."""
    return df.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))


def _up(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the nodes of every third level above, until each tree has one."""
    stages = [nodes]
    while largest > 1 or len(stages) == 1:
        below = stages[-1].select("tree", "place", "size", "digest")
        stages.append(checkpoint(_blocks(below).applyInArrow(
            _block_digest, "tree bigint, place bigint, size bigint, digest string")))
        largest = -(-largest // BLOCK)
    return stages


def _down(stages: list[DataFrame], ways: DataFrame) -> DataFrame:
    """From the siblings above the blocks of the last stage to those above every node of the first."""
    for nodes in reversed(stages):
        below = nodes.select("tree", "place", "size", "digest")
        ways = _blocks(below).cogroup(ways.groupBy("tree", "place")).applyInArrow(
            _way_up, f"tree bigint, place bigint, digest string, siblings {WAY}")
    return ways


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             claimed: Mapping[str, str] | None = None, row_id: str = "doc_id", group: str = "source") -> DataFrame:
    """The Merkle tree over ``columns`` of ``docs``, with every row checked against what is claimed of it.

    ``claimed`` names, for columns whose values are to be verified, the columns that hold
    the claimed values; without it rows are checked against themselves.  Rows are ordered
    by ``row_id`` within ``group``, groups by their bytes; nulls come first in both, and
    rows with the same id are ordered by digest.

    Returns one row per input row: ``row_id``, leaf, subroot (of the row's group), root,
    proof_sha256 (of the siblings from the leaf up to the root, left to right),
    folded_root (what the claimed values and the siblings give) and verified (whether that
    is the root).  Repeated rows are leaves of their own.  An empty table gives no rows;
    other columns are ignored.
    """
    claimed = claimed or {}
    rows = docs.select(F.col(row_id).alias("row"), F.col(group).alias("group"),
                       leaf_digest([F.col(c) for c in columns]).alias("digest"),
                       leaf_digest([F.col(claimed.get(c, c)) for c in columns]).alias("claimed"))
    ordered = numbered(rows, ["group", "row", "digest"], "at")
    groups = checkpoint(numbered(
        ordered.groupBy(F.col("group").alias("name")).agg(F.min("at").alias("start"), F.count("*").alias("size")),
        ["name"], "tree"))
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    leaves = checkpoint(ordered.join(checked_broadcast(groups), F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("start")).alias("place"), "size", "digest", "row", "claimed"))

    stages = _up(leaves, largest or 1)
    tops = _up(stages[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                                 F.lit(n_groups).cast("bigint").alias("size"), "digest"), n_groups)
    top = tops[-1].first()
    ways = _down(tops[:-1], tops[-1].select("tree", "place", F.array().cast(WAY).alias("siblings")))
    over = checkpoint(ways.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "siblings"))
    above = _down(stages[1:-1], over.select("tree", F.lit(0).cast("bigint").alias("place"), "siblings"))
    above = above.select("tree", "place", "siblings").join(over.select("tree", "subroot"), "tree")
    kind = docs.schema[row_id].dataType.simpleString()
    proved = _blocks(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(
        _prove, f"row {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(top and top["digest"]).cast("string")
    return proved.select(F.col("row").alias(row_id), "leaf", "subroot", root.alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == root).alias("verified"))
