"""Mix sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words.  A document's expected number of copies
is its source's target over its source's size; whole copies are certain and the
fractional rest is an inclusion probability.  Repeated rows count as one document with
their copies added up, so that all of them together leave one fraction to decide.  The cube method turns these
probabilities into a yes or no for each document while holding two totals, words
and documents: it moves the probabilities of three documents at a time along the
one direction that changes neither total, until one of them reaches 0 or 1.

Blocks of a source are settled in parallel.  Each leaves at most two documents
open; these meet in a second step per source, whose last two are rounded to
whichever choice ends nearest the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import checkpoint, free_name

WEIGHTS = (3, 1, 2)   # of the sources in code-point order, repeating
SHARE = 1.5           # words taken, as a share of all words
MOST = 2.0            # no source and no document is taken more often than this
BLOCK = 4096          # documents settled together
EPS = 1e-9


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows doc_id, source, row_key, size: the words between ASCII white space."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = [len(t.split()) for t in b.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("source"), b.column("row_key"), pa.array(sizes, pa.int64())],
                ["doc_id", "source", "row_key", "size"])

    keyed = docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), row_key().alias("row_key"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(count, f"doc_id {kind}, source string, row_key bigint, size bigint")


def row_key():
    """Tells rows apart that lack an id or share one."""
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Rows source, source_size, target: ``share`` of all words dealt by weight.

    A target never exceeds ``most`` times its source; what is cut off goes to the
    other sources by weight.  In order of how early a source fills up, it is full when
    filling all later ones to its own level would not use up the words there are.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    # One row per source from here on.
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
               .withColumn("room", most * F.col("source_size"))
               .withColumn("words", share * F.sum("source_size").over(everything))
               .withColumn("level", F.col("room") / F.col("weight")))
    full = (F.coalesce(F.sum("room").over(before), F.lit(0.0))
            + F.col("level") * F.sum("weight").over(after)) <= F.col("words")
    sources = sources.withColumn("full", full)
    left = F.col("words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("room")).otherwise(left * F.col("weight") / open_weight)
    return sources.select("source", "source_size", target.alias("target"))


def fly(p: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Flight phase: settle probabilities ``p`` but for two at most.

    Words and documents expected stay as they are (up to rounding).  ``draw`` holds
    one uniform number per document, which decides the direction of a move.
    """
    p = p.tolist()
    size, draw = size.tolist(), draw.tolist()
    held: list[int] = []
    for new in range(len(p)):
        if not EPS < p[new] < 1 - EPS:
            continue
        held.append(new)
        if len(held) < 3:
            continue
        a, b, c = held
        u = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if u == (0, 0, 0):
            u = (1, -1, 0)
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(held, u) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(held, u) if d)
        # Each direction is as likely as the other one is long, which keeps every
        # document's chance of inclusion.
        step = up if draw[new] * (up + down) < down else -down
        for i, d in zip(held, u):
            p[i] = min(1.0, max(0.0, p[i] + step * d))
        held = [i for i in held if EPS < p[i] < 1 - EPS]
    return np.array(p)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Landing phase: round the open probabilities (two at most) so that words stay nearest."""
    p = p.copy()
    open_ = np.flatnonzero((p > EPS) & (p < 1 - EPS))
    want = float(p[open_] @ size[open_])
    choices = np.array(np.meshgrid(*[[0.0, 1.0]] * len(open_))).reshape(len(open_), -1).T
    if len(open_):
        p[open_] = choices[np.argmin(np.abs(choices @ size[open_] - want))]
    return np.round(p)


def settled_rows(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most: float = MOST) -> DataFrame:
    """How often the mix takes each distinct row: one row per doc_id, source and text.

    Columns doc_id, source, row_key, size (words), rows (how often the row occurs),
    source_size, target and taken (copies of all its occurrences together).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    units = checkpoint(word_counts(docs).groupBy("doc_id", "source", "row_key", "size")
                       .agg(F.count("*").alias("rows")))
    sized = units.select("source", (F.col("size") * F.col("rows")).alias("size"), "rows")
    per_source = source_targets(sized, weights, share, most).join(
        sized.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("n")),
        F.col("source").eqNullSafe(F.col("name"))).drop("name")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = per_source.select(F.col("source").alias("name"), "source_size", "target", "n",
                              expected.alias("expected"))
    ready = (units.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("expected", F.col("expected") * F.col("rows"))
             .withColumn("whole", F.floor(F.col("expected") + EPS))
             .withColumn("p", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
             .withColumn("block", F.pmod("row_key", F.ceil(F.col("n") / BLOCK)))
             .drop("expected", "n"))

    def settle(last: bool):
        def run(t: pa.Table) -> pa.Table:
            # Long documents first: those left open at the end are then short ones.
            t = t.sort_by([("size", "descending"), ("row_key", "ascending"), ("doc_id", "ascending")])
            size = t["size"].to_numpy()
            key = t["row_key"].to_numpy().view(np.uint64)
            draw = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / float(1 << 53)
            p = fly(t["p"].to_numpy(), size, draw)
            if last:
                p = land(p, size)
            return t.set_column(t.column_names.index("p"), "p", pa.array(p))
        return run

    schema = (f"doc_id {kind}, source string, row_key bigint, size bigint, rows bigint, "
              "source_size bigint, target double, whole bigint, p double, block bigint")
    columns = [c.split()[0] for c in schema.split(", ")]
    flown = checkpoint(ready.select(columns).groupBy("source", "block").applyInArrow(settle(False), schema))
    is_open = (F.col("p") > EPS) & (F.col("p") < 1 - EPS)
    # Two rows per block at most.
    landed = flown.where(is_open).groupBy("source").applyInArrow(settle(True), schema)
    return flown.where(~is_open).unionByName(landed).select(
        "doc_id", "source", "row_key", "size", "rows", "source_size", "target",
        (F.col("whole") + F.round("p").cast("bigint")).alias("taken"))


def choose_copies(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text, ...).

    Returns one row per input row: doc_id, source, row_key, size (words), source_size,
    target (both its source's) and copies (0 to ``most``).  Nulls: a null text has no
    words; a null source is a source of its own, last in order.  Rows equal in id,
    source and text share their copies as evenly as whole numbers can.  Runs agree, as
    draws are hashes of the rows.  An empty table gives no rows.  Other columns are
    ignored.  ``options`` are those of ``settled_rows``.
    """
    each = settled_rows(docs, **options).withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    extra = (F.col("nth") <= F.col("taken") % F.col("rows")).cast("int")
    return each.select("doc_id", "source", "row_key", "size", "source_size", "target",
                       (F.floor(F.col("taken") / F.col("rows")).cast("int") + extra).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, or left out.

    Of rows equal in id, source and text, one stands for all.
    """
    key, doc_id, taken, nth = (free_name(docs, f"mix_{n}") for n in ("key", "id", "taken", "nth"))
    wanted = settled_rows(docs, **options).where("taken > 0").select(
        F.col("row_key").alias(key), F.col("doc_id").alias(doc_id), F.col("taken").alias(taken))
    # The id is compared too, as hashes of different rows can be equal.
    same = (row_key() == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(doc_id))
    return (docs.join(wanted, same).dropDuplicates([key, doc_id])
            .withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(taken)))).select(*docs.columns))
