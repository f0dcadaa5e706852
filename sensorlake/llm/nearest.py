"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns unit vectors by a pseudo-random rotation (three rounds of random signs
and a Hadamard transform) and files them under the nearest signed axis.  A query looks
not only under its own axis but under the next nearest ones too (multiprobe), and every
vector found there is compared exactly, in blocks, as one matrix product.  Queries that
find too few vectors this way are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import checkpoint

TABLES = 6
# Share of the axes a query looks under, per table.  Right for vectors that hardly
# cluster, whose neighbours are far away; clustered ones need far fewer.  All tables
# together compare TABLES * PROBES of what comparing everything would.
PROBES = 0.15
BLOCK = 4096     # vectors compared at once
SLICE = 256      # queries compared at once
SAME = 1e-12     # scores closer than this are decided by the exact measure


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows of ``x``, padded to a power of two."""
    n, d = x.shape
    width = 1 << (d - 1).bit_length()
    y = np.zeros((n, width))
    y[:, :d] = x
    signs = np.random.default_rng(table).choice([-1.0, 1.0], size=(3, width))
    for s in signs:
        y *= s
        half = 1
        while half < width:
            pairs = y.reshape(n, -1, 2, half)
            y = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
            half *= 2
        y /= np.sqrt(width)
    return y


def axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row: 2 * axis, plus 1 on the negative side."""
    y = rotate(x, table)
    signed = np.stack((y, -y), axis=2).reshape(len(y), -1)
    if probes == 1:
        return signed.argmax(axis=1)[:, None]
    return np.argpartition(-signed, probes - 1, axis=1)[:, :probes]


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(size, -1)


def _filed(vectors: DataFrame, tables: int, probes: float | None) -> DataFrame:
    """Rows bucket, id, vector: one per table, and per probe if ``probes`` is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b.column("vector"), b.num_rows)
            width = 2 << (x.shape[1] - 1).bit_length()
            for table in range(tables):
                found = axes(x, table, max(1, round(probes * width)) if probes else 1)
                rows = pa.array(np.repeat(np.arange(b.num_rows), found.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel() + table * width, pa.int32()),
                     b.column("id").take(rows), b.column("vector").take(rows)], ["bucket", "id", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(run, f"bucket int, id {kinds['id']}, vector {kinds['vector']}")


def _few_copies(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows to keep so that of equal vectors only the ``k`` + 1 smallest ids remain."""
    whole = np.ascontiguousarray(x + 0.0).view(np.dtype((np.void, x.shape[1] * 8))).ravel()
    _, kind = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, kind))
    again = (kind[order][1:] == kind[order][:-1]) & (ids[order][1:] == ids[order][:-1])
    order = order[np.append(True, ~again)]   # a repeated row counts once
    first = np.searchsorted(kind[order], kind[order])
    return np.sort(order[np.arange(len(order)) - first <= k])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", tables: int = TABLES, probes: float = PROBES) -> DataFrame:
    """The ``k`` vectors of greatest cosine found for each query.

    Both tables have ``id_col`` and ``vector_col``; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score (the cosine in double precision), nearest
    first and equal scores by smaller id.  A query is not compared with its own id.  Null
    ids, and vectors that are null, zero or hold null or non-finite components, take no
    part; nor do those of another length than most.  Rows that share an id count as one,
    with their best score.  Empty tables give no rows.

    Every query gets ``k`` rows, or all other vectors if there are fewer.  Which neighbours
    are found is a matter of chance: more ``tables`` and ``probes`` (a
    share of all axes) find more of them and compare more vectors.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector")))

    candidates = ready(vectors)
    length = candidates.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    same_length = F.size("vector") == (length["n"] if length else 0)
    candidates, wanted = candidates.where(same_length), ready(queries).where(same_length)
    filed, asked = _filed(candidates, tables, None), _filed(wanted, tables, probes)

    # A full bucket is cut into blocks, and its queries go to each of them.  There are
    # tables x 2 x dimensions buckets, whatever the number of vectors.
    blocks = F.broadcast(filed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    filed = filed.join(blocks, "bucket").select(
        "bucket", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), "id", "vector")
    asked = asked.join(blocks, "bucket").select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector")

    def compare(q: pa.Table, v: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if q.num_rows and v.num_rows:
            ids, x = v["id"].to_numpy(), _matrix(v["vector"], v.num_rows)
            few = _few_copies(ids, x, k)
            ids, x = ids[few], x[few]
            x_norm = np.sqrt((x * x).sum(axis=1))
            _, name, rows = np.unique(ids, return_inverse=True, return_counts=True)
            most = k * rows.max()   # so many rows hold k different ids
            every_id, every = q["id"].to_numpy(), _matrix(q["vector"], q.num_rows)
            for at in range(0, len(every), SLICE):
                own, y = every_id[at:at + SLICE], every[at:at + SLICE]
                y_norm = np.sqrt((y * y).sum(axis=1))
                score = (y / y_norm[:, None]) @ (x / x_norm[:, None]).T
                score[own[:, None] == ids[None, :]] = -np.inf
                least = np.partition(score, -most, axis=1)[:, -most] if len(ids) > most else np.full(len(own), -2.0)
                i, j = np.nonzero((score >= least[:, None] - SAME) & np.isfinite(score))
                exact = (y[i] * x[j]).sum(axis=1) / (y_norm[i] * x_norm[j])
                order = np.lexsort((ids[j], -exact, i))
                i, j, exact = i[order], j[order], exact[order]
                if most > k:
                    first = np.sort(np.unique(i * len(ids) + name[j], return_index=True)[1])
                    i, j, exact = i[first], j[first], exact[first]
                best = np.arange(len(i)) - np.searchsorted(i, i) < k
                out.append((own[i[best]], ids[j[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.array([], np.int64)] * 2 + [np.array([])]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    kind = vectors.schema[id_col].dataType.simpleString()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(asked: DataFrame, filed: DataFrame) -> DataFrame:
        return (asked.groupBy("bucket", "block").cogroup(filed.groupBy("bucket", "block"))
                .applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")
                .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = checkpoint(best(asked, filed))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = checkpoint(wanted.join(full, "id", "left_anti"))
    n_short = short.count()
    if not n_short:
        return found
    # Every block of these queries meets every block of vectors.
    parts, blocks = -(-n_short // BLOCK), max(1, -(-candidates.count() // BLOCK))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    completed = best(short.select(dealt(parts).alias("bucket"), each(blocks).alias("block"), "id", "vector"),
                     candidates.select(each(parts).alias("bucket"), dealt(blocks).alias("block"), "id", "vector"))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(
        "query_id", "rank", "vec_id", "score").unionByName(completed)
