"""Shared steps of the text and vector operators: word hashing, chunks, checkpoints."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.context import work_root

# Distinct words that a Python worker remembers hashes for; the memory then stays
# bounded whatever the vocabulary, and a forgotten word is simply hashed again.
WORD_CACHE = 300_000

# Text per chunk, and the least number of chunks: a chunk's words, hashes and
# replies are held by one Python worker at a time.
CHUNK_BYTES = 16 << 20
MIN_CHUNKS = 128


class WordHashes(dict):
    """64-bit hash of a word (bytes), remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Every executor can read the files, so losing one costs nothing.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def power_of_two(n: float) -> int:
    """The smallest power of two that is at least ``n``."""
    return 1 << max(0, int(np.ceil(n)) - 1).bit_length()


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def chunked(docs: DataFrame, n_chunks: int, doc_id: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Columns chunk, doc_id, row_key, body (the text's bytes, empty for null).

    A row's chunk follows from its id and text alone, so a task that runs again
    after an executor was lost sees the same chunk.
    """
    row = F.xxhash64(F.col(doc_id), F.col(text_col))
    return docs.select(
        F.pmod(row, F.lit(n_chunks)).cast("int").alias("chunk"),
        F.col(doc_id).alias("doc_id"), row.alias("row_key"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))


def split_by_owner(values: np.ndarray, n_owners: int) -> np.ndarray:
    """Offsets at which sorted 64-bit ``values`` pass from one owner's range to the next.

    ``n_owners`` is a power of two; owner k holds the values whose top bits are k.
    """
    if n_owners == 1:
        return np.array([0, len(values)])
    shift = np.uint64(65 - n_owners.bit_length())
    starts = np.arange(1, n_owners, dtype=np.uint64) << shift
    return np.concatenate(([0], np.searchsorted(values, starts), [len(values)]))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
