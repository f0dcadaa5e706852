"""Score texts with a class-based bigram model (Brown clustering by exchange).

Every word belongs to a class, and a text's probability is a chain of steps from class to
class, each followed by the choice of a word within the class.  Every word seen more than
three times has a class of its own choice; the rarer ones choose in groups, by how often
they occur and how they end.

The classes start from the most frequent words, which the exchange algorithm moves one at
a time to the class that raises the likelihood of the corpus most.  Then come sweeps over
all words: chunks of documents send what stands beside their words, summed by class, to
the owners of the hash ranges; these choose each word's class from the sums of the whole
corpus and send it back.  Whatever the corpus, only tables of bounded size reach the
driver: the neighbours of the most frequent words, and those of classes and groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import (
    CHUNK_BYTES, MIN_CHUNKS, WORD_CACHE, WordHashes, checkpoint, power_of_two, split_by_owner)

SHARE = 1e-3         # of all tokens, from which on a word takes part in the start: 1,000 words at most
CLASSES = 64
SWEEPS = 6           # of the start
WORD_SWEEPS = 2      # over all words
RARE = 3             # words seen more often choose their own class
ENDINGS = 64         # groups of the rarer words' endings
PRIOR = 20.0         # tokens' worth of trust in a class's overall share
SLAB = 1 << 15       # words that choose at once
END = np.uint64(1)   # stands for the end of a text among the hashes of words
# Codes of the start: 0 is the end of a text, then come the single words, then the endings.
FIRST_GROUP = 8192
N_CODES = FIRST_GROUP + ENDINGS


class EndedWords(WordHashes):
    """Hashes whose last six bits tell the group of the word's ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = xxhash.xxh64_intdigest(word) & -ENDINGS | xxhash.xxh32_intdigest(word[-2:]) % ENDINGS
        self[word] = value
        return value


_words = EndedWords()


def pack(x: np.ndarray) -> bytes:
    """Integers, compressed byte by byte: all lowest bytes first."""
    return zlib.compress(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(x: np.ndarray) -> bytes:
    return pack(np.diff(x, prepend=x.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def read_chunks(docs: DataFrame, learn: Column, chunk_bytes: int) -> DataFrame:
    """Texts as numbers of words, in chunks that are read where they lie.

    Rows chunk, ids, learnt, lengths (tokens of each text), words (sorted hashes), order
    (their places, the most frequent first) and tokens (places in that order).  Only sums over all chunks count, so
    it does not matter which texts share one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            marks = np.concatenate(texts)
            words, tokens = np.unique(marks, return_inverse=True)
            order = np.argsort(-np.bincount(tokens), kind="stable").astype(np.uint32)
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            one = pa.array([0, len(texts)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(one, pa.concat_arrays(ids)),
                pa.ListArray.from_arrays(one, pa.concat_arrays(learnt)),
                pa.array([np.array([len(t) for t in texts], np.int64).tobytes()], pa.binary()),
                pa.array([pack_sorted(words)], pa.binary()),
                pa.array([pack(order)], pa.binary()),
                pa.array([pack(rank[tokens])], pa.binary()),
            ], ["ids", "learnt", "lengths", "words", "order", "tokens"])

        texts, ids, learnt, size = [], [], [], 0
        for b in batches:
            for i, body in enumerate(b.column("body")):
                body = body.as_py()
                texts.append(np.append(_words.of(body.lower().split()), END))
                ids.append(b.column("doc_id").slice(i, 1))
                learnt.append(b.column("learnt").slice(i, 1))
                size += len(body)
                if size >= chunk_bytes:
                    yield chunk()
                    texts, ids, learnt, size = [], [], [], 0
        if texts:
            yield chunk()

    rows = docs.select("doc_id", learn.alias("learnt"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return checkpoint(rows.mapInArrow(
        run, f"ids array<{kind}>, learnt array<boolean>, lengths binary, words binary, order binary, tokens binary")
        .withColumn("chunk", F.monotonically_increasing_id()))


class Chunk:
    """One row of ``read_chunks``: its words, its tokens, and those of them to learn from."""

    def __init__(self, row: pa.Table | pa.RecordBatch, i: int = 0):
        self.words = unpack_sorted(row["words"][i].as_py())
        self.tokens = unpack(row["order"][i].as_py(), np.uint32)[unpack(row["tokens"][i].as_py(), np.uint32)]
        self.lengths = np.frombuffer(row["lengths"][i].as_py(), np.int64)
        self.learnt = np.array(row["learnt"][i].as_py(), bool)
        self.lessons = self.tokens[np.repeat(self.learnt, self.lengths)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Neighbouring tokens learnt from.  A text's end also comes before the next text."""
        end = np.searchsorted(self.words, END).astype(np.uint32)
        return np.concatenate(([end], self.lessons[:-1]))[:len(self.lessons)], self.lessons


def summed(rows: DataFrame, count: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]
           ) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the sums of their numbers, as ``count`` gives them for each row of a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                key, n = count(b, i)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    found = rows.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    return found["key"].to_numpy(), found["n"].to_numpy()


def frequent_words(chunks: DataFrame, share: float = SHARE) -> np.ndarray:
    """Sorted hashes of the words that make up about ``share`` of the tokens learnt from, or more.

    Such a word reaches the share in at least one chunk.  Each chunk reports the words
    that do (1 / share at most), and the most frequent of them are taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                c = Chunk(b, i)
                n = np.bincount(c.lessons, minlength=len(c.words))
                often = (n >= max(1, share * len(c.lessons))) & (c.words != END)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.words[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    rows = (chunks.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(int(1 / share)).collect())
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


def start_codes(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Code of each word in the start: its own if it is frequent, else its ending's."""
    codes = FIRST_GROUP + (words % np.uint64(ENDINGS)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        codes = np.where(frequent[at] == words, at + 1, codes)
    codes[words == END] = 0
    return codes


def exchange(a: np.ndarray, b: np.ndarray, n: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every item, from counts ``n`` of item b after item a (0 to the largest number).

    Starts with the items dealt out by frequency.  In each sweep every item, the most
    frequent first, moves to the class that gives the corpus the greatest likelihood.
    """
    size = int(max(a.max(), b.max())) + 1
    total = np.bincount(b, weights=n, minlength=size)
    order = np.argsort(-total, kind="stable")
    of = np.empty(size, np.int64)
    of[order] = np.arange(size) % classes
    table = np.zeros((classes, classes))
    np.add.at(table, (of[a], of[b]), n)
    by_a, by_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    from_a, from_b = np.searchsorted(a[by_a], np.arange(size + 1)), np.searchsorted(b[by_b], np.arange(size + 1))

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    for _ in range(sweeps):
        moved = 0
        for w in order:
            after, ahead = by_a[from_a[w]:from_a[w + 1]], by_b[from_b[w]:from_b[w + 1]]
            itself = n[after][b[after] == w].sum()
            right = np.bincount(of[b[after]], weights=n[after], minlength=classes)
            left = np.bincount(of[a[ahead]], weights=n[ahead], minlength=classes)
            old = of[w]
            right[old] -= itself
            left[old] -= itself
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself
            sums_out, sums_in = table.sum(axis=1), table.sum(axis=0)
            diagonal = np.diag(table)
            gain = ((f(table + right) - f(table)).sum(axis=1) + (f(table.T + left) - f(table.T)).sum(axis=1)
                    - f(diagonal + right) - f(diagonal + left) + f(diagonal) + f(diagonal + right + left + itself)
                    - f(sums_out + right.sum() + itself) + f(sums_out) - f(sums_in + left.sum() + itself) + f(sums_in))
            new = int(np.argmax(gain))
            table[new] += right
            table[:, new] += left
            table[new, new] += itself
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def start(chunks: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every start code, and how often class follows class."""
    def count(b: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        c = Chunk(b, i)
        codes = start_codes(c.words, frequent)
        before, after = c.pairs()
        return np.unique(codes[before] * N_CODES + codes[after], return_counts=True)

    pair, n = summed(chunks, count)
    a, b = pair // N_CODES, pair % N_CODES
    items, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    of = np.zeros(N_CODES, np.uint8)
    if len(n):
        of[items] = exchange(place[:len(a)], place[len(a):], n.astype(np.float64))
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (of[a], of[b]), n)
    return of, table


def chances(table: np.ndarray) -> np.ndarray:
    """Chance of each class (column) after each class (row)."""
    size = table.sum(axis=0) + 1.0
    return (table + PRIOR * size / size.sum()) / (table.sum(axis=1, keepdims=True) + PRIOR)


def choose(beside: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that makes each row's neighbours likeliest, given how class follows class.

    ``beside`` counts the classes after a word, then those before it.
    """
    steps = np.log(chances(table))
    after, before = beside[:, :CLASSES], beside[:, CLASSES:]
    within = before.sum(axis=1, keepdims=True) * np.log(table.sum(axis=0) + 1.0)
    return (after @ steps.T + before @ steps - within).argmax(axis=1)


def classes_of(c: Chunk, replies: pa.Table, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and corpus count of each word of a chunk."""
    replies = replies.sort_by("owner")   # owners hold ascending ranges
    # Words never seen behave like those seen once.
    counts = np.concatenate([unpack(x, np.int64) for x in replies["counts"].to_pylist()])
    own = np.frombuffer(b"".join(replies["classes"].to_pylist()), np.uint8)
    rare = groups[np.clip(counts, 1, RARE) - 1, (c.words % np.uint64(ENDINGS)).astype(np.int64)]
    return np.where((counts > RARE) | (c.words == END), own, rare).astype(np.uint8), counts


def neighbours(c: Chunk, of: np.ndarray, n_owners: int, chunk: int) -> pa.Table:
    """What stands beside the words of a chunk, by class, for the owners of the words."""
    before, after = c.pairs()
    kind = np.min_scalar_type(len(c.words) * 2 * CLASSES)
    keys = np.concatenate((before.astype(kind) * kind.type(2 * CLASSES) + of[after],
                           after.astype(kind) * kind.type(2 * CLASSES) + of[before] + kind.type(CLASSES)))
    keys, n = np.unique(keys, return_counts=True)
    word, beside = (keys // (2 * CLASSES)).astype(np.int64), (keys % (2 * CLASSES)).astype(np.uint8)
    kinds = np.bincount(word, minlength=len(c.words)).astype(np.uint8)   # 128 at most
    cuts = split_by_owner(c.words, n_owners)
    inner = np.searchsorted(word, cuts)
    owners = np.flatnonzero(np.diff(cuts))

    def parts(x: np.ndarray, at: np.ndarray, packed: Callable[[np.ndarray], bytes] = pack) -> pa.Array:
        return pa.array([packed(x[at[o]:at[o + 1]]) for o in owners], pa.binary())

    return pa.table({
        "owner": pa.array(owners, pa.int32()), "chunk": pa.array(np.full(len(owners), chunk), pa.int64()),
        "words": parts(c.words, cuts, pack_sorted), "kinds": parts(kinds, cuts), "beside": parts(beside, inner),
        "times": parts(n.astype(np.uint32), inner)})


MESSAGE = "owner int, chunk bigint, words binary, kinds binary, beside binary, times binary"


def answers(messages: DataFrame, table: np.ndarray) -> DataFrame:
    """Every word's class and count, for the chunks that hold it.

    Rows chunk, owner, counts, classes.  One more row per owner, with no chunk, has the
    number of distinct words learnt from (types) and the neighbours of the groups (counts).
    """
    def answer(t: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([unpack(x, kind) for x in t[name].to_pylist()])

        words = [unpack_sorted(w) for w in t["words"].to_pylist()]
        every, place = np.unique(np.concatenate(words), return_inverse=True)
        word = np.repeat(place, joined("kinds", np.uint8))
        beside, times = joined("beside", np.uint8), joined("times", np.uint32)
        counts = np.bincount(word, weights=times * (beside >= CLASSES), minlength=len(every)).astype(np.int64)
        order = np.argsort(word, kind="stable")
        word, beside, times = word[order], beside[order], times[order]
        classes = np.zeros(len(every), np.uint8)
        groups = np.zeros((RARE * ENDINGS, 2 * CLASSES))
        for at in range(0, len(every), SLAB):
            here = slice(*np.searchsorted(word, (at, at + SLAB)))
            n = min(SLAB, len(every) - at)
            sums = np.bincount((word[here] - at) * 2 * CLASSES + beside[here], weights=times[here],
                               minlength=n * 2 * CLASSES).reshape(n, -1)
            classes[at:at + n] = choose(sums, table)
            seen, ending = counts[at:at + n], (every[at:at + n] % np.uint64(ENDINGS)).astype(np.int64)
            rare = (seen > 0) & (seen <= RARE) & (every[at:at + n] != END)
            np.add.at(groups, (seen[rare] - 1) * ENDINGS + ending[rare], sums[rare])
        cuts = np.cumsum([len(w) for w in words])[:-1]
        return pa.table({
            "chunk": pa.array([*t["chunk"].to_pylist(), None], pa.int64()),
            "owner": pa.array([*t["owner"].to_pylist(), None], pa.int32()),
            "types": pa.array([0] * len(words) + [int((counts > 0).sum())], pa.int64()),
            "counts": pa.array([pack(x) for x in
                                (*np.split(counts[place], cuts), groups.astype(np.int64).ravel())], pa.binary()),
            "classes": pa.array([*(x.tobytes() for x in np.split(classes[place], cuts)), None], pa.binary())})

    return checkpoint(messages.groupBy("owner").applyInArrow(
        answer, "chunk bigint, owner int, types bigint, counts binary, classes binary"))


def group_neighbours(replies: DataFrame) -> np.ndarray:
    """What stands beside the groups of rare words, by class: a row per count and ending."""
    def count(b: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        n = unpack(b["counts"][i].as_py(), np.int64)
        return np.flatnonzero(n), n[n > 0]

    key, n = summed(replies.where("chunk is null").select("counts"), count)
    return np.bincount(key, weights=n, minlength=RARE * ENDINGS * 2 * CLASSES).reshape(RARE * ENDINGS, -1)


def class_table(paths: DataFrame) -> np.ndarray:
    """How often class follows class in the texts learnt from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            table = np.zeros(CLASSES * CLASSES, np.int64)
            for path in b.column("path").to_pylist():
                path = np.frombuffer(path, np.uint8).astype(np.int64)
                table += np.bincount(np.append(path[-1], path[:-1]) * CLASSES + path, minlength=len(table))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table))), pa.array(table)], ["key", "n"])

    rows = (paths.where("learnt").select("path").mapInArrow(count, "key bigint, n bigint")
            .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    return np.bincount(rows["key"].to_numpy(), weights=rows["n"].to_numpy(),
                       minlength=CLASSES * CLASSES).reshape(CLASSES, CLASSES)


def coded_texts(chunks: DataFrame, replies: DataFrame, groups: np.ndarray, kind: str) -> DataFrame:
    """Texts as paths of classes, with the sums that need the corpus counts of single words.

    Rows doc_id, learnt, n_tokens, n_known, log_counts (sum of log10(count + 1)), log_known
    (sum of log10(count) over known words), unseen, once, twice (tokens of words with such
    counts) and path (a byte per token).
    """
    def code(t: pa.Table, replies: pa.Table) -> pa.Table:
        c = Chunk(t)
        of, count = classes_of(c, replies, groups)
        starts = np.concatenate(([0], np.cumsum(c.lengths)[:-1]))
        path = of[c.tokens]

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x[c.tokens], starts)

        word = c.words != END
        return pa.table({
            "doc_id": t["ids"].combine_chunks().flatten(), "learnt": c.learnt, "n_tokens": c.lengths,
            "n_known": per_text((count > 0).astype(np.int64)), "log_counts": per_text(np.log10(count + 1.0)),
            "log_known": per_text(np.log10(np.maximum(count, 1))),
            **{name: per_text((word & (count == n)).astype(np.int64)) for n, name in enumerate(("unseen", "once", "twice"))},
            "path": pa.array([path[s:s + n].tobytes() for s, n in zip(starts, c.lengths)], pa.binary())})

    return chunks.groupBy("chunk").cogroup(replies.where("chunk is not null").groupBy("chunk")).applyInArrow(
        code, f"doc_id {kind}, learnt boolean, n_tokens bigint, n_known bigint, log_counts double, "
              "log_known double, unseen bigint, once bigint, twice bigint, path binary")


def next_messages(chunks: DataFrame, replies: DataFrame, groups: np.ndarray, n_owners: int) -> DataFrame:
    """What stands beside the words of every chunk, by the classes last chosen.

    One more row per chunk, with no owner, has how often class follows class (times).
    """
    def again(t: pa.Table, replies: pa.Table) -> pa.Table:
        c = Chunk(t)
        of, chunk = classes_of(c, replies, groups)[0], t["chunk"][0].as_py()
        before, after = (of[x].astype(np.int64) for x in c.pairs())
        steps = np.bincount(before * CLASSES + after, minlength=CLASSES * CLASSES)
        sent = neighbours(c, of, n_owners, chunk)
        own = {"chunk": chunk, "times": pack(steps)}
        return pa.concat_tables([sent, pa.Table.from_pylist([own], sent.schema)])

    return checkpoint(chunks.groupBy("chunk").cogroup(replies.where("chunk is not null").groupBy("chunk"))
                      .applyInArrow(again, MESSAGE))


def class_steps(messages: DataFrame) -> np.ndarray:
    """How often class follows class, from the rows of ``next_messages`` without an owner."""
    def count(b: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
        n = unpack(b["times"][i].as_py(), np.int64)
        return np.flatnonzero(n), n[n > 0]

    key, n = summed(messages.where("owner is null").select("times"), count)
    return np.bincount(key, weights=n, minlength=CLASSES * CLASSES).reshape(CLASSES, CLASSES)


def sweep_words(chunks: DataFrame, frequent: np.ndarray, sweeps: int = WORD_SWEEPS) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The owners' last answers, the neighbours of the groups of rare words, and their classes."""
    n_owners = power_of_two(max(MIN_CHUNKS, chunks.count()))
    of, table = start(chunks, frequent)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                c = Chunk(b, i)
                yield from neighbours(c, of[start_codes(c.words, frequent)], n_owners, b["chunk"][i].as_py()).to_batches()

    messages = chunks.mapInArrow(first, MESSAGE)
    for left in reversed(range(sweeps)):
        replies = answers(messages, table)
        beside = group_neighbours(replies)
        # Endings not seen among words of some count behave like all rare words.
        groups = choose(np.where(beside.any(axis=1, keepdims=True), beside, beside.sum(axis=0)), table)
        groups = groups.reshape(RARE, ENDINGS)
        if left:
            sent = next_messages(chunks, replies, groups, n_owners)
            table, messages = class_steps(sent), sent.where("owner is not null")
    return replies, beside, groups


def fit(table: np.ndarray, rare: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 chances from class to class, log10 mass of each class, and what rare words' counts are worth.

    ``rare`` has the tokens and ``groups`` the class of each group of rare words.  Good-Turing:
    new words come as often as words seen once did, those as often as words seen twice, and
    so on.
    """
    seen = np.maximum(1.0, rare.sum(axis=1))
    worth = np.minimum(1.0, seen[1:] / seen[:-1])
    mass = table.sum(axis=0)
    for tokens, of, share in zip(rare, groups, worth):
        mass -= np.bincount(of, weights=tokens * (1 - share), minlength=CLASSES)
    mass += np.bincount(groups[0], weights=rare[0] + 1 / ENDINGS, minlength=CLASSES)
    return np.log10(chances(table)), np.log10(np.maximum(mass, 1e-9)), worth


def score_texts(docs: DataFrame, learn: Column, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """log10 probability of every whole text of ``docs`` (doc_id, text, ...).

    ``learn`` says which rows the model learns from.  Tokens are the words between ASCII
    white space, lower-cased (A-Z), and one end per text.  Returns one row per input row:
    doc_id, learnt, n_tokens, n_known (tokens that occur in the texts learnt from),
    train_tokens, base_score (by single tokens, each count raised by one) and score (by
    the class model).  A null text is an empty one, which has an end only.  Repeated rows
    count as often as they occur.  An empty table gives no rows; with nothing to learn
    from, both scores are the base's.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = read_chunks(docs, learn, chunk_bytes)
    replies, beside, groups = sweep_words(chunks, frequent_words(chunks))
    types = replies.agg(F.sum("types")).first()[0] or 0
    coded = checkpoint(coded_texts(chunks, replies, groups, kind))
    table = class_table(coded)
    tokens = int(table.sum())
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + types + 1))
    kept = ["doc_id", "learnt", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
            base.alias("base_score")]
    if not tokens:
        return coded.select(*kept, base.alias("score"))
    rare = beside[:, CLASSES:].sum(axis=1).reshape(RARE, ENDINGS)
    steps, mass, worth = fit(table, rare, groups)
    # As many words are taken to be still unseen as have been seen.
    unseen = float(np.log10(max(1.0, rare[0].sum()) / (types + 1)))
    own = (F.col("log_known") + F.col("unseen") * unseen + F.col("once") * float(np.log10(worth[0]))
           + F.col("twice") * float(np.log10(worth[1])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = []
            for path, own in zip(b.column("path").to_pylist(), b.column("own").to_pylist()):
                path = np.frombuffer(path, np.uint8)
                scores.append(own - mass[path].sum() + steps[np.append(path[-1], path[:-1]), path].sum())
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in b.schema.names if c not in ("own", "path")), pa.array(scores, pa.float64())],
                ["doc_id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return coded.select(*kept, own.alias("own"), "path").mapInArrow(
        score, f"doc_id {kind}, learnt boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")
