"""Phrases of words that stand together more often than chance, by sorting suffixes.

Every word of a text begins a suffix.  A multikey three-way quicksort partitions pointers
to the suffixes by their first word, then the equal ones by the next, down to the longest
phrase wanted; the size of a partition of equal suffixes is the count of that phrase.

Counts must cover all texts, so sorting stops after each further word: chunks of documents
send their partitions to the owners of the leading words, who add them up and answer which
are frequent.  Infrequent partitions are abandoned; only the others are sorted deeper.  A
phrase that goes on is named by its number, so a key is always a pair: the phrase without
its last word and the one without its first.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import (
    CHUNK_BYTES, MIN_CHUNKS, checkpoint, mix, power_of_two, text_bytes)

BREAK = b"."          # stands between pieces; no word can be one
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
UNKNOWN = "und"
SMALL = 4096          # rows of a partition that are not worth splitting further
SCALE = 1_000_000
MESSAGE = "chunk int, owner int, first binary, second binary, counts binary"
ANSWER = "chunk int, owner int, numbers binary, found array<struct<id: bigint, first: bigint, second: bigint, n: bigint>>"


def equal_partitions(keys: list[np.ndarray], weights: np.ndarray | None = None,
                     least: int = 1) -> tuple[np.ndarray, ...]:
    """Sort pointers to rows by several keys and find the partitions of equal rows.

    All open partitions are split at once: each around its middle row's key into smaller,
    equal and greater.  Equal ones go on to the next key.  Partitions whose weights (1 by
    default) add up to less than ``least`` are abandoned.  Returns the row pointers, and in
    sorted order the start, size and weight of every partition that is left.
    """
    rows = np.arange(len(keys[0]), dtype=np.int32)
    starts, sizes, depth = np.array([0]), np.array([len(rows)]), np.array([0])
    done, short = [], [np.zeros((2, 0), np.int64)]
    while len(starts) and sizes[0]:
        ends = np.cumsum(sizes)
        first = ends - sizes
        own = np.concatenate([rows[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())])
        value = keys[0][own]
        for i in range(1, depth.max() + 1):
            deeper = np.repeat(depth == i, sizes)
            value[deeper] = keys[i][own[deeper]]
        pivot = np.repeat(value[first + sizes // 2], sizes)
        begin, split = starts, []
        for side, deeper in ((value < pivot, 0), (value == pivot, 1), (value > pivot, 0)):
            count = np.add.reduceat(side, first, dtype=np.int64)
            total = count if weights is None else np.add.reduceat(np.where(side, weights[own], 0), first)
            moved, end = own[side], np.cumsum(count)
            for a, n, e in zip(begin.tolist(), count.tolist(), end.tolist()):
                rows[a:a + n] = moved[e - n:e]
            split.append(np.stack((begin, count, total, depth + deeper)))
            begin = begin + count
        split = np.concatenate(split, axis=1)
        split = split[:, (split[1] > 0) & (split[2] >= least)]
        ended = split[3] == len(keys)
        done.append(split[:3, ended])
        small = ~ended & (split[1] <= SMALL)
        short.append(split[:2, small])
        starts, sizes, _, depth = split[:, ~ended & ~small]
    done.append(_sort_small(keys, rows, weights, least, *np.concatenate(short, axis=1)))
    found = np.concatenate(done, axis=1)
    return (rows, *found[:, np.argsort(found[0])])


def _sort_small(keys: list[np.ndarray], rows: np.ndarray, weights: np.ndarray | None, least: int,
                starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Finish partitions of few rows, all in one pass; as ``equal_partitions`` otherwise."""
    if not len(starts):
        return np.zeros((3, 0), np.int64)
    part = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(part)) + (starts - np.cumsum(sizes) + sizes)[part]
    own = rows[place]
    own = own[np.lexsort((*[k[own] for k in reversed(keys)], part))]
    rows[place] = own
    new = np.concatenate(([True], part[1:] != part[:-1]))
    for k in keys:
        new[1:] |= k[own[1:]] != k[own[:-1]]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(own)))
    found = np.stack((place[first], count, count if weights is None else np.add.reduceat(weights[own], first)))
    return found[:, found[2] >= least]


class Numbers(dict):
    """Numbers words in the order in which they come, from 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value


def _words(t: pa.Table) -> tuple[np.ndarray, list[tuple[str, bytes]]]:
    """All words of a chunk as places in the sorted list of its words; -1 stands between pieces.

    Words of different languages are different.
    """
    known: dict[str, Numbers] = {}
    parts, keys, place = [], [], {}
    for lang, body in zip(t["lang"].to_pylist(), t["body"].to_pylist()):
        numbers = known.setdefault(lang, Numbers({BREAK: 0}))
        words = body.lower().translate(BREAKS).replace(BREAK, b" . ").split()
        words.append(BREAK)
        parts.append((lang, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
    for lang, numbers in sorted(known.items()):
        del numbers[BREAK]
        words = sorted(numbers)
        place[lang] = np.full(len(words) + 1, -1)
        place[lang][np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))] = np.arange(len(words)) + len(keys)
        keys += [(lang, word) for word in words]
    return np.concatenate([place[lang][at] for lang, at in parts]), keys


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, first all their lowest bytes, then the next: high bytes are alike and compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(sent: bytes) -> np.ndarray:
    return np.frombuffer(sent, np.uint8).reshape(8, -1).T.ravel().view("<i8")


def _by_owner(marks: np.ndarray, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted things dealt to owners by their hashes: the new order, and where each owner's begin."""
    owner = (marks & np.uint64(n_owners - 1)).astype(np.int32)
    return np.argsort(owner, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n_owners))))


def _word_owners(keys: list[tuple[str, bytes]], n_owners: int) -> tuple[np.ndarray, np.ndarray]:
    return _by_owner(np.array([xxhash.xxh64_intdigest(word) for _, word in keys], np.uint64), n_owners)


def _pair_owners(first: np.ndarray, second: np.ndarray, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
    return _by_owner(mix(mix(first.astype(np.uint64)) + second.astype(np.uint64)), n_owners)


def _replied(replies: pa.Table, level: int, order: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The numbers that owners gave to what they were sent, in its sorted order."""
    numbers = np.zeros(len(order), np.int64)
    for depth, owner, sent in zip(*(replies[c].to_pylist() for c in ("level", "owner", "numbers"))):
        if depth == level:
            numbers[order[cuts[owner]:cuts[owner + 1]]] = unpacked(sent)
    return numbers


def _longer(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Suffixes that go on from a frequent phrase to another, sorted by both."""
    at = np.flatnonzero((names[:-1] > 0) & (names[1:] > 0))
    first, second = names[at], names[at + 1]
    rows, starts, sizes, counts = equal_partitions([first, second])
    return at, first[rows[starts]], second[rows[starts]], (rows, starts, sizes, counts)


def count_phrases(docs: DataFrame, longest: int, least: int,
                  chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Frequent words and phrases of ``docs`` (lang, text), with their counts over all texts.

    Returns the words (id, lang, word, n), the number of all words of each language (lang,
    n), and for each length from 2 the phrases (id, first, second, n); ``first`` and
    ``second`` are the ids of the phrase without its last and without its first word.
    """
    n_chunks = max(MIN_CHUNKS, -(-text_bytes(docs) // chunk_bytes))
    n_owners = power_of_two(n_chunks)
    chunks = docs.select(
        F.pmod(F.xxhash64("lang", "text"), F.lit(n_chunks)).cast("int").alias("chunk"),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("body"))

    def send_words(t: pa.Table) -> pa.Table:
        at, keys = _words(t)
        counts = np.bincount(at[at >= 0], minlength=len(keys))
        order, cuts = _word_owners(keys, n_owners)
        owners = np.flatnonzero(np.diff(cuts))
        mine = [order[cuts[o]:cuts[o + 1]] for o in owners]
        return pa.table({
            "chunk": pa.array(np.full(len(owners), t["chunk"][0].as_py()), pa.int32()),
            "owner": pa.array(owners, pa.int32()),
            "langs": pa.array([list(Counter(keys[i][0] for i in m).items()) for m in mine],
                              pa.map_(pa.string(), pa.int32())),
            "words": pa.array([b"\n".join([keys[i][1] for i in m]) for m in mine], pa.binary()),
            "counts": pa.array([packed(counts[m]) for m in mine], pa.binary())})

    def count_words(t: pa.Table) -> pa.Table:
        total, every = {}, {}
        # Words come sorted by language, with the number of words of each.
        sent = [list(zip([lang for lang, n in langs for _ in range(n)], words.split(b"\n")))
                for langs, words in zip(t["langs"].to_pylist(), t["words"].to_pylist())]
        for keys, counts in zip(sent, t["counts"].to_pylist()):
            for key, n in zip(keys, unpacked(counts).tolist()):
                total[key] = total.get(key, 0) + n
                every[key[0]] = every.get(key[0], 0) + n
        owner = t["owner"][0].as_py()
        # Numbers follow from the words alone, so a task that runs again gives the same ones.
        frequent = sorted(key for key, n in total.items() if n >= least)
        number = {key: (owner << 40) + i + 1 for i, key in enumerate(frequent)}
        found = [{"id": number[key], "lang": key[0], "word": key[1].decode(), "n": total[key]} for key in frequent]
        found += [{"id": None, "lang": lang, "word": None, "n": n} for lang, n in every.items()]
        kind = pa.list_(pa.struct([("id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))
        return pa.table({
            "chunk": pa.array([*t["chunk"].to_pylist(), -1], pa.int32()),
            "owner": pa.array([owner] * (len(sent) + 1), pa.int32()),
            "numbers": pa.array([*(packed(np.array([number.get(k, 0) for k in keys])) for keys in sent), None],
                                pa.binary()),
            "found": pa.array([None] * len(sent) + [found], kind)})

    def send_phrases(length: int):
        def run(t: pa.Table, replies: pa.Table) -> pa.Table:
            at, keys = _words(t)
            names = np.append(_replied(replies, 1, *_word_owners(keys, n_owners)), 0)[at]
            for level in range(2, length + 1):
                at, first, second, (rows, starts, sizes, counts) = _longer(names)
                order, cuts = _pair_owners(first, second, n_owners)
                if level < length:
                    names = np.zeros(len(names), np.int64)
                    names[at[rows]] = np.repeat(_replied(replies, level, order, cuts), sizes)
            owners = np.flatnonzero(np.diff(cuts))
            mine = [order[cuts[o]:cuts[o + 1]] for o in owners]
            return pa.table({
                "chunk": pa.array(np.full(len(owners), t["chunk"][0].as_py()), pa.int32()),
                "owner": pa.array(owners, pa.int32()),
                **{name: pa.array([packed(values[m]) for m in mine], pa.binary())
                   for name, values in (("first", first), ("second", second), ("counts", counts))}})
        return run

    def add_up(t: pa.Table) -> pa.Table:
        first, second, counts = (
            np.concatenate([unpacked(sent) for sent in t[c].to_pylist()]) for c in ("first", "second", "counts"))
        rows, starts, sizes, totals = equal_partitions([first, second], counts, least)
        owner = t["owner"][0].as_py()
        ids = (owner << 40) + np.arange(len(starts)) + 1
        numbers = np.zeros(len(rows), np.int64)
        numbers[rows[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = np.repeat(ids, sizes)
        ends = np.cumsum([len(c) // 8 for c in t["counts"].to_pylist()])[:-1]
        heads = rows[starts]
        found = pa.StructArray.from_arrays(
            [pa.array(a) for a in (ids, first[heads], second[heads], totals)], ["id", "first", "second", "n"])
        offsets = [0] * (t.num_rows + 1) + [len(ids)]
        return pa.table({
            "chunk": pa.array([*t["chunk"].to_pylist(), -1], pa.int32()),
            "owner": pa.array([owner] * (t.num_rows + 1), pa.int32()),
            "numbers": pa.array([*map(packed, np.split(numbers, ends)), None], pa.binary()),
            "found": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)})

    asked = chunks.groupBy("chunk").applyInArrow(
        send_words, "chunk int, owner int, langs map<string,int>, words binary, counts binary")
    answers = checkpoint(asked.groupBy("owner").applyInArrow(
        count_words, "chunk int, owner int, numbers binary, "
                     "found array<struct<id: bigint, lang: string, word: string, n: bigint>>"))
    listed = answers.where("chunk < 0").select(F.inline("found"))
    words = listed.where("id is not null")
    totals = listed.where("id is null").groupBy("lang").agg(F.sum("n").alias("n"))
    replies, phrases = answers.where("chunk >= 0").select("chunk", "owner", "numbers", F.lit(1).alias("level")), []
    for length in range(2, longest + 1):
        asked = chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(send_phrases(length), MESSAGE)
        answers = checkpoint(asked.groupBy("owner").applyInArrow(add_up, ANSWER))
        phrases.append(answers.where("chunk < 0").select(F.inline("found")))
        replies = replies.union(answers.where("chunk >= 0").select("chunk", "owner", "numbers", F.lit(length)))
    return words, totals, phrases


def cut_score(a: Column, l: Column, r: Column) -> Column:
    """a * a / (l * r) in millionths, rounded down; the products may have more than 64 bits."""
    a, l, r = (c.cast("decimal(15,0)") for c in (a, l, r))
    above = a * a * F.lit(SCALE).cast("decimal(7,0)")
    # Dividing whole decimals rounds to six digits; the remainder tells whether it rounded up.
    return ((above - above % (l * r)) / (l * r)).cast("bigint")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, keep: int = 2000,
                 inside_percent: int = 50) -> DataFrame:
    """The ``keep`` strongest phrases of 2 to ``longest`` words in each language.

    ``docs`` has lang and text; other columns are ignored.  Words are lower-cased (A-Z),
    stand between spaces or tabs, and phrases do not run over ``. , ; : ! ?`` or line
    breaks.  A null text counts as empty, a null language as ``und``.

    A phrase is a candidate with ``least`` occurrences or more (a).  Cut in two, its parts
    occur l and r times, and the cut's score is a * a / (l * r) in millionths, rounded down;
    the weakest cut counts, of equal ones the first.  A candidate is left out if a longer
    one that contains it has ``inside_percent`` hundredths of its occurrences or more.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score,
    ordered within a language by score and a, both falling, then by the phrase's bytes.
    Repeated rows count each time.  Without texts there are no rows.
    """
    words, totals, lengths = count_phrases(docs, longest, least)
    # For every phrase: the counts of its beginnings and of its ends, shortest beginning first.
    none = F.array().cast("array<bigint>")
    known = words.select("id", "lang", F.col("word").alias("phrase"), "n", none.alias("heads"), none.alias("tails"))
    scored = []
    for i, found in enumerate(lengths):
        head = known.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"),
                            F.concat("heads", F.array("n")).alias("heads"))
        tail = known.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"),
                            F.concat(F.array("n"), "tails").alias("tails"))
        known = checkpoint(found.join(head, "first").join(tail, "second").select(
            "id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "n", "heads", "tails"))
        # A phrase inside a longer one is also inside one that is longer by one word and no rarer.
        holders = None
        if i + 1 < len(lengths):
            longer = lengths[i + 1]
            holders = (longer.select(F.col("first").alias("id"), F.col("n").alias("held"))
                       .union(longer.select("second", "n")).groupBy("id").agg(F.max("held").alias("held")))
        kept = known if holders is None else known.join(holders, "id", "left").where(
            F.coalesce(100 * F.col("held") < inside_percent * F.col("n"), F.lit(True))).drop("held")
        scored.append(kept)
    every = scored[0]
    for more in scored[1:]:
        every = every.union(more)

    cuts = F.zip_with("heads", "tails", lambda l, r: F.struct(
        cut_score(F.col("n"), l, r).alias("score"), l.alias("l"), r.alias("r")))
    weakest = F.element_at(F.filter(cuts, lambda c: c["score"] == F.array_min(F.transform(cuts, lambda x: x["score"]))), 1)
    every = every.select("lang", "phrase", F.col("n").alias("a"), weakest.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each part of a language go on to be ranked together.  With this number of
    # parts neither a part nor the rest grows faster than the root of the number of phrases.
    parts = F.lit(max(1, math.isqrt(every.count() // keep)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), parts)).orderBy(*order)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (every.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= keep)
            .withColumn("rank", rank).where(F.col("rank") <= keep)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
