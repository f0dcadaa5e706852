"""Phrase mining, the dataset manifest and SimHash against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import manifest, phrases, simhash

# Columns besides those that are read have names that the operators use themselves.
SCHEMA = ("doc_id long, text string, source string, lang string, n_chars int, chunk int, owner int, tree int, "
          "place int, fingerprint int, tile int, n int")
MORE = (1, 1, 1, 1, 1, 1, 1)


def table(spark, rows):
    return spark.createDataFrame([(*r, *MORE) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def made():
    """Few words in many orders, with copies, near copies, nulls, odd white space and a long text."""
    rng = random.Random(4)
    some = ["New", "york", "city", "of", "the", "a", "é", "to\x00o", "big"]
    texts: list[str | None] = [None, "", " \t\n", "one", "two words", "the a " * 4000, "..!?", "x y the\x0bof a\x85b"]
    while len(texts) < 400:
        words = rng.choices(some, range(9, 0, -1), k=rng.randint(1, 40))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in words))
        if rng.random() < 0.2:
            texts.append(texts[-1])
        if rng.random() < 0.2:
            texts.append(texts[-1] + "big")
    rows = [(i, t, rng.choice(["web", "books", None, "wiki", "é"]), rng.choice(["en", "en", "fr", None]), i % 7 or None)
            for i, t in enumerate(texts)]
    return rows + [rows[20], rows[20], (None, "no id", "web", "en", 5)]


def test_partitions_of_equal_rows():
    rng = np.random.default_rng(1)
    for n, kinds in ((0, 3), (1, 3), (3000, 2), (3000, 1000)):
        keys, weights = [rng.integers(0, kinds, n) for _ in range(3)], rng.integers(1, 5, n)
        count = Counter()
        for *key, w in zip(*[k.tolist() for k in keys], weights.tolist()):
            count[tuple(key)] += w
        for least in (1, 6):
            rows, starts, sizes, totals = phrases.equal_partitions(keys, weights, least)
            heads = rows[starts]
            got = list(zip(zip(*[k[heads].tolist() for k in keys]), totals.tolist()))
            assert got == sorted((k, c) for k, c in count.items() if c >= least)


def brute_collocations(rows, keep, least=10):
    count, total = defaultdict(Counter), Counter()
    for _, text, _, lang, _ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    count[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rows)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("keep", [2000, 5])
def test_collocations(spark, made, keep):
    got = phrases.collocations(table(spark, made), keep=keep)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_collocations(made, keep)
    assert sorted(map(tuple, got.collect())) == want and len({r[0] for r in want}) == 3


def test_collocation_counts_beyond_64_bits(spark):
    a, l, r = 3 * 10**12, 5 * 10**12, 7 * 10**12
    score = phrases.cut_score(*[F.lit(x) for x in (a, l, r)])
    assert spark.range(1).select(score).first()[0] == 10**6 * a * a // (l * r)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_manifest(rows, claimed):
    """leaf, subroot, root, proof and folded root per (doc_id, leaf)."""
    def leaf(row):
        doc_id, text, source, lang, n = row
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)])

    def climb(nodes):
        """The top digest and every node's (left, right) siblings."""
        ways, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
            for way, i in zip(ways, at):
                run = runs[i // 16]
                way.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
            nodes, at = [digest(*r) for r in runs], [i // 16 for i in at]
        return nodes[0], ways

    low = lambda v: (v is not None, v if v is not None else 0)
    groups = defaultdict(list)
    for row, other in zip(rows, claimed):
        groups[row[2]].append((low(row[0]), leaf(row), leaf(other), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops, parts = [], []
    for name in names:
        members = sorted(groups[name])
        top, ways = climb([m[1] for m in members])
        tops.append(top)
        parts.append((members, ways))
    root, above = climb(tops)
    out = []
    for (members, ways), subroot, upper in zip(parts, tops, above):
        for (_, own, other, doc_id), way in zip(members, ways):
            for left, right in way + upper:
                other = digest(left, other, right)
            out.append((doc_id, own, subroot, root, digest(*[x + y for x, y in way + upper]), other, other == root))
    return out


@pytest.mark.parametrize("n", [1, 2, 17, 450, 5000])
def test_manifest(spark, made, n):
    rows = (made * (n // len(made) + 1))[:n]
    claimed = [r if (r[0] or 0) % 3 else (r[0], (r[1] or "").lower() or r[1], *r[2:]) for r in rows]
    if n == 5000:   # most rows in one group, so that it has more than one block
        rows, claimed = ([(*r[:2], "web" if i % 9 else r[2], *r[3:]) for i, r in enumerate(part)] for part in (rows, claimed))
    df = spark.createDataFrame([(*r, c[1]) for r, c in zip(rows, claimed)],
                               "doc_id long, text string, source string, lang string, n_chars int, claimed string")
    got = manifest.manifest(df.repartition(3), claimed={"text": "claimed"})
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(brute_manifest(rows, claimed), key=key)


def brute_fingerprint(text):
    words = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
    size = min(3, len(words))
    marks = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(m >> b & 1 for m in marks) > len(marks))


def families(marks, radius):
    """Smallest id reachable from each of (id, fingerprint), by a plain loop."""
    left, out = list(marks), {}
    while left:
        group, queue = [], [left.pop()]
        while queue:
            one = queue.pop()
            group.append(one)
            near = [x for x in left if (x[1] ^ one[1]).bit_count() <= radius]
            left = [x for x in left if (x[1] ^ one[1]).bit_count() > radius]
            queue += near
        least = min((i for i, _ in group if i is not None), default=None)
        out |= {i: least for i, _ in group}
    return out


def test_simhash(spark, made):
    marks = [(r[0], brute_fingerprint(r[1])) for r in made]
    want = families(marks, 2)
    got = simhash.near_duplicates(table(spark, made)).collect()
    assert sorted((str(r[0]), r[1] % 2**64, r[2]) for r in got) == sorted((str(i), m, want[i]) for i, m in marks)
    assert len(set(want.values())) < len({m for _, m in marks})


@pytest.mark.parametrize("parts", [1, 2, 4, 8])
def test_no_close_fingerprints_are_missed(spark, monkeypatch, parts):
    rng = random.Random(parts)
    marks = {0, 2**64 - 1} | {rng.getrandbits(64) for _ in range(150)}
    for m in list(marks):
        for flips in (1, 2, 3):
            marks.add(m ^ sum(1 << b for b in rng.sample(range(64), flips)))
    marks |= {1 << b for b in range(64)}
    monkeypatch.setattr(simhash, "parts_for", lambda n: parts)
    monkeypatch.setattr(simhash, "BLOCK", 20)
    monkeypatch.setattr(simhash, "CELLS", 50)
    signed = lambda m: m - 2**64 if m >> 63 else m
    df = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.close_fingerprints(df, 2).collect()}
    ordered = sorted(marks)
    assert got == {frozenset((a, b)) for i, a in enumerate(ordered) for b in ordered[:i] if (a ^ b).bit_count() <= 2}


def test_empty_tables(spark):
    nothing = table(spark, [])
    assert phrases.collocations(nothing).count() == 0
    assert manifest.manifest(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert phrases.collocations(table(spark, [(1, None, None, None, None)])).count() == 0
