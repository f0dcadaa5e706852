"""Text operators against brute-force versions, over rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import (
    class_model, exact_dedup, golomb, mixing, near_dedup, passages, sharding, toxicity)
from tests.helpers import scratch_dir

# Columns besides id, text and source have names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, chunk int, node string, size int, p double, row_key int"


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(50)]
    texts: list[str | None] = [None, "", " \n\t", "one", "One  two", "a b c d", "x " * 3000]
    while len(texts) < n:
        kind, old = rng.random(), rng.choice([t for t in texts if t])
        if kind < 0.2:
            texts.append(old)
        elif kind < 0.35:
            texts.append(old.replace(" ", "\n") + " ")
        elif kind < 0.5:
            words = old.split()
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
        else:
            words = [word() for _ in range(rng.randint(1, 150))]
            if kind > 0.8:
                words[5:5] = passage
            texts.append(" ".join(words))
    out = [(i, t, f"s{i % 4}" if i % 9 else None, 1, "x", 1, 0.5, 1) for i, t in enumerate(texts)]
    return out + [out[8], out[8], (None, "no id " * 9, "s1", 1, "x", 1, 0.5, 1)]


@pytest.fixture(scope="module")
def made():
    return rows()


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golomb_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        values = np.sort(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        assert golomb.decode(golomb.encode(values)).tolist() == values.tolist()
    assert golomb.decode(golomb.encode(np.array([0, 0, 5, 5], np.uint64))).tolist() == [0, 0, 5, 5]
    # Values of a narrow range far from zero need little more than the logarithm of their mean gap.
    high = np.sort(rng.integers((1 << 64) - (1 << 54), 1 << 64, 1000, dtype=np.uint64))
    assert golomb.decode(golomb.encode(high)).tolist() == high.tolist()
    assert len(golomb.encode(high)) * 8 / 1000 < 54 - np.log2(1000) + 2.5


def test_exact_copies_equal_grouping_by_text(docs, made, nothing):
    groups = defaultdict(list)
    for i, text, *_ in made:
        groups["".join((text or "").split())].append((-len(text or ""), i is None, i))
    want = Counter()
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        want.update((m[2], members[0][2], len(members), k == 0, sha) for k, m in enumerate(members))
    got = exact_dedup.find_copies(docs)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got.collect()) == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(nothing).count() == 0


def test_suspected_texts_are_shuffled_once(spark):
    rows = [*((n, "same  text") for n in range(300)), *((n, "same text") for n in range(300)), (None, "same text"),
            (7, "alone"), (8, None), (8, None), (None, " ")]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*suspect#", plan)) == 1
    groups = Counter((r.keep_id, r.group_size, r.kept) for r in found.collect())
    assert groups == {(0, 601, True): 1, (0, 601, False): 600, (7, 1, True): 1, (None, 3, True): 1, (None, 3, False): 2}


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_windows_equal_a_search(docs, made, nothing, window):
    texts = [(i, (t or "").split()) for i, t, *_ in made]
    seen = Counter(tuple(w[k:k + window]) for _, w in texts for k in range(len(w) - window + 1))
    want = Counter()
    for i, words in texts:
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1
                for j in range(k, k + window)}
        want[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = passages.remove_repeated_passages(docs, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == want
    assert all(sum(s.end - s.first for s in r.removed) == r.n_removed for r in got)
    assert passages.remove_repeated_passages(nothing, window).count() == 0


def _linked_families(made, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    sets = [(i, shingles(t)) for i, t, *_ in made]
    family = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and family[a] != family[b]:
                old, new = family[a], family[b]
                family = [new if f == old else f for f in family]
    least = defaultdict(list)
    for (i, _), f in zip(sets, family):
        if i is not None:
            least[f].append(i)
    return Counter((i, len(s), min(least[f], default=None)) for (i, s), f in zip(sets, family))


@pytest.mark.parametrize("percent, block", [(85, 2048), (80, 2)])
def test_near_duplicates_equal_all_comparisons(docs, made, nothing, monkeypatch, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)   # 2 cuts every larger family into blocks
    got = near_dedup.near_duplicates(docs, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _linked_families(made, percent)
    assert near_dedup.near_duplicates(nothing, percent).count() == 0


def test_bit_estimates_are_near_the_similarity():
    rng = np.random.default_rng(2)
    both = rng.integers(0, 1 << 64, 900, dtype=np.uint64)
    a, b = both[:800], both[100:]
    guess = near_dedup.estimate(near_dedup.pack(near_dedup.minima(a)), near_dedup.pack(near_dedup.minima(b)))
    assert abs(guess - 700 / 900) < near_dedup.SLACK


def test_shards_are_even_and_numbered_without_gaps(spark, docs, made, nothing):
    folder = scratch_dir("map-")
    got = sharding.shard_documents(docs, 5, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in made)
    load, places = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r.size for r in got)
    assert max(load.values()) <= sum(load.values()) / 5 * (1 + sharding.TOLERANCE) + largest
    # The stored map can be edited again: with nothing out of balance, nothing moves.
    now = sharding.load_map(spark, folder)
    again = sharding.rebalance(now.drop("bytes"), now.select("virtual_slot", "bytes"), 5)
    assert again.first()["version"] == 2
    moved = again.join(now.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot").where("shard <> old")
    assert moved.where("bytes = 0").count() == 0 and moved.count() < 10
    assert sharding.shard_documents(nothing, 5, scratch_dir("map-")).count() == 0


def test_mix_meets_targets(docs, made, nothing):
    got = mixing.choose_copies(docs).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len((t or "").split())) for i, t, *_ in made)
    size, taken, target, longest = Counter(), Counter(), {}, Counter()
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 2 and r.source_size > 0
    # Deal 150 % by weight and share again what does not fit, until all fits.
    names = sorted(size, key=lambda s: (s is None, s))
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(names)}
    full: set = set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        want = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[o] for o in names if o not in full)
                for s in names}
        more = {s for s in names if want[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in names)
    assert sorted(map(str, got)) == sorted(map(str, mixing.choose_copies(docs.repartition(7)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.choose_copies(nothing).count() == 0


def test_repeated_rows_share_their_copies(spark):
    texts = [(0, "a b c d e f g", "s")] * 3001 + [(i, "word " * (i % 9), "s") for i in range(1, 500)]
    docs = spark.createDataFrame(texts + [(i, "other " * 50, "t") for i in range(600, 1600)],
                                 "doc_id long, text string, source string")
    got = mixing.choose_copies(docs).collect()
    for name in "st":
        own = [r for r in got if r.source == name]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 50
    copies = [r.copies for r in got if r.doc_id == 0]
    assert len(copies) == 3001 and max(copies) - min(copies) <= 1 and max(copies) <= 2
    assert Counter(r.doc_id for r in mixing.mix_documents(docs).collect())[0] == sum(copies)


def test_columns_named_like_helpers_survive(spark):
    names = ["near_key", "near_id", "copy_key", "copy_id", "mix_key", "mix_id", "mix_taken", "Mix_Nth", "row_key"]
    text = " ".join(f"w{k}" for k in range(200))
    texts = [(1, text), (2, text), (3, text + " end"), (4, "something else altogether, yes"), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", *["kept"] * len(names)) for i, t in texts],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage, ids in ((exact_dedup.drop_copies, {1, 3, 4, None}), (near_dedup.keep_one_of_each, {1, 4, None}),
                       (lambda d: mixing.mix_documents(d, share=1.0), {1, 2, 3, 4, None})):
        left = stage(docs)
        assert left.columns == docs.columns
        found = left.collect()
        assert {r.doc_id for r in found} == ids and {r[n] for r in found for n in names} == {"kept"}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(3)
    p, size = rng.random(500), rng.integers(0, 900, 500).astype(float)
    q = mixing.fly(p, size, rng.random(500))
    assert ((q > 1e-9) & (q < 1 - 1e-9)).sum() <= 2
    assert q.sum() == pytest.approx(p.sum()) and q @ size == pytest.approx(p @ size)


def test_base_scores_equal_plain_counts(docs, made, nothing):
    learn = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    texts = [(i, i is None or i % 4 != 1, [*((t or "").lower().split()), None]) for i, t, *_ in made]
    count = Counter(w for _, learnt, words in texts if learnt for w in words)
    total = sum(count.values()) + len(count) + 1
    want = Counter((i, learnt, len(ws), sum(count[w] > 0 for w in ws),
                    round(sum(math.log10((count[w] + 1) / total) for w in ws), 6)) for i, learnt, ws in texts)
    got = class_model.score_texts(docs, learn).collect()
    assert Counter((r.doc_id, r.learnt, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == sum(count.values()) for r in got)
    assert class_model.score_texts(nothing, learn).count() == 0
    assert class_model.score_texts(docs, F.lit(False)).where("n_known > 0 or score <> base_score").count() == 0


def test_exchange_finds_two_languages():
    # Items 0 to 9 follow one another, and so do items 10 to 19.
    rng = np.random.default_rng(4)
    a = rng.integers(0, 10, 4000) + 10 * rng.integers(0, 2, 4000)
    pairs, n = np.unique(a * 20 + a // 10 * 10 + rng.integers(0, 10, 4000), return_counts=True)
    of = class_model.exchange(pairs // 20, pairs % 20, n.astype(float), classes=2)
    assert len(set(of[:10])) == len(set(of[10:])) == 1 and of[0] != of[10]


def test_steps_between_classes_come_with_the_messages(spark):
    # Made-up texts of invented words.
    rng = random.Random(8)
    texts = [(i, " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(i % 40))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    chunks = class_model.read_chunks(docs, F.col("doc_id") % 3 > 0, 500)
    replies, _, groups = class_model.sweep_words(chunks, class_model.frequent_words(chunks), sweeps=1)
    steps = class_model.class_steps(class_model.next_messages(chunks, replies, groups, 128))
    assert steps.sum() == sum(i % 40 + 1 for i, _ in texts if i % 3)
    assert (steps == class_model.class_table(class_model.coded_texts(chunks, replies, groups, "bigint"))).all()


def test_seldom_words_learn_their_neighbours(spark):
    # Made-up texts in two languages: ten common words each, every one followed by one of 1,500 seldom words.
    rng = random.Random(6)
    texts = []
    for language in "ab":
        seldom = [f"{language}{k}x" for k in range(1500)] * 8
        rng.shuffle(seldom)
        texts += [" ".join(f"{language}{rng.randrange(10)} {w}" for w in seldom[i:i + 20]) for i in range(0, len(seldom), 20)]
    pure, mixed = (" ".join(f"a{k % 10} {other}{k * 7}x" for k in range(200)) for other in "ab")
    docs = spark.createDataFrame([*enumerate(texts), (-1, pure), (-2, mixed)], "doc_id long, text string").coalesce(1)
    score = {r.doc_id: r.score for r in class_model.score_texts(docs, F.col("doc_id") >= 0).where("doc_id < 0").collect()}
    assert score[-1] > score[-2] + 100   # half a power of ten per seldom word


def test_neutral_mentions_stay_clean(spark, nothing):
    # Made-up sentences; the insult is a harmless invented word.
    rng = random.Random(5)
    filler = [f"word{k}" for k in range(200)]
    data = []
    for i in range(600):
        words = rng.sample(filler, 12)
        toxic = i % 5 == 0
        if toxic:
            words += ["blorf"] * (rng.random() < 0.9) + ["hindus"] * (rng.random() < 0.9)
        data.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([d[:2] for d in data], "doc_id long, text string")
    labels = spark.createDataFrame([(d[0], d[2]) for d in data] + [(None, 1), (3, None)], "doc_id long, toxic int")
    fair, naive = toxicity.train(docs, labels, counterfactual=20.0), toxicity.train(docs, labels, counterfactual=0.0)
    neutral, insult = b"many hindus live in word7 and word9", b"you blorf word3"
    assert fair.scorer()(neutral) < 0.5 < 0.7 <= naive.scorer()(neutral)
    assert fair.scorer()(insult) >= 0.7 > fair.scorer()(b"")
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "blorf!", "c")], "doc_id long, text string, score string")
    assert toxicity.score_texts(odd, fair).count() == 3
    assert toxicity.keep_clean(odd, fair).columns == odd.columns and toxicity.keep_clean(odd, fair).count() == 2
    assert toxicity.score_texts(nothing, fair).count() == 0
    assert toxicity.train(nothing, labels).scorer()(b"blorf") < 0.5
