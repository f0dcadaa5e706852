"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over the words of a text and their first letters is fitted to labelled
rows.  Labelled texts that mention a group of people are fitted a second way: the mention
is swapped for another group's, and the model pays for every difference this makes to the
score.  So it cannot learn that a mention alone is toxic, and neutral mentions stay clean.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import WORD_CACHE, checkpoint

# Each line holds terms that can stand in for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "locals", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
# Rows the model is fitted to at most.  The rows with the smallest hashed ids are taken.
TRAINING_ROWS = 10_000
FEATURES = 1 << 21          # hashed features, two for each word or beginning of a word
MAX_FEATURES = 1_000        # most telling features that are fitted
COUNTERFACTUAL = 1.0        # weight of the penalty for score changes
SPARSITY = 2e-3             # weight of the absolute-value penalty
# A feature counts if its share of texts differs between the labels by so many standard
# errors and so many times; longer texts have a little more of every common word.
MIN_EVIDENCE = 4.0
MIN_RATIO = 4.0
PUNCTUATION = b""".,;:!?"'()[]{}<>*#%&$+-_/|"""


def word_features(word: bytes) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its first 4 and 5 letters."""
    word = word.strip(PUNCTUATION)
    if not word:
        return ()
    text = word.decode("utf-8", "replace")
    parts = {b"=" + word} | {text[:n].encode() for n in (4, 5) if len(text) >= n}
    return tuple(zlib.crc32(p) % (FEATURES // 2) for p in parts)


class Words(dict):
    """Features of the words met so far; only ``kept`` features, if given."""

    def __init__(self, kept: frozenset[int] | None = None):
        super().__init__()
        self.kept = kept

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= WORD_CACHE:
            self.clear()
        found = word_features(word)
        if self.kept is not None:
            found = tuple(f for f in found if f in self.kept)
        self[word] = found
        return found

    def of(self, words: list[bytes]) -> set[int]:
        """Features of a text: what occurs in it, and what makes up a hundredth of it."""
        counts: dict[int, int] = {}
        for found in filter(None, map(self.__getitem__, words)):
            for f in found:
                counts[f] = counts.get(f, 0) + 1
        often = max(2.0, len(words) / 100)
        return {2 * f for f in counts} | {2 * f + 1 for f, n in counts.items() if n >= often}


def swapped(words: list[bytes], groups: tuple[tuple[str, ...], ...], turn: int) -> list[bytes] | None:
    """The words with every identity term replaced by another of its group; None without any."""
    other = {term.encode(): group[(i + 1 + turn % (len(group) - 1)) % len(group)].encode()
             for group in groups for i, term in enumerate(group)}
    out = [other.get(w.strip(PUNCTUATION), w) for w in words]
    return out if out != words else None


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed feature; the score is the logistic function of their sum."""

    bias: float
    weights: dict[int, float]

    def scorer(self):
        words = Words(frozenset(f // 2 for f in self.weights))

        def score(body: bytes) -> float:
            z = self.bias + sum(self.weights.get(f, 0.0) for f in sorted(words.of(body.lower().split())))
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return score


def _telling(stats: pa.Table, n: int, positive: int) -> np.ndarray:
    """Features whose share of texts tells the labels apart, best first.

    ``stats`` has feature, seen and toxic: in how many texts, and toxic ones, each occurs.
    """
    seen, toxic = stats["seen"].to_numpy(), stats["toxic"].to_numpy()
    clean = seen - toxic
    error = np.sqrt(seen / n * (1 - seen / n) * (1 / positive + 1 / (n - positive))) + 1e-12
    ratio = np.log((toxic + 0.5) / (positive + 1) / ((clean + 0.5) / (n - positive + 1)))
    evidence = np.abs(toxic / positive - clean / (n - positive)) / error * (np.abs(ratio) >= np.log(MIN_RATIO))
    order = np.lexsort((stats["feature"].to_numpy(), -evidence))[:MAX_FEATURES]
    return stats["feature"].to_numpy()[order[evidence[order] >= MIN_EVIDENCE]]


def _fit(rows: pa.Table, kept: np.ndarray, counterfactual: float) -> ToxicityModel:
    """Accelerated proximal gradient descent over the features ``kept``.

    ``rows`` has toxic, own (features) and other (features with terms swapped, or null).
    """
    place = {int(f): i for i, f in enumerate(kept)}

    def matrix(lists: pa.ChunkedArray) -> np.ndarray:
        m = np.zeros((len(lists), len(kept) + 1), np.float32)
        m[:, -1] = 1.0   # the bias
        for i, features in enumerate(lists.to_pylist()):
            m[i, [place[f] for f in features]] = 1.0
        return m

    labels = rows["toxic"].to_numpy().astype(np.float32)
    positive, n = int(labels.sum()), len(labels)
    x = matrix(rows["own"])
    swaps = rows["other"].is_valid()
    change = (x[swaps.to_numpy()] - matrix(rows["other"].filter(swaps)) if rows["other"].null_count < n
              else np.zeros((1, x.shape[1]), np.float32))
    # Both labels weigh the same, however rare one is.
    weight = np.where(labels == 1, 0.5 / positive, 0.5 / (n - positive)).astype(np.float32)
    curve = 0.25 * _largest(x * np.sqrt(weight)[:, None]) + counterfactual * _largest(change / np.sqrt(len(change)))
    w = ahead = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + counterfactual * change.T @ (change @ ahead) / len(change)
        new = ahead - slope / curve
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - SPARSITY / curve, 0)
        new = new.astype(np.float32)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = (new + (t - 1) / t_new * (new - w)).astype(np.float32), new, t_new
    return ToxicityModel(float(w[-1]), {int(f): float(v) for f, v in zip(kept, w) if v})


def _largest(m: np.ndarray) -> float:
    """Largest eigenvalue of m'm, from above, by power iteration."""
    v = np.ones(m.shape[1], np.float32)
    size = 1.0
    for _ in range(30):
        v = m.T @ (m @ v)
        size = float(np.linalg.norm(v)) or 1.0
        v /= size
    return 1.05 * size


def train(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
          counterfactual: float = COUNTERFACTUAL, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Null labels and ids are left out, as are ids with contradicting labels.  With one
    label only, or none, every text gets the same score.  At most ``max_rows`` labelled
    ids are used, chosen by a hash, with one row each; the driver gets the features that
    tell the labels apart, of which there are ``MAX_FEATURES`` at most.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "toxic"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("body")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for b in batches:
            own, other = [], []
            for i, body in zip(b.column("doc_id").to_pylist(), b.column("body").to_pylist()):
                words = body.lower().split()
                own.append(sorted(known.of(words)))
                swap = swapped(words, groups, zlib.crc32(str(i).encode()))
                other.append(None if swap is None else sorted(known.of(swap)))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), b.column("toxic").cast(pa.int32()),
                 pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "toxic", "own", "other"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = checkpoint(
        rows.mapInArrow(features, f"doc_id {kind}, text_key bigint, toxic int, own array<int>, other array<int>")
        .groupBy("doc_id").agg(F.min_by(F.struct("toxic", "own", "other"), "text_key").alias("row")).select("row.*"))
    n, positive = coded.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if positive in (0, n):
        return ToxicityModel(10.0 if positive else -10.0, {})
    stats = (coded.select("toxic", F.explode("own").alias("feature")).groupBy("feature")
             .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).where("seen >= 3"))
    kept = _telling(stats.toArrow(), n, positive)
    telling = F.array(*[F.lit(int(f)) for f in kept]).cast("array<int>")
    return _fit(coded.select("toxic", F.array_intersect("own", telling).alias("own"),
                             F.array_intersect("other", telling).alias("other")).toArrow(), kept, counterfactual)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id and score, from 0 (clean) to 1 (toxic).

    Whole texts are read.  A null or empty text gets the score of one without any telling
    word.  Repeated rows are scored each; an empty table gives no rows; other columns are
    ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(score, b.column("body").to_pylist()), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body")).mapInArrow(
        run, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for b in batches:
            texts = b.column(b.schema.get_field_index("text")).to_pylist()
            yield b.filter(pa.array([score((t or "").encode()) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
