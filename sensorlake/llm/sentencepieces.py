"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding starts from single characters and keeps an agenda of adjacent symbol pairs
that form a piece of the vocabulary.  The pair with the best score is merged first, of
equal scores the leftmost, and the pairs this creates join the agenda.  Characters that
end up outside the vocabulary become byte pieces.

A piece never continues past a space that follows another character, nor holds a line
break, so a text falls into stretches (a run of spaces and the characters after it) that
are encoded apart.  Each task remembers the ids of stretches it has met.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"            # stands for a space inside pieces
REMEMBERED = 400_000   # stretches per worker; beyond that the memory starts afresh
SHORT = 48             # characters of a stretch that is remembered, with a list for its agenda

# The library writes one replacement character for each byte that is not UTF-8.
codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceCoder:
    """Encoder and decoder for one vocabulary, given as the bytes of a model file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        byte_ids = {i for i in range(size) if library.is_byte(i)}
        pieces = [library.id_to_piece(i) for i in range(size)]
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.scores = {p: library.get_score(i) for i, p in enumerate(pieces)
                       if i not in special and i not in byte_ids}
        self.ids = {p: np.uint32(i).tobytes() for i, p in enumerate(pieces) if p in self.scores}
        self.bytes = {int(pieces[i][1:-1], 16): np.uint32(i).tobytes() for i in byte_ids}
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the vocabulary needs byte pieces, and spaces only at the start of pieces")
        self.surfaces = [b"" if i in special else bytes([int(p[1:-1], 16)]) if i in byte_ids
                         else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.special = special
        self.spaced = {i for i, p in enumerate(pieces) if p.startswith(SPACE)}
        alone = "".join(c for c in "\n\t\r" if not any(c in p for p in self.scores))
        self.stretches = re.compile(
            f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]" * bool(alone)).findall
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: str) -> list[str]:
        """Pieces of one stretch, by the agenda of adjacent pairs."""
        return self.merge_short(symbols) if len(symbols) <= SHORT else self.merge_long(symbols)

    def merge_short(self, symbols: str) -> list[str]:
        """The agenda as a plain list, one score for each pair in place: quick while short."""
        score, none = self.scores.get, float("-inf")
        piece = list(symbols)
        agenda = [score(a + b, none) for a, b in zip(piece, piece[1:])]
        while agenda and (best := max(agenda)) != none:
            i = agenda.index(best)
            piece[i] += piece.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score(piece[i] + piece[i + 1], none)
            if i:
                agenda[i - 1] = score(piece[i - 1] + piece[i], none)
        return piece

    def merge_long(self, symbols: str) -> list[str]:
        """The agenda as a heap, over a linked list of symbols."""
        scores = self.scores
        piece: list[str | None] = list(symbols)
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i:i + 2]
            if pair in scores:
                agenda.append((-scores[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            first = piece[left]
            if first is None or after[left] == n or first + piece[after[left]] != pair:
                continue   # one of the two has been merged into something else
            right = after[left]
            piece[left], piece[right] = pair, None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                longer = pair + piece[after[left]]
                if longer in scores:
                    heapq.heappush(agenda, (-scores[longer], left, longer))
            if before[left] >= 0:
                longer = piece[before[left]] + pair
                if longer in scores:
                    heapq.heappush(agenda, (-scores[longer], before[left], longer))
        return [p for p in piece if p is not None]

    def stretch(self, symbols: str) -> bytes:
        """Ids of one stretch as little-endian unsigned 32-bit integers."""
        ids = b"".join(self.ids.get(p) or b"".join(self.bytes[b] for b in p.encode())
                       for p in self.merge(symbols))
        if len(symbols) <= SHORT:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[symbols] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, without begin and end."""
        if not text:
            return b""
        known, stretch = self.known, self.stretch
        return b"".join([known.get(s) or stretch(s)
                         for s in self.stretches(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: np.ndarray) -> str:
        """Text of an array of ids; begin, end and unknown-to-text ids add nothing."""
        ids = ids.tolist()
        body = b"".join(map(self.surfaces.__getitem__, ids))
        # Encoding puts one space before the text.
        first = next((i for i in ids if i not in self.special), None)
        if first in self.spaced:
            body = body[1:]
        return body.decode("utf-8", "each_byte")


_coders: dict[int, PieceCoder] = {}


def coder_for(model: bytes) -> PieceCoder:
    """The worker's coder for a model, built once."""
    key = hash(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def encode_texts(docs: DataFrame, model_file: str, batch_rows: int = 256) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text, ...).

    Returns one row per input row: doc_id, ids (array of int, with the begin and end
    ids), id_bytes (the same as little-endian unsigned 32-bit integers) and decoded (the
    text made from the ids).  A null text counts as empty and gets the begin and end ids
    only.  Repeated rows are encoded each.  An empty table gives no rows.  Other columns
    are ignored.  The model file is read once, where the job starts, and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(model)
        begin, end = np.uint32(coder.begin).tobytes(), np.uint32(coder.end).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                b = whole.slice(at, batch_rows)
                codes = [begin + coder.encode(t) + end for t in b.column("text").to_pylist()]
                flat = np.frombuffer(b"".join(codes), "<u4")
                cuts = np.concatenate(([0], np.cumsum([len(c) // 4 for c in codes])))
                decoded = [coder.decode(flat[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
                ids = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), ids, pa.array(codes, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "id_bytes", "decoded"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>, id_bytes binary, decoded string")


def differing_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Rows of ``docs`` whose ids or decoded text differ from the sentencepiece library's.

    The library encodes and decodes the same Arrow batches.  No row means full agreement.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        coder = coder_for(model)
        for b in batches:
            texts = b.column("text").to_pylist()
            theirs = library.encode(texts, num_threads=1)
            back = library.decode(theirs, num_threads=1) if theirs else []
            wrong = []
            for text, ids, decoded in zip(texts, theirs, back):
                own = np.frombuffer(coder.encode(text), "<u4")
                wrong.append(own.tolist() != ids or coder.decode(own) != decoded)
            yield b.filter(pa.array(wrong, pa.bool_()))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        compare, f"doc_id {kind}, text string")
