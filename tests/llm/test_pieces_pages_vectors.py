"""SentencePiece coding against its library, page texts, and neighbours against all comparisons."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import sentencepiece

from sensorlake.llm import nearest, page_text, sentencepieces
from sensorlake.llm.jobs import piece_model


def test_pieces_equal_the_librarys(spark):
    rng = random.Random(1)
    texts = [None, "", "   ", " a  b ", "a\tb\n\nc", "▁x▁▁", "𝔘é́ﬁ", " " * 37 + "x", "a" * 800, "<s> </s><unk><0x0A>"]
    texts += ["".join(rng.choice("abe thiné \n▁🙂.,ing") for _ in range(rng.randint(1, 90))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    assert sentencepieces.differing_texts(docs, piece_model()).count() == 0
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for r in sentencepieces.encode_texts(docs, piece_model()).collect():
        assert r.ids == [1, *library.encode(texts[r.doc_id] or ""), 2]
        assert r.decoded == library.decode(r.ids)
    assert sentencepieces.encode_texts(docs.limit(0), piece_model()).count() == 0


def test_any_ids_decode_like_the_librarys():
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    with open(piece_model(), "rb") as f:
        coder = sentencepieces.PieceCoder(f.read())
    rng = random.Random(2)
    for _ in range(3000):
        ids = [rng.randrange(3, 259) if rng.random() < 0.4 else rng.randrange(1, 32000) for _ in range(6)]
        assert coder.decode(np.array(ids)) == library.decode(ids)


ARTICLE = "<h1>Storm  hits\ncoast</h1><p>A long storm hit the coast &amp; left many<br>without power.<p>Crews <a href=x>worked</a> on."
TEXT = "Storm hits coast\n\nA long storm hit the coast & left many without power.\n\nCrews worked on."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html></html>", ""), ("plain words", "plain words"),
    (f"<body><nav><a href=1>Home</a></nav><article>{ARTICLE}</article><footer>&copy; us</footer>", TEXT),
    (f"<script>var t='</p><p>no';</script><style>p{{}}</style><div id=main>{ARTICLE}</div><div class='side sidebar'><p>More"
     f" to read about this very topic</div><div class=ad-box><p>Buy now, it is very cheap today</div>", TEXT),
    (f"<header><h1>Site</h1></header><main>{ARTICLE}<section id=comments><p>Great article, thank you so much!</section>"
     f"<form><p>Sign up</form></main><!-- <p>gone", TEXT),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_pages_of_any_kind(spark):
    deep = "<div>" * 3000 + "<p>deep" + "</div>" * 10
    pages = spark.createDataFrame([(1, None, None, 1), (1, "u", deep, 1), (None, "u", "<p>x" * 5000, 1)],
                                  "page_id long, url string, html string, text int")
    got = sorted(r.n_chars for r in page_text.extract_text(pages).collect())
    assert got == [0, 4, 5000 + 2 * 4999]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)   # cuts the bucket of equal vectors into blocks
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 24)).astype(np.float32)
    x[300:500] = x[0]                            # a third of all vectors are the same
    data = [(i, [float(v) for v in row], "x") for i, row in enumerate(x)]
    odd = [(900, None, ""), (950, [0.0] * 24, ""), (901, [float("nan")] * 24, ""), (902, [None] * 24, ""),
           (1000, [1.0], ""), (None, [1.0] * 24, "")]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, score string")
    got = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id): r for r in got}
    hits = 0
    for q in range(0, 600, 50):
        cosine = np.round(unit @ unit[q], 12)
        best = [i for i in np.lexsort((np.arange(600), -cosine)) if i != q][:5]
        hits += sum((q, i) in found for i in best)
        if q == 0 or 300 <= q < 500:
            assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == best
    assert hits >= 0.9 * 60 and len(got) == 60
    assert all(r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id], abs=1e-12) for r in got)
    assert nearest.nearest(vectors.limit(0), vectors).count() == 0


def test_every_query_gets_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    rng = np.random.default_rng(2)
    cone = rng.normal(size=64) + 0.01 * rng.normal(size=(400, 64))
    few = rng.normal(size=(5, 64))
    for x, want in ((np.vstack((-cone[:1], cone)), 5), (few, 4)):   # a query opposite all others; a small table
        data = [(i, row.tolist()) for i, row in enumerate(x)]
        vectors = spark.createDataFrame(data + data[1:2] * 9, "vec_id long, embedding array<double>")
        got = nearest.nearest(vectors, vectors.where("vec_id = 0"), k=5).orderBy("rank").collect()
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        assert [r.vec_id for r in got] == list(1 + np.argsort(-unit[1:] @ unit[0])[:want])
        assert [r.rank for r in got] == list(range(1, want + 1))


def test_text_split_over_several_articles():
    # A made-up page.
    text = "The council agreed on Monday to repair the old bridge before the next winter."
    part = "<article>" + 5 * f"<p>{text}</p>" + "</article>"
    teaser = "<article><a href=1>More</a> <a href=2>News</a></article>"
    page = f"<body><div><a href=3>Home</a></div><div>{part}{part}{teaser}{part}</div></body>"
    assert page_text.main_text(page) == "\n\n".join([text] * 15)


def test_names_of_elements_in_any_spelling():
    # A made-up page.
    text = "The council agreed on Monday to repair the old bridge before the next winter."
    page = (f"<body><div class='content-with-sidebar'><p>{text}</p><p>{text}</p></div>"
            f"<div class='siteFooter'>{text}</div><div id='cookieNotice'>{text}</div></body>")
    assert page_text.main_text(page) == f"{text}\n\n{text}"


@pytest.mark.parametrize("part, kept", [
    ('<h2 id="related-work">Related work</h2>', True), ('<h2 id="social-history">Social history</h2>', True),
    ('<section class="share-prices"><p>{text}</p></section>', True), ("<p class=it's>{text}</p>", True),
    ('<p title="5" tall">{text}</p>', True), ('<p title="a > b">{text}</p>', True),
    ('<div class="share-buttons"><a href=1>Post</a> <a href=2>Mail</a></div>', False),
    ('<ul class="related-posts"><li><a href=1>Older news</a></li></ul>', False), ('<div class="notice">{text}</div>', False),
    ('<div class="comments"><p>{text}</p></div>', False)])
def test_parts_of_an_article(part, kept):
    # A made-up page.
    text = "Plain words, one after another, that go on for quite a while. " * 4
    inside = part.format(text="Something else was said here, at some length. " * 5)
    page = f"<body><nav>Home</nav><article><h1>Title</h1><p>{text}</p>{inside}<p>{text}</p></article></body>"
    shown = " ".join(re.sub(r"<(?:=\s*\"[^\"]*\"|[^>])*>", " ", inside).split())
    assert page_text.main_text(page) == "\n\n".join(["Title", text.strip(), *[shown] * kept, text.strip()])


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    assert page_text.main_text("<div><p>x" * 30_000 + "</div>" * 30_000).count("x") == 30_000
    assert time.process_time() - start < 10


def test_neighbours_are_found_with_fewer_comparisons_than_there_are_pairs():
    x = np.random.default_rng(3).normal(size=(5000, 64))   # no clusters, which is the hardest case
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    queries = x[::50]
    met = np.zeros((len(queries), len(x)), int)
    for table in range(nearest.TABLES):
        own, asked = nearest.axes(x, table, 1)[:, 0], nearest.axes(queries, table, round(nearest.PROBES * 128))
        met += (asked[:, :, None] == own[None, None, :]).any(axis=1)
    best = np.argsort(-(queries @ x.T), axis=1)[:, 1:6]
    assert np.take_along_axis(met > 0, best, axis=1).mean() >= 0.93
    assert met.sum() < 0.95 * met.size
