"""Main text of web pages by composite text density.

For every element of a page, the density is its characters per tag, raised where few of
them are links and lowered where many are.  Prose is dense, menus and link lists are
not.  The subtree whose children have the greatest sum of densities holds the article.
The least density on the way from there up to the body is the threshold that other
parts must reach to belong to the text too.

Elements that say what they are (navigation, forms, adverts, reader comments) are left
out before densities are computed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noframes xmp".split())
# Elements that never hold article text.
ASIDE = frozenset(
    "head script style textarea title iframe noframes xmp noscript template svg canvas object nav footer aside "
    "form button select menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that mark such elements.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer modal nav navbar navigation newsletter paywall popup promo promoted replies sidebar "
    "sponsor sponsored subscribe toolbar widget complementary contentinfo masthead topbar".split())
# Words that do so alone.  Next to others ("related-posts", "related-work") they leave it open,
# as sites also make names from an article's own headings; then the density decides.
OPEN_WORDS = frozenset("menu notice notices related search share sharing social".split())
# With one of these, a name tells what an element stands beside: "content-with-sidebar".
BESIDE_WORDS = frozenset("has with no without".split())
# A start tag closes open elements of these kinds, up to the given ancestors.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {tag: (frozenset(kinds.split()), frozenset(upto.split())) for tag, (kinds, upto) in CLOSES.items()}
CLOSES_P = BLOCKS - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot", "li", "dt", "dd"}

# A quote opens a value only after an equals sign; anywhere else it is an ordinary character.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "parts", "skip", "doubtful", "chars", "tags", "link_chars", "link_tags",
                 "density", "sum", "top")

    def __init__(self, tag: str, parent: Element | None, aside: float):
        self.tag, self.parent, self.skip, self.doubtful = tag, parent, aside == 1, aside == 0.5
        self.children: list[Element] = []
        self.parts: list[str | Element] = []


def _aside(tag: str, attributes: str, parent: Element, in_article: bool) -> float:
    """1 for an element that is no article text, 0.5 for one that may be none, else 0."""
    if parent.skip or tag in ASIDE:
        return 1
    if tag == "header":
        return float(not in_article)   # a page's header, not an article's
    if tag in ("html", "body", "article", "main") or tag in HEADINGS or "=" not in attributes:
        return 0
    return max((_names_aside(name) for a, b, c in NAMED.findall(attributes) for name in (a or b or c).split()),
               default=0)


@lru_cache(maxsize=10_000)
def _names_aside(name: str) -> float:
    words = {w.lower() for w in WORD.findall(name)}
    if not words or not BESIDE_WORDS.isdisjoint(words):
        return 0
    if not ASIDE_WORDS.isdisjoint(words) or {"site", "header"} <= words or words <= OPEN_WORDS:
        return 1
    return 0 if OPEN_WORDS.isdisjoint(words) else 0.5


def parse(html: str) -> Element:
    """The page as a tree; missing end tags are made up for, stray ones ignored."""
    root = here = Element("#page", None, 0)
    still_open: Counter[str] = Counter()   # saves looking for elements that are not there
    at, end = 0, len(html)

    def leave(element: Element) -> Element:
        """Close everything up to and with ``element``."""
        x = here
        while x is not element.parent:
            still_open[x.tag] -= 1
            x = x.parent
        return x

    while at < end:
        m = TAG.search(html, at)
        text = html[at:m.start() if m else end]
        if text and not here.skip:
            here.parts.append(unescape(text) if "&" in text else text)
        if not m:
            break
        at = m.end()
        tag = m[2]
        if not tag:
            continue
        tag = tag.lower()
        if m[1]:
            if still_open[tag] > 0:
                up = here
                while up.tag != tag:
                    up = up.parent
                here = leave(up)
            continue
        kinds, upto = CLOSES.get(tag, (frozenset(), frozenset()))
        if tag in CLOSES_P:
            kinds, upto = kinds | {"p"}, upto | {"td", "th", "button"}
        left = sum(still_open[k] for k in kinds)
        if left:
            up, last = here, None
            while left and up.tag not in upto:
                if up.tag in kinds:
                    last = up
                    left -= 1
                up = up.parent
            if last is not None:
                here = leave(last)
        element = Element(tag, here, _aside(tag, m[3], here, still_open["article"] > 0 or still_open["main"] > 0))
        if not element.skip:
            here.children.append(element)
            here.parts.append(element)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in EMPTY and (tag in BLOCKS or not m[3].endswith("/")):   # a slash does not close an HTML block
            here = element
            still_open[tag] += 1
    return root


def _all(root: Element) -> list[Element]:
    """Elements in page order, parents first."""
    found, stack = [], [root]
    while stack:
        found.append(x := stack.pop())
        stack.extend(reversed(x.children))
    return found


def weigh(root: Element) -> None:
    """Set every element's composite density the sum of its children's, and the best of its subtree."""
    elements = _all(root)
    for x in elements:
        x.chars = sum(len("".join(p.split())) for p in x.parts if p.__class__ is str)
        x.tags, x.link_tags, x.link_chars = 1, int(x.tag == "a"), 0
    for x in reversed(elements):
        if x.tag == "a":
            x.link_chars = x.chars
        if x.parent is not None:
            up = x.parent
            up.chars += x.chars
            up.tags += x.tags
            up.link_chars += x.link_chars
            up.link_tags += x.link_tags
    share = root.link_chars / max(1, root.chars)
    for x in elements:
        plain = max(1, x.chars - x.link_chars)
        base = log(x.chars / plain * x.link_chars + share * x.chars + e)
        ratio = x.chars / max(1, x.link_chars) * x.tags / max(1, x.link_tags)
        x.density = x.chars / x.tags * log(max(ratio, 1.0) + e - 1) / log(base + e - 1) if x.chars else 0.0
    for x in reversed(elements):
        x.sum, x.top = sum(c.density for c in x.children), x
        for c in x.children:
            if (c.top.sum, c.top.density) > (x.top.sum, x.top.density):
                x.top = c.top


def drop_doubtful(root: Element) -> None:
    """Leave out elements that may be no article text by name and are less than half as dense as what they stand in."""
    elements = _all(root)
    if any(x.doubtful for x in elements):
        weigh(root)
        thin = {x for x in elements if x.doubtful and 2 * x.density < x.parent.density}
        for x in {x.parent for x in thin}:
            x.children = [c for c in x.children if c not in thin]
            x.parts = [p for p in x.parts if p not in thin]


def choose(root: Element) -> list[Element]:
    """The subtrees that hold the article, in page order."""
    drop_doubtful(root)
    weigh(root)
    best = root.top
    threshold = best.density
    up, way, article = best, {best}, None
    while up.parent is not None:
        if up.tag == "article" and article is None:
            article = up
        up = up.parent
        way.add(up)
        if up.tag not in ("#page", "html"):
            threshold = min(threshold, up.density)
    if article is not None:   # the author's own bounds; a long text may fill several
        return [x for x in article.parent.children
                if x is article or x.tag == "article" and x.density >= threshold]
    chosen, stack = [], [root]
    while stack:
        x = stack.pop()
        title = x.tag in HEADINGS and x.parent in way   # short, but it belongs to what follows
        if x.density < threshold and x.parent is not None and not title:
            continue
        if x.top is x or any(p.__class__ is str and p.strip() for p in x.parts):
            chosen.append(x)
        else:
            stack.extend(reversed(x.children))
    return chosen


def blocks(element: Element) -> list[str]:
    """Blocks of text below an element, white space made single and trimmed."""
    found: list[str] = []
    line: list[str] = []

    def close() -> None:
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    stack: list[tuple[Element, int]] = [(element, 0)]
    while stack:
        x, i = stack.pop()
        if i == 0 and x.tag in BLOCKS:
            close()
        while i < len(x.parts):
            p = x.parts[i]
            i += 1
            if p.__class__ is str:
                line.append(p)
            elif p.tag == "br":
                line.append(" ")
            else:
                stack.append((x, i))
                stack.append((p, 0))
                break
        else:
            if x.tag in BLOCKS:
                close()
    close()
    return found


def main_text(html: str | None) -> str:
    """The article of one page: its blocks, joined by an empty line."""
    if not html:
        return ""
    return "\n\n".join(b for x in choose(parse(html)) for b in blocks(x))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html, ...).

    Returns page_id, url, text and n_chars (code points).  Null, empty and textless pages
    give an empty text.  Whole pages are read, however long.  Repeated rows are extracted
    each; an empty table gives no rows; other columns are ignored.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h) for h in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
