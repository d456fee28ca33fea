"""Main text of web pages: the article without what surrounds it.

A page is read as a sequence of words and tags. Words score positive and tags
negative; how much depends on the element, with weights taken from pages that
mark their article. One scan finds the contiguous part with the highest sum:
an article is long runs of words, while menus, footers and lists of links are
mostly tags. Elements that never belong to an article (menus, forms, adverts,
reader comments) are recognised by name or class and left out wherever they
stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.sampling import hash_sample

#: Pages from which weights are learned.
LABELLED_PAGES = 2000

#: Elements whose content is not text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "math", "canvas",
          "textarea", "select", "audio", "video", "head"}

#: Elements that surround an article or interrupt it.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset", "datalist"}

#: Words that tell the same of any element whose class, id or role is made of them.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promoted", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

#: Words that a name may hold besides.
PLACE_NAMES = {"area", "bar", "block", "bottom", "box", "container", "left", "list", "right", "section", "site", "top", "wrapper"}

#: Elements that stand in a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: How strongly a tag counts against its part of the page, in words.
TAG_COST = 3.0

#: How many elements have weights of their own.
MOST_ELEMENTS = 1000

#: What tells that an element belongs to no article: its classes, id or role, or what kind of element it is.
BY_NAME, BY_ELEMENT = 1, 2

#: The share of an element's words that lie in articles, where no page tells, and the least that is believed.
UNKNOWN, LEAST = 0.5, 0.1


def _aside(name: str, attributes: str, in_article: bool) -> int:
    if name in ASIDE or name == "header" and not in_article:
        return BY_ELEMENT
    if name in ("html", "body", "main", "article") or "=" not in attributes:
        return 0
    given = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))).lower()
    parts = [set(re.split("[_-]+", x)) - PLACE_NAMES for x in given.split()]
    return BY_NAME if any(x and x <= ASIDE_NAMES for x in parts) else 0


def read_page(html: str) -> Iterator[tuple[str, str, int, bool]]:
    """The tags and texts of a page in order: ``(element, text, aside, in article)``.

    A tag has an empty text. ``aside`` tells what belongs to no article, and
    how that is known. The time taken is in proportion to the page, however
    badly its tags match.
    """
    open_tags: list[tuple[str, int]] = []
    names, kinds, endless = Counter(), [0, 0, 0], set()
    at = 0

    def close(to: int) -> None:
        for name, kind in open_tags[to:]:
            names[name] -= 1
            kinds[kind] -= 1
        del open_tags[to:]

    def aside() -> int:
        return BY_ELEMENT if kinds[BY_ELEMENT] else BY_NAME if kinds[BY_NAME] else 0

    while True:
        tag = TAG.search(html, at)
        if text := html[at:tag.start() if tag else len(html)]:
            yield open_tags[-1][0] if open_tags else "body", text, aside(), names["article"] > 0
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if names[name]:  # an end tag without a start is passed over
                yield name, "", aside(), names["article"] > 0
                to = len(open_tags) - 1
                while open_tags[to][0] != name:
                    to -= 1
                close(to)
        elif name in HIDDEN and name != "head":
            end = None if name in endless else re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            if end is None:
                endless.add(name)
            at = end.end() if end else len(html) if name in ("script", "style") else at
        else:
            if name == "article" and aside():  # an aside that nobody closed
                close(next(i for i, x in enumerate(open_tags) if x[1]))
            if name not in VOID and not tag[3].endswith("/"):
                if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                    close(len(open_tags) - 1)
                kind = _aside(name, tag[3], names["article"] > 0)
                open_tags.append((name, kind))
                names[name] += 1
                kinds[kind] += 1
            yield name, "", aside(), names["article"] > 0


def article_blocks(html: str, weights: dict[str, float]) -> list[str]:
    """The blocks of text in the part of a page that scores highest."""
    events = list(read_page(html))
    # Names are not to be believed where all of the page's text would go by them.
    least = BY_NAME if any(not aside and text.strip() for _, text, aside, _ in events) else BY_ELEMENT
    events = [(element, text, aside >= least) for element, text, aside, _ in events]
    first, last = best_part([
        0.0 if aside  # left out below, so it parts nothing, however long it is
        else len(text.split()) * weights.get(element, UNKNOWN) if text
        else -TAG_COST * (1 - weights.get(element, UNKNOWN))
        for element, text, aside in events])
    blocks, line = [], []
    for element, text, aside in events[first:last]:
        if text and not aside:
            line.append(text)
        elif element == "br":
            line.append(" ")
        elif not text and element not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return [block for x in blocks if (block := " ".join(unescape(x).split()))]


def best_part(scores: list[float]) -> tuple[int, int]:
    """Start and end of the run of scores with the highest sum, by one scan; the first of several, and none without a positive sum."""
    best = total = 0.0
    start = first = last = 0
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    return first, last


def learn_weights(pages: DataFrame, html_column: str = "html") -> dict[str, float]:
    """For each element, the share of its words and tags that lie in articles.

    Learned from pages with an ``article`` element; without such pages it is
    empty. Pages can name elements as they like, so the ``MOST_ELEMENTS`` with
    the most words are kept and others count as unknown.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                for element, text, _, in_article in read_page(html):
                    if element not in ("article", "main"):
                        (inside if in_article else outside)[element] += len(text.split()) + 1
        names = [*(inside | outside)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside))],
            names=["element", "inside", "outside"])

    marked = pages.select(html_column).where(F.lower(html_column).contains("<article"))
    counts = marked.mapInArrow(count, "element string, inside long, outside long").groupBy("element").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "element").limit(MOST_ELEMENTS)
    return {r["element"]: max(LEAST, (r["inside"] + 1) / (r["inside"] + r["outside"] + 2)) for r in top.collect()}


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Blocks follow each other in page order, parted by a line feed. Character
    references are decoded and white space in a block becomes one space. A page
    without text, or whose html is null, has an empty text. ``weights`` come
    from ``learn_weights``; by default they are learned from a sample of
    ``LABELLED_PAGES`` of these pages.
    """
    known = learn_weights(hash_sample(pages, "page_id", LABELLED_PAGES)) if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(article_blocks(html or "", known)) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
