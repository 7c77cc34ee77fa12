"""Main text of web pages by scoring the page's tree.

Paragraphs pass points for their length and commas to the elements around them, discounted by the
share of their text that is links. The element with the most points, taken out to the article it
belongs to, is the main text, together with its siblings, unless they are mostly links. Parts that are
no article text wherever they stand (menus, forms, adverts, comments and the like) never enter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.batches import text_slices

TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>?""", re.S)
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is markup, code or raw text up to their end tag.
RAW = frozenset("script style template noscript iframe textarea title svg select option".split())
# Elements that hold no article text.
SIDE = frozenset("head nav header footer aside form button dialog menu".split())
# A class, id or role marks such a part if it has a word of SIDE_WORDS or EDGE_WORDS and no words but those
# of the sets below: "related-posts" does, "related-work" doesn't.
SIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising advertorial alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus login menu modal nav navbar navigation newsletter notice
    notices pagination popup promo promos promotion related replies search share sharing sidebar social sponsor sponsored
    subscribe subscription toolbar""".split())
EDGE_WORDS = frozenset("footer header masthead".split())
"""Marks of a page's edges, but not of an article's: "site-header" is a side part, "article-header" isn't."""
PLACE_WORDS = frozenset("""area bar block bottom box button buttons container desktop fixed form global icons inner item items
    left link links list main message mobile outer page panel primary right secondary section signup site slot sticky top
    unit user widget widgets wrap wrapper""".split())
ARTICLE_WORDS = frozenset("article articles blog content entry post posts reader stories story".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
"""Elements that are article text whatever their labels say."""
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
ARTICLE = frozenset(("article", "main"))
# Parts of an article that never hold all of it.
INNER = TEXT_TAGS | frozenset("blockquote dd dl dt figure li ol pre section table tbody td th tr ul".split())
# An opening tag ends an open element of these kinds.
ENDS = {
    "p": frozenset(("p",)), "li": frozenset(("li",)), "tr": frozenset(("tr", "td", "th")),
    "td": frozenset(("td", "th")), "th": frozenset(("td", "th")), "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
}
SCOPES = frozenset("html body div section article main table ul ol dl blockquote td th".split())


def marks_side(labels: str) -> bool:
    """Whether one of the labels of an element says that it is no article text."""
    for label in labels.split():
        words = {word.lower() for word in WORDS.findall(label)}
        if words & SIDE_WORDS and words <= SIDE_WORDS | EDGE_WORDS | PLACE_WORDS | ARTICLE_WORDS:
            return True
        if words & EDGE_WORDS and words <= EDGE_WORDS | PLACE_WORDS:
            return True
    return False


class Element:
    __slots__ = ("tag", "parent", "side", "linked", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: "Element | None", side: bool, linked: bool):
        self.tag, self.parent, self.side, self.linked = tag, parent, side, linked
        self.points, self.chars, self.link_chars = 0.0, 0, 0


def blocks(html: str) -> list[tuple[Element, str, int]]:
    """Blocks of text in page order: the element around each, its text, and characters in links."""
    here = Element("#page", None, False, False)
    found: list[tuple[Element, str, int]] = []
    pieces: list[str] = []
    link_chars = at = 0

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(pieces)).split())
        if text and not here.side:
            around = here
            while around.tag in INLINE and around.parent:
                around = around.parent
            found.append((around, text, min(link_chars, len(text))))
        pieces.clear()
        link_chars = 0

    while True:
        tag = TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            if here.linked:
                link_chars += len(text.strip())
        if not tag:
            close_block()
            return found
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if tag[1]:
            node = here
            while node.parent and node.tag != name:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if name in VOID:
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        ends, node = ENDS.get(name if name in ENDS else "p" if name not in INLINE else "", ()), here
        while node.parent and node.tag not in SCOPES and node.tag not in ends:
            node = node.parent
        if node.parent and node.tag in ends:
            here = node.parent
        labels = " ".join("".join(m) for m in LABELS.findall(tag[3])) if "=" in tag[3] else ""
        side = name in SIDE or (name not in TEXT_TAGS | {"html", "body"} and marks_side(labels))
        here = Element(name, here, here.side or side, here.linked or name == "a")


def main_text(html: str | None) -> str:
    """The page's article text: blocks in page order joined by one space, "" if there is none."""
    found = blocks(html or "")
    if not found:
        return ""
    elements: dict[Element, None] = {}
    for around, text, links in found:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        share, node = 1.0, around if around.tag in SCOPES or not around.parent else around.parent
        while node:
            elements[node] = None
            node.points += points * share
            node.chars += len(text)
            node.link_chars += links
            share, node = share / 2 if share > 0.25 else 0.0, node.parent

    def score(node: Element) -> float:
        return node.points * (1 - node.link_chars / node.chars) if node.chars else 0.0

    best = max(elements, key=score)
    node = best
    while node:
        if node.tag in ARTICLE:
            best = node
        node = node.parent
    while best.tag in INNER and best.parent:
        best = best.parent
    # The article can be spread over the best element's siblings; those that are mostly links aren't part of it.
    whole = best.parent if best.parent and best.tag not in ARTICLE | {"body", "html"} else best
    if best.tag in ARTICLE and any(node.tag in ARTICLE and node.parent is best.parent for node in elements if node is not best):
        whole = best.parent
    parts: dict[Element, list[int]] = {}
    places = []
    for around, text, links in found:
        part = around
        while part and part is not whole and part.parent is not whole:
            part = part.parent
        places.append(part)
        if part:
            sums = parts.setdefault(part, [0, 0])
            sums[0] += len(text)
            sums[1] += links

    def belongs(part: Element | None) -> bool:
        if part is None or part is best or whole is best:
            return part is not None
        if best.tag in ARTICLE:
            return part.tag in ARTICLE
        return 2 * parts[part][1] < parts[part][0]

    return " ".join(text for part, (_, text, _) in zip(places, found) if belongs(part))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row. Null html gives an empty text; repeated rows repeat."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = pa.array(map(main_text, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length."""
    return extracted(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
