"""Extract the main text of web pages by removing what a site repeats.

A page is read as a tree of elements.  Every container (menu, box, list, footer
...) is hashed with all it holds, and Spark counts on how many different pages of
a host each hash occurs.  Containers that recur are part of the site's template
and are deleted.  What is unique to a page but marked up as something other than
the article (a form, an advert, reader comments ...) is deleted by its markup, and
the article element, where there is one, bounds the text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm.common import stored, table

#: A container is template when this many different pages of its host hold it.
RECURS_ON = 5

#: A tag ends at the next ``>`` outside quotes; what meets another tag first is text.  Every
#: part is possessive, so a page is read in one pass however many tags stay open.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|<(?![a-zA-Z/!?])|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
MARKED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is not text.
RAW = frozenset(("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Elements that are never part of an article.
ASIDE = frozenset(("nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"))
#: Names in class, id or role that say the same: whole ones, and some that begin longer ones.
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert|adverts|advertisement|sponsor|sponsored|promo|banner|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|comments?|replies|related|share|"
    r"social|complementary|contentinfo|"
    r"(?:ads?|advert|sponsored|cookie|newsletter|nav|sidebar|footer|comments?|social)[-_]\S*)(?=\s|$)", re.I)
#: Containers may be template; the elements of running text never are.
CONTAINERS = frozenset(("div", "section", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "menu", "dialog"))
BLOCKS = CONTAINERS | frozenset((
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "article", "main", "body", "html", "tr", "td",
    "th", "dl", "dt", "dd", "figure", "figcaption", "hr", "address", "details", "summary", "fieldset"))
#: An opening tag that ends an open element of these kinds.
CLOSES = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd")}


class Block(NamedTuple):
    """One block of text, the innermost container around it (or -1) and where it stands."""

    text: str
    container: int
    in_article: bool
    aside: bool


class Page(NamedTuple):
    """Blocks in page order, a hash of each container's whole content, and what each lies in."""

    blocks: list[Block]
    containers: list[int]
    outer: list[int]


class _Open(NamedTuple):
    """An open element and what applied before it."""

    tag: str
    container: int
    in_article: bool
    aside: bool
    cut: int


class _Reader:
    """Reads a page's tags one by one; a container's hash covers its text and inner hashes."""

    def __init__(self, source: str):
        self.source, self.hashed = source, 0
        self.page = Page([], [], [])
        self.parts: list[str] = []
        self.stack: list[_Open] = []
        self.open_tags: Counter[str] = Counter()
        self.hashes: list = []  # one for each open container
        self.container, self.in_article, self.aside = -1, False, False
        self.cut = -1  # where an advert inside running text begins in ``parts``

    def end_block(self) -> None:
        parts = self.parts if self.cut < 0 else self.parts[:self.cut]
        text = " ".join(html.unescape("".join(parts)).split())
        self.parts.clear()
        self.cut = min(self.cut, 0)
        if text:
            self.page.blocks.append(Block(text, self.container, self.in_article, self.aside))

    def hash_to(self, at: int) -> None:
        if self.hashes:
            self.hashes[-1].update(self.source[self.hashed:at].encode("utf-8", "replace"))
        self.hashed = at

    def open(self, tag: str, at: int, aside: bool) -> None:
        container = -1
        before = (self.in_article, self.aside, self.cut)
        if tag in CONTAINERS:
            self.hash_to(at)
            container = len(self.page.containers)
            self.page.containers.append(0)
            self.page.outer.append(self.container)
            self.hashes.append(blake2b(digest_size=8))
            self.container = container
        if aside and tag not in BLOCKS:
            self.cut = len(self.parts) if self.cut < 0 else self.cut
        else:
            self.aside = self.aside or aside
        self.in_article = self.in_article or tag == "article"
        self.stack.append(_Open(tag, container, *before))
        self.open_tags[tag] += 1

    def close(self, at: int) -> None:
        """Close the innermost open element."""
        tag, container, self.in_article, self.aside, cut = self.stack.pop()
        self.open_tags[tag] -= 1
        if cut < 0 <= self.cut:
            del self.parts[self.cut:]
        self.cut = cut
        if container >= 0:
            self.hash_to(at)
            digest = self.hashes.pop().digest()
            self.page.containers[container] = int.from_bytes(digest, "big", signed=True)
            self.container = self.page.outer[container]
            if self.hashes:
                self.hashes[-1].update(digest)


def parse_page(source: str | None) -> Page:
    """Read a page as browsers do: unclosed and stray tags end where they must."""
    source = source or ""
    reader, at = _Reader(source), 0
    while token := TOKEN.search(source, at):
        reader.parts.append(source[at:token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not token[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in BLOCKS:
            reader.end_block()
            if reader.stack and reader.stack[-1].tag == "p":  # holds only text; the next block ends it
                reader.close(token.start())
        elif tag == "br":
            reader.parts.append(" ")
        if token[1]:
            if reader.open_tags[tag]:
                while reader.stack[-1].tag != tag:
                    reader.close(token.start())
                reader.close(token.start())
            continue
        marks = " ".join(x or y or z for x, y, z in MARKED.findall(token[3])) if token[3] else ""
        marked = bool(marks and tag not in ("body", "html", "article", "main") and ASIDE_NAMES.search(marks))
        if tag in VOID or not (marked or tag in ASIDE or tag in BLOCKS and tag != "p"):
            continue
        if reader.stack and reader.stack[-1].tag in CLOSES.get(tag, ()):
            reader.close(token.start())
        reader.open(tag, token.start(), marked or tag in ASIDE or tag == "header" and not reader.in_article)
    reader.parts.append(source[at:])
    reader.end_block()
    while reader.stack:
        reader.close(len(source))
    return reader.page


def main_text(page: Page, template: frozenset[int]) -> str:
    """Blocks outside the template and outside other markup, joined by newlines.

    A page with an article element has its text there; any other page anywhere.
    """
    known = any(b.in_article for b in page.blocks)
    gone = [False]  # the last place stands for no container
    for held, outer in zip(page.containers, page.outer):
        gone.insert(-1, held in template or gone[outer])
    return "\n".join(b.text for b in page.blocks if not b.aside and b.in_article == known and not gone[b.container])


def extract_text(pages: DataFrame, recurs_on: int = RECURS_ON) -> DataFrame:
    """Add the main ``text`` of each page to page_id and url.

    ``pages`` has a unique page_id, url and html; other columns are ignored.  Pages
    are of one host when their urls name it; a null url is a host of its own.
    Pages with equal text count once, so copies of a page are no template.  A null
    or empty html gives an empty text.
    """
    def containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for page_id, source in zip(b["page_id"], b["html"]):
                page = parse_page(source)
                own = [x.text for x in page.blocks if x.in_article] or [x.text for x in page.blocks]
                same = zlib.crc32("\n".join(own).encode("utf-8", "replace"))
                out += [(page_id, h, same) for h in set(page.containers)]
            yield pd.DataFrame(out, columns=["page_id", "container", "content"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    located = pages.select("page_id", host.alias("host"))
    held = stored(pages.select("page_id", "html").mapInPandas(
        containers, "page_id long, container long, content long"), "containers")
    by_host = stored(held.join(located, "page_id"), "containers-by-host")
    template = (by_host.select("host", "container", "content").distinct()
                .groupBy("host", "container").agg(F.count(F.lit(1)).alias("pages"))
                .where(F.col("pages") >= recurs_on).select("host", "container"))
    deleted = (by_host.join(stored(template, "template"), ["host", "container"])
               .groupBy("page_id").agg(F.collect_set("container").alias("deleted")))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": [
                main_text(parse_page(source), frozenset(() if gone is None else gone))
                for source, gone in zip(b["html"], b["deleted"])]})

    return (pages.select("page_id", "url", "html").join(deleted, "page_id", "left")
            .mapInPandas(texts, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
