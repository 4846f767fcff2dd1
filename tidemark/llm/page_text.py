"""Main text of web pages, from container paths that the pages of a host agree on.

A page alone can mislead: a long comment or a list of teasers may outweigh a short article.
Pages of one host share their templates, though.  So

1. each page's containers are scored by the text they hold outside of links and boilerplate,
   and the page votes for the path of its best container;
2. Spark counts the votes for each host and path.  Paths are generalised: a step is a tag with
   its classes, and numbers in them are replaced, so that ``div.post-17`` and ``div.post-18``
   are one path;
3. each page's text is taken from the containers at the path with the most votes that the page has.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
are left out, by tag or by the words in ``class``, ``id`` and ``role``.  Names that tell how a page is laid
out, such as ``has-sidebar`` or ``comments-open``, don't count, nor does a name on a container that
holds the page's main heading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, with_small_side

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body div main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
# Words of class, id and role attributes that mark what isn't part of an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription teaser toolbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Parts of names that describe a layout or a state instead of what an element is.
STATE_WORDS = frozenset("closed disabled enabled has hide layout no off on open show with without".split())
# A start tag in a group ends an open tag of the same group: paragraphs, items and cells are often left open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_WORD = re.compile(r"[a-z]+")
_NUMBER = re.compile(r"[0-9]+")
_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


class Node:
    """An element of a page: its step of the path, a key of the whole path, and the text it holds."""

    __slots__ = ("tag", "step", "key", "named", "skipped", "essential", "inline", "in_article", "parent", "text", "linked", "weight", "depth")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Node | None, inline: bool = False) -> None:
        names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower().split()
        words = [set(_WORD.findall(n)) for n in names]
        self.tag, self.parent, self.inline = tag, parent, inline
        self.depth = parent.depth + 1 if parent else 0
        self.step = _NUMBER.sub("#", ".".join([tag, *sorted((attributes.get("class") or "").lower().split())]))
        self.key = xxhash.xxh3_64_intdigest(self.step.encode("utf-8", "replace"), parent.key if parent else 0)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        # Boilerplate by its names, unless the main heading turns up inside.
        self.named = tag not in ("html", "body", "article", "main") and any(
            not BOILERPLATE_WORDS.isdisjoint(w) and STATE_WORDS.isdisjoint(w) for w in words
        )
        self.essential = False
        self.skipped = (
            tag in BOILERPLATE_TAGS
            or (tag == "header" and not self.in_article)
            or "hidden" in attributes
            or (attributes.get("aria-hidden") or "") == "true"
        )
        self.text = self.linked = 0
        self.weight = 1.3 if tag in ("article", "main") else 1.15 if any(not CONTENT_WORDS.isdisjoint(w) for w in words) else 1.0

    @property
    def path(self) -> str:
        steps, node = [], self
        while node is not None:
            steps.append(node.step)
            node = node.parent
        return "/".join(reversed(steps))


class PageParser(HTMLParser):
    """Containers of a page, and its text as (element, block number, text) in page order.

    ``finish`` decides what is skipped and adds up the text of every element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[Node] = []
        self.parts: list[tuple[Node, int, str]] = []
        self._open = [Node("", {}, None)]
        self.elements = [self._open[0]]
        self._block = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            self._close_open(tag)
        elif tag == "br":
            self.parts.append((self._open[-1], self._block, " "))
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self._links += 1
        if tag in ("h1", "main"):
            node = self._open[-1]
            while node is not None and not node.essential:
                node.essential = True
                node = node.parent
        if tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS:
            self._opened(Node(tag, dict(attrs), self._open[-1]))
        elif self._open[-1].inline or attrs:
            node = Node(tag, dict(attrs), self._open[-1], inline=True)
            if self._open[-1].inline or node.named or node.skipped:
                self._opened(node)

    def _opened(self, node: Node) -> None:
        self._open.append(node)
        self.elements.append(node)

    def _close_open(self, tag: str) -> None:
        """End the paragraph, item or cell that this start tag ends."""
        k = len(self._open) - 1
        while self._open[k].inline:
            k -= 1
        if self._open[k].tag == "p":
            del self._open[k:]
        closed = CLOSED_BY.get(tag, ())
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag in closed:
                del self._open[k:]
            elif self._open[k].tag in ("ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "div", "article", "section") or not closed:
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe", "canvas", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        block = tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
        if tag in BLOCK_TAGS:
            self._block += 1
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag == tag:
                del self._open[k:]
                break
            if not block and not self._open[k].inline:
                break

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        self.parts.append((node, self._block, data))
        length = len(data.strip())
        node.text += length
        node.linked += length if self._links else 0

    def finish(self) -> None:
        for node in self.elements:
            node.skipped = node.skipped or (node.named and not node.essential) or (node.parent is not None and node.parent.skipped)
        for node in reversed(self.elements):
            if node.parent is not None and not node.skipped:
                node.parent.text += node.text
                node.parent.linked += node.linked
        self.nodes = [n for n in self.elements if n.tag in CONTAINER_TAGS and not n.skipped]


def parse(html: str) -> PageParser:
    """The containers and text of a page; markup that is cut off at the end is ignored."""
    last = html.rfind("<")
    if last > html.rfind(">") and (html[last + 1 : last + 2].isalpha() or html[last + 1 : last + 2] in ("/", "!")):
        html = html[:last]
    page = PageParser()
    page.feed(html)
    page.close()
    page.finish()
    return page


def best_container(page: PageParser) -> Node | None:
    """The container with the most text outside of links; among equals the innermost."""
    scored = [((n.text - 2 * n.linked) * n.weight, n.depth, -k, n) for k, n in enumerate(page.nodes) if n.text]
    return max(scored, key=lambda s: s[:3])[3] if scored else None


def main_text(page: PageParser, key: int | None = None) -> tuple[str, str | None]:
    """The text in the containers with the path of this key, or else in the page's best one, and the path used."""
    chosen = [n for n in page.nodes if n.text and n.key == key]
    if not chosen:
        best = best_container(page)
        chosen = [best] if best else page.elements[:1]
    inside = set(map(id, chosen))
    for node in page.elements:
        if id(node.parent) in inside:
            inside.add(id(node))
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.parts:
        if not node.skipped and id(node) in inside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line), chosen[0].path or None


def _signed(key: int) -> int:
    """The same 64 bits as a signed number, which Spark's long is."""
    return key - 2**64 if key >= 2**63 else key


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text (empty if there is none) and path (the container used).

    A null or empty page has an empty text.  Pages without a host vote together.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), _HOST, 1)).alias("host"),
    ).withColumn("page", F.xxhash64("host", "html"))

    @F.arrow_udf("best long, paths array<long>")
    def seen(html: pa.Array) -> pa.Array:
        best, paths = [], []
        for h in html:
            page = parse(h.as_py() or "")
            container = best_container(page)
            best.append(_signed(container.key) if container else None)
            paths.append(sorted({_signed(n.key) for n in page.nodes if n.text}))
        return pa.StructArray.from_arrays([pa.array(best, pa.int64()), pa.array(paths, pa.list_(pa.int64()))], ["best", "paths"])

    found = stored(rows.select("host", "page", seen("html").alias("seen")))
    votes = stored(found.where("seen.best is not null").groupBy("host", F.col("seen.best").alias("path")).agg(F.count("*").alias("votes")))
    first = F.min(F.struct((-F.col("votes")).alias("votes"), "path"))["path"]
    # Most pages voted for the path they get.  Only the others' paths are sent to the pages.
    winners = stored(
        found.select("host", "page", "seen.best", F.explode("seen.paths").alias("path"))
        .join(with_small_side(votes, votes.count()), ["host", "path"])
        .groupBy("page", "best").agg(first.alias("path"))
        .where("path <> best").groupBy("page").agg(F.min("path").alias("path"))
    )

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (None if p is None else p % 2**64 for p in batch["path"].to_pylist())
            results = [main_text(parse(h.as_py() or ""), key) for h, key in zip(batch["html"], keys)]
            texts, paths = zip(*results) if results else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(paths, pa.string())], ["page_id", "url", "text", "path"]
            )

    kinds = dict(rows.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, path string"
    given = rows.join(with_small_side(winners, winners.count()), "page", "left")
    return given.select("page_id", "url", "html", "path").mapInArrow(taken, schema)
