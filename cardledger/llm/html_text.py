"""The main text of web pages, found by agreement between the pages of a host.

A page is read into its containers (``article``, ``div`` and so on) and blocks of text.
The container whose paragraphs outweigh its menus, notices and comments most is the page's own
choice.  Pages of one host share a template, so each page votes for the path to its
choice, written as tags and classes with numbers left out.  Paths with enough votes win, and
every page of the host is read again at the first of them that it has.  A short article
below a long discussion is then still found, as other pages of its host show where to look.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import slices
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Elements that hold paragraphs of text, and those whose text is a paragraph.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dd dt td th figcaption caption summary".split())
CONTAINERS = PARAGRAPHS | frozenset("html body div section article main center ul ol dl table thead tbody tfoot tr figure details address hgroup".split())
#: Elements that are never part of the main text, and those that hold no text for readers.
ASIDE = frozenset("nav footer aside form dialog menu".split())
HIDDEN = frozenset("head script style noscript template iframe object svg select button textarea title canvas video audio".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold a whole article.
CHOICES = frozenset("html body div section article main center td".split())
#: An element ends an open one of the same kind, unless one of these lies between them.
ENDS_SAME = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}

#: Words in the class, id or role of elements that are not part of the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies "
    "copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification popup "
    "promo promotion recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe widget widgets".split()
)
#: Words that make a name speak of the main text or of the page as a whole.
TEXT_NAMES = frozenset("article content entry has no post story with without".split())
NEVER_ASIDE = frozenset("html body main article".split())

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_OFF = re.compile(r"<(?:!|\?|/?[A-Za-z])")

#: Least share of a host's pages that must choose a path for it to win; at most ``1 / LEAST_SHARE`` paths can.
LEAST_SHARE = 0.2


def _is_aside(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ASIDE:
        return True
    if tag in NEVER_ASIDE and "comment" not in (attributes.get("class") or ""):
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}".split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        found = parts & ASIDE_NAMES
        if found and not (parts & TEXT_NAMES and (found == {"header"} or parts & {"has", "no", "with", "without"})):
            return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true"


@dataclass
class Container:
    """An element that holds text; ``aside`` if it or one around it is no part of the main text."""

    parent: int
    tag: str
    label: str
    aside: bool


class Page(HTMLParser):
    """Containers and blocks of a page, in page order; each block is its container's number, its text and its linked characters.

    Elements that are never closed end with the one around them, and end tags without a beginning are skipped.
    A tag or comment that the end of the page cuts off is no text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.containers, self.blocks = [Container(-1, "", "", False)], []
        self.open, self.n_open, self.linked = [0], Counter(), False
        self.hidden, self.n_hidden = "", 0
        self.words, self.link_size = [], 0
        self.feed(html)
        if _CUT_OFF.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1], text, self.link_size))
        self.words, self.link_size = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "head" and tag in CONTAINERS:
            self.hidden = ""
        if tag in HIDDEN:
            self.hidden = self.hidden or tag
            self.n_hidden = self.n_hidden + (tag == self.hidden) if self.n_hidden else 1
        elif tag == "br":
            self.words.append(" ")
        if self.hidden or tag in VOID:
            return
        if tag == "a":
            self.linked = True
        elif tag in CONTAINERS or tag in ASIDE or tag == "header":
            self.end_block()
            self.end_same(tag)
            attributes = dict(attrs)
            label = re.sub(r"\d+", "#", ".".join([tag, *sorted((attributes.get("class") or "").split())]))
            around = self.containers[self.open[-1]]
            # The header of an article holds its title; that of a page does not.
            of_page = tag == "header" and not self.n_open["article"] + self.n_open["main"]
            self.containers.append(Container(self.open[-1], tag, label, around.aside or of_page or _is_aside(tag, attributes)))
            self.open.append(len(self.containers) - 1)
            self.n_open[tag] += 1

    def close_from(self, depth: int) -> None:
        for i in self.open[depth:]:
            self.n_open[self.containers[i].tag] -= 1
        del self.open[depth:]

    def end_same(self, tag: str) -> None:
        """Close what the beginning of ``tag`` ends: an open paragraph, and an element of the same kind."""
        if self.containers[self.open[-1]].tag == "p":
            self.close_from(len(self.open) - 1)
        for depth in range(len(self.open) - 1, 0, -1) if tag in ENDS_SAME and self.n_open[tag] else ():
            around = self.containers[self.open[depth]].tag
            if around == tag:
                self.close_from(depth)
            if around == tag or around in ENDS_SAME[tag] or around in ("div", "article", "section"):
                break

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.n_hidden -= tag == self.hidden
            self.hidden = self.hidden if self.n_hidden else ""
            return
        if tag != "a" and tag not in CONTAINERS and tag not in ASIDE and tag != "header":
            return
        # A link that is never closed ends with the element around it.
        self.linked = False
        if tag == "a":
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1) if self.n_open[tag] else ():
            around = self.containers[self.open[depth]].tag
            if around == tag:
                self.close_from(depth)
            if around == tag or around in ("article", "main", "body") and tag in PARAGRAPHS:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            self.link_size += len(data) * self.linked

    def path(self, container: int) -> str:
        labels = []
        while container:
            labels.append(self.containers[container].label)
            container = self.containers[container].parent
        return ">".join(reversed(labels))

    def at(self, path: str) -> list[int]:
        """Containers with that path."""
        labels = path.split(">")
        depth = [0] * len(self.containers)
        for i, c in enumerate(self.containers[1:], 1):
            around = depth[c.parent]
            depth[i] = around + 1 if 0 <= around < len(labels) and c.label == labels[around] else -1
        return [i for i, d in enumerate(depth) if d == len(labels)]

    def best(self) -> int:
        """The container with the most text in paragraphs; 0, the whole page, if no container has more than the rest.

        Paragraphs count by their length, less with each level between, and links and what lies aside
        count against.  A title just outside the best container widens the choice to the container of both.
        """
        scores = [0.0] * len(self.containers)
        titled = [False] * len(self.containers)
        sizes = [0] * len(self.containers)
        for container, text, linked in self.blocks:
            c = self.containers[container]
            worth = -len(text) if c.aside or 2 * linked > len(text) else len(text)
            scores[container] += worth if c.tag in PARAGRAPHS or worth < 0 else worth / 2
            sizes[container] += 0 if c.aside else len(text)
            titled[container] |= c.tag == "h1" and not c.aside
        for i in range(len(self.containers) - 1, 0, -1):
            c = self.containers[i]
            scores[c.parent] += scores[i] * (0.9 if c.tag in CHOICES and c.tag != "td" else 1)
            sizes[c.parent] += sizes[i]
            titled[c.parent] |= titled[i]
        choices = [i for i, c in enumerate(self.containers) if not i or not c.aside and c.tag in CHOICES]
        chosen = max(choices, key=lambda i: (scores[i], i))
        around = self.containers[chosen].parent
        while around > 0 and not titled[chosen] and self.containers[around].tag not in ("html", "body"):
            if titled[around] and 10 * sizes[chosen] > 8 * sizes[around]:
                return around
            around = self.containers[around].parent
        return chosen

    def text(self, chosen: list[int]) -> str:
        """The blocks inside the chosen containers, one to a line, without what lies aside."""
        inside = [False] * len(self.containers)
        for i in chosen:
            inside[i] = True
        for i, c in enumerate(self.containers[1:], 1):
            inside[i] |= inside[c.parent]
        return "\n".join(text for container, text, _ in self.blocks if inside[container] and not self.containers[container].aside)


def host(url: Column) -> Column:
    """The host of a page's address in lower case, without port; null if there is none."""
    found = F.regexp_extract(url.cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.when(found != "", found))


def votes(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``: the choice of every page that has a host and text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            read = [Page(html) for html in batch.column("text").to_pylist()]
            paths = [page.path(page.best()) or None for page in read]
            yield pa.record_batch([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    known = pages.select(host(F.col("url")).alias("host"), F.col("html").cast("string").alias("text")).where("host IS NOT NULL AND text != ''")
    return known.mapInArrow(work, "host string, path string").where("path IS NOT NULL")


def winning_paths(counted: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``host`` and ``paths``, those that at least ``least_share`` of its pages chose, most votes first.

    ``counted`` has the votes ``n`` of every ``host`` and ``path``.  A host whose pages all differ has as many
    paths as pages, so its votes are summed up apart and only winners are gathered.
    """
    totals = counted.groupBy("host").agg(F.sum("n").alias("total"))
    won = counted.join(totals, "host").where(F.col("n") >= least_share * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return won.groupBy("host").agg(ranked["path"].alias("paths"))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page; returns one row per input row with ``page_id``, ``url`` and ``text``.

    Blocks stand in page order, one to a line, with single spaces inside.  Character references are decoded.

    Null and empty pages give an empty text.  Pages without a host, or with none of its
    winning paths, are read at their own choice.  Repeated rows are returned, and vote, one by one.
    """
    counted = votes(pages).groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    counted = write_table(counted, new_run_dir(pages.sparkSession, "votes"))
    winners = write_table(winning_paths(counted), new_run_dir(pages.sparkSession, "winning_paths"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for html, paths in zip(batch.column("text").to_pylist(), batch.column("paths").to_pylist(), strict=True):
                page = Page(html or "")
                agreed = next((found for path in paths or () if (found := page.at(path)) and page.text(found)), None)
                texts.append(page.text(agreed or [page.best()]))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host(F.col("url")).alias("host"), F.col("html").cast("string").alias("text"))
    return known.join(winners, "host", "left").select("page_id", "url", "text", "paths").mapInArrow(work, "page_id long, url string, text string")
