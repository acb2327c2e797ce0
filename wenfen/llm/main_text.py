"""Main text of web pages by tag-path ratios.

A page becomes text blocks in page order, each with its path of open elements
from the root. Per path, text length and punctuation are averaged over its
blocks: running text scores high on both, menus and labels low. The two ratios
are smoothed along the page and multiplied, and the blocks of paths above the
page's mean point to the element that holds the article. If most of their text
lies in one element that the page marks as an article or as its main part, that is
the one; else it is the deepest element around all of them. All blocks in it are
the main text, short headings included. Elements whose name, class or id says that
they are no article text (menus, adverts, comments ...) are left out first; but
where nothing else runs on, the outermost of them were named for their layout.

Paths are kept as numbers in a tree, and elements below `DEEPEST` others count as
their siblings, as in browsers: memory follows the length of a page, however many
elements it leaves open.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without content; elements that stay inside a block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opening element of these ends an open one of the same group.
ENDS_ITSELF = {t: frozenset(g.split()) for g in ("li", "dt dd", "tr", "td th", "option") for t in g.split()}
#: Elements, and words of a class, id or role, that hold no article text.
ASIDE = frozenset("nav header footer aside form button select menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disclaimer "
    "footer header login menu modal nav navbar navigation newsletter notice pager pagination popup promo related reply search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Beginnings of class names that tell of an aside elsewhere in the element.
ABOUT_ASIDE = re.compile(r"(?<![a-z-])(?:has|with|without|no|is)-[a-z-]+")
DEEPEST = 512
#: Elements that are a part of a text and never hold an article alone.
PARTS = frozenset("blockquote dd dl figure li ol table tbody tfoot thead tr ul".split())
MARKS = re.compile(r"[.,;:!?…。，；：！？]")


class Block(NamedTuple):
    """A text with the number of its path and of the article and main elements around it (0: none)."""

    path: int
    text: str
    article: int
    main: int


class Element(NamedTuple):
    name: str
    aside: bool
    named: bool
    path: int
    article: int
    main: int


class Page:
    """The text blocks of a page outside the left-out elements, and the tree of their paths.

    White space is one space and references are decoded. With `wrappers`, the
    outermost elements that only their class or id declares an aside are kept.
    """

    def __init__(self, page: str, wrappers: bool = False):
        self.blocks: list[Block] = []
        self.left_out = False
        self.up, self.names, self.depth = [0], [""], [0]
        self.numbers: dict[tuple[int, str], int] = {}
        self._read(page, wrappers)

    def _step(self, path: int, name: str) -> int:
        number = self.numbers.setdefault((path, name), len(self.up))
        if number == len(self.up):
            self.up.append(path)
            self.names.append(name)
            self.depth.append(self.depth[path] + 1)
        return number

    def _read(self, page: str, wrappers: bool) -> None:
        root = Element("", False, False, 0, 0, 0)
        path, parts, open_, beyond, hidden, layout, elements = [], [], Counter(), Counter(), 0, 0, 0

        def end_block() -> None:
            text = " ".join("".join(parts).split())
            if text:
                inner = path[-1] if path else root
                self.blocks.append(Block(inner.path, text, inner.article, inner.main))
            parts.clear()

        def close(at: int) -> None:
            nonlocal hidden, layout
            for e in path[at:]:
                open_[e.name] -= 1
                hidden -= e.aside
                layout -= e.named
            del path[at:]

        for m in TOKEN.finditer(page):
            _, ending, name, attributes, text = m.groups()
            if text is not None:
                if not hidden:
                    parts.append(html.unescape(text))
                continue
            if name is None:
                continue
            name = name.lower()
            if name not in INLINE:
                end_block()
            elif name == "br":
                parts.append(" ")
            if ending:
                if beyond[name]:
                    beyond[name] -= 1
                elif open_[name]:
                    close(next(i for i in range(len(path) - 1, -1, -1) if path[i].name == name))
            elif name not in VOID:
                if name not in INLINE:
                    ended = ENDS_ITSELF.get(name, frozenset()) | {"p"}
                    at = next((i for i in range(len(path) - 1, -1, -1) if path[i].name not in INLINE), None)
                    if at is not None and path[at].name in ended:
                        close(at)
                if len(path) >= DEEPEST:
                    beyond[name] += 1
                    continue
                named = "=" in attributes and name not in ("html", "body", "article", "main") and is_aside(attributes)
                if named and wrappers and not layout and name not in ASIDE:
                    aside = False
                else:
                    aside = named or name in ASIDE
                outer = path[-1] if path else root
                elements += 1
                path.append(
                    Element(
                        name,
                        aside,
                        named,
                        outer.path if name in INLINE else self._step(outer.path, name),
                        outer.article or (elements if name == "article" else 0),
                        outer.main or (elements if name == "main" else 0),
                    )
                )
                open_[name] += 1
                hidden += aside
                layout += named
                self.left_out |= named
        end_block()

    def common(self, a: int, b: int) -> int:
        """The path that two paths begin with."""
        while a != b:
            if self.depth[a] >= self.depth[b]:
                a = self.up[a]
            else:
                b = self.up[b]
        return a


def is_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element holds no article text."""
    values = ("".join(v).lower() for v in NAMED.findall(attributes))
    return any(w in ASIDE_WORDS for v in values for w in re.split(r"[^a-z]+", ABOUT_ASIDE.sub(" ", v)))


def running(blocks: list[Block]) -> int:
    """Characters in blocks that have punctuation."""
    return sum(len(b.text) for b in blocks if MARKS.search(b.text))


def main_text(html_page: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    page = Page(html_page or "")
    if page.left_out and not running(page.blocks):
        # the article may lie in an element named for its layout; an advert alone has no title
        inside = Page(html_page, wrappers=True)
        titled = any(b.article or b.main or inside.names[b.path] == "h1" for b in inside.blocks)
        if titled and running(inside.blocks) > sum(len(b.text) for b in page.blocks):
            page = inside
    blocks = page.blocks
    if not blocks:
        return ""
    totals: dict[int, np.ndarray] = {}
    for b in blocks:
        totals[b.path] = totals.get(b.path, 0) + np.array([len(b.text), len(MARKS.findall(b.text)), 1.0])
    ratios = np.array([totals[b.path][:2] / totals[b.path][2] + (0, 1) for b in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    score = ((padded[:-2] + 2 * ratios + padded[2:]) / 4).prod(axis=1)
    chosen = [blocks[i] for i in np.flatnonzero(score >= score.mean())]
    size = sum(len(b.text) for b in chosen)
    for kind in ("article", "main"):
        held = Counter()
        for b in chosen:
            held[getattr(b, kind)] += len(b.text)
        element, most = held.most_common(1)[0]
        if element and 2 * most > size:
            return "\n\n".join(b.text for b in blocks if getattr(b, kind) == element)
    holder = page.up[chosen[0].path]
    for b in chosen:
        holder = page.common(holder, page.up[b.path])
    while page.names[holder] in PARTS:
        holder = page.up[holder]
    above, at = {holder}, holder
    while at:
        at = page.up[at]
        above.add(at)

    def belongs(path: int) -> bool:
        # the title may stand before the element that holds the text
        return page.common(path, holder) == holder or page.names[path] == "h1" and page.up[path] in above

    return "\n\n".join(b.text for b in blocks if belongs(b.path))


def main_text_of(page: str | Column) -> Column:
    """The main text of an HTML column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return extract(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """`pages` (html, ...) with text and n_chars instead of html; a null or empty page has an empty text.

    Every row is read by itself. Columns called text or n_chars are replaced, all others stay.
    """
    ship_package(pages.sparkSession)
    return pages.withColumn("text", main_text_of("html")).withColumn("n_chars", F.length("text").cast("long")).drop("html")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
