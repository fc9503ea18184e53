"""Main text of web pages by tag-path ratios.

Text nodes of one kind of content hang on the same path of tags from the page's root: paragraphs of
the article on one path, menu entries on another. For each path of a page the text length per node
and the punctuation per node are taken together; article paths are long and punctuated, menus are
neither. An article or main element adds weight. The ratios are smoothed along the page and fused
per path, and paths from a share of the page's best on are content.

Headings, lists and tables of an article have low ratios of their own. They stay because the element
around the content stays whole: the smallest one with nearly all of the page's weighted text, widened
to its article or main element, and back to the title before it. Only menus, forms, adverts, reader
comments and the like are taken out. They are told by the words in their names together with their
links, their place and their share of the text: a form or a "sidebar" that holds most of the page is
its frame.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import ship_with_tasks
from reelhouse.sources.landing import read_table

#: Elements that never hold article text; forms may hold the whole page.
ASIDE_TAGS = frozenset("aside button datalist dialog footer head iframe label legend menu nav noscript object script select style svg template textarea title".split())
#: Words in classes, ids and roles of something other than the article.
ASIDE_WORDS = (
    "ad adsbygoogle adsense advert advertisement advertising banner breadcrumb comment disqus footer gdpr masthead menu nav navigation "
    "newsletter pagination popup promo promoted respond sharing sidebar sponsored toolbar"
)
#: Words that articles use as well; they tell something only beside another known word, as in "cookie-notice".
DOUBTFUL_WORDS = "consent cookie login modal notice notification promotion related search share signup social sponsor subscribe widget"
#: Words that say where or in what shape an element is shown.
LAYOUT_WORDS = (
    "area article bar block body bottom box button column container content form global group inner item left link list main outer panel post reader "
    "right section site slot sticky thread top unit user wrap wrapper"
)
MAIN_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that run within a line of text; all others start a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new one of the same kind ends.
SELF_ENDING = {"p": "p", "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "option": "option"}
#: Share of the page's best path ratio from which a path is content.
KEPT_SHARE = 0.4
#: Factor on the ratios of paths in an article or main element.
MAIN_WEIGHT = 2.0
#: Share of the page's weighted text that the element around the article holds.
BODY_SHARE = 0.9
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
PLAIN, DOUBTFUL, NAMED, ASIDE = range(4)


def _any_of(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))


NAME_WORD = re.compile(f"(?:(?P<aside>{_any_of(ASIDE_WORDS)})|(?P<doubtful>{_any_of(DOUBTFUL_WORDS)})|(?P<layout>{_any_of(LAYOUT_WORDS)}))s?")


class Element(NamedTuple):
    """An element of a page; `parent` is its place in the list of elements, `path` the number of its tag path."""

    parent: int
    tag: str
    path: int
    main: bool
    role: int


class Block(NamedTuple):
    """A line of text, the place of its element, and whether most of it is links."""

    element: int
    text: str
    linked: bool


@lru_cache(maxsize=10_000)
def name_role(name: str) -> int:
    """What a class or id says of its element; a name with an unknown word, such as "share-price", says nothing."""
    if name == "header" or re.search("[a-z]", NAME_WORD.sub("", name)):
        return {"header": DOUBTFUL, "site-header": NAMED}.get(name, PLAIN)
    kinds = [word.lastgroup for word in NAME_WORD.finditer(name)]
    if "aside" in kinds or "doubtful" in kinds and len(kinds) > 1:
        return NAMED
    return DOUBTFUL if kinds == ["doubtful"] else PLAIN


def _role(tag: str, attrs: list) -> int:
    if tag in ASIDE_TAGS:
        return ASIDE
    if tag in HEADINGS or tag in MAIN_TAGS or tag in ("html", "body"):
        return PLAIN  # the id of a heading names its topic
    role = {"form": NAMED, "header": DOUBTFUL}.get(tag, PLAIN)
    for kind, value in attrs:
        if kind in ("class", "id", "role") and value:
            told = max(map(name_role, value.lower().split()), default=PLAIN)
            role = max(role, min(told, DOUBTFUL) if tag == "section" and kind == "id" else told)  # it may name a topic too
    return role


class _Page(HTMLParser):
    """Elements and text blocks of a page in order, without the text of ASIDE elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", 0, False, PLAIN)]
        self.open = [0]
        self.depth = Counter([""])  # open elements of each tag
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.link = self.linked = 0

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        if words and self.elements[self.open[-1]].role != ASIDE:
            self.blocks.append(Block(self.open[-1], words, 2 * self.linked > len(words)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = len(self.open) if any(k == "href" for k, _ in attrs) else 0
        role = _role(tag, attrs)
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            elif role < NAMED:
                return
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        self.end_block()
        if tag in SELF_ENDING and any(self.elements[o].tag == tag for o in self.open[-3:]):
            self._close(tag)
        parent = self.elements[self.open[-1]]
        number = self.paths.setdefault((parent.path, tag), len(self.paths) + 1)
        main = parent.main or tag in MAIN_TAGS
        role = ASIDE if parent.role == ASIDE else PLAIN if tag == "header" and main and role == DOUBTFUL else role
        self.elements.append(Element(self.open[-1], tag, number, main, role))
        self.open.append(len(self.elements) - 1)
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if self.depth[tag]:
            self.end_block()
            self._close(tag)

    def _close(self, tag: str) -> None:
        ended = None
        while ended != tag:
            ended = self.elements[self.open.pop()].tag
            self.depth[ended] -= 1
        if len(self.open) < self.link:
            self.link = 0  # a link without an end tag ends with the element around it

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.link:
            self.linked += len(data.strip())


def _held(elements: list[Element], blocks: list[Block], amounts: Iterable[float]) -> list[float]:
    """Sum of the blocks' amounts within each element."""
    held = [0.0] * len(elements)
    for block, amount in zip(blocks, amounts):
        held[block.element] += amount
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    return held


def _within(elements: list[Element], chosen: set[int]) -> list[bool]:
    """Whether each element is one of the chosen or lies in one."""
    within = [0 in chosen]
    for i in range(1, len(elements)):
        within.append(i in chosen or within[elements[i].parent])
    return within


def _aside_by_name(elements: list[Element], blocks: list[Block]) -> tuple[set[int], set[int]]:
    """Elements whose name sets them apart from the article, and those where it may.

    A name does not count on an element that holds the page's largest article element, or most of
    its text; the latter may still be a long discussion when an article element has text beside it.
    A doubtful name counts in full on an element of links, and on one outside a larger article.
    """
    named = [i for i, e in enumerate(elements) if e.role in (DOUBTFUL, NAMED)]
    if not named:
        return set(), set()
    held = _held(elements, blocks, (len(b.text) for b in blocks))
    links = _held(elements, blocks, (len(b.text) * b.linked for b in blocks))
    last = list(range(len(elements)))  # the last element within each
    for i in range(len(elements) - 1, 0, -1):
        last[elements[i].parent] = max(last[elements[i].parent], last[i])
    articles = [i for i, e in enumerate(elements) if e.tag in MAIN_TAGS and not elements[e.parent].main and 10 * held[i] > held[0]]
    largest = max(articles, key=held.__getitem__, default=-1)

    def counts(i: int) -> bool:
        if i <= largest <= last[i]:
            return False
        beside = (held[a] - (held[i] if a <= i <= last[a] else 0) for a in articles if not i <= a <= last[i])
        return 2 * held[i] <= held[0] or any(10 * text > held[0] for text in beside)

    def certain(i: int) -> bool:
        outside = largest >= 0 and not largest <= i <= last[largest] and held[largest] > held[i]
        return elements[i].role == NAMED or outside or 2 * links[i] > held[i]

    named = [i for i in named if counts(i)]
    aside = {i for i in named if certain(i)}
    return aside, set(named) - aside


def path_levels(elements: list[Element], blocks: list[Block]) -> list[float]:
    """Ratio of each block's path, smoothed along the page and fused per path, as a share of the page's best."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        total = totals[elements[b.element].path]
        total[0] += len(b.text)
        total[1] += len(PUNCTUATION.findall(b.text))
        total[2] += 1
    ratios = {path: length / n * (1 + marks / n) for path, (length, marks, n) in totals.items()}
    ratio = np.array([ratios[elements[b.element].path] * (MAIN_WEIGHT if elements[b.element].main else 1) for b in blocks])
    padded = np.pad(ratio, 1, mode="edge")
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    fused: dict[int, list[float]] = defaultdict(list)
    for b, value in zip(blocks, smooth.tolist()):
        fused[elements[b.element].path].append(value)
    level = {path: sum(values) / len(values) for path, values in fused.items()}
    best = max(level.values())
    return [level[elements[b.element].path] / best for b in blocks]


def content_blocks(elements: list[Element], blocks: list[Block]) -> list[str]:
    """The blocks of the article, in page order."""
    aside, unsure = (_within(elements, chosen) for chosen in _aside_by_name(elements, blocks))
    blocks = [b for b in blocks if not aside[b.element]]
    if not blocks:
        return []
    levels = path_levels(elements, blocks)
    content = [level >= KEPT_SHARE for level in levels]

    weighted = _held(elements, blocks, (len(b.text) * level for b, level in zip(blocks, levels)))
    body = max(i for i, held in enumerate(weighted) if held >= BODY_SHARE * weighted[0])  # the innermost: inner elements come later
    while elements[body].main and elements[body].tag not in MAIN_TAGS:
        body = elements[body].parent
    held = _held(elements, blocks, (len(b.text) for b in blocks))
    passed = _held(elements, blocks, (len(b.text) * c for b, c in zip(blocks, content)))
    whole = _within(elements, {body} | {i for i, e in enumerate(elements) if e.tag in MAIN_TAGS and 2 * passed[i] > held[i]})

    first, last = content.index(True), len(content) - 1 - content[::-1].index(True)
    kept = []
    for i, b in enumerate(blocks):
        menu = b.linked and not elements[b.element].main and not first < i < last
        kept.append(content[i] or whole[b.element] and not unsure[b.element] and not menu)
    start = kept.index(True)
    titled = any(k and elements[b.element].tag == "h1" for b, k in zip(blocks, kept))
    titles = [i for i in range(start) if elements[blocks[i].element].tag in HEADINGS and not titled]
    title = max((i for i in titles if elements[blocks[i].element].tag == "h1"), default=max(titles, default=start))
    for i in range(title, start):
        kept[i] = i == title or not blocks[i].linked
    for i in range(len(blocks) - 2, -1, -1):  # a heading belongs to what follows it
        kept[i] = kept[i] or kept[i + 1] and elements[blocks[i].element].tag in HEADINGS
    return [b.text for b, k in zip(blocks, kept) if k]


def main_text_of(html: str) -> str:
    parser = _Page()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return "\n".join(content_blocks(parser.elements, parser.blocks))


def main_text(html: str = "html") -> Column:
    """Article text of an HTML column: one line per block; empty for a null, empty or article-less page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text_of(p.as_py() or "") for p in pages], pa.string())

    return extract(F.col(html))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text().alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


ship_with_tasks(__name__)
