"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags
negative, and one scan finds the contiguous region with the highest total: the
article, between the menus and the footer. Tag weights come from labelled pages,
those that mark their article with an element: a tag costs more the more often it
stands outside articles. The marks only serve learning; every page is
extracted by the scan.

Elements that announce something else (menus, adverts, notices, forms, comments,
by element, role, class or id) are passed over and left out of the text, also
where they interrupt the article. A class name counts by its head noun:
``cookie-notice`` is a notice, ``share-price`` and ``has-sidebar`` are neither.
An element that holds the page's heading and over half of its words surrounds the
article, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
UNKNOWN_TAG = -0.25

# Elements whose content is not text for readers.
UNREAD = "script style template noscript svg iframe object head title textarea select canvas video audio math".split()
# Elements that surround the article or interrupt it.
AROUND = "nav footer aside form button dialog menu fieldset label input".split()
ROLES = "navigation banner contentinfo complementary search dialog alert form menu menubar".split()
# Words of class names and ids that say the same.
CUES = set(
    "ad ads adv advert advertisement advertising adsense banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination pager popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split())
# Words that only say where or in what shape; the word before them is the noun.
SHAPES = set(
    "area bar block bottom box button buttons container content desktop group inner item items left link links list main "
    "mobile outer panel primary right secondary section slot top unit wrap wrapper".split())
NEGATIONS = ("has", "no", "with", "without")
MARKS = ("article", "main")
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""",
    re.S)
_NAMES = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_HIDDEN = re.compile(r"""(?i)(?:\shidden(?=[\s=]|\Z)|display\s*:\s*none|aria-hidden\s*=\s*["']?true)""")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

Weights = dict[str, float]


def _names_other(name: str) -> bool:
    """Whether a class name or id announces something other than the article."""
    words = [part.lower() for part in _PARTS.findall(name)]
    if not words or words[0] in NEGATIONS:
        return False
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return words[-1] in CUES


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element announces something other than the article."""
    if name in AROUND or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", *MARKS):
        return False
    if _HIDDEN.search(attributes):
        return True
    for kind, *values in _NAMES.findall(attributes):
        names = "".join(values).split()
        if any(name.lower() in ROLES if kind.lower() == "role" else _names_other(name) for name in names):
            return True
    return False


@dataclass(slots=True)
class Element:
    """An open or closed element of a page."""

    name: str
    parent: int
    other: bool  # announces something other than the article
    marked: bool  # is or lies in a marked article
    words: int = 0
    heading: bool = False  # holds the page's heading or a marked article


Event = tuple[str, str, int]  # a tag or a text, and its element's number


def parse(html: str) -> tuple[list[Event], list[Element]]:
    """Texts and tags in page order, and the elements they belong to."""
    elements, events = [Element("", 0, False, False)], []
    open_tags, at = [0], 0

    def add_text(stop: int) -> None:
        if stop > at:
            elements[open_tags[-1]].words += len(html[at:stop].split())
            events.append(("", html[at:stop], open_tags[-1]))

    while match := _TAG.search(html, at):
        add_text(match.start())
        at = match.end()
        closing, name, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not name:
            continue
        name, inside = name.lower(), open_tags[-1]
        if closing:
            for depth in range(len(open_tags) - 1, 0, -1):
                if elements[open_tags[depth]].name == name:
                    inside = open_tags[depth]
                    del open_tags[depth:]
                    break
        elif name in UNREAD and not attributes.endswith("/"):
            end = re.compile(rf"(?i)</{re.escape(name)}\s*>").search(html, at)
            if end or name in ("script", "style"):
                at = end.end() if end else len(html)
        elif name not in VOID:
            if name == "p" and elements[inside].name == "p":
                open_tags.pop()
            above = elements[open_tags[-1]]
            other = _is_other(name, attributes, above.marked)
            inside = len(elements)
            elements.append(Element(name, open_tags[-1], other, above.marked or name in MARKS and not other,
                                    heading=name in ("h1", *MARKS)))
            open_tags.append(inside)
        events.append((name, "", inside))
    add_text(len(html))
    return events, elements


def passed_over(elements: list[Element]) -> list[bool]:
    """Which elements are, or lie in, something other than the article."""
    for element in reversed(elements[1:]):  # a parent precedes its children
        above = elements[element.parent]
        above.words += element.words
        above.heading |= element.heading and not (element.other and element.name in MARKS)
    out = [False]
    for element in elements[1:]:
        surrounds = element.heading and 2 * element.words > elements[0].words
        out.append(out[element.parent] or element.other and not surrounds)
    return out


def tag_counts(html: str) -> Counter:
    """Tags inside and outside the marked article of a labelled page.

    A tag that announces its own content is no evidence about others of its name.
    """
    events, elements = parse(html)
    if not any(element.marked and element.words for element in elements):
        return Counter()
    out = passed_over(elements)
    return Counter((tag, elements[at].marked and not out[at]) for tag, _, at in events if tag and not elements[at].other)


def tag_weights(counts: Counter) -> Weights:
    """A tag's cost: the odds, at least even, of standing outside an article."""
    tags = {tag for tag, _ in counts}
    return {tag: -log(1 + (counts[tag, False] + 0.5) / (counts[tag, True] + 0.5)) / 4 for tag in tags}


def main_text(html: str | None, weights: Weights) -> str:
    """The article's text: white space collapsed, blocks joined by a space."""
    events, elements = parse(html or "")
    out = passed_over(elements)
    total = best = 0.0
    first, region = 0, (0, 0)
    for place, (tag, text, at) in enumerate(events):
        if not out[at]:
            total += weights.get(tag, UNKNOWN_TAG) if tag else len(text.split())
        if total <= 0:
            total, first = 0.0, place + 1
        elif total > best:
            best, region = total, (first, place + 1)
    parts = []
    for tag, text, at in events[slice(*region)]:
        if tag:
            parts.append("" if tag in INLINE else " ")
        elif not out[at]:
            parts.append(unescape(text))
    return " ".join("".join(parts).split())


def fit_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Learn tag weights from about ``sample_pages`` pages, chosen by a hash."""
    rows = pages.select(F.col(html_col).alias("html")).where("html IS NOT NULL")
    share = sample_pages / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                total += tag_counts(html.as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array([tag for tag, _ in total], pa.string()), pa.array([inside for _, inside in total], pa.bool_()),
             pa.array(list(total.values()), pa.int64())], ["tag", "inside", "n"])

    sums = rows.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n"))
    frequent = sums.orderBy(F.desc("n"), "tag", "inside").limit(1000)  # HTML has about 140 tags; the rest is noise
    return tag_weights(Counter({(row.tag, row.inside): row.n for row in frequent.collect()}))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """One row per page: id, url and ``text`` (empty where there is none).

    A null page has an empty text, repeated rows each get a row, and other
    columns are ignored.
    """
    weights = fit_weights(pages, html_col, sample_pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), weights) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "id long, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
