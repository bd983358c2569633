"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element becomes a line.  Elements that
never hold the article (menus, forms, asides, footers, adverts, comments and so
on, told by tag, class or id) leave a gap of empty lines, and link text does not
count.  If no marked article is left, an element that
holds most of the page's text is not left out for its names.  The text lengths of ``LINES`` consecutive lines are then summed along the
page: the sum surges where the article begins and dives where it ends.  All lines
from the first surge to the last dive are the text, short and linked ones too, with
the short lines that lead up to it or follow it without a break.  Where the text
begins or ends inside a marked article, it extends to the end of the mark, and
short lines outside the mark are left out.  On a page too short for a surge, the
mark alone decides.

A null or empty page, or one without running text, gives an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import read

#: Lines in a window, and the text that a window must hold for a surge.
LINES = 3
SURGE = 80
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<drawn>select|svg|math|object|video|audio|canvas)\b.*?</(?P=drawn)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+|[^>]*)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav aside footer form button dialog menu".split())
ARTICLE = frozenset(("article", "main"))
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Words in a class, id or role that mark what is not the article.
BESIDE = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
    "complementary comment comments respond disqus reply replies cookie cookies consent notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager share sharing social related recommended widget toolbar footer contentinfo "
    "masthead search form hidden".split())
#: Those that also name contents: they count only if all names of the element mark what is beside.
EITHER = frozenset("menu form notice notices search alert share related banner promotion".split())
#: Words that say where such a part stands or what it is made of.
PARTS = frozenset(
    "a an area bar block bottom box btn button center column container content footer group header id inner item items "
    "large left link links list lower main mobile outer page panel posts primary right row secondary section site slot "
    "small sticky text the top unit upper wrap wrapper".split())
#: Open elements that end where one of these begins, unless a container stands between.
IMPLIED_END = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
               "tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "tbody")}
CONTAINERS = frozenset("ul ol menu dl table article section aside nav main".split())


def marks_beside(name: str, in_article: bool) -> frozenset[str]:
    """The words for what is beside the article in a name that consists of such words and of parts."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
    found = BESIDE.intersection(words) or frozenset(() if in_article else ("header",)).intersection(words)
    return found if PARTS.union(found).issuperset(words) else frozenset()


def is_beside(tag: str, attrs: str, in_article: bool) -> bool:
    """Whether an element's names mark it as beside the article."""
    if tag in ("html", "body", *ARTICLE) and "comment" not in attrs or not attrs.strip():
        return False
    found = [marks_beside(name, in_article) for m in NAMES.findall(attrs) for name in "".join(m).split()]
    return any(words - EITHER for words in found) or bool(found) and all(found)


def end_implied(tag: str, open_tags: list[tuple]) -> None:
    """Close the elements that end where ``tag`` begins: a paragraph, a list item, a table cell."""
    ends = IMPLIED_END.get(tag, ())
    for i in range(len(open_tags) - 1, -1, -1):
        name = open_tags[i][0]
        if name == "p" or name in ends:
            del open_tags[i:]
        elif name in CONTAINERS or not ends and name not in INLINE:
            break


def page_lines(html: str, kept: frozenset[int] = frozenset()) -> tuple[list[tuple[str, int, bool]], Counter]:
    """Lines of a page: text, characters outside links, and whether it is inside a marked article.

    The second result is how much text each element left out for its names holds, by where
    the element begins.  Elements that begin at ``kept`` are not left out.
    """
    lines: list[tuple[str, int, bool]] = []
    left_out: Counter = Counter()
    leaving: int | None = None
    open_tags: list[tuple[str, bool, bool]] = []  # tag, beside, article: the last two also hold for what is inside
    held: list[str] = []
    linked = at = 0

    def close_line(article: bool) -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), article))
        held.clear()
        linked = 0

    for m in [*TOKEN.finditer(html), None]:
        beside, article = open_tags[-1][1:] if open_tags else (False, False)
        text = html[at:m.start() if m else len(html)]
        if text and beside:
            if leaving is not None:
                left_out[leaving] += len(text.strip())
        elif text:
            held.append(text)
            linked += len(text) if any(t[0] == "a" for t in open_tags[-4:]) else 0
        if not m:
            close_line(article)
            break
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_line(article)
        if m["end"]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in VOID:
            if tag not in INLINE:
                end_implied(tag, open_tags)
                beside, article = open_tags[-1][1:] if open_tags else (False, False)
            by_tag = tag in ASIDE or tag == "header" and not article
            aside = beside or by_tag or m.start() not in kept and is_beside(tag, m["attrs"], article)
            if aside and not beside:
                leaving = None if by_tag else m.start()
                close_line(article)
                lines.extend([("", 0, article)] * LINES)
            open_tags.append((tag, aside, article or tag in ARTICLE))
    return lines, left_out


def surging(lengths: np.ndarray) -> np.ndarray:
    """Text in the window of each line and those after it."""
    return np.convolve(np.append(lengths, np.zeros(LINES, int)), np.ones(LINES, int))[LINES - 1:len(lengths) + LINES - 1]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    lines, left_out = page_lines(html or "")
    kept: frozenset[int] = frozenset()
    while (left_out and not any(text for text, _, article in lines if article)
           and 2 * max(left_out.values()) > left_out.total() + sum(len(text) for text, _, _ in lines)):
        kept |= {max(left_out, key=left_out.get)}  # what holds most of the page is not beside it, whatever its name
        lines, left_out = page_lines(html or "", kept)
    if not lines:
        return ""
    lengths = np.array([n for _, n, _ in lines])
    marked = np.array([article for _, _, article in lines])
    # A window never holds text from both sides of a mark, so short lines around an article do not join it.
    sums = [surging(lengths * side) for side in (marked, ~marked)]
    most = max(s.max() for s in sums)
    if most < SURGE and any(text for text, _, article in lines if article):
        return " ".join(text for text, _, article in lines if article and text)
    if most <= 0:
        return ""
    inside = np.zeros(len(lines), bool)
    for side, s in zip((marked, ~marked), sums):
        for k in range(LINES):
            inside[k:] |= (s >= min(SURGE, most))[:len(lines) - k] & side[k:] & (lengths[k:] > 0)
    found = np.flatnonzero(inside)
    first, last = int(found[0]), int(found[-1])
    # Up to the end of the mark, or as long as lines with text of their own follow each other.
    goes_on = lambda i, edge: marked[i] == marked[edge] and (marked[i] or lengths[i] > 0)
    while first and goes_on(first - 1, first):
        first -= 1
    while last + 1 < len(lines) and goes_on(last + 1, last):
        last += 1
    return " ".join(text for text, _, _ in lines[first:last + 1] if text)


def extract(html: Column) -> Column:
    """The main text of each page."""
    @F.arrow_udf("string")
    def text_of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return text_of(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its address, its article's text and the text's length in characters."""
    pages = read(spark, data_dir, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
