"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element starts a line. Text of menus, forms, adverts,
comments and the like, and text of links, weighs nothing. The weight is summed over a sliding
window of lines: where the sum surges from nothing a stretch of text starts, where it dives back
to nothing it ends. A stretch is kept whole, short lines included. The heaviest one shows where the
main text stands; article and main elements add to the weight, but a page that tells its story
elsewhere is read there.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.common import by_batches
from candlewick.sources.tables import read_table

#: Elements whose text is never shown or never part of an article.
HIDDEN = frozenset("script style noscript template svg math head title iframe object canvas audio video "
                   "select textarea".split())
SIDE = frozenset("nav aside footer form button menu dialog".split())
#: Elements that run inside a line; every other element starts a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
#: Words in class, id or role attributes that mark text beside the article ...
ASIDE = frozenset("ad ads advert adverts advertisement advertising alert alerts banner breadcrumb breadcrumbs comment comments "
                  "cookie cookies consent discussion disqus footer menu modal nav navbar navigation newsletter notice pagination "
                  "popup promo promotion reactions related replies responses reviews share sharing sidebar social sponsor "
                  "sponsored sponsors subscribe subscription toolbar widget".split())
#: ... if only words for a place or a box follow them ("ad-slot", "commentList") ...
PLACE = frozenset("site page main global top bottom left right primary secondary box block bar list area section wrap wrapper "
                  "container inner links posts post card cards slot item items panel unit content group form feed thread "
                  "text message row column col header title".split())
#: ... and none of these words turns them into a state of something else ("has-sidebar").
STATE = frozenset("has have with without no not non is are hide hidden show open closed enabled disabled count".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Elements that hold the article whatever their names say.
WHOLE = frozenset("html body main article".split())
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)", re.S)
#: The same for pages where a quote is never closed: a tag ends at the first ">".
_LOOSE = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)(>?)", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WHITE = re.compile(r"\s+")


@lru_cache(maxsize=4096)
def names_side_text(names: str) -> bool:
    """Whether one of the class names, ids or roles in ``names`` marks text beside the article."""
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        while words and words[-1] in PLACE and words[-1] not in ASIDE:
            words.pop()
        if words and words[-1] in ASIDE and STATE.isdisjoint(words):
            return True
    return False


def lines_of(page: str) -> tuple[list[str], list[int], list[int], list[bool]]:
    """The text lines of a page with their weights (letters outside links; -1 in side elements),
    their letters in links, and whether each line lies inside an article or main element."""
    lines: list[str] = []
    weights: list[int] = []
    linked: list[int] = []
    inside: list[bool] = []
    parts: list[str] = []
    weight = in_links = 0
    stack: list[tuple[str, int, bool]] = []     # element, aside, article
    # Side elements: the one around it, whether its tag says so, letters and articles inside.
    sides: list[list[int]] = [[0, 0, 0, 0]]     # the first stands for the page
    owner: list[int] = []
    aside, article, link = 0, False, False

    def flush() -> None:
        nonlocal parts, weight, in_links
        text = _WHITE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            lines.append(text)
            weights.append(max(weight, int(article)))
            owner.append(aside)
            sides[aside][2] += weight
            linked.append(in_links)
            inside.append(article)
        parts, weight, in_links = [], 0, 0

    at, end, markup = 0, len(page), _MARKUP
    opened: Counter[str] = Counter()    # how many elements of each name are on the stack
    unclosed: set[str] = set()          # names without a closing tag in the rest of the page
    while at < end:
        m = markup.search(page, at)
        if m and m[2] and not m[4] and markup is _MARKUP:
            markup = _LOOSE
            m = markup.search(page, m.start())
        if m and m[2] and not m[4]:
            m = None        # no tag ends after this point
        stop = m.start() if m else end
        if stop > at:
            parts.append(page[at:stop])
            if link:
                in_links += stop - at
            else:
                weight += stop - at
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        if m[1]:
            closed = "" if opened[name] else name
            while closed != name:
                closed, aside, article = stack.pop()
                opened[closed] -= 1
            link = link and name != "a"
            continue
        if name == "a":
            link = True
        if name in RAW or name in HIDDEN:
            close = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*+>", re.I).search(page, at)
            if not close:
                unclosed.add(name)
            at = close.end() if close else end if name in RAW else at
            continue
        if name in VOID or name in INLINE or m[3].endswith("/"):
            continue
        stack.append((name, aside, article))
        opened[name] += 1
        named = " ".join(next(filter(None, g), "") for g in _NAMED.findall(m[3]))
        by_tag = name in SIDE and name != "form" or name == "header" and not article
        if by_tag or name == "form" or name not in WHOLE and named and names_side_text(named):
            sides.append([aside, int(by_tag), 0, 0])
            aside = len(sides) - 1
        if name in ("article", "main"):
            sides[aside][3] += 1
            article = True
    flush()
    for around, _, own, held in reversed(sides[1:]):
        sides[around][2] += own
        sides[around][3] += held
    # A form or named element around most of the text and every article is the page's frame.
    _, _, letters, articles = sides[0]
    beside = [False]
    for around, by_tag, own, held in sides[1:]:
        beside.append(beside[around] or bool(by_tag) or 2 * own <= letters or held < articles)
    return lines, [-1 if beside[k] else w for k, w in zip(owner, weights)], linked, inside


def stretches(weights: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(first line, end) of the text between each surge of the window sums and the next dive."""
    # Sums over each line and the ones after it: a surge is a rise from zero, a dive a fall to it.
    sums = np.convolve(weights, np.ones(window, np.int64))[window - 1:]
    turns = np.diff(np.concatenate([[0], (sums > 0).astype(np.int8), [0]]))
    runs = zip(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1))
    return [tuple(a + np.flatnonzero(weights[a:b])[[0, -1]] + (0, 1)) for a, b in runs]


def main_text(page: str, window: int = 3, extra: int = 2) -> str:
    """The article of one page; its lines are joined by one space. Text in article and main
    elements weighs ``extra`` times as much as other text."""
    lines, weights, linked, inside = lines_of(page)
    w, links, marked = np.array(weights, np.int64), np.array(linked, np.int64), np.array(inside, bool)
    side, w = w < 0, np.maximum(w, 0)
    if not w.any():
        return ""
    links[side] = 0
    found = [(a, b, mark, factor * w[a:b][marked[a:b] == mark].sum(), links[a:b][marked[a:b] == mark].sum())
             for mark, factor in ((True, extra), (False, 1)) for a, b in stretches(w * (marked == mark), window)]
    _, _, main, most, _ = max(found, key=lambda s: s[3])
    keep = np.zeros(len(lines), bool)
    for a, b, mark, total, in_links in found:
        # Lists of links are page furniture. So is light text beside a marked article.
        if total == most or (mark if main else total >= in_links) or main and total >= in_links and 5 * total >= most:
            keep[a:b] |= marked[a:b] == mark
    return " ".join(lines[i] for i in np.flatnonzero(keep & ~side))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html; other columns are ignored): page_id,
    url, text and n_chars (code points). Null, empty and text-free pages give an empty text."""
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    return by_batches(pages.select("page_id", "url", "html"), _extract,
                      f"page_id {types['page_id']}, url {types['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
