"""The main text of web pages, found by tag-path ratios.

Texts that a page shows in the same way have the same path of tags from the root.  An
article's paragraphs share a path that holds much text and punctuation for each of
its blocks; menus, teasers and captions have paths with little.  Both ratios are taken
per path, smoothed in page order, multiplied and held against a threshold.  What the
markup itself says (``nav``, ``footer``, a class "comments") weighs the paths before
that.  The element that holds most of the chosen text is the article; its headings,
lists and short paragraphs then come along.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Never part of a page's visible prose.
SILENT = frozenset("audio button canvas datalist dialog embed head iframe input map math meter noframes noscript object option "
                   "progress script select style svg template textarea title video".split())
FURNITURE_TAGS = frozenset("aside footer form menu nav".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                            "toolbar".split())
# Words in a class or id that name what surrounds an article.
COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
FURNITURE_WORDS = COMMENTS | frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo "
    "promoted promotion recommended related search share sharing shares sidebar signup social sponsor sponsored sponsors subscribe "
    "subscription tags toolbar topbar widget".split())
HEADER_WORDS = frozenset(["header"])
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
WHOLE = frozenset(["html", "body", "main", "article"])
# An opened element of the first kind ends an open one of the second within the given elements.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PLAIN, FURNITURE, CONTENT = 0, 1, 2


@functools.lru_cache(maxsize=20_000)
def role_of(tag: str, attributes: tuple[tuple[str, str | None], ...], in_content: bool) -> int:
    """Whether an element is furniture, content or neither by its tag and attributes."""
    given = {k: v or "" for k, v in attributes}
    if tag in SILENT or tag in FURNITURE_TAGS or given.get("role", "").lower() in FURNITURE_ROLES:
        return FURNITURE
    if "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
        return FURNITURE
    words = {w.lower() for w in _WORDS.findall(" ".join(given.get(k, "") for k in ("class", "id", "itemprop")))}
    if words & (COMMENTS if tag == "article" else frozenset() if tag in WHOLE else FURNITURE_WORDS):
        return FURNITURE
    if (tag == "header" or words & HEADER_WORDS) and not in_content and not words & CONTENT_WORDS and tag not in WHOLE:
        return FURNITURE
    return CONTENT if tag in ("article", "main") or given.get("role") == "main" or words & CONTENT_WORDS and tag != "body" else PLAIN


class PageBlocks(HTMLParser):
    """The blocks of text of a page, each with its path and the elements around it.

    After ``close()``, ``blocks`` holds ``(text, path, element, linked characters)`` and
    ``elements`` each element's parent, tag, path and whether it is content.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[int, str, int, bool]] = [(-1, "", 0, False)]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int]] = [("", 0)]
        self.opened: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, int, int]] = []
        self.furniture = self.links = self.linked = 0
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            element = next(e for _, e in reversed(self.open) if e >= 0)
            if text:
                self.blocks.append((text, self.elements[element][2], element, self.linked))
            self.text, self.linked = [], 0

    def _close_to(self, depth: int) -> None:
        """Close all elements from this depth on."""
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self._end_block()
        for tag, element in self.open[depth:]:
            self.furniture -= element < 0
            self.links -= tag == "a" and element >= 0
            self.opened[tag] -= 1
        del self.open[depth:]

    def _innermost(self, tags: set[str], within: set[str]) -> int:
        """Depth of the innermost open element with one of the tags, unless it lies outside of one that bounds it; else 0."""
        for depth in range(len(self.open) - 1 if any(self.opened[t] for t in tags) else 0, 0, -1):
            tag = self.open[depth][0]
            if tag in tags:
                return depth
            if tag in within:
                break
        return 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            ended, within = ENDS.get(tag, ({"p"}, {"table", "button", "object"}))
            depth = self._innermost({"p"}, {"table", "button", "object"}) or self._innermost(ended, within)
            if depth:
                self._close_to(depth)
            self._end_block()
        if tag in VOID:
            return
        self.opened[tag] += 1
        if self.furniture:
            # Within furniture, only the tags are followed.
            self.furniture += 1
            self.open.append((tag, -1))
            return
        above = self.open[-1][1]
        role = PLAIN if tag in INLINE and not attributes else role_of(tag, tuple(attributes), self.elements[above][3])
        if role == FURNITURE:
            self.furniture = 1
            self.open.append((tag, -1))
        elif tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, above))
        else:
            kind = next((v for k, v in attributes if k == "class"), None)
            path = self.paths.setdefault((self.elements[above][2], f"{tag}.{kind}" if kind else tag), len(self.paths) + 1)
            self.elements.append((above, tag, path, self.elements[above][3] or role == CONTENT))
            self.open.append((tag, len(self.elements) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        for depth in range(len(self.open) - 1 if self.opened[tag] else 0, 0, -1):
            if self.open[depth][0] == tag:
                self._close_to(depth)
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break
        if tag not in INLINE:
            self._end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that never ends hides the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.furniture:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._close_to(1)
        self._end_block()


def _smoothed(values: np.ndarray) -> np.ndarray:
    """A weighted mean with the two neighbours on either side."""
    kernel = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
    padded = np.pad(values, 2, mode="edge")
    return np.convolve(padded, kernel, mode="valid")


def path_scores(paths: np.ndarray, lengths: np.ndarray, marks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each block, how much its path looks like prose.

    Characters and punctuation marks are averaged over all blocks of a path, smoothed in page order,
    multiplied, and averaged over the path again.
    """
    _, path, blocks = np.unique(paths, return_inverse=True, return_counts=True)
    per_path = lambda x: (np.bincount(path, x) / blocks)[path]
    fused = _smoothed(per_path(lengths * weights)) * _smoothed(per_path((marks + 0.1) * weights))
    return per_path(np.sqrt(fused))


# Part of the scores' standard deviation that a content path reaches, and the part of the chosen text that an article's element holds.
THRESHOLD, SHARE = 0.5, 0.8
CONTENT_WEIGHT = 4.0


def extract_text(html: str | None) -> str:
    """The article's blocks, in page order and separated by blank lines."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    if not page.blocks:
        return ""
    texts, paths, elements, linked = zip(*page.blocks)
    lengths, linked = np.array([len(t) for t in texts]), np.array(linked)
    marks = np.array([len(PUNCTUATION.findall(t)) for t in texts])
    prose = np.maximum(0, 1 - linked / lengths)
    weights = prose * np.where([page.elements[e][3] for e in elements], CONTENT_WEIGHT, 1.0)
    scores = path_scores(np.array(paths), lengths, marks, weights)
    chosen = (scores >= THRESHOLD * scores.std()) & (prose > 0.5)
    if not chosen.any():
        chosen = prose == prose.max()

    # Down from the root, as long as one element holds nearly all of the chosen text.
    held = np.zeros(len(page.elements))
    np.add.at(held, np.array(elements)[chosen], (lengths * weights + 1)[chosen])
    for element in range(len(held) - 1, 0, -1):
        held[page.elements[element][0]] += held[element]
    article, inside = 0, np.zeros(len(held), bool)
    for element in range(1, len(held)):
        parent, tag, _, _ = page.elements[element]
        if parent == article and tag not in PROSE and page.elements[article][1] != "article" and held[element] >= SHARE * held[0]:
            article = element
    inside[article] = True
    for element in range(article + 1, len(held)):
        inside[element] = inside[page.elements[element][0]]
    told = page.elements[article][3]
    keep = [inside[e] and (c or p > 0.5 and (told or page.elements[e][1] in PROSE)) for e, c, p in zip(elements, chosen, prose)]
    return "\n\n".join(text for text, kept in zip(texts, keep) if kept)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``<id_col>, <url_col>, text, n_chars``.

    White space within a block becomes one space and character references are decoded.  Pages that are
    null or empty or have no prose get an empty text.  Every row is judged alone, so repeated rows, null
    ids and null URLs stay as they are; other columns are dropped.
    """
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": [extract_text(h) for h in batch["html"]]})

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    found = rows.mapInPandas(extracted, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
