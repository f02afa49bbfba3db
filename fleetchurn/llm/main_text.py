"""The main text of web pages, by classifying flat blocks of text.

A page is cut into blocks at every element that breaks a line.  A block is
described by its number of words and share of linked words, the same of its
neighbours, and where it stands in the page.  A decision tree, trained on the
small labelled table below, tells the blocks of the article from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks with known labels, as read off typical pages.  ``place`` is 1 inside an article element, 0 outside it,
#: and 0.5 on pages where none holds the text; ``aside`` is 1 in menus, footers, adverts, notices, forms and the like.
LABELLED = """
words linked before before_linked after after_linked place aside main
8     0.0    0      0.0           60    0.0          1     0     1
60    0.0    8      0.0           45    0.1          1     0     1
1     0.0    60     0.0           45    0.0          1     0     1
2     0.0    1      0.0           1     0.0          1     0     1
45    0.1    60     0.0           0     0.0          1     0     1
4     1.0    50     0.0           30    0.0          1     0     1
12    0.9    40     0.1           25    0.0          1     0     1
3     0.0    0      0.0           0     0.0          1     0     1
300   0.0    5      0.0           0     0.0          1     0     1
30    0.0    10     0.0           4     1.0          1     0     1
20    0.0    50     0.0           12    0.9          1     0     1
5     0.0    6      1.0           3     1.0          1     0     1
10    0.0    0      0.0           8     1.0          1     0     1
3     1.0    4      1.0           3     1.0          1     0     1
2     1.0    3      1.0           0     0.0          1     0     1
5     1.0    0      0.0           8     0.0          1     1     0
25    0.0    60     0.0           30    0.0          1     1     0
3     0.3    45     0.0           0     0.0          1     1     0
90    0.0    80     0.0           60    0.0          1     1     0
6     1.0    0      0.0           9     1.0          0     1     0
12    0.0    6      1.0           40    0.0          0     1     0
80    0.0    10     0.5           40    0.0          0     1     0
9     0.2    45     0.0           0     0.0          0     1     0
7     1.0    0      0.0           8     0.0          0     0     0
15    0.0    6      1.0           60    0.0          0     0     0
60    0.0    45     0.0           10    0.5          0     0     0
2     0.0    60     0.0           0     0.0          0     0     0
70    0.0    9      0.0           40    0.0          0.5   0     1
9     0.0    2      1.0           70    0.0          0.5   0     1
40    0.1    70     0.0           5     1.0          0.5   0     1
3     0.0    60     0.0           50    0.0          0.5   0     1
5     0.2    80     0.1           40    0.0          0.5   0     1
18    0.0    30     0.0           0     0.0          0.5   0     1
50    0.0    40     0.0           5     1.0          0.5   0     1
35    0.1    3      1.0           4     1.0          0.5   0     1
1     1.0    50     0.0           0     0.0          0.5   0     0
1     1.0    50     0.0           1     0.0          0.5   0     0
25    0.0    0      0.0           0     0.0          0.5   0     1
6     1.0    0      0.0           8     1.0          0.5   0     0
4     1.0    60     0.0           3     1.0          0.5   0     0
20    0.9    5      1.0           7     1.0          0.5   0     0
14    0.8    40     0.0           12    0.9          0.5   0     0
3     0.0    4      1.0           5     1.0          0.5   0     0
2     0.0    3      1.0           2     0.5          0.5   0     0
60    0.0    50     0.0           40    0.0          0.5   1     0
8     0.0    60     0.0           5     1.0          0.5   1     0
5     1.0    3      1.0           4     0.0          0.5   1     0
55    0.0    65     0.0           4     1.0          0.5   0     1
45    0.0    50     0.0           12    0.0          0.5   0     1
12    0.0    45     0.0           14    0.0          0.5   1     0
14    0.0    60     0.0           9     0.0          1     1     0
"""

#: Elements whose content is never text of the page.
HIDDEN = "script style template noscript title svg math iframe object canvas audio video select textarea button head"
#: Elements that hold the article.
ARTICLE = {"article", "main"}
#: Elements around it.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset", "label"}
#: Names in class, id and role attributes that mark what is not the article.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice popup modal overlay newsletter subscribe signup login comment comments reply replies disqus respond "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead toolbar related "
    "recommended share sharing social widget complementary contentinfo search alert teaser teasers".split()
)
#: The names among them that an article element can have: comments and teasers are often articles of their own.
ASIDE_ARTICLES = set(
    "ad advert advertisement sponsored promo comment comments reply replies related recommended teaser teasers".split()
)
#: What a compound name may have besides: "site-footer" is a footer, but "has-sidebar" is a page with a sidebar.
BESIDE_NAMES = set(
    "site main page global top bottom primary secondary post entry article user list item box bar container wrapper wrap "
    "inner block section area slot unit card body text title form links link buttons button icons posts articles stories".split()
)
#: Beginnings of names that mark comments, notices and sign-ups whatever words stand beside them ...
ASIDE_STEMS = ("comment", "cookie", "newsletter", "disqus")
#: ... but for these: "has-comments" is said of a page.
OF_THE_PAGE = {"has", "with", "without", "no"}
#: Elements that stay within a line; all others break it.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b(?:[^>]*+)>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none", re.I)
_FORM_END = re.compile(r"</form", re.I)
_HIDDEN = set(HIDDEN.split())


class Block(NamedTuple):
    """A stretch of text without line breaks: its text, linked words and place."""

    text: str
    linked: int
    inside: bool
    aside: bool


class _Open(NamedTuple):
    """An open element and what holds within it."""

    tag: str
    inside: bool
    aside: bool
    hidden: bool


@lru_cache(1 << 12)
def _marks(attributes: str) -> tuple[frozenset[str], bool]:
    """The names in an element's class, id and role, and whether it is hidden."""
    own: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        own.setdefault(name.lower(), "".join(values))
    names = " ".join(own.get(x, "") for x in ("class", "id", "role")).lower().split()
    hidden = "hidden" in own or own.get("aria-hidden", "").lower() == "true" or bool(_UNSEEN_STYLE.search(own.get("style", "")))
    return frozenset(names), hidden


def _named(attributes: str, names: set[str]) -> bool:
    """Whether a class, id or role is one of ``names``, alone or with words that leave its meaning."""
    for name in _marks(attributes)[0]:
        parts = {x for x in re.split(r"[^a-z0-9]+", name) if x and not x.isdigit()}
        if not parts.isdisjoint(names) and parts <= ASIDE_NAMES | BESIDE_NAMES:
            return True
        if parts.isdisjoint(OF_THE_PAGE) and any(x.startswith(ASIDE_STEMS) for x in parts):
            return True
    return False


def _opened(tag: str, more: str, around: _Open, wraps_page: bool = False) -> _Open:
    aside = around.aside or (tag in ASIDE and not wraps_page) or (tag == "header" and not around.inside)
    if more and not aside and tag not in ("main", "body", "html"):
        aside = _named(more, ASIDE_ARTICLES if tag == "article" else ASIDE_NAMES)
    hidden = around.hidden or tag in _HIDDEN or bool(more and _marks(more)[1])
    return _Open(tag, around.inside or tag in ARTICLE, aside, hidden)


def _wraps_page(page: str, start: int) -> bool:
    """Whether the form that starts here holds most of the page, as on sites built around one form."""
    end = _FORM_END.search(page, start)
    return 2 * ((end.start() if end else len(page)) - start) > len(page)


def text_blocks(page: str | None) -> list[Block]:
    """The visible blocks of a page, in order; broken and unclosed markup is taken as it comes."""
    blocks: list[Block] = []
    texts: list[str] = []
    links: list[str] = []
    stack = [_Open("", False, False, False)]
    in_link = False

    def close_block() -> None:
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                blocks.append(Block(text, len(html.unescape("".join(links)).split()), stack[-1].inside, stack[-1].aside))
            texts.clear()
            links.clear()

    for token in _TOKEN.finditer(page or ""):
        if (text := token["text"]) is not None:
            if not stack[-1].hidden:
                texts.append(text)
                if in_link:
                    links.append(text)
            continue
        if token["tag"] is None:  # a comment, declaration, script or style
            continue
        tag = token["tag"].lower()
        if tag == "a":
            in_link = not token["close"]
            links.append(" ")
        if tag == "br":
            texts.append(" ")
        if tag in INLINE:
            if tag in VOID or not (token["more"] or any(x.tag == tag for x in stack[1:])):
                continue
            # an inline element can be hidden or an advert, too
            if not token["close"] and not (_marks(token["more"])[0] or _marks(token["more"])[1]):
                continue
            if not token["close"] and _opened(tag, token["more"], stack[-1])[1:] == stack[-1][1:]:
                continue
        close_block()
        if tag in VOID:
            continue
        if not token["close"]:
            if stack[-1].tag == "p" and tag not in INLINE:
                stack.pop()
            if not token["more"].endswith("/"):
                stack.append(_opened(tag, token["more"], stack[-1], tag == "form" and _wraps_page(page, token.start())))
        else:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in ARTICLE | ASIDE and tag in INLINE | {"p"}:
                    break
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block with the columns of the labelled table."""
    words = np.array([len(b.text.split()) for b in blocks], dtype=float)
    linked = np.array([b.linked for b in blocks]) / words
    running = words * (1 - linked)
    inside, aside = np.array([b.inside for b in blocks]), np.array([b.aside for b in blocks])
    # teasers and comments can be articles, too, beside a text that is in none
    held = inside & ~aside
    article = held.any() and running[held].sum() >= running[~inside & ~aside].sum()
    place = [float(b.inside) if article else 0.5 for b in blocks]
    before = [np.r_[0, x[:-1]] for x in (words, linked)]
    after = [np.r_[x[1:], 0] for x in (words, linked)]
    return np.column_stack([words, linked, *before, *after, place, aside])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree by Gini impurity: a label, or (column, limit, tree below or at it, tree above)."""
    if depth == 0 or len(set(labels)) == 1:
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for column in reversed(range(rows.shape[1])):  # where the block stands is tried first
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, column, limit)
    _, column, limit = best
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, column] <= limit
    return column, float(limit), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, limit, below, above = tree
    return np.where(rows[:, column] <= limit, classify(below, rows), classify(above, rows))


@cache
def trained_tree():
    """The tree grown from the labelled table."""
    table = np.array([line.split() for line in LABELLED.strip().splitlines()[1:]], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there are none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, good in zip(blocks, classify(trained_tree(), block_features(blocks)), strict=True) if good)


def extracted(page: Column) -> Column:
    """Column of main texts for a column of pages."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype="object")

    return texts(page)


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    ``n_chars`` counts code points.  Null, empty and text-free pages have an empty text.
    """
    return pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), extracted(F.col(page)).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))
