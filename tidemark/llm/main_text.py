"""The main text of web pages.

A page is read as a flat list of text blocks: what stands between two tags
that begin or end a paragraph, heading, list item, table row and so on. Each
block is described by its number of words and its share of linked words, by
those of its two neighbours, and by the kind of section around it. A decision
tree, learnt from a small table of labelled pages, says which blocks belong to the
article.

Scripts, styles, comments in the markup, form controls and the like are no
text. Character references are decoded, and white space within a block becomes
one space. Line breaks and table cells separate words, not blocks. Broken markup is read
as browsers do: open elements end with the one around them, and an
unclosed comment or script runs to the end of the page.

Null and empty pages, and pages without an article, have an empty text.
Repeated rows are read one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import read
from tidemark.llm.labelled_pages import PAGES

#: Elements whose content is no text of the page.
NO_TEXT = "script|style|template|noscript|iframe|textarea|title|select|button|svg|canvas|audio|video|object"
ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<(?:{NO_TEXT})(?=[\s/>]){ATTRIBUTES}>(?:(?<=/>)|.*?(?:</(?:{NO_TEXT})\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>|<[!?/][^>]*>|<[a-z!?/][^>]*\Z", re.DOTALL | re.IGNORECASE)

#: Elements that begin and end a block. Those in the second set stay open until their end tag, or that of an outer one.
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "hr", "caption", "figcaption", "summary", "legend", "pre", "address"}
SECTIONS = {"html", "head", "body", "article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "fieldset", "dialog", "search",
            "menu", "ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "blockquote", "figure", "details", "center", "hgroup"}
SPACES = {"br", "td", "th"}
SIDE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "dialog", "search", "menu"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "form"}

#: Words in the class or id of an element that say what it holds.
SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "masthead", "topbar", "footer", "copyright",
    "sidebar", "aside", "widget", "related", "recommended", "recommendations", "trending", "popular", "share", "sharing", "social",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "popup", "modal", "overlay", "paywall",
    "newsletter", "subscribe", "subscription", "signup", "login", "search",
    "comment", "comments", "reply", "replies", "respond", "disqus", "discussion",
}
MAIN_WORDS = {"article", "content", "post", "entry", "story", "main"}

#: Kinds of section: what the elements around a block say.
UNKNOWN, NAMED, ARTICLE = 0, 1, 2
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")


@lru_cache(maxsize=10_000)
def section_kind(name: str, attributes: str) -> tuple[int, bool]:
    """What an element says about its content: UNKNOWN, NAMED or ARTICLE, and whether it is beside the article."""
    given = {m[1].lower(): unescape((m[2] or "").strip("\"'")) for m in ATTRIBUTE.finditer(attributes)}
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", f"{given.get('class', '')} {given.get('id', '')}").lower().split()
    names = [n for n in names if not re.match(r"(?:has|no|with|without)[-_]", n)]
    words = {w for n in names for w in ([n] if name in ("article", "main") else [*re.split(r"[-_]+", n), re.sub(r"[-_]+", "", n)])}
    if name in ("html", "body"):
        return UNKNOWN, False
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display:\s*none", given.get("style", "")) is not None
    side = hidden or bool(words & SIDE_WORDS) or given.get("role", "").lower() in SIDE_ROLES or ("header" in words and not words & MAIN_WORDS)
    return ARTICLE if name in ("article", "main") or given.get("role") in ("article", "main") else NAMED if words & MAIN_WORDS else UNKNOWN, side


def blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """(text, words, linked words, kind of section, whether beside the article) of each block."""
    out: list[tuple[str, int, int, int, bool]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    # Open sections: name, kind, whether beside the article, whether only because of a form.
    held = [("", UNKNOWN, False, False)]
    count: dict[str, int] = {}
    leaf = (UNKNOWN, False)

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text) if "&" in text else text
        parts.append(text)
        if in_link:
            linked += len(text.split())

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            _, kind, side, _ = held[-1]
            out.append((" ".join(words), len(words), min(linked, len(words)), max(kind, leaf[0]), side or leaf[1]))
        parts.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        name, closes = m[2].lower(), m[1] == "/"
        if name == "a":
            in_link = not closes and "href" in m[3].lower()
        elif name in SPACES:
            parts.append(" ")
        elif name in LEAVES:
            end_block()
            leaf = (UNKNOWN, False) if closes or not m[3] else section_kind(name, m[3])
        elif name in SECTIONS:
            end_block()
            leaf = (UNKNOWN, False)
            if not closes:
                _, kind, side, form = held[-1]
                own, beside = section_kind(name, m[3])
                if own == ARTICLE and form:  # a form around the whole page
                    side = form = False
                in_form = name == "form" and not side and not beside
                beside |= name in SIDE_ELEMENTS and not (name == "header" and kind != UNKNOWN)
                held.append((name, max(kind, own), side or beside, form or in_form))
                count[name] = count.get(name, 0) + 1
            elif count.get(name):
                while True:
                    last = held.pop()[0]
                    count[last] -= 1
                    if last == name:
                        break
    add(page[at:])
    end_block()
    return out


def features(found: list[tuple[str, int, int, int, bool]]) -> np.ndarray:
    """Kind of section, beside the article, words and link density of each block; then those two of the one before and after."""
    own = np.array([(kind, side, words, linked / words) for _, words, linked, kind, side in found], np.float64).reshape(-1, 4)
    around = np.pad(own[:, 2:], ((1, 1), (0, 0)))
    return np.concatenate([own, around[:-2], around[2:]], axis=1)


Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """A decision tree that splits where the labels get purest (Gini), down to pure leaves."""
    best = None
    for feature in range(rows.shape[1]) if 0 < labels.sum() < len(labels) else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < limit
            impurity = sum(2 * part.sum() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(limit)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    below = rows[:, feature] < limit
    return feature, limit, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


def classify(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    below = rows[:, feature] < limit
    out = np.empty(len(rows), bool)
    out[below], out[~below] = classify(low, rows[below]), classify(high, rows[~below])
    return out


def learn(pages: str = PAGES) -> Tree:
    """Learn from pages with one labelled block a line.

    Each page is also shown without what stands before the article, behind it,
    or both, so that the edges of a page mean nothing by themselves, and with
    the article marked as one.
    """
    rows, labels = [], []
    for page in pages.strip().split("\n\n"):
        main = [line[0] == "+" for line in page.split("\n")]
        lines = [line[2:] for line in page.split("\n")]
        first, last = main.index(True), len(main) - 1 - main[::-1].index(True)
        marked = [("<article>" if i == first else "") + line + ("</article>" if i == last else "") for i, line in enumerate(lines)]
        for start, end, shown in itertools.product({0, first}, {last + 1, len(lines)}, (lines, marked)):
            found = blocks("\n".join(shown[start:end]))
            if len(found) != end - start:
                raise ValueError(f"{len(found)} blocks in {end - start} lines from: {lines[start]}")
            rows.append(features(found))
            labels += main[start:end]
    return grow(np.concatenate(rows), np.array(labels))


def article_text(page: str, tree: Tree) -> str:
    found = blocks(page)
    return "\n\n".join(b[0] for b, main in zip(found, classify(tree, features(found)), strict=True) if main)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of (page_id, url, html)."""
    tree = learn()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [article_text((page.as_py() or b"").decode("utf-8", "replace"), tree) for page in b.column("html").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the table."""
    return extract(read(spark, folder, "pages"))
