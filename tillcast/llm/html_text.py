"""Main text of web pages.

A page is cut into flat blocks of text. A decision tree judges each block by its
word count and link density, those of the blocks before and after it, and whether
the page marks its place as content (``article``, ``main``) or as frame (menus,
footers, sidebars, notices, adverts, forms, comments). The tree is grown from the
small labelled table below. Inside articles, too, it leaves out runs of links.

Defined cases: a null or empty page has an empty text; elements whose end tag may be
left out end where the next one of their kind, or the element around them, does; a
script or style that is never closed ends with the page; repeated rows get equal texts.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.common import map_rows, read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)

#: Elements whose content is never text of the page. All but the first row hold markup;
#: without an end tag, only their start tag is passed over.
RAW = set("script style title textarea iframe".split())
SILENT = RAW | set("noscript template svg math select datalist button object canvas audio video".split())
#: Elements that end, without an end tag, where one of these starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "optgroup": {"optgroup"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
#: Elements that belong to the line around them; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
             "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FRAME_TAGS, SOFT_FRAME_TAGS, MAIN_TAGS = {"nav", "footer", "aside", "dialog", "option"}, {"header", "form"}, {"article", "main"}
#: Words in class, id and role that mark a part of the frame.
FRAME_WORDS = set("ad ads advert advertisement adverts sponsor sponsored promo comment comments disqus replies "
                  "cookie cookies consent gdpr popup modal newsletter nav navbar navigation menu breadcrumb "
                  "breadcrumbs pagination sidebar footer contentinfo complementary alert notice share social "
                  "related widget".split())
SOFT_FRAME_WORDS = set("header banner masthead search login signup subscribe toolbar".split())
#: Words that may stand beside them, as in ``ad-slot`` or ``site-footer``. A name with any
#: other word, as in ``ad-hoc-query`` or ``social-history``, tells nothing.
PART_WORDS = set("area bar bottom box block btn button buttons content count fixed float form group head heading icon icons "
                 "inline inner item items js left lg link links list md middle native nested outer overlay panel policy post "
                 "posts primary right row secondary section site slot sm sticky tag text title top unit widgets wp zone".split())

FRAME, PLAIN, MAIN = -1, 0, 1

#: Words, link density; the same of the block before and after; place; whether it is main text.
LABELLED = [
    (6, 0.0, 0, 0.0, 40, 0.0, MAIN, 1), (1, 0.0, 30, 0.0, 25, 0.0, MAIN, 1), (85, 0.0, 6, 0.0, 60, 0.1, MAIN, 1),
    (2, 0.0, 50, 0.0, 4, 0.0, MAIN, 1), (35, 0.2, 12, 0.0, 0, 0.0, MAIN, 1), (9, 0.0, 1, 1.0, 0, 0.0, MAIN, 1),
    (3, 0.0, 2, 0.0, 5, 1.0, MAIN, 1), (14, 0.4, 20, 0.0, 33, 0.0, MAIN, 1), (4, 1.0, 45, 0.0, 38, 0.0, MAIN, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, MAIN, 1), (150, 0.0, 0, 0.0, 0, 0.0, MAIN, 1), (5, 0.0, 8, 0.0, 7, 0.0, MAIN, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, FRAME, 0), (8, 0.0, 2, 1.0, 12, 0.0, FRAME, 0), (30, 0.0, 3, 0.5, 6, 0.0, FRAME, 0),
    (60, 0.0, 25, 0.0, 40, 0.0, FRAME, 0), (12, 0.1, 70, 0.0, 0, 0.0, FRAME, 0), (4, 0.0, 0, 0.0, 5, 0.5, FRAME, 0),
    (110, 0.0, 4, 0.0, 90, 0.0, FRAME, 0), (2, 0.0, 2, 0.0, 3, 0.0, FRAME, 0), (18, 0.3, 16, 0.0, 20, 0.0, FRAME, 0),
    (3, 1.0, 2, 1.0, 4, 1.0, MAIN, 0), (6, 1.0, 5, 1.0, 3, 1.0, MAIN, 0), (2, 1.0, 4, 1.0, 60, 0.0, MAIN, 1),
    (45, 0.0, 5, 0.0, 50, 0.0, PLAIN, 1), (70, 0.1, 45, 0.0, 3, 1.0, PLAIN, 1), (22, 0.0, 2, 1.0, 35, 0.0, PLAIN, 1),
    (18, 0.0, 30, 0.0, 2, 1.0, PLAIN, 1), (28, 0.2, 0, 0.0, 0, 0.0, PLAIN, 1), (7, 0.0, 1, 1.0, 48, 0.0, PLAIN, 1),
    (5, 0.0, 40, 0.0, 52, 0.0, PLAIN, 1), (1, 0.0, 64, 0.0, 31, 0.0, PLAIN, 1), (9, 0.0, 3, 1.0, 26, 0.0, PLAIN, 1),
    (12, 0.0, 38, 0.0, 19, 0.0, PLAIN, 1), (4, 0.0, 3, 0.0, 5, 0.0, PLAIN, 1), (2, 0.0, 6, 0.0, 1, 0.0, PLAIN, 1),
    (3, 0.0, 0, 0.0, 7, 0.0, PLAIN, 1), (1, 0.0, 1, 1.0, 2, 0.0, PLAIN, 1), (6, 0.0, 5, 0.0, 0, 0.0, PLAIN, 1), (8, 0.0, 9, 0.0, 2, 1.0, PLAIN, 1),
    (1, 1.0, 1, 1.0, 2, 1.0, PLAIN, 0), (3, 1.0, 0, 0.0, 2, 1.0, PLAIN, 0), (2, 1.0, 55, 0.0, 3, 1.0, PLAIN, 0),
    (25, 0.9, 3, 1.0, 4, 1.0, PLAIN, 0), (16, 0.7, 20, 0.8, 30, 0.0, PLAIN, 0), (4, 0.0, 2, 1.0, 3, 1.0, PLAIN, 0),
    (5, 0.5, 35, 0.0, 2, 1.0, PLAIN, 0), (2, 0.0, 1, 1.0, 4, 1.0, PLAIN, 0), (3, 1.0, 2, 1.0, 44, 0.0, PLAIN, 0),
]


class Block(NamedTuple):
    text: str
    words: int
    links: float
    place: int


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree by Gini impurity: a label, or (feature, limit, up to it, above)."""
    if depth == 0 or labels.min() == labels.max():
        return int(2 * labels.sum() >= len(labels))

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = [(impurity(labels[low]) + impurity(labels[~low]), feature, limit)
              for feature in range(rows.shape[1])
              for values in [np.unique(rows[:, feature])]
              for limit in (values[:-1] + values[1:]) / 2 for low in [rows[:, feature] <= limit]]
    if not splits:
        return int(2 * labels.sum() >= len(labels))
    _, feature, limit = min(splits)
    low = rows[:, feature] <= limit
    return (feature, float(limit), grow_tree(rows[low], labels[low], depth - 1),
            grow_tree(rows[~low], labels[~low], depth - 1))


def decide(tree: tuple | int, row: tuple) -> int:
    while not isinstance(tree, int):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def _place(tag: str, attributes: str, around: tuple[int, bool]) -> tuple[int, bool]:
    """The place of an element's content, and whether elements inside it keep it."""
    place, fixed = around
    if fixed:
        return around
    marks = set()
    for name, value in ATTRIBUTE.findall(attributes) if tag not in ("html", "head", "body") else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or (
                name == "style" and re.search(r"display\s*:\s*none", value)):
            return FRAME, True
        if name in ("class", "id", "role"):
            for word in value.split():
                parts = set(re.findall("[a-z]+", word))
                named = parts & (FRAME_WORDS | SOFT_FRAME_WORDS | {"main"})
                if parts - named <= PART_WORDS:
                    marks |= named
    if tag in FRAME_TAGS or marks & FRAME_WORDS:
        return FRAME, True
    if tag in MAIN_TAGS or "main" in marks and tag != "a":
        return MAIN, False
    if place != MAIN and (tag in SOFT_FRAME_TAGS or marks & SOFT_FRAME_WORDS) or tag == "form":
        return FRAME, False
    return around


def text_blocks(page: str) -> list[Block]:
    """The flat blocks of a page in order, with references decoded."""
    blocks, held, linked = [], [], []
    stack, in_link, at = [("", (PLAIN, False))], False, 0

    def add(text: str) -> None:
        if text:
            held.append(text)
            if in_link:
                linked.append(text)

    def end_block() -> None:
        words = html.unescape("".join(held)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), stack[-1][1][0]))
        held.clear()
        linked.clear()

    while match := TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        closing, tag = match[1], match[2].lower()
        if tag in SILENT:
            if not closing and not match[3].endswith("/>"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in RAW else at
            add(" ")
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        elif tag not in INLINE:
            end_block()
            in_link = False
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth:
                    del stack[depth:]
            elif tag not in VOID and not match[3].endswith("/>"):
                while stack[-1][0] in ("p", "option") or tag in ENDED_BY.get(stack[-1][0], ()):
                    stack.pop()
                stack.append((tag, _place(tag, match[3], stack[-1][1])))
    add(page[at:])
    end_block()
    return blocks


def main_text(page: str | None, tree: tuple | int) -> str:
    """The blocks that the tree takes for main text, one a line."""
    blocks = text_blocks(page or "")
    edge = Block("", 0, 0.0, PLAIN)
    around = zip([edge, *blocks], blocks, [*blocks[1:], edge])
    return "\n".join(b.text for a, b, c in around
                     if decide(tree, (b.words, b.links, a.words, a.links, c.words, c.links, b.place)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each page."""
    table = np.array(LABELLED, float)
    tree = grow_tree(table[:, :-1], table[:, -1])
    kind = pages.schema["page_id"].dataType.simpleString()

    def one(page_id, url, page):
        text = main_text(page, tree)
        yield page_id, url, text, len(text)

    return map_rows(pages, ["page_id", "url", "html"], f"page_id {kind}, url string, text string, n_chars long",
                    lambda: one)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page, without the frame around it."""
    return extract_text(read(spark, source_dir, "pages"))
