"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags.  Each block is described by its word count and link density,
those of its neighbours, and the kind of element around it; a decision tree trained on a small labelled
table decides which blocks belong to the article.
"""

from __future__ import annotations

import re
import sys
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The extractor runs in Python workers; pickled by value it needs no package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements that stay inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|iframe|object|title|head"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PAGE_PARTS = frozenset("nav aside footer form menu dialog".split())
ARTICLE_PARTS = frozenset("article main".split())
#: Words in class, id or role that mark a part around the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside a mark in one name, as in "site-footer" or "comment-list".
BESIDE_MARKS = frozenset(
    "area bar block bottom box container content global inner left links list main mobile outer page panel posts primary right "
    "row secondary section site text top wrap wrapper".split()
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>]*/>|.*?(?:</\1\s*>|(?=<body\b)|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_page_part")
#: Labelled blocks: the features in the order above, then 1 for article text and 0 for anything else.
LABELLED = (
    # paragraphs, headings and short lines of marked articles
    (6, 0.0, 9, 0.0, 40, 0.0, 1, 0, 1), (45, 0.0, 6, 0.0, 80, 0.0, 1, 0, 1), (1, 0.0, 30, 0.0, 25, 0.0, 1, 0, 1),
    (2, 1.0, 60, 0.1, 40, 0.0, 1, 0, 1), (120, 0.1, 1, 0.0, 0, 0.0, 1, 0, 1), (3, 0.0, 0, 0.0, 4, 0.0, 1, 0, 1),
    (12, 0.0, 1, 1.0, 7, 0.2, 1, 0, 1), (30, 0.4, 22, 0.0, 9, 0.5, 1, 0, 1), (3, 0.0, 50, 0.0, 2, 0.0, 1, 0, 1),
    (28, 0.0, 40, 0.0, 2, 1.0, 1, 0, 1), (1, 0.0, 3, 0.0, 0, 0.0, 1, 0, 1), (9, 0.0, 2, 1.0, 1, 1.0, 1, 0, 1),
    (4, 1.0, 0, 0.0, 1, 1.0, 1, 0, 1), (2, 0.5, 4, 0.9, 3, 0.9, 1, 0, 1), (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1),
    # menus, adverts, notices, forms, sidebars, footers and reader comments, in or beside an article
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 9, 0.0, 0, 1, 0), (9, 0.0, 1, 1.0, 6, 0.0, 0, 1, 0),
    (35, 0.0, 80, 0.0, 20, 0.0, 1, 1, 0), (20, 0.2, 35, 0.0, 0, 0.0, 0, 1, 0), (60, 0.0, 12, 0.5, 50, 0.0, 0, 1, 0),
    (4, 0.0, 90, 0.0, 3, 0.5, 1, 1, 0), (8, 0.5, 45, 0.0, 0, 0.0, 0, 1, 0),
    # pages without marked parts: long text with few links is the article, and short text next to it
    (40, 0.0, 5, 0.0, 35, 0.0, 0, 0, 1), (25, 0.1, 60, 0.0, 3, 0.9, 0, 0, 1), (70, 0.0, 2, 1.0, 55, 0.1, 0, 0, 1),
    (18, 0.0, 30, 0.0, 41, 0.0, 0, 0, 1), (5, 0.0, 40, 0.0, 52, 0.0, 0, 0, 1), (7, 0.0, 4, 0.9, 48, 0.0, 0, 0, 1),
    (22, 0.2, 19, 0.1, 28, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (3, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0), (2, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (14, 0.9, 4, 1.0, 5, 0.8, 0, 0, 0),
    (25, 0.8, 30, 0.0, 6, 1.0, 0, 0, 0), (6, 0.0, 3, 1.0, 4, 0.0, 0, 0, 0), (5, 0.5, 45, 0.0, 0, 0.0, 0, 0, 0),
    (40, 0.9, 12, 0.7, 33, 0.9, 0, 0, 0), (4, 0.0, 2, 0.5, 0, 0.0, 0, 0, 0), (1, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0),
    (2, 1.0, 0, 0.0, 45, 0.1, 0, 0, 0), (1, 1.0, 50, 0.0, 0, 0.0, 0, 0, 0), (3, 1.0, 70, 0.0, 40, 0.0, 0, 0, 0),
)


def train_tree(rows: list[tuple]) -> tuple | int:
    """A decision tree by Gini impurity: (feature, limit, tree for at most the limit, tree for more) or a label."""
    labels = [r[-1] for r in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            left, right = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            splits.append((impurity(left) + impurity(right), -feature, limit, left, right))
    if not splits:
        return int(2 * sum(labels) >= len(labels))
    _, feature, limit, left, right = min(splits, key=lambda s: s[:3])
    return (-feature, limit, train_tree(left), train_tree(right))


def classify(tree: tuple | int, features: tuple) -> int:
    while not isinstance(tree, int):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def names_page_part(attributes: str) -> bool:
    """Whether a class, id or role names a part around the article.

    A name counts as a whole: "site-footer" is a footer, "has-sidebar" and "related-work" name other things.
    """
    for name in " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & MARKS and words <= MARKS | BESIDE_MARKS:
            return True
    return False


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """Blocks in page order: text, words, link density, whether inside an article, whether inside a page part."""
    blocks, parts, linked = [], [], 0
    open_elements: list[tuple[str, int, int]] = [("", 0, 0)]  # name, in article, in page part
    in_link = False
    articles = 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(1.0, linked / words), *open_elements[-1][1:]))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.split()) if in_link else 0

    at = 0
    for tag in TOKEN.finditer(html):
        if tag.start() > at:
            add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        if not name:
            continue
        close_block()
        in_link = False
        if open_elements[-1][0] == "p":  # a paragraph ends where the next block begins
            open_elements.pop()
        if tag[2]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if depth:
                del open_elements[depth:]
        elif name not in VOID:
            _, article, part = open_elements[-1]
            if name in ARTICLE_PARTS and not articles and not any(e[0] in ("nav", "aside", "footer") for e in open_elements):
                part = 0  # a form or a named wrapper around the page's first article says nothing about it
            articles += name in ARTICLE_PARTS
            article = int(article or name in ARTICLE_PARTS)
            if name not in ("html", "body", "main"):
                marked = "=" in tag[4] and names_page_part(tag[4])
                part = int(part or marked or name in PAGE_PARTS or name == "header" and not article)
            open_elements.append((name, article, part))
    add(html[at:])
    close_block()
    return blocks


def extract(html: str | None, tree: tuple | int) -> str:
    blocks = text_blocks(html or "")
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    kept = [b[0] for i, b in enumerate(blocks) if classify(tree, (*b[1:3], *around[i], *around[i + 2], *b[3:]))]
    return "\n".join(kept)


def main_text(html: Column) -> Column:
    """The article of a page: one line per block, character references decoded, white space collapsed.

    Null and empty pages, and pages without article text, give an empty string.
    """
    tree = train_tree(list(LABELLED))

    @F.udf("string", useArrow=False)
    def article(page: str | None) -> str:
        return extract(page, tree)

    return article(html)
