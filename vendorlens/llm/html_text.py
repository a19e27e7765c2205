"""Main text of web pages.

A page is read as a flat sequence of text blocks. Elements that by their tag, role or class are not
part of an article, such as menus, adverts and reader comments, are not read, and neither are
scripts. Each remaining block is described by its word count and link density, those of the
blocks before and after it, and how clearly it stands inside an article. A decision tree, trained
on the small labelled table below, tells which blocks are article text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vendorlens.llm.decision_tree import decide, train_tree

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("""script style title noscript template svg math iframe object canvas audio video select datalist nav footer
aside menu dialog button textarea""".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())

#: Words of class names, ids and roles. What the first list names stays out even around an article element, as lists of
#: comments or related articles often hold such elements; a wrapper named by the second may hold the page's own article.
NEVER_TEXT = frozenset("""comment comments reply replies discussion disqus respond related recommended recommendations
footer copyright contentinfo""".split())
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar
navigation breadcrumb breadcrumbs sidebar aside cookie cookies consent gdpr notice notices notification alert popup modal overlay
newsletter subscribe subscription signup login share sharing social pagination pager complementary search dialog""".split())
HEADER = frozenset("header masthead topbar".split())
#: A name with such a word tells how a page is laid out or filed, as in "has-sidebar" or "tag-cookies".
STATE = frozenset("has no with without is category tag open closed off".split())
WRAPPER = frozenset("wrap wrapper container layout grid".split())
ARTICLE = frozenset("article main content post entry story body".split())

#: Labelled blocks: article text or not, then words and links per word of the block, of the one
#: before and of the one after, and 1 if it stands in the main part of the page.
LABELLED = [
    (1, (60, 0.0, 45, 0.0, 80, 0.0, 1)), (1, (1, 0.0, 45, 0.0, 80, 0.0, 1)), (1, (9, 0.0, 5, 1.0, 70, 0.0, 1)),
    (1, (12, 1.0, 50, 0.0, 40, 0.0, 1)), (0, (3, 1.0, 4, 1.0, 4, 1.0, 1)), (1, (2, 0.0, 2, 0.0, 7, 0.2, 1)),
    (1, (150, 0.1, 9, 0.0, 8, 0.1, 1)), (1, (6, 0.5, 30, 0.1, 0, 0.0, 1)), (1, (4, 0.0, 0, 0.0, 0, 0.0, 1)),
    (1, (25, 0.0, 2, 1.0, 3, 0.5, 1)), (0, (1, 1.0, 1, 1.0, 1, 1.0, 1)), (1, (8, 0.0, 90, 0.0, 12, 0.0, 1)),
    (1, (60, 0.0, 45, 0.0, 80, 0.0, 0)), (1, (35, 0.1, 6, 0.0, 3, 1.0, 0)), (1, (90, 0.05, 2, 1.0, 2, 1.0, 0)),
    (1, (22, 0.0, 40, 0.0, 3, 0.0, 0)), (1, (18, 0.0, 0, 0.0, 0, 0.0, 0)), (1, (30, 0.2, 30, 0.2, 30, 0.2, 0)),
    (1, (5, 0.0, 60, 0.0, 50, 0.0, 0)), (1, (3, 0.0, 30, 0.0, 45, 0.0, 0)), (1, (6, 0.0, 1, 1.0, 50, 0.0, 0)),
    (0, (2, 1.0, 2, 1.0, 2, 1.0, 0)), (0, (6, 1.0, 30, 0.0, 5, 1.0, 0)), (0, (25, 0.9, 12, 0.9, 12, 0.8, 0)),
    (0, (40, 0.7, 2, 1.0, 60, 0.0, 0)), (0, (4, 0.0, 3, 1.0, 4, 1.0, 0)), (0, (3, 0.0, 2, 0.0, 2, 0.0, 0)),
    (0, (8, 0.6, 50, 0.0, 50, 0.0, 0)), (0, (5, 0.0, 4, 0.5, 2, 0.0, 0)), (0, (7, 0.0, 3, 0.0, 0, 0.0, 0)),
    # lists of links inside an article, and linked headlines, which other links may surround
    (0, (3, 1.0, 60, 0.0, 3, 1.0, 1)), (0, (9, 1.0, 8, 1.0, 9, 1.0, 1)), (0, (12, 1.0, 50, 0.0, 11, 1.0, 1)),
    (1, (8, 1.0, 1, 1.0, 2, 1.0, 1)), (1, (6, 1.0, 1, 1.0, 6, 0.4, 1)), (1, (9, 1.0, 3, 1.0, 40, 0.1, 1)),
    (1, (3, 1.0, 3, 1.0, 30, 0.0, 1)), (1, (10, 1.0, 1, 1.0, 3, 1.0, 1)), (1, (60, 0.3, 40, 0.1, 3, 1.0, 1)),
    # short lines before a text or between its parts
    (1, (30, 0.0, 3, 0.0, 5, 0.0, 0)), (1, (4, 0.0, 3, 0.0, 3, 0.0, 1)), (1, (200, 0.0, 3, 0.0, 50, 0.0, 1)),
    (1, (2, 0.0, 3, 1.0, 2, 0.0, 1)), (0, (3, 0.0, 1, 1.0, 1, 1.0, 0)), (0, (5, 0.0, 40, 0.0, 3, 0.0, 0)),
    (1, (9, 1.0, 6, 1.0, 2, 1.0, 1)), (1, (8, 1.0, 12, 0.0, 1, 1.0, 1)), (1, (1, 0.0, 9, 0.0, 4, 1.0, 1)),
    (1, (12, 0.0, 3, 1.0, 1, 1.0, 0)), (1, (7, 0.0, 20, 0.0, 2, 0.0, 1)), (0, (2, 0.0, 12, 0.0, 1, 0.0, 0)),
    (1, (8, 0.0, 50, 0.0, 50, 0.0, 0)), (1, (7, 0.1, 30, 0.0, 40, 0.0, 0)), (0, (5, 1.0, 30, 0.0, 40, 0.0, 0)),
    # text before a list of links, and long linked texts
    (1, (45, 0.0, 8, 1.0, 8, 1.0, 1)), (1, (12, 0.0, 50, 0.0, 1, 1.0, 1)), (1, (200, 0.0, 3, 1.0, 60, 0.8, 1)),
    (1, (4, 0.0, 50, 0.0, 8, 1.0, 1)), (1, (2, 0.0, 5, 1.0, 3, 1.0, 1)), (1, (90, 0.4, 60, 0.0, 5, 1.0, 1)),
    (1, (3, 0.0, 70, 0.0, 12, 1.0, 1)), (1, (20, 0.1, 4, 0.0, 4, 1.0, 1)),
]
#: Whatever a block looks like, it is text inside an element that holds nothing but an article.
LABELLED += [(1, (*features[:6], 2)) for _, features in LABELLED]
TREE_DEPTH = 8


@lru_cache(4096)
def _name_words(name: str) -> frozenset[str]:
    return frozenset(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()))


def _furniture(tag: str, names: list[frozenset[str]], article: int) -> int:
    """2 if an element is surely no article text, 1 if so unless it holds an article element, else 0."""
    names = [n for n in names if not n & STATE and not (n & WRAPPER and n & ARTICLE and not n & NEVER_TEXT)]
    if tag in UNSEEN or any(n & NEVER_TEXT for n in names):
        return 2
    if tag in ("article", "main"):
        return 0
    header = not article and (tag == "header" or any(n & HEADER and not n & ARTICLE for n in names))
    return int(header or any(n & FURNITURE for n in names))


class _Blocks(HTMLParser):
    """Collects text blocks as ``[text parts, linked words, in article, in form]``.

    Of open elements it keeps where each tag stands, so that an end tag takes constant time.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]  # tag, furniture, article, link, form
        self.places: dict[str, list[int]] = defaultdict(list)
        self.containers: list[int] = []  # places of open block elements other than paragraphs
        self.blocks: list[list] = []
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.fresh = True
            if self.places["p"] and self.places["p"][-1] > (self.containers or [0])[-1]:
                self._close("p")
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        _, furniture, article, link, form = self.open[-1]
        if tag not in ("html", "body"):
            names = [_name_words(w) for k, v in attrs if k in ("class", "id", "role") and v for w in v.split()]
            if tag in ("article", "main") and furniture == 1:
                furniture = 0  # a wrapper's name says nothing about the article that it holds
            furniture = max(furniture, _furniture(tag, names, article))
            if tag == "article" or any(len(n & ARTICLE) > 1 and not n & WRAPPER for n in names):
                article = 2
            elif tag == "main" or any(len(n) == 1 and n & ARTICLE for n in names):
                article = max(article, 1)
        self.places[tag].append(len(self.open))
        if tag in BLOCKS and tag != "p":
            self.containers.append(len(self.open))
        self.open.append((tag, furniture, article, link or tag == "a", form or tag == "form"))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all inside it."""
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()
        while self.containers and self.containers[-1] >= place:
            self.containers.pop()

    def handle_endtag(self, tag):
        self.fresh |= tag in BLOCKS
        self._close(tag)

    def handle_data(self, data):
        _, furniture, article, link, form = self.open[-1]
        if furniture:
            return
        if self.fresh or self.blocks[-1][2:] != [article, form]:
            if not data.strip():
                return
            self.blocks.append([[], 0, article, form])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += len(data.split()) if link else 0


def text_blocks(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """The page's text blocks in order, each with the features of the labelled table.

    Forms are left out, but for one that holds most of the page's words and so is its frame.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(" ".join("".join(parts).split()), links, article, form) for parts, links, article, form in parser.blocks]
    words = [t.count(" ") + 1 for t, *_ in blocks]
    if 2 * sum(n for n, b in zip(words, blocks) if b[3]) <= sum(words):
        blocks = [b for b in blocks if not b[3]]
    size = [(n := t.count(" ") + 1, min(1.0, links / n)) for t, links, *_ in blocks]
    around = [(0, 0.0), *size, (0, 0.0)]
    return [(b[0], (*around[i + 1], *around[i], *around[i + 2], b[2])) for i, b in enumerate(blocks)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds. A null, empty or textless page has an empty text. Repeated rows
    stay; other columns are ignored.
    """
    tree = train_tree(pages.sparkSession, LABELLED, TREE_DEPTH)

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: "\n".join(t for t, features in text_blocks(html or "") if decide(tree, features)))
    return pages.select("page_id", "url", main_text(F.coalesce("html", F.lit(""))).alias("text"))
