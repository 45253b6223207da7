"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is read as a flat list of text blocks. Each has its number of words and the share of
them inside links, the same of the blocks before and after it, and where it lies in the
page. A decision tree, trained on the labelled table below, keeps the blocks of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.llm.quality_rules import Trees, fit_trees
from raidscope.sources.tables import read_table

# Blocks of invented pages. words, links: of the block, the one before and the one after, where
# links is the percentage of words inside links. place: 1 inside the article, -1 outside it, 0 on
# a page that marks none. aside: inside a menu, footer, advert, form, notice or the like.
LABELLED_BLOCKS = """
words links before links after links place aside main
   62     0     48     0    75     0     1     0    1
   35     6     60     0    41     0     1     0    1
    8     0      0     0    55     0     1     0    1
    3     0     44     0    38     0     1     0    1
    1     0      9     0     2     0     1     0    1
   12    50     30     0    26     0     1     0    1
    2   100     22     0    31     0     1     0    1
    6     0      5   100    80     0     1     0    1
  140     2     10     0     4   100     1     0    1
    4     0     90     0     7     0     1     0    1
   20     0     18     0     0     0     1     0    1
    5     0      0     0     0     0     1     0    1
   14     0     52     0    47     0     1     1    0
   40     0     61     0    12     0     1     1    0
    2   100      2   100     2   100     1     1    0
   25     0     25     0    25     0     1     1    0
    7    15     70     0     0     0     1     1    0
   90     0     33     0    28     0     1     1    0
    1   100      1   100     1   100    -1     1    0
    1   100      0     0     1   100    -1     1    0
    9     0      1   100     8     0    -1     1    0
   15     0     66     0     0     0    -1     1    0
   55     0     20     0    30     0    -1     1    0
    6    30     45     0     3   100    -1     1    0
   12     0      3     0    50     0    -1     0    0
   30     0     40     0    25     0    -1     0    0
    3   100      3   100     4   100    -1     0    0
   80     5     60     0     9     0    -1     0    0
    5     0     72     0     0     0    -1     0    0
   70     0     58     0    64     0     0     0    1
   45     4      7     0    52     0     0     0    1
   28     0     33     0     3   100     0     0    1
   16     0     40     0    38     0     0     0    1
   95     8      2   100     2   100     0     0    1
   22    10      0     0     0     0     0     0    1
    7     0     36     0    49     0     0     0    1
    6     0      2   100    66     0     0     0    1
    4     0     51     0    44     0     0     0    1
   33     0     21     0     6     0     0     0    1
    2   100      2   100     2   100     0     0    0
    3   100     60     0     3   100     0     0    0
    1   100      0     0     1   100     0     0    0
   18    90      5   100    12    80     0     0    0
   26    75     14    60    40     0     0     0    0
    9    70     48     0    52     0     0     0    0
   11   100     39     0     8   100     0     0    0
   30     0     44     0    20     0     0     1    0
    5     0     30     0    10     0     0     1    0
   64     0      9     0    31     0     0     1    0
    2   100      2   100     1   100     0     1    0
"""

# What can be part of an article: at most this share of words inside links, and a heading, a
# paragraph or at least so many words.
MAX_LINKS = 0.4
RUNNING_WORDS = 10

_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = set("script style title noscript template textarea select button svg math iframe object canvas".split())
_ASIDE_TAGS = set("nav footer aside dialog".split())
_ARTICLE_TAGS = {"article", "main"}
_TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p".split())
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer login menu modal nav navbar navigation newsletter notice popup promo related replies "
    "respond share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


class _Reader(HTMLParser):
    """Collects text blocks as ``[text, words, words inside links, inside an article, aside, marks, tag]``.

    ``marks`` are the names and forms around a block that hint at text beside the main text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, bool, bool, frozenset[str]]] = [("", False, False, False, frozenset())]
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        self.link_blocks: list[list] = []

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            tag, article, aside, _, marks = self.open[-1]
            self.blocks.append([" ".join(words), len(words), min(self.linked, len(words)), article, aside, marks, tag])
            if self.in_link:
                self.link_blocks.append(self.blocks[-1])
        self.pieces, self.linked = [], 0

    def end_link(self, closed: bool) -> None:
        """Ends the open link. One that is never closed reaches to the end of its first block only."""
        if self.in_link and not closed and self.link_blocks:
            self.linked = 0
            for block in self.link_blocks[1:]:
                block[2] = 0
        self.in_link, self.link_blocks = False, []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag == "a":
            self.end_link(closed=False)
            self.in_link = any(k == "href" for k, _ in attrs)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _VOID or not (tag in _BLOCKS or tag in _UNSEEN):
            return
        _, article, aside, unseen, marks = self.open[-1]
        if tag in _ARTICLE_TAGS:
            article = True
        elif tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
            aside = aside or tag in _ASIDE_TAGS or (not article and tag == "header")
            marks = marks.union(n for n in names if _names_aside(n) or (not article and n == "header"))
            if tag == "form":
                marks = marks | {"<form>"}
        self.open.append((tag, article, aside, unseen or tag in _UNSEEN, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag == "a":
            self.end_link(closed=True)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in _ARTICLE_TAGS and tag in ("p", "div", "li"):
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.pieces.append(data)
            if self.in_link:
                self.linked += len(data.split())


def _names_aside(name: str) -> bool:
    parts = re.split(r"[^a-z]+", name)
    return parts[0] not in ("has", "no", "with") and not _ASIDE_NAMES.isdisjoint(parts)


def text_blocks(html: str) -> list[list]:
    """The text blocks of a page in order.

    A name or form marks what it holds as aside, however long that is. Only one that holds
    everything that could be the article is a frame around the page and marks nothing.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    reader.end_link(closed=False)
    words = Counter()
    running = Counter()
    for _, n, linked, _, aside, marks, tag in reader.blocks:
        words.update(dict.fromkeys(marks, n))
        if not aside and linked <= MAX_LINKS * n and (n >= RUNNING_WORDS or tag in _TEXT_TAGS):
            running[marks] += 1
    frames: set[str] = set()
    for mark in sorted(words, key=lambda m: (-words[m], m)):
        if not any(mark not in marks and marks <= frames for marks in running):
            frames.add(mark)
    return [[*block, aside or not marks <= frames] for *block, aside, marks, _ in reader.blocks]


def block_features(blocks: list[list]) -> np.ndarray:
    """The columns of the labelled table, but for the label, for the blocks of one page."""
    own = np.array([[b[1], 100 * b[2] / b[1]] for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    article = np.array([b[3] for b in blocks], bool)
    place = np.where(article, 1, -1 if article.any() else 0)
    return np.column_stack([own, padded[:-2], padded[2:], place, [b[4] for b in blocks]])


def block_tree() -> Trees:
    """The decision tree that tells blocks of the main text from others."""
    rows = np.array([line.split() for line in LABELLED_BLOCKS.split("\n")[2:-1]], float)
    x, y = rows[:, :-1], rows[:, -1]
    return fit_trees(x, y, np.zeros(x.shape[1]), trees=1, depth=5, rate=1.0, min_leaf=0.25)


def main_texts(pages: list[str], tree: Trees) -> list[str]:
    """The main text of each page: its kept blocks, with an empty line between them."""
    blocks = [text_blocks(page) for page in pages]
    found = [block_features(b) for b in blocks if b]
    kept = iter(tree.score(np.vstack(found)) > 0 if found else [])
    return ["\n\n".join([b[0] for b in own if next(kept)]) for own in blocks]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page. A null page has an empty text."""
    tree = block_tree()

    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in parts:
            yield pd.Series(main_texts(html.fillna("").tolist(), tree), dtype=object)

    text = F.pandas_udf(texts, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every collected page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
