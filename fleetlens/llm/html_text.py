"""Main text of web pages by classifying flat text blocks.

A page is read once, tag by tag, into blocks of text.  Each block is described by its word
count and link density, those of its neighbours, and whether it stands in page furniture
or in an article.  A small decision tree, trained on the labelled blocks below, keeps the
main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_corpus

HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[a-z/!?][^>]*>""", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|share|sharing|social|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])", re.I)
# Names that layouts also give to what surrounds an article, and what never says what a part is.
LAYOUT_NAME = re.compile(r"(?:^|[\s_-])(?:sidebar|widget)(?:$|[\s_-])", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
MODIFIER = re.compile(r"(?:^|(?<=\s))(?:has|with|without|no)[_-]\S+", re.I)
CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Labelled blocks: words, link density, words and link density of the block before and
# after, stands in furniture, stands in an article; then 1 for main text.
LABELLED = [
    ((6, 1.0, 0, 0.0, 1, 1.0, 1, 0), 0), ((1, 1.0, 1, 1.0, 1, 1.0, 1, 0), 0), ((1, 1.0, 1, 1.0, 14, 0.0, 1, 0), 0),
    ((14, 0.0, 1, 1.0, 9, 0.0, 1, 0), 0), ((40, 0.0, 60, 0.0, 3, 0.0, 1, 0), 0), ((25, 0.1, 80, 0.0, 30, 0.0, 1, 1), 0),
    ((60, 0.0, 25, 0.0, 0, 0.0, 1, 1), 0), ((3, 0.0, 90, 0.0, 0, 0.0, 1, 0), 0), ((12, 0.0, 70, 0.0, 0, 0.0, 1, 0), 0),
    ((9, 0.0, 14, 0.0, 60, 0.0, 0, 1), 1), ((60, 0.0, 9, 0.0, 45, 0.0, 0, 1), 1), ((1, 0.0, 50, 0.0, 30, 0.0, 0, 1), 1),
    ((2, 0.0, 1, 0.0, 2, 0.0, 0, 1), 1), ((45, 0.2, 60, 0.0, 12, 0.0, 0, 1), 1), ((30, 0.0, 45, 0.0, 12, 0.0, 0, 1), 1),
    ((8, 0.0, 1, 1.0, 12, 0.0, 0, 1), 1), ((5, 1.0, 40, 0.0, 40, 0.0, 0, 1), 1), ((120, 0.0, 2, 0.0, 9, 0.0, 0, 1), 1),
    ((55, 0.0, 8, 0.0, 70, 0.0, 0, 0), 1), ((80, 0.1, 55, 0.0, 4, 0.0, 0, 0), 1), ((25, 0.0, 3, 1.0, 60, 0.0, 0, 0), 1),
    ((18, 0.0, 90, 0.0, 40, 0.0, 0, 0), 1), ((7, 0.0, 2, 1.0, 55, 0.0, 0, 0), 1), ((5, 0.0, 60, 0.0, 75, 0.0, 0, 0), 1),
    ((2, 1.0, 2, 1.0, 2, 1.0, 0, 0), 0), ((4, 0.9, 3, 1.0, 5, 0.8, 0, 0), 0), ((30, 0.9, 50, 0.0, 4, 1.0, 0, 0), 0),
    ((6, 0.0, 2, 1.0, 3, 1.0, 0, 0), 0), ((4, 0.0, 5, 0.2, 3, 0.0, 0, 0), 0), ((9, 0.6, 60, 0.0, 0, 0.0, 0, 0), 0),
    ((5, 0.0, 6, 0.5, 0, 0.0, 0, 0), 0), ((3, 0.0, 0, 0.0, 2, 1.0, 0, 0), 0), ((1, 1.0, 1, 1.0, 60, 0.0, 0, 0), 0),
    ((2, 1.0, 50, 0.0, 0, 0.0, 0, 0), 0), ((3, 1.0, 70, 0.0, 65, 0.0, 0, 0), 0), ((2, 1.0, 1, 1.0, 9, 0.0, 0, 0), 0),
    ((48, 0.0, 48, 0.0, 2, 1.0, 0, 0), 1), ((30, 0.0, 40, 0.0, 0, 0.0, 0, 0), 1), ((20, 0.0, 60, 0.0, 1, 1.0, 0, 0), 1),
    ((12, 0.0, 12, 0.0, 1, 0.0, 0, 1), 1), ((1, 0.0, 12, 0.0, 1, 0.0, 0, 1), 1), ((20, 0.0, 2, 0.0, 2, 1.0, 0, 1), 1),
    ((15, 0.0, 1, 0.0, 1, 0.0, 0, 1), 1), ((3, 1.0, 5, 0.0, 2, 0.0, 0, 1), 1), ((90, 0.0, 0, 0.0, 3, 0.0, 0, 1), 1),
    ((4, 0.0, 2, 1.0, 2, 1.0, 0, 0), 0), ((3, 0.0, 4, 0.0, 8, 0.0, 0, 0), 0), ((6, 0.2, 1, 1.0, 3, 0.0, 0, 0), 0),
    ((8, 0.0, 3, 0.0, 5, 1.0, 0, 0), 0), ((5, 0.0, 0, 0.0, 4, 0.0, 0, 0), 0), ((2, 0.0, 9, 0.0, 0, 0.0, 0, 0), 0),
    ((70, 0.0, 3, 1.0, 20, 0.0, 1, 0), 0), ((35, 0.0, 40, 0.0, 50, 0.0, 1, 1), 0), ((8, 0.5, 2, 1.0, 80, 0.0, 1, 0), 0),
    ((90, 0.0, 90, 0.0, 90, 0.0, 1, 0), 0), ((50, 0.0, 8, 0.0, 25, 0.0, 1, 0), 0), ((3, 0.0, 3, 0.0, 3, 0.0, 1, 1), 0),
    ((15, 0.0, 16, 0.0, 2, 1.0, 0, 0), 1), ((16, 0.0, 2, 1.0, 15, 0.0, 0, 0), 1), ((15, 0.0, 16, 0.0, 0, 0.0, 0, 0), 1),
    ((16, 0.0, 0, 0.0, 15, 0.0, 0, 0), 1), ((17, 0.0, 4, 0.0, 14, 0.0, 0, 0), 1), ((14, 0.0, 17, 0.0, 3, 0.0, 0, 0), 1),
    ((1, 1.0, 1, 1.0, 48, 0.0, 0, 0), 0), ((1, 1.0, 1, 1.0, 15, 0.0, 0, 0), 0), ((2, 1.0, 0, 0.0, 16, 0.0, 0, 0), 0),
    ((2, 1.0, 15, 0.0, 0, 0.0, 0, 0), 0),
    ((3, 0.0, 60, 0.0, 3, 1.0, 0, 1), 1), ((4, 0.0, 0, 0.0, 0, 0.0, 0, 1), 1), ((6, 0.4, 2, 1.0, 5, 0.0, 0, 1), 1),
]


def grow_tree(rows: list[tuple], depth: int = 6):
    """A decision tree by Gini impurity: (feature, limit, at most, above), or a label."""
    share = sum(label for _, label in rows) / len(rows)
    if share in (0, 1) or not depth:
        return int(share >= 0.5)

    def impurity(part: list[tuple]) -> float:
        ones = sum(label for _, label in part)
        return ones * (len(part) - ones) / len(part)

    choices = []
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            parts = [r for r in rows if r[0][feature] <= low], [r for r in rows if r[0][feature] > low]
            choices.append((sum(map(impurity, parts)), -feature, (low + high) / 2, parts))
    if not choices:
        return int(share >= 0.5)
    _, feature, limit, parts = min(choices, key=lambda c: c[:3])
    return -feature, limit, grow_tree(parts[0], depth - 1), grow_tree(parts[1], depth - 1)


@lru_cache(maxsize=1)
def default_tree():
    return grow_tree(LABELLED)


def is_main(tree, block: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if block[feature] <= limit else high
    return bool(tree)


def text_blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, in furniture, in an article) in page order."""
    blocks: list[tuple] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, int, int]] = []  # tag, furniture and article around it
    in_link, at, furniture, article = False, 0, 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = len(unescape("".join(linked)).split())
            blocks.append((text, words, min(links / words, 1.0), min(furniture, 1), article))
        parts.clear()
        linked.clear()

    for match in TAG.finditer(html):
        piece = html[at:match.start()]
        at = match.end()
        if piece:
            parts.append(piece)
            if in_link:
                linked.append(piece)
        if not match[3]:
            continue
        tag, closing = match[3].lower(), bool(match[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
                linked.append(" ")
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = False
        if tag == "head":
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                furniture, article = open_tags[depth][1:]
                del open_tags[depth:]
        elif tag not in VOID and not match[4].endswith("/"):
            if open_tags and open_tags[-1][0] == "p":  # a paragraph ends where a block begins
                furniture, article = open_tags.pop()[1:]
            open_tags.append((tag, furniture, article))
            names = " ".join(a or b or c for a, b, c in NAMES.findall(match[4])) if match[4] else ""
            names = MODIFIER.sub("", names) if tag not in ("body", "html") else ""
            unwanted = tag in FURNITURE or FURNITURE_NAME.search(names)
            heading = tag == "header" or HEADER_NAME.search(names)
            layout = LAYOUT_NAME.search(names)
            if tag in CONTENT or (CONTENT_NAME.search(names) and not (unwanted or heading or layout)):
                article = 1
                if furniture == 1 and not unwanted:  # the layout's name says nothing about the article in it
                    furniture = 0
            elif unwanted:
                furniture = 2
            elif layout or (heading and not article):
                furniture = max(furniture, 1)
    parts.append(html[at:])
    close_block()
    return blocks


def main_text(html: str, tree=None) -> str:
    tree = tree or default_tree()
    blocks = text_blocks(html)
    around = [(0, 0.0), *(b[1:3] for b in blocks), (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(blocks) if is_main(
        tree, (*around[i + 1], *around[i], *around[i + 2], *b[3:])))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row: its main text, blocks joined by line ends.

    A null page or one without main text gives an empty text; repeated rows and null ids
    or addresses pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_corpus(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
