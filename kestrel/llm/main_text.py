"""The main text of web pages, from flat text blocks.

A page is cut into blocks at every tag that begins a new line. A decision tree tells content from everything else by
the number of words and the share of linked words of a block and of the blocks before and after it, and by whether it
stands in an article or in a part beside one. The tree is grown from a small labelled table.

Menus, footers and sidebars are known by their tags; other parts by names such as "comments", but never a part that
holds most of the article, whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Tags that don't begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Parts of a page, by tag, that hold no main text.
BESIDE = set("nav footer aside button select dialog menu head".split())
#: The same by a word that a tag's class, id or role begins or ends with.
BESIDE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies copyright disqus "
                   "footer form login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies "
                   "reply search share sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words before such a name that make it say something else about a part.
_NOT_NAMED = set("has no with without".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.I | re.S)
_UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements without content, so never open.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: Labelled blocks: is main text; stands beside it; in an article; words of the previous block, the block and the next;
#: percentage of linked words in the same three.
LABELLED = """
main beside article  words_before words words_after  linked_before linked linked_after
1 0 1    6   9  80     0   0   0
1 0 1    1   1   1     0   0   0
1 0 1    3   8  50   100   0   0
1 0 1   20 300 150     0   2   0
1 0 1    1   9   4   100   0   0
1 0 1  200   5   1     0   0 100
1 0 1   30   4   4     0 100 100
1 0 1    4   4   3   100 100 100
1 0 1   50   6   0     0 100   0
1 0 1    5  14   8   100  90 100
1 0 1    0   1   1     0   0 100
1 0 1   12   2   3   100   0   0
1 0 1   60   1   1     0   0   0
1 0 1   90   2   0     0   0   0
1 0 1   40   3   2     0   0 100
1 0 1    2   3   2     0   0   0
1 0 1    1  12   5     0   0   0
1 0 1   15   2   1     0 100   0
1 0 1    8   2   1   100 100 100
1 0 1    0  40  30     0 100   0
1 0 0   12  70  90     0   0   0
1 0 0   50  45  30     0  10   0
1 0 0    8  35   6   100   0 100
1 0 0  120  40   3     0   5 100
1 0 0    2  55  40   100   0   0
1 0 0    3  90   2     0   0   0
1 0 0    0  60   0     0   0   0
1 0 0   40  18  25     0   0   0
1 0 0   60   3  70     0   0   0
1 0 0   90   6  45     0   0   0
1 0 0    1   8  80   100   0   0
1 0 0    2  12  60   100   0   0
1 0 0    5   4  50     0   0   0
1 0 0   45   9  12     0   0   0
1 0 0   70   5  10     0   0   0
1 0 0   80  14   8     0   0   0
1 0 0   60  11   5     0   0 100
1 0 0  100  12  90     0 100   0
1 0 0   55   4  65     0 100   0
1 0 0   70  20   4     0   0   0
1 0 0   55  16   2     0   0 100
1 0 0   45   9   4     0   0   0
1 0 0   80   7   3     0   0   0
1 0 0    3   4  70   100   0   0
1 0 0    4   5  80   100   0   0
0 0 0    0   1   1     0 100 100
0 0 0    1   2   1   100 100 100
0 0 0    2   3  50   100 100   0
0 0 0    2   3   2   100   0 100
0 0 0    1   4   2   100   0 100
0 0 0    0   3   2     0   0 100
0 0 0    5   6   0   100   0   0
0 0 0    3  12   5   100  80 100
0 0 0    9  40   4   100  60  50
0 0 0    4  60  30   100  90 100
0 0 0   50   3   2     0 100 100
0 0 0   60   4   3     0 100 100
0 0 0  200   2   4     0 100 100
0 0 0   80  12   6     0 100 100
0 0 0   90   6   0     0 100   0
0 0 0    3  11   4   100   0 100
0 0 0    2  18   5   100   0   0
0 0 0    4   9  60   100 100   0
0 0 0    3   6  80   100 100   0
0 0 0    3   5   4     0   0   0
0 0 0    6   9   7     0   0   0
0 0 0    2   8   3   100   0   0
0 0 0    4  12  10     0   0   0
0 0 0    8   3   0     0   0   0
0 1 0    0   1   1     0 100 100
0 1 0    2   9  30   100   0   0
0 1 0   80  12   0     0   0   0
0 1 0   60  70  40     0   0   0
0 1 0    1  12  70   100   0   0
0 1 0   90   6  60     0   0   0
0 1 1   90  20  60     0   0   0
0 1 1   60  35  30     0   0   0
0 1 1   50   2   2     0   0 100
0 1 1    6 120  80     0   0   0
0 1 1   10   5  90     0   0   0
"""


@dataclass
class Part:
    """An element that holds blocks, within another one."""
    outer: Part | None = None
    beside: bool = False
    named: bool = False  # beside by name only
    article: bool = False
    title: bool = False
    words: int = 0  # that are not linked


@dataclass
class Block:
    part: Part
    beside: bool = False
    texts: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0


def named_beside(attributes: str, in_article: bool) -> bool:
    """Whether a tag's class, id or role calls it something else than main text."""
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
            words = [w.lower() for w in words]
            if words and not _NOT_NAMED.intersection(words[:-1]) and (
                    words[0] in BESIDE_NAMES or words[-1] in BESIDE_NAMES or not in_article and words in (["header"], ["site", "header"], ["page", "header"])):
                return True
    return False


def _settle(parts: list[Part], blocks: list[Block]) -> None:
    """Tell which blocks stand beside the main text, now that it's known how much text each part holds."""
    for block in blocks:
        block.part.words += block.words - block.linked
    own = [part.words for part in parts]
    held = {True: 0, False: 0}  # words in articles and elsewhere, without what tags set apart
    in_articles = {}
    for part, words in zip(parts, own):
        out = part.outer
        part.beside |= bool(out and out.beside)
        held[part.article] += 0 if part.beside else words
        in_articles[id(part)] = words if part.article and not part.beside else 0
    for part in reversed(parts):
        if part.outer:
            part.outer.words += part.words
            part.outer.title |= part.title
            in_articles[id(part.outer)] += in_articles[id(part)]
    for part in parts:
        wraps = (2 * in_articles[id(part)] > held[True] if held[True] else part.title and 2 * part.words > held[False])
        part.beside |= part.named and (part.article or not wraps) or bool(part.outer and part.outer.beside)
    for block in blocks:
        block.beside = block.part.beside


def blocks_of(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order. Time grows in proportion to the page."""
    inner = Part()
    parts, found, now = [inner], [], Block(inner)
    stack: list[tuple[str, Part]] = []  # open elements
    opened = Counter()
    links, at = 0, 0
    end = page.rfind(">") + 1  # no tag ends beyond it
    cut = _UNFINISHED.search(page, end)

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            now.texts.append(text)
            n = len(text.split())
            now.words += n
            now.linked += n * (links > 0)

    for m in _TOKEN.finditer(page, 0, end):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = int(not m[2])
        if not tag:
            if at == end and not m[0].endswith(">"):
                cut = None
            continue
        if tag in INLINE:
            if tag == "br":
                now.texts.append(" ")
            continue
        found.append(now)
        if m[2]:
            while opened[tag]:
                last, inner = stack.pop()
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in _EMPTY and tag != "p":
            if tag == "body":
                stack, opened, inner = [], Counter(), parts[0]
            stack.append((tag, inner))
            opened[tag] += 1
            article = inner.article or tag in ("article", "main")
            named = tag == "form" or tag == "header" and not inner.article or tag not in ("body", "html", "main") and named_beside(m[4], inner.article)
            inner = Part(inner, tag in BESIDE, named, article, tag == "h1")
            parts.append(inner)
        links = 0
        now = Block(inner)
    add(page[at:cut.start() if cut else len(page)])
    blocks = [b for b in [*found, now] if b.words]
    _settle(parts, blocks)
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block, in the order of the labelled table's columns."""
    words = np.array([0, *(b.words for b in blocks), 0])
    linked = 100 * np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(words, 1)
    return np.stack([[b.beside for b in blocks], [b.part.article for b in blocks], words[:-2], words[1:-1], words[2:],
                     linked[:-2], linked[1:-1], linked[2:]], 1).astype(float)


Tree = tuple[int, float, "Tree", "Tree"] | bool


def grow(rows: np.ndarray, main: np.ndarray, depth: int = 8) -> Tree:
    """A decision tree that splits where the labels get purest: feature, threshold, tree up to it, tree beyond it."""
    if depth == 0 or main.all() or not main.any():
        return bool(main.mean() >= 0.5)
    best = None
    for k in range(rows.shape[1]):
        values = np.unique(rows[:, k])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, k] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (main[low], main[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, k, threshold, low)
    if best is None:
        return bool(main.mean() >= 0.5)
    _, k, threshold, low = best
    return k, float(threshold), grow(rows[low], main[low], depth - 1), grow(rows[~low], main[~low], depth - 1)


def labelled_tree(table: str = LABELLED) -> Tree:
    rows = np.array([line.split() for line in table.strip().splitlines()[1:]], float)
    return grow(rows[:, 1:], rows[:, 0] == 1)


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for content, a line each, with single spaces."""
    blocks = blocks_of(page)
    kept = []
    for block, row in zip(blocks, features(blocks) if blocks else []):
        node = tree
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(" ".join("".join(block.texts).split()))
    return "\n".join(kept)


def extract_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  labelled: str = LABELLED) -> DataFrame:
    """One row (id, url, text, n_chars) per row of ``pages``; null and empty pages have an empty text."""
    tree = labelled_tree(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [id_column, url_column, "text", "n_chars"])
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_column, url_column)}
    return (pages.select(id_column, url_column, F.col(html_column).cast("string"))
            .mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in kinds.items()) + ", text string, n_chars long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_texts(read_table(spark, sf_dir, "pages"))
