"""How far the words of text sources diverge from one another and from their language as a whole.

Each language has a matrix of term counts, one row per source and one column per term. Two sources are
compared by summing, over all terms, how much their smoothed term shares differ. Most counts are zero:

1. The matrix is cut into tiles of some terms by some sources, and each becomes a quadtree that stores only which
   quarters of a quarter hold any count (a K²-tree with K = 2).
2. Two sources, or a source and its language, are followed down their trees together. Where both have
   nothing, the whole stretch of terms is priced at once, as each of its terms costs the same.
3. Leaves with a count on either side are priced one by one. Sums and leading terms of all tiles are then joined.

All shares and differences are whole numbers, so results don't depend on how tiles are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.words import many_span_hashes, mix, texts_as_bytes, word_bounds
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

#: Terms and sources of a tile, on average.
TILE_TERMS = 4096
TILE_SOURCES = 64
#: Places of a tree visited at once.
TOGETHER = 1_000_000
#: Up to this many languages, what is known of each goes to every task; beyond, it is joined by shuffling.
BROADCAST_LANGUAGES = 100_000
#: The unit that a term's share is a whole number of.
SHARES = 10**9

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each term by language and source within a slice of texts; an empty term marks that the pair occurs."""
    for batch in batches:
        known: dict[tuple[str, str], int] = {}
        of_row = np.fromiter((known.setdefault(pair, len(known)) for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())),
                             np.int64, len(batch))
        names = [pa.array([pair[k] for pair in known], pa.string()) for k in (0, 1)]
        empty = np.zeros(len(known), np.int64)
        yield pa.RecordBatch.from_arrays([*names, pa.array([""] * len(known), pa.string()), pa.array(empty), pa.array(empty)],
                                         ["lang", "source", "term", "count", "docs"])
        for row, data, offsets in texts_as_bytes(batch.column(2), 8_000_000):
            starts, ends, firsts = word_bounds(data, offsets, ~_LETTERS)
            if not len(starts):
                continue
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            pair = of_row[row + text]
            keys = mix(many_span_hashes(data, starts, ends) + pair.astype(np.uint64))
            order = np.argsort(keys, kind="stable")  # texts stay in order within a term
            keys, text = keys[order], text[order]
            new_term = np.append(True, keys[1:] != keys[:-1])
            new_text = new_term | np.append(True, text[1:] != text[:-1])
            at = np.flatnonzero(new_term)
            first = order[at]
            raw = _LOWER[data].tobytes()
            terms = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            own = pa.array(pair[first])
            yield pa.RecordBatch.from_arrays(
                [names[0].take(own), names[1].take(own), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(np.append(at, len(keys)))), pa.array(np.add.reduceat(new_text.astype(np.int64), at))],
                ["lang", "source", "term", "count", "docs"])


class QuadTree:
    """A sparse matrix of positive numbers as the bits of its non-empty quadrants, level by level."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int):
        codes = np.zeros(len(rows), np.int64)
        for bit in range(depth):
            codes |= ((rows >> bit & 1) << (2 * bit + 1)) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(codes)
        self.depth, self.values = depth, values[order]
        self.children: list[np.ndarray] = []  # four for each node of a level: where in the next level, or -1 if empty
        above = np.zeros(min(len(rows), 1), np.int64)
        for level in range(1, depth + 1):
            nodes = np.unique(codes[order] >> 2 * (depth - level))
            children = np.full(4 * len(above), -1)
            children[4 * np.searchsorted(above, nodes >> 2) + (nodes & 3)] = np.arange(len(nodes))
            self.children.append(children)
            above = nodes

    def root(self) -> int:
        return 0 if len(self.values) else -1


def _child(tree: QuadTree, level: int, nodes: np.ndarray, quadrant: int) -> np.ndarray:
    if not len(tree.values):
        return nodes
    return np.where(nodes < 0, -1, tree.children[level][4 * nodes + quadrant])


def together(left: QuadTree, right: QuadTree, shape: tuple[int, int, int], empty: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Leaves (row left, row right, column, value left, value right) where a row of either tree has a value.

    ``shape`` is the rows of both trees and their columns. The number of columns in which neither row has a value is added
    to ``empty[row left, row right]``. Of a tree met with itself, only pairs with the lower row on the left matter.
    """
    depth, (rows_left, rows_right, columns) = left.depth, shape
    same = left is right
    start = np.zeros(1, np.int64)
    stack = [(0, start + left.root(), start + right.root(), start, start, start)]
    while stack:
        level, a, b, i, j, c = stack.pop()
        if level == depth:
            use = i < j if same else slice(None)
            values = [np.where(n < 0, 0, t.values[n]) if len(t.values) else np.zeros(len(n), np.int64) for n, t in ((a, left), (b, right))]
            yield i[use], j[use], c[use], values[0][use], values[1][use]
            continue
        if len(a) > TOGETHER:
            half = len(a) // 2
            stack += [(level, *(x[:half] for x in (a, b, i, j, c))), (level, *(x[half:] for x in (a, b, i, j, c)))]
            continue
        size = 1 << depth - level - 1
        parts = []
        for quarter in range(8):
            di, dj, dc = quarter >> 2, quarter >> 1 & 1, quarter & 1
            part = (_child(left, level, a, 2 * di + dc), _child(right, level, b, 2 * dj + dc), 2 * i + di, 2 * j + dj, 2 * c + dc)
            inside = (part[2] * size < rows_left) & (part[3] * size < rows_right) & (part[4] * size < columns)
            if same:
                inside &= part[2] <= part[3]
            blank = inside & (part[0] < 0) & (part[1] < 0)
            if blank.any():
                widths = np.minimum((part[4][blank] + 1) * size, columns) - part[4][blank] * size
                total = np.zeros((-(-rows_left // size), -(-rows_right // size)), np.int64)
                np.add.at(total, (part[2][blank], part[3][blank]), widths)
                empty += total.repeat(size, 0)[:rows_left].repeat(size, 1)[:, :rows_right]
            inside &= ~blank
            parts.append([x[inside] for x in part])
        merged = [np.concatenate(x) for x in zip(*parts)]
        if len(merged[0]):
            stack.append((level + 1, *merged))


def share(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(SHARES * (count + 2) / (total + 2 * terms)), by long division, so that large counts fit."""
    whole = total + 2 * terms
    out, rest = 0, count + 2
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(most: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """All of a tile: the sources of two blocks, each with its totals, and their counts."""
        marks = table.filter(pc.is_null(table["term"]))
        cells = table.filter(pc.is_valid(table["term"]))
        names = pc.unique(cells["term"])
        names = names.take(pc.sort_indices(names))  # by their bytes
        depth = max(marks["width"][0].as_py() - 1, len(marks) - 1, 1).bit_length()
        width = marks["width"][0].as_py()
        terms = marks["terms"][0].as_py()
        sides = []
        for side in (0, 1):
            own, mine = (t.filter(pc.equal(t["side"], side)) for t in (marks, cells))
            sources = own["source"].combine_chunks()
            tree = QuadTree(pc.index_in(mine["source"], sources).to_numpy().astype(np.int64),
                            pc.index_in(mine["term"], names).to_numpy().astype(np.int64), mine["count"].to_numpy(), depth)
            sides.append((tree, sources, own["total"].to_numpy(), mine))
        itself = key[2] == key[3]
        (left, sources, totals, mine), (right, others, other_totals, _) = sides if not itself else [sides[0]] * 2
        values = np.zeros((len(sources), len(others)), np.int64)
        empty = np.zeros_like(values)
        for i, j, _, x, y in together(left, right, (len(sources), len(others), width), empty):
            np.add.at(values, (i, j), difference(share(x, totals[i], terms), share(y, other_totals[j], terms)))
        if terms:
            nothing = [share(np.zeros_like(t), t, terms) for t in (totals, other_totals)]
            values += empty * difference(nothing[0][:, None], nothing[1][None])
        i, j = np.triu_indices(len(sources), 1) if itself else (x.ravel() for x in np.indices(values.shape))
        found = values[i, j]
        out = [(sources.take(pa.array(i)), others.take(pa.array(j)), found), (others.take(pa.array(j)), sources.take(pa.array(i)), found)]
        parts = ["pair"] * (2 * len(found))

        if itself and len(mine):
            column = pc.index_in(mine["term"], names).to_numpy().astype(np.int64)
            once = np.unique(column, return_index=True)[1]
            whole = QuadTree(np.zeros(len(once), np.int64), column[once], mine["language_count"].to_numpy()[once], depth)
            leaves = [np.concatenate(x) for x in zip(*together(left, whole, (len(sources), 1, width), np.zeros((len(sources), 1), np.int64)))]
            i, _, c, x, y = (v[leaves[3] > 0] for v in leaves)
            p, q = share(x, totals[i], terms), share(y, marks["language_total"][0].as_py(), terms)
            i, c, value = (v[p > q] for v in (i, c, difference(p, q)))
            order = np.lexsort((c, -value, i))
            i, c, value = i[order], c[order], value[order]
            lead = np.arange(len(i)) - np.searchsorted(i, i) < most
            out.append((sources.take(pa.array(i[lead])), names.take(pa.array(c[lead])), value[lead]))
            parts += ["term"] * int(lead.sum())
        columns = [pa.concat_arrays([x if isinstance(x, pa.Array) else x.combine_chunks() for x in column]) for column in list(zip(*out))[:2]]
        return pa.table({"lang": pa.array([key[0].as_py()] * len(parts), pa.string()), "source": columns[0], "part": pa.array(parts, pa.string()),
                         "item": columns[1], "value": np.concatenate([x[2] for x in out])})
    return run


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """One row (lang, source, part, item, value, rank) for each finding about a source within a language.

    Part ``pair`` has the source's divergence from every other source of the language, part ``term`` the ``most_terms``
    terms that it uses more than the language does. Terms are runs of letters in lower case (only A-Z are lowered, all
    beyond ASCII counts as letters) that occur in ``least_docs`` texts of the language. Every source takes part, even
    one without such terms. Ranks begin at 1, with the greatest value first and ties by the item's bytes.

    A null text, language or source counts as empty; repeated rows count as often as they occur; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    own = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    counts = (docs.select(own(lang_column).alias("lang"), own(source_column).alias("source"), own(text_column).alias("text"))
              .mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")).checkpoint())
    terms = (counts.where("term <> ''").groupBy("lang", "term")
             .agg(F.sum("count").alias("language_count"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("language_count").alias("language_total"))
    sources = counts.where("term = ''").select("lang", "source")
    sizes = (sources.groupBy("lang").agg(F.count("*").alias("sources")).join(languages, "lang", "left")
             .select("lang", F.ceil(F.col("sources") / TILE_SOURCES).cast("int").alias("blocks"), F.coalesce("terms", F.lit(0)).alias("terms"),
                     F.coalesce("language_total", F.lit(0)).alias("language_total"))
             .withColumn("tiles", F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)).cast("int")).checkpoint())
    if sizes.count() <= BROADCAST_LANGUAGES:  # a language may hold most rows, so its rows should stay where they are
        sizes = F.broadcast(sizes)
    cells = counts.drop("docs").join(terms, ["lang", "term"]).join(sizes.drop("terms", "language_total"), "lang")
    tile = F.pmod(F.xxhash64("term"), F.col("tiles")).cast("int").alias("tile")
    widths = terms.join(sizes.drop("terms"), "lang").groupBy("lang", tile).agg(F.count("*").alias("width"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    marks = (sources.join(totals, ["lang", "source"], "left").join(sizes, "lang")
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).join(widths, ["lang", "tile"], "left"))
    nothing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    rows = (marks.select("lang", "tile", "blocks", "source", nothing("string", "term"), nothing("long", "count"), nothing("long", "language_count"),
                         F.coalesce("total", F.lit(0)).alias("total"), "terms", "language_total", F.coalesce("width", F.lit(0)).alias("width"))
            .unionAll(cells.select("lang", tile, "blocks", "source", "term", "count", "language_count",
                                   *(nothing("long", name) for name in ("total", "terms", "language_total", "width")))))
    found = (_meetings(rows).groupBy("lang", "tile", "first", "second")
             .applyInArrow(_compare(most_terms), "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))


def _meetings(rows: DataFrame) -> DataFrame:
    """Every block of sources on its own and with every other one; ``side`` tells the two apart."""
    block: Column = F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int")
    return (rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .withColumn("side", (F.col("block") > F.col("other")).cast("int")).drop("blocks", "block", "other"))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of all documents diverge within each language."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
