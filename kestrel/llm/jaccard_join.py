"""Jaccard join of texts on word n-grams with prefix trees.

Two texts link when their sets of n-grams overlap by at least a given share of their union.

1. Equal sets collapse into one representative.
2. Each set is filed under the leading n-grams of several random orders; sets that lead alike in
   any order meet in one tree. Sets of similarity s miss each other in all of them with
   probability ``(1 - s ** DEPTH) ** ORDERS``, which is 3e-7 at the lowest similarity of 0.75.
3. In each tree the complete sets, in one order of their n-grams, share the paths of their common
   beginnings. All sets of the tree walk down together: the overlap found on a shared path is
   counted once, and a subtree is left as soon as its remaining length can't reach the threshold.
4. The links, at most one per set and tree, are closed to connected components.

Trees over ``BLOCK`` sets are cut into blocks, and every two blocks meet in a tree of their own, so
a task's memory stays bounded and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.words import mix, shingle_sets
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

ORDERS = 40
DEPTH = 4
BLOCK = 1000


def _leading(sets: list[np.ndarray], factors: np.ndarray) -> np.ndarray:
    """For each non-empty set a row of keys, one per order: its leading n-grams there."""
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    keys = np.zeros((len(sets), ORDERS), np.uint64)
    scratch = np.empty_like(flat)
    for order in range(ORDERS):
        for level in range(DEPTH):
            np.multiply(flat, factors[order, level], out=scratch)
            keys[:, order] = mix(keys[:, order] + np.minimum.reduceat(scratch, starts)
                                 + np.uint64(order * DEPTH + level))
    return keys


def _sketches(width: int):
    factors = np.random.Generator(np.random.PCG64(11)).integers(
        1, 2**63, (ORDERS, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                same = np.zeros((2, len(sets)), np.uint64)
                keys = np.zeros((0, ORDERS), np.uint64)
                if len(full):
                    own = [sets[i] for i in full]
                    keys = _leading(own, factors)
                    same[0, full] = [s.sum() for s in own]
                    same[1, full] = [mix(s).sum() for s in own]
                ends = np.zeros(len(sets) + 1, np.int32)
                np.cumsum((sizes > 0) * ORDERS, out=ends[1:])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()),
                     pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))],
                    ["id", "n", "same1", "same2", "keys"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "grams"])
    return run


def tree_links(sets: list[np.ndarray], threshold: tuple[int, int]) -> list[tuple[int, int]]:
    """Pairs (set, its least linked set) that connect the sets as all their links would.

    The tree's edges hold runs of n-grams; ``threshold`` is the least share as a fraction of
    whole numbers.
    """
    over, under = threshold
    sizes = np.array([len(s) for s in sets])
    grams, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams first, so that beginnings are shared. Those of one set alone can't overlap.
    order = np.lexsort((grams, -counts))
    rank = np.empty(len(grams), np.int64)
    rank[order] = np.arange(len(grams))
    shared = int((counts > 1).sum())
    paths = [np.sort(r[r < shared]) for r in np.split(rank[codes], np.cumsum(sizes)[:-1])]
    by_path = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
    paths = [paths[i] for i in by_path]
    sizes = sizes[by_path]
    common = []
    for x, y in zip(paths, paths[1:]):
        m = min(len(x), len(y))
        unequal = np.flatnonzero(x[:m] != y[:m])
        common.append(int(unequal[0]) if len(unequal) else m)

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step = max(1, 50_000_000 // max(shared, 1))
    for first in range(0, len(sets), step):
        walkers = np.arange(first, min(first + step, len(sets)))
        has = np.zeros((len(walkers), shared), bool)
        for k, w in enumerate(walkers):
            has[k, paths[w]] = True
        left = np.array([len(paths[w]) for w in walkers])
        # A subtree: its sets from lo to hi, the depth above it, who walks there, with what overlap and n-grams left.
        stack = [(0, len(sets), 0, np.arange(len(walkers)), np.zeros(len(walkers), np.int64), left)]
        while stack:
            lo, hi, depth, who, overlap, rest = stack.pop()
            end = min(common[lo:hi - 1]) if hi - lo > 1 else len(paths[lo])
            if end > depth:
                found = has[np.ix_(who, paths[lo][depth:end])].sum(1)
                overlap, rest = overlap + found, rest - found
            longest = max(len(p) for p in paths[lo:hi]) - end
            # |x & y| >= t |x | y| with |x | y| = |x| + |y| - |x & y|; the least |y| below asks least.
            may = (over + under) * (overlap + np.minimum(rest, longest)) >= over * (sizes[walkers[who]] + sizes[lo:hi].min())
            if hi - lo == 1:
                for w in walkers[who[may]]:
                    a, b = root(int(w)), root(lo)
                    parent[max(a, b)] = min(a, b)
                continue
            if not may.any():
                continue
            who, overlap, rest = who[may], overlap[may], rest[may]
            cuts = [lo, *(k + 1 for k in range(lo, hi - 1) if common[k] == end), hi]
            stack += [(a, b, end, who, overlap, rest) for a, b in zip(cuts, cuts[1:])]
    return [(by_path[i], by_path[root(i)]) for i in range(len(sets)) if root(i) != i]


def _links(threshold: tuple[int, int]):
    def of_tree(ids: list[int], grams: list[bytes]) -> list[tuple[int, int]]:
        sets = [np.frombuffer(g, np.uint64) for g in grams]
        return [(ids[a], ids[b]) for a, b in tree_links(sets, threshold)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, grams, out = None, [], [], []
        for batch in batches:
            for key, x, g in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if key != tree and ids:
                    out += of_tree(ids, grams)
                    ids, grams = [], []
                tree = key
                ids.append(x)
                grams.append(g)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])
            out = []
        if ids:
            out = of_tree(ids, grams)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                  threshold: tuple[int, int] = (3, 4)) -> DataFrame:
    """One row (id, n_shingles, component_id) per row of ``docs``; other columns are ignored.

    ``component_id`` is the least id reachable over links. A text without words, or null, has no
    n-grams and links with nothing, so its component is its own id. Repeated ids are kept as rows of
    their own; a null id keeps its row, and its component is null unless a text with an id has the same n-grams.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = texts.mapInArrow(
        _sketches(width), "id long, n long, same1 long, same2 long, keys array<long>").checkpoint()
    classes = (sketches.where("n > 0 and id is not null").groupBy("same1", "same2", "n")
               .agg(F.min("id").alias("id"), F.first("keys").alias("keys")))
    filed = classes.select("id", F.explode("keys").alias("key"))
    trees = (filed.groupBy("key")
             .agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("id")).alias("x1"),
                  F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x2"))
             .where("sets > 1")
             .groupBy("sets", "x1", "x2").agg(F.min("key").alias("key")))  # equal trees of several orders
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int")
    members = (filed.join(trees.select("key", "sets"), "key")
               .select("key", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tree"), "id")
               .checkpoint())
    sets = (texts.join(members.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_full_sets(width), "id long, grams binary"))
    links = (members.join(sets, "id").select("tree", "id", "grams")
             .repartition("tree").sortWithinPartitions("tree")
             .mapInArrow(_links(threshold), "a long, b long"))
    components = connected_components(links)
    least = (classes.select("same1", "same2", "n", F.col("id").alias("node")).join(components, "node", "left")
             .select("same1", "same2", "n", F.coalesce("component", "node").alias("component")))
    return (sketches.drop("keys").join(least, ["same1", "same2", "n"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with the least id stays, one without an id last.

    Rows are told apart by id and text together, so a repeated id loses no other text; equal rows stay once.
    """
    key = next(name for k in range(len(docs.columns) + 1) if (name := f"row_key_{k}") not in docs.columns)
    keyed = docs.withColumn(key, F.xxhash64(id_column, text_column))
    ids = keyed.select(key, F.struct(F.col(id_column).isNull(), F.col(id_column), F.col(key)).alias("order"))
    kept = (similar_texts(keyed, key, text_column).select(key, "component_id").join(ids, key)
            .groupBy("component_id").agg(F.min("order").alias("order")).select(F.col("order")[key].alias(key)))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity of 0.75 or more."""
    return similar_texts(read_table(spark, sf_dir, "documents"))
