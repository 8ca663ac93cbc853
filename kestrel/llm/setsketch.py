"""Near-duplicate texts found with SetSketch registers.

Every text is a set of word shingles. A register holds, on a scale of powers of ``BASE``, how small the least of
the set's exponentially distributed hash values is. Registers of a union are the larger ones of its parts, so sketches
merge, and similar sets agree in about as many registers as their similarity says.

1. Equal sets collapse into one.
2. Sets that agree in all registers of a band meet. A pair of similarity 0.85 misses every band with probability 2e-8.
3. Where sets meet, the registers of both, with their sizes, give the most likely similarity. Pairs whose estimate lies
   ``SURE`` standard errors below the threshold are dropped; those of another 3 in 10 million would be links.
4. All others are confirmed on the full sets, unless links found before already connect them.

Meetings of many or large sets are cut into blocks of bounded size, and every two blocks meet, so no pair is left out.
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

BASE = 1.001
#: Rate of the exponential distribution: registers stay positive even for a set of one.
RATE = 20.0
BANDS = 24
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
SURE = 5.0
#: Sets and bytes of a block, on average.
BLOCK_SETS = 2000
BLOCK_BYTES = 32_000_000

_STEP = (BASE - 1) / BASE


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set of 64-bit hashes."""
    factors = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.empty((len(sets), REGISTERS))
    scratch = np.empty_like(flat)
    for k, factor in enumerate(factors):
        np.multiply(flat, factor, out=scratch)
        least[:, k] = np.minimum.reduceat(scratch, starts)
    exponential = -np.log1p(-(least + 0.5) / 2.0**64 * (1 - 2**-52)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def _larger(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that a register is larger in one set, whose own part is x of both sizes, and its slope."""
    rest = 1 - x * _STEP
    return -np.log(rest) / np.log(BASE), _STEP / rest / np.log(BASE)


def estimate(size: int, sizes: np.ndarray, larger: np.ndarray, smaller: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely similarities of a set to others, and their standard errors.

    ``larger`` and ``smaller`` count in how many registers the set is above and below each other one.
    """
    u, v = size / (size + sizes), sizes / (size + sizes)
    equal = REGISTERS - larger - smaller
    most = np.minimum(u / v, v / u) * (1 - 1e-6)
    guess = np.minimum(equal / REGISTERS, most)
    for _ in range(6):
        (p, dp), (q, dq) = _larger(u - v * guess), _larger(v - u * guess)
        dp, dq, both = v * dp, u * dq, np.maximum(1 - p - q, 1e-9)
        slope = -larger * dp / p - smaller * dq / q + equal * (dp + dq) / both
        information = REGISTERS * (dp**2 / p + dq**2 / q + (dp + dq) ** 2 / both)
        guess = np.clip(guess + slope / information, 0, most)
    return guess, 1 / np.sqrt(information)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two ascending sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def links(sketches: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, threshold: tuple[int, int]) -> list[tuple[int, int]]:
    """Pairs (set, least set linked with it) that connect the sets as all links between them would.

    ``threshold`` is the least similarity as a fraction. With sets on both sides, only pairs across are looked at.
    """
    over, under = threshold
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    across = sides.min() != sides.max()
    least = over / under
    for x in range(1, len(sets)):
        fits = (np.minimum(sizes[:x], sizes[x]) * under >= np.maximum(sizes[:x], sizes[x]) * over) & (root[:x] != root[x])
        if across:
            fits &= sides[:x] != sides[x]
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        theirs = sketches[others]
        likely, error = estimate(sizes[x], sizes[others], (sketches[x] > theirs).sum(1), (sketches[x] < theirs).sum(1))
        good = likely + SURE * np.maximum(error, np.sqrt(least * (1 - least) / REGISTERS)) >= least
        others = others[good][np.argsort(-likely[good], kind="stable")]
        while len(others):
            y, others = others[0], others[1:]
            shared = _overlap(sets[x], sets[y])
            if shared * under >= (sizes[x] + sizes[y] - shared) * over:
                low, high = sorted((root[x], root[y]))
                root[root == high] = low
                others = others[root[others] != low]
    return [(x, int(r)) for x, r in enumerate(root) if r != x]


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                same = np.zeros((2, len(sets)), np.uint64)
                packed = [None] * len(sets)
                if len(full):
                    own = [sets[k] for k in full]
                    same[:, full] = np.array([[s.sum(), mix(s).sum()] for s in own], np.uint64).T
                    for k, values in zip(full, registers(own)):
                        packed[k] = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(same[0].view(np.int64)),
                     pa.array(same[1].view(np.int64)), pa.array(packed, pa.binary())], ["id", "n", "same1", "same2", "registers"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "grams"])
    return run


def _links(threshold: tuple[int, int]):
    def of_meeting(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        _, sides, ids, sketches, grams = (pa.chunked_array(c) for c in zip(*(b.columns for b in held)))
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(len(ids), -1)
        sets = [np.frombuffer(g, np.uint64) for g in grams.to_pylist()]
        found = links(packed, sets, sides.to_numpy(), threshold)
        ids = ids.to_pylist()
        return pa.RecordBatch.from_arrays([pa.array([ids[pair[k]] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            meeting = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if held and a < b and meeting[a] != last:
                    yield of_meeting(held)
                    held = []
                if a < b:
                    held.append(batch.slice(a, b - a))
                    last = meeting[a]
        if held:
            yield of_meeting(held)
    return run


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3,
                  threshold: tuple[int, int] = (17, 20)) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) per row of ``docs``; other columns are ignored.

    ``component_id`` is the least id reachable over links between texts whose similarity reaches ``threshold``, 0.85 or
    more, and ``kept`` says whether that is the row's own. A text without words, or null, has no shingles and links with
    nothing. Repeated ids are kept as rows of their own; a null id keeps its row, and its component is null
    unless a text with an id has the same shingles.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = texts.mapInArrow(_sketches(width), "id long, n long, same1 long, same2 long, registers binary").checkpoint()
    classes = (sketches.where("n > 0 and id is not null").groupBy("same1", "same2", "n")
               .agg(F.min_by(F.struct("id", "registers"), "id").alias("least")).select("same1", "same2", "n", "least.*"))
    band_bytes = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda k: F.xxhash64(k, F.substring("registers", k * band_bytes + 1, F.lit(band_bytes))))
    filed = classes.select("id", "n", F.explode(bands).alias("band"))
    meetings = (filed.groupBy("band")
                .agg(F.count("*").alias("sets"), F.sum("n").alias("hashes"), F.bit_xor(F.xxhash64("id")).alias("x1"),
                     F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x2"))
                .where("sets > 1").groupBy("sets", "hashes", "x1", "x2").agg(F.min("band").alias("band")))  # the same sets in several bands
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("hashes") * 8 / BLOCK_BYTES)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int")
    members = (filed.drop("n").join(meetings.select("band", "sets", "hashes"), "band")
               .select("band", "id", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"), "id")
               .checkpoint())
    met = members.select("id").distinct()
    sets = texts.join(met, "id", "left_semi").mapInArrow(_full_sets(width), "id long, grams binary")
    found = (members.join(classes.select("id", "registers"), "id").join(sets, "id")
             .select("meeting", "side", "id", "registers", "grams").repartition("meeting").sortWithinPartitions("meeting")
             .mapInArrow(_links(threshold), "a long, b long"))
    components = connected_components(found)
    least = (classes.select("same1", "same2", "n", F.col("id").alias("node")).join(components, "node", "left")
             .select("same1", "same2", "n", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.drop("registers").join(least, ["same1", "same2", "n"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the one with the least id is kept."""
    return similar_texts(read_table(spark, sf_dir, "documents"))
