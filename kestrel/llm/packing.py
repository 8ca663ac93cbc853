"""Packing of tokenised documents into sequences of fixed capacity.

Documents become pieces no longer than a sequence, and only the number of pieces of each length
matters for a plan. The plan is made from these counts alone: it names combinations of lengths
and how many sequences follow each. Pieces of one length are numbered across all tasks and look up
their place, so neither the driver nor a task ever holds the pieces together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.token_ids import default_tokenizer, remembered, token_ids
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table


def _pair(counts: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths of this sum, the longer one as long as can be."""
    long = np.arange(total - 1, (total - 1) // 2, -1)
    good = (counts[long] > 0) & (counts[total - long] > (long == total - long))
    return (int(long[good.argmax()]), int(total - long[good.argmax()])) if good.any() else None


def _complement(counts: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """One, two or three available lengths, ``most`` at the most, that fill the gap exactly."""
    if most > 0 and counts[gap] > 0:
        return (gap,)
    if found := _pair(counts, gap) if most > 1 and gap > 1 else None:
        return found
    if most < 3:
        return None
    for first in np.flatnonzero(counts[:gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        counts[first] -= 1
        rest = _pair(counts, gap - first)
        counts[first] += 1
        if rest:
            return (first, *rest)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and the number of sequences of each, using all of ``counts``.

    ``counts[n]`` pieces have length n, from 1 to ``capacity``. From the longest length down, exact
    complements are used up as long as all of their lengths last. What finds none goes, longest
    first, where it leaves the smallest gap. Exact fills of many short pieces can leave long ones
    without company, so complements of up to three, two, one and no pieces are all tried, and the plan with
    the fewest sequences is kept.
    """
    plans = [_plan(counts.astype(np.int64), capacity, most) for most in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: np.ndarray, capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    counts = counts.copy()
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    left: list[tuple[int, int]] = []
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = _complement(counts, capacity - length, most)
            counts[length] += 1
            if not others:
                left.append((length, int(counts[length])))
                counts[length] = 0
                break
            lengths, each = np.unique([length, *others], return_counts=True)
            times = int((counts[lengths] // each).min())
            counts[lengths] -= times * each
            plan.append(((length, *others), times))

    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, n in left:
        while n:
            gap = min((g for g, group in open_.items() if g >= length and group), default=None)
            if gap is None:
                most = capacity // length
                for held, times in ((most, n // most), (n % most, 1)):
                    if held and times:
                        open_.setdefault(capacity - held * length, []).append(((length,) * held, times))
                break
            held, times = open_[gap].pop()
            each = min(gap // length, n)  # a gap that a piece went into is the smallest for the next one, too
            used = min(n // each, times)
            if times > used:
                open_[gap].append((held, times - used))
            open_.setdefault(gap - each * length, []).append(((*held, *(length,) * each), used))
            n -= each * used
    return plan + [x for group in open_.values() for x in group]


def _pieces(tokenizer_file: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(tokenizer_file)
        for batch in batches:
            for row, texts in token_ids(batch.column(1), words):
                out = []
                for k, ids in enumerate(texts):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    first = len(ids) % capacity or capacity
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    out += [(row + k, piece, a, b - a, zlib.crc32(ids[a:b])) for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                rows, *columns = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    ["id", "piece", "start", "length", "crc"])
    return run


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int):
    """A function from arrays of lengths and numbers (from 0 within a length) to sequences and offsets."""
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    lengths, firsts, sequences, offsets = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    before = np.concatenate([[0], np.cumsum(used)])  # of all shorter pieces
    keys = before[lengths] + firsts

    def place(length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(keys, before[length] + number, "right") - 1
        return sequences[slot] + number - firsts[slot], offsets[slot]
    return place


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 1024,
               tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is the token ids of its text and ``end_id``. Only one that is longer than ``capacity``
    is cut, and all its pieces but the first are full. A null or empty text is ``end_id`` alone.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = (docs.select(F.col(id_column), F.col(text_column).cast("string"))
              .mapInArrow(_pieces(tokenizer_file or default_tokenizer(), end_id, capacity),
                          f"id {docs.schema[id_column].dataType.simpleString()}, piece int, start long, length long, crc long")
              .checkpoint().withColumn("part", F.spark_partition_id()))
    by_part = pieces.groupBy("part", "length").count().checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("count")).collect():  # at most one row per length
        counts[length] = n
    place = _places(plan_sequences(counts, capacity), capacity)

    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("part", "length").orderBy("id", "piece", "crc")) - 1
    numbered = (pieces.withColumn("own", own)
                .join(by_part.select("part", "length", earlier.alias("earlier")), ["part", "length"])
                .select("id", "piece", "start", "length", "crc", (F.col("earlier") + F.col("own")).alias("number")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = place(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, found)],
                                             [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    kind = docs.schema[id_column].dataType.simpleString()
    return numbered.mapInArrow(placed, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_texts(read_table(spark, sf_dir, "documents"))
