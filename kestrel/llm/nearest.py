"""Approximate nearest neighbours by inner product, with randomly rotated one-bit codes.

A vector is rotated at random into more dimensions, and only the signs are kept, with two numbers:
one that makes the signs' inner product with a rotated query an unbiased estimate, one that bounds its
error. Every block of queries meets every block of codes. Those whose estimate and bound reach the
best exact scores known so far are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

#: Bits of a code for each dimension of a vector.
BITS_PER_DIMENSION = 4
#: Standard errors that the bound allows: about one vector in 700 lies beyond.
SURE = 3.0
#: Vectors and queries that meet in a task.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 16384
#: Queries whose estimates are held at once.
TOGETHER = 128


def rotation(dimensions: int, seed: int = 5) -> np.ndarray:
    """A random rotation of vectors into BITS_PER_DIMENSION times as many dimensions, in bytes' multiples."""
    bits = -(-BITS_PER_DIMENSION * dimensions // 8) * 8
    normal = np.random.Generator(np.random.PCG64(seed)).standard_normal((bits, dimensions))
    return np.linalg.qr(normal)[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the factor of the estimate and its standard error for a query of length one."""
    turned = vectors @ rotation(vectors.shape[1]).T
    bits = turned.shape[1]
    lengths = np.linalg.norm(vectors, axis=1)
    kept = np.abs(turned).sum(1) / np.sqrt(bits) / lengths  # cosine of a vector and its signs
    factor = lengths / (kept * np.sqrt(bits))
    error = lengths * np.sqrt(np.maximum(1 - kept**2, 0)) / kept / np.sqrt(max(bits - 1, 1))
    return np.packbits(turned > 0, axis=1), factor, error


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                 factor: np.ndarray, error: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and exact scores of its nearest vectors, itself left out."""
    turn = rotation(queries.shape[1])
    signs = np.unpackbits(codes, axis=1, count=len(turn)).astype(np.float32) * 2 - 1
    first = min(count + 1, len(ids))
    out = []
    for at in range(0, len(query_ids), TOGETHER):
        some = queries[at:at + TOGETHER]
        estimates = ((some @ turn.T).astype(np.float32) @ signs.T) * factor
        bounds = np.linalg.norm(some, axis=1)[:, None] * (SURE * error)
        likely = np.argpartition(-estimates, first - 1, axis=1)[:, :first]
        for k, query in enumerate(some):
            near = likely[k][ids[likely[k]] != query_ids[at + k]]
            scores = np.sort((vectors[near] * query).sum(1))[::-1]
            least = scores[count - 1] if len(scores) >= count else -np.inf
            rerank = np.flatnonzero((estimates[k] + bounds[k] >= least) & (ids != query_ids[at + k]))
            rerank = np.union1d(rerank, near)
            scores = (vectors[rerank] * query).sum(1)
            best = np.lexsort((ids[rerank], -scores))[:count]
            out.append((np.full(len(best), query_ids[at + k]), ids[rerank[best]], scores[best]))
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            codes, factor, error = encode(_matrix(part.column(1)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factor), pa.array(error)],
                                             ["id", "vector", "code", "factor", "error"])


def _search(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            is_query = np.array(table["code"].is_null())
            queries, rows = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
            if len(queries) and len(rows):
                codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
                found = search_block(queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks()), rows["id"].to_numpy(),
                                     _matrix(rows["vector"].combine_chunks()), codes, rows["factor"].to_numpy(), rows["error"].to_numpy(), count)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["query_id", "id", "score"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting of two blocks, which arrive together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        meeting = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if held and held[0].column(0)[0].as_py() != meeting[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def nearest_neighbours(vectors: DataFrame, queries: str, count: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """One row (query_id, rank, id, score) for each of the ``count`` nearest found of every query.

    ``queries`` is an SQL condition on the rows that are queries; all rows but the query's own are searched.
    ``score`` is the exact inner product; ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers, and those without an id, take no part; only vectors of one length are compared. Repeated ids
    are rows of their own.
    """
    checkpoint_root(vectors.sparkSession)
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    rows = (vectors.withColumn("is_query", F.coalesce(F.expr(queries), F.lit(False)))
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), "is_query")
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(sound))
    index = rows.select("id", "vector").mapInArrow(_index, "id long, vector array<double>, code binary, factor double, error double").checkpoint()
    asked = rows.where("is_query").select("id", "vector")
    blocks = F.lit(max(1, -(-index.count() // VECTOR_BLOCK)))
    query_blocks = F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))
    # Every block of vectors goes to every block of queries and the other way round.
    meeting = lambda block, query_block: F.xxhash64(F.size("vector"), block, query_block).alias("meeting")
    held = (index.withColumn("query_block", F.explode(F.sequence(F.lit(0), query_blocks - 1)))
            .select(meeting(F.pmod(F.xxhash64("id", "vector"), blocks).cast("int"), F.col("query_block").cast("int")), "id", "vector", "code", "factor", "error"))
    sent = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(meeting(F.col("block").cast("int"), F.pmod(F.xxhash64("id"), query_blocks).cast("int")), "id", "vector",
                    F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("factor"), F.lit(None).cast("double").alias("error")))
    found = (held.unionAll(sent).repartition("meeting").sortWithinPartitions("meeting")
             .mapInArrow(_search(count), "query_id long, id long, score double"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", order).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")
