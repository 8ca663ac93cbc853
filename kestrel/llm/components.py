"""Connected components of an edge table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def _point_at_least(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Hang the neighbours of every node on its least neighbour (or on itself, if least).

    Towards smaller nodes the node and its smaller neighbours move, else its larger ones do.
    """
    if towards_smaller:
        seen = edges
    else:
        seen = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = seen.join(least, "a")
    if towards_smaller:
        moved = moved.select("b", "least").unionAll(least.select(F.col("a").alias("b"), "least"))
    else:
        moved = moved.where("b > a").select("b", "least")
    return moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and least node of its component, for every node but the least ones themselves.

    ``edges`` has two columns of ids of one type, in any direction, repeats allowed. Stars grow
    in two alternating steps until nothing changes, which takes about as many rounds as the
    logarithm of the longest chain. Every round is checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    first, second = edges.columns
    edges = (edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _point_at_least(_point_at_least(edges, False), True).checkpoint()
