"""A uniform shuffle of documents into shards of exact sizes.

How many rows of each partition go to each shard is drawn first: the counts of a uniform
shuffle follow a hypergeometric law, row by row of the matrix. Every partition then orders its
rows at random and deals them out by these counts, and every shard orders what it got at
random again. The random orders are hashes of the ids, so lost tasks can be run again.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

#: Rows that are put in order together within a shard, on average.
ORDERED_TOGETHER = 20_000


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls out of ``good`` and ``bad`` ones are good, by exact inversion from the mode."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)
    chance = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - chance
    up, down, p_up, p_down = mode, mode, chance, chance
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int = 0) -> list[list[int]]:
    """For each partition, of ``rows`` rows, how many go to each shard; shard sizes differ by one at most."""
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for n in rows:
        counts, others = [], sum(room)
        for shard in range(shards):
            others -= room[shard]
            counts.append(hypergeometric(rng, room[shard], others, n))
            n -= counts[-1]
            room[shard] -= counts[-1]
        matrix.append(counts)
    return matrix


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 0, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row (id, size, text_crc32, shard, slot) per row of ``docs``.

    ``slot`` numbers a shard's rows from 0 in random order. ``size`` is the text's bytes and 16 more; a
    null text has none. Repeated and null ids are rows like any other. With fewer rows than shards, some stay empty.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_column).cast("string").cast("binary"), F.lit(b""))
    rows = (docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("crc"))
            .checkpoint().withColumn("part", F.spark_partition_id()))
    parts = sorted(rows.groupBy("part").count().collect())  # one row per partition
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    ends = [(part, [sum(counts[:k + 1]) for k in range(shards)]) for (part, _), counts in zip(parts, matrix)]
    here = Window.partitionBy("part").orderBy(F.xxhash64("id", F.lit(seed), F.lit("leave")), "id", "size", "crc")
    groups = max(1, sum(n for _, n in parts) // shards // ORDERED_TOGETHER)
    order = F.xxhash64("id", F.lit(seed), F.lit("arrive"))
    dealt = (rows.withColumn("number", F.row_number().over(here))
             .join(spark.createDataFrame(ends, "part int, ends array<long>"), "part")
             .select("id", "size", "crc", F.size(F.filter("ends", lambda end: end < F.col("number"))).alias("shard"),
                     order.alias("order"), F.pmod(F.shiftright(order, 20), F.lit(groups)).alias("group"))
             .checkpoint())
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("group")) - F.col("count")
    before = dealt.groupBy("shard", "group").count().select("shard", "group", earlier.alias("before"))
    there = Window.partitionBy("shard", "group").orderBy("order", "id", "size", "crc")
    return (dealt.withColumn("number", F.row_number().over(there) - 1).join(before, ["shard", "group"])
            .select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("before") + F.col("number")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most; growing the number of shards deals anew."""
    return (shuffled_shards(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
