"""Analytics over recorded topic messages (topic, part_id, msg_offset, msg_key, msg_value, msg_time).

Every operator first reduces the input to distinct messages -- copies of one
(topic, part_id, msg_offset) are identical redeliveries -- and then aggregates with
partial (map-side) aggregation, so a hot key or value never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.times import (instant_micros, interval_index, parse_duration_micros,
                                     utc_date)
from kestrel.operators.cdc import MESSAGE_KEY, distinct_messages

# Batches of a replayed topic are counted from this instant (2026-01-01 00:00 at UTC+8).
BATCH_ORIGIN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone(dt.timedelta(hours=8)))


def with_batch_id(messages: DataFrame, length: str = "1 day",
                  origin: dt.datetime = BATCH_ORIGIN) -> DataFrame:
    """Number of whole ``length`` intervals between ``origin`` and msg_time (0-based)."""
    return messages.withColumn(
        "batch_id", interval_index(F.col("msg_time"), instant_micros(origin),
                                   parse_duration_micros(length)))


def batch_value_count(messages: DataFrame) -> DataFrame:
    """Messages per (batch_id, exact msg_value); NULL and '' are values of their own."""
    return (distinct_messages(messages, ["batch_id", "msg_value"])
            .groupBy("batch_id", "msg_value").agg(F.count(F.lit(1)).alias("n")))


def running_value_count(messages: DataFrame) -> DataFrame:
    """Lifetime total per value after each batch, for the values present in that batch.

    Counts are first reduced to one row per (batch, value); the running sum then works
    per value over at most one row per batch, so a hot value is a short window group.
    """
    per_batch = batch_value_count(messages)
    w = (Window.partitionBy("msg_value").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch_id", "msg_value", F.sum("n").over(w).cast("bigint").alias("total"))


def value_totals(messages: DataFrame) -> DataFrame:
    """Lifetime count per exact msg_value over distinct messages."""
    return (distinct_messages(messages, ["msg_value"])
            .groupBy("msg_value").agg(F.count(F.lit(1)).alias("total")))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (batch, topic, partition): first offset and one past the last (exclusive)."""
    return (messages.groupBy("batch_id", "topic", "part_id")
            .agg(F.min("msg_offset").alias("from_offset"),
                 (F.max("msg_offset") + 1).alias("until_offset")))


def labelled_line(key: Column, value: Column) -> Column:
    """'key:<k>   value:<v>' with NULL printed as the word null (``format_string``)."""
    return F.format_string("key:%s   value:%s", key, value)


def format_records(messages: DataFrame) -> DataFrame:
    return (distinct_messages(messages, ["msg_key", "msg_value"])
            .select(*MESSAGE_KEY, labelled_line(F.col("msg_key"), F.col("msg_value")).alias("line")))


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per partition: distinct offsets, range, holes in the range and repeated rows.

    Two aggregates: rows per offset (partial aggregation folds copies map-side), then per
    partition.
    """
    per_offset = (messages.groupBy("topic", "part_id", "msg_offset")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_offset.groupBy("topic", "part_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset"),
                 F.sum("_rows").alias("_rows"))
            .select("topic", "part_id", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                    .alias("missing_offsets"),
                    (F.col("_rows") - F.col("messages")).cast("bigint").alias("repeated_rows")))


def key_partition_spread(messages: DataFrame) -> DataFrame:
    """Keys seen in two or more partitions of a topic (breaks per-key ordering)."""
    per_part = (distinct_messages(messages, ["msg_key"]).where(F.col("msg_key").isNotNull())
                .groupBy("topic", "msg_key", "part_id").agg(F.count(F.lit(1)).alias("_n")))
    return (per_part.groupBy("topic", "msg_key")
            .agg(F.count(F.lit(1)).cast("int").alias("partitions"),
                 F.sum("_n").cast("bigint").alias("messages"))
            .where(F.col("partitions") >= 2))


def hot_key_share(messages: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's messages (NULL keys count in n).

    The per-topic totals are derived from the per-key counts; the join to them has one
    row per topic on the small side.
    """
    per_key = (distinct_messages(messages, ["msg_key"])
               .groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("messages")))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_n"))
    return (per_key.where(F.col("msg_key").isNotNull())
            .join(F.broadcast(totals), "topic")
            .select("topic", "msg_key", "messages",
                    (F.col("messages") / F.col("_n")).cast("double").alias("share"))
            .where(F.col("share") >= F.lit(share)))


def distinct_keys_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages (exact) and distinct non-NULL keys (HyperLogLog++, ``rsd`` relative error)."""
    return (distinct_messages(messages, ["msg_key", "msg_time"])
            .select("topic", utc_date(F.col("msg_time")).alias("msg_date"), "msg_key")
            .groupBy("topic", "msg_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("msg_key", rsd).alias("approx_keys")))


def value_length_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: count, approximate p50/p90/p99 and exact maximum of code-point length."""
    lengths = (distinct_messages(messages, ["msg_value"]).where(F.col("msg_value").isNotNull())
               .select("topic", F.char_length("msg_value").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("len").alias("max_len"))
            .select("topic", "messages", F.col("_q")[0].cast("int").alias("p50_len"),
                    F.col("_q")[1].cast("int").alias("p90_len"),
                    F.col("_q")[2].cast("int").alias("p99_len"),
                    F.col("max_len").cast("int").alias("max_len")))


def top_k_per_group(counts: DataFrame, group: str, item: str, weight: str, k: int,
                    buckets: int = 64) -> DataFrame:
    """Top ``k`` items per group by weight desc, item asc, with 1-based ranks and no ties.

    Two-level selection: items are first ranked inside (group, hash bucket) slices, only the
    best ``k`` of each slice survive, and the final ranking per group sees at most
    ``k * buckets`` rows. No task ever sorts all items of a large group.
    """
    order = [F.col(weight).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    local = (counts.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_bucket"))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))


def top_values_exact(messages: DataFrame, k: int = 10) -> DataFrame:
    counts = (distinct_messages(messages, ["msg_value"]).where(F.col("msg_value").isNotNull())
              .groupBy("topic", "msg_value").agg(F.count(F.lit(1)).alias("messages")))
    return top_k_per_group(counts, "topic", "msg_value", "messages", k).select(
        "topic", "rank", "msg_value", "messages")


def message_sample(messages: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample keyed on message identity.

    Each message is kept when a seeded 64-bit hash of (topic, part_id, msg_offset) falls
    below ``fraction`` of the hash range, so copies of a message agree, the draw does not
    depend on partitioning, and only the sample is shuffled for the final de-duplication.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in MESSAGE_KEY])
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return (messages.where(unit < F.lit(fraction))
            .select(*MESSAGE_KEY, "msg_key", "msg_value")
            .distinct())
